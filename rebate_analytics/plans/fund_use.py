"""Which fund money pays for which rebate payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.operators.lookups import supplier_text_key
from rebate_analytics.operators.ordered import as_of_join, running_total
from rebate_analytics.plans.fund_balance import latest_fund_balance_frame
from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.sources.tables import Tables

OUTPUT = ["supplier_no", "ledger_id", "import_id", "fund_desc", "check_date"]


def charge_oldest_first(payments: DataFrame, funds: DataFrame) -> DataFrame:
    """Charge payments, in order, to the oldest fund with money left: one row per payment and fund it uses.

    Funds and payments of a supplier are laid end to end on one line of money:
    each covers the stretch from the total before it to its own. A payment and a fund meet where their stretches do, and
    such a meeting ends where one of the two ends. So each end is looked up among the other side's stretches,
    and no supplier's funds and payments are paired all with all. What lies beyond the last fund has no fund.
    """
    money = lambda column: F.col(column).cast("decimal(38,2)")
    funds = (running_total(funds, ["supplier_no"], ["created_at", "import_id"], "fund_amount", "fund_end")
             .select("supplier_no", "import_id", "fund_desc", money("fund_end").alias("fund_end"),
                     (money("fund_end") - money("fund_amount")).alias("fund_start")).checkpoint())
    payments = (running_total(payments, ["supplier_no"], ["check_date", "ledger_id"], "payment", "paid_end")
                .select("supplier_no", "ledger_id", "check_date", money("paid_end").alias("paid_end"),
                        (money("paid_end") - money("payment")).alias("paid_start")).checkpoint())
    # Looking for the next end from here on is looking back from there along negative amounts.
    fund_facts = funds.withColumn("at", -F.col("fund_end"))
    paid_facts = payments.withColumn("at", -F.col("paid_end"))
    fund = {c: c for c in ("import_id", "fund_desc", "fund_start", "fund_end")}
    paid = {c: c for c in ("ledger_id", "check_date", "paid_start", "paid_end")}
    ending_payments = as_of_join(paid_facts, fund_facts, ["supplier_no"], "at", fund).where("import_id IS NOT NULL")
    ending_funds = as_of_join(fund_facts, paid_facts, ["supplier_no"], "at", paid).where("paid_end > fund_end")
    amount = F.least("paid_end", "fund_end") - F.greatest("paid_start", "fund_start")
    covered = ending_payments.unionByName(ending_funds).select(*OUTPUT, amount.alias("amount"))
    ends = funds.groupBy("supplier_no").agg(F.max("fund_end").alias("covered"))
    rest = F.col("paid_end") - F.greatest("paid_start", F.coalesce("covered", F.lit(0)))
    beyond = payments.join(ends, "supplier_no", "left").withColumn("amount", rest).where("amount > 0").select(
        "supplier_no", "ledger_id", F.lit(None).cast("long").alias("import_id"), F.lit(None).cast("string").alias("fund_desc"),
        "check_date", "amount")
    return covered.unionByName(beyond).withColumn("amount", F.col("amount").cast("decimal(28,2)"))


def fund_consumption_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rebate payment charged to its supplier's oldest fund money left, and what no fund covers."""
    t = Tables(spark, data_dir)
    funds = (latest_fund_balance_frame(t.erp_import).where("fund_amount > 0 AND supplier_id IS NOT NULL")
             .select(supplier_text_key("supplier_id").alias("supplier_no"), "import_id", "fund_desc", "fund_amount", "created_at"))
    payments = (line_facts(t, t.payout_line.where("ledger_id IS NOT NULL"))
                .groupBy(F.rtrim("supplier_no").alias("supplier_no"), "ledger_id").agg(F.sum("total_payout").alias("payment"))
                .where("payment > 0").join(t.account_ledger.select("ledger_id", "check_date"), "ledger_id"))
    return charge_oldest_first(payments, funds)


# Every payment and fund whose stretches of the running totals overlap, and what lies beyond the last fund.
FUND_CONSUMPTION_FIFO_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_desc ORDER BY created_at DESC, import_id DESC) AS rn
                   FROM erp_import WHERE import_kind = 'FUND_BAL') WHERE rn = 1 AND fund_amount > 0),
fund AS (
    SELECT CAST(supplier_id AS VARCHAR) AS supplier_no, import_id, fund_desc, fund_amount,
           sum(fund_amount) OVER (PARTITION BY supplier_id ORDER BY created_at, import_id) AS until
    FROM latest WHERE supplier_id IS NOT NULL),
payment AS (
    SELECT rtrim(i.supplier_no, ' ') AS supplier_no, a.ledger_id, a.check_date, sum(l.total_payout) AS amount
    FROM (SELECT DISTINCT * FROM payout_line) l JOIN customer_invoice i ON i.invoice_id = l.invoice_id
    JOIN account_ledger a ON a.ledger_id = l.ledger_id GROUP BY 1, 2, 3 HAVING sum(l.total_payout) > 0),
paid AS (SELECT *, sum(amount) OVER (PARTITION BY supplier_no ORDER BY check_date, ledger_id) AS until FROM payment)
SELECT p.supplier_no, p.ledger_id, f.import_id, f.fund_desc, p.check_date,
       CAST(least(p.until, f.until) - greatest(p.until - p.amount, f.until - f.fund_amount) AS DECIMAL(28,2)) AS amount
FROM paid p JOIN fund f ON f.supplier_no = p.supplier_no AND f.until > p.until - p.amount AND p.until > f.until - f.fund_amount
UNION ALL
SELECT p.supplier_no, p.ledger_id, NULL, NULL, p.check_date,
       CAST(p.until - greatest(p.until - p.amount, coalesce(c.covered, 0)) AS DECIMAL(28,2))
FROM paid p LEFT JOIN (SELECT supplier_no, max(until) AS covered FROM fund GROUP BY 1) c ON c.supplier_no = p.supplier_no
WHERE p.until > coalesce(c.covered, 0)
"""
