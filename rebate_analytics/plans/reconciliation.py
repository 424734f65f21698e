"""What was claimed, credited, billed and booked, set against what was paid.

The sides of a comparison are brought to the same few columns, put under each
other and summed by key once. So a key that only one side knows, NULL
included, gets its row without an outer join, and a key with very many rows is
summed before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.functions.periods import month_key
from rebate_analytics.operators.history import one_row_per_key
from rebate_analytics.operators.lookups import lookup, supplier_text_key
from rebate_analytics.plans.approvals import APPROVAL_STATUS_SQL, APPROVED, approval_status_frame
from rebate_analytics.plans.fund_balance import PAY_REF_KIND
from rebate_analytics.plans.invoice_status import latest_processed_batch
from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.sources.tables import Tables

LINE_KEY = ["allowance_id", "line_no"]


def _amount(column: str) -> Column:
    """The sum of an amount, 0 where there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)


def _number(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)


def _under_each_other(*sides: DataFrame) -> DataFrame:
    first, *others = sides
    for side in others:
        first = first.unionByName(side, allowMissingColumns=True)
    return first


def allowance_credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted credit memos against the allowance lines they credit, per memo number.

    A memo adds up when ``difference`` is 0. Memos that were never posted and
    posted ones that no allowance names appear too.
    """
    t = Tables(spark, data_dir)
    memo_of = t.allowance.select("allowance_id", "credit_memo_number")
    lines = one_row_per_key(t.allowance_line, LINE_KEY).join(memo_of, "allowance_id")
    entries = one_row_per_key(t.credit_memo, ["entry_id"])
    facts = _under_each_other(
        memo_of.select("credit_memo_number", F.lit(1).alias("allowances")),
        lines.select("credit_memo_number", F.col("total_allowance").alias("lines_amount")),
        entries.select("credit_memo_number", F.lit(1).alias("entries"), F.col("amount").alias("credited")))
    return (facts.groupBy("credit_memo_number")
            .agg(_number("allowances"), _amount("lines_amount"), _number("entries"), _amount("credited"))
            .withColumn("difference", (F.col("credited") - F.col("lines_amount")).cast("decimal(29,2)")))


def payment_ref_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported payment references against the payout that checks paid, per invoice number.

    All issues of a re-issued invoice count together. Trailing blanks of a number are dropped.
    """
    t = Tables(spark, data_dir)
    number = lambda column: F.rtrim(column).alias("invoice_number")
    refs = one_row_per_key(t.erp_import.where(F.col("import_kind") == PAY_REF_KIND), ["import_id"])
    paid = line_facts(t, t.payout_line.where("ledger_id IS NOT NULL"))
    facts = _under_each_other(
        refs.select(number("ref_invoice"), F.lit(1).alias("ref_rows"), F.col("amount").alias("ref_amount")),
        t.customer_invoice.select(number("invoice_number"), F.lit(1).alias("invoices")),
        paid.select(number("invoice_number"), F.col("total_payout").alias("paid_payout")))
    return (facts.groupBy("invoice_number")
            .agg(_number("ref_rows"), _amount("ref_amount"), _number("invoices"), _amount("paid_payout"))
            .withColumn("difference", (F.col("ref_amount") - F.col("paid_payout")).cast("decimal(29,2)")))


def reissued_invoice_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that checks paid on several issues of one invoice number.

    What exceeds the largest payment of a single issue (``at_risk``) may have to be recovered.
    """
    t = Tables(spark, data_dir)
    paid = line_facts(t, t.payout_line.where("ledger_id IS NOT NULL"))
    per_issue = paid.groupBy("invoice_number", "item_id", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), _amount("total_payout"))
    return (per_issue.groupBy("invoice_number", "item_id")
            .agg(F.count(F.lit(1)).alias("invoices"), _number("lines"),
                 F.sum("total_payout").cast("decimal(28,2)").alias("payout"),
                 F.max("total_payout").alias("largest_payout"))
            .where("invoices > 1")
            .withColumn("at_risk", (F.col("payout") - F.col("largest_payout")).cast("decimal(29,2)")))


def supplier_monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to bill each supplier per month: scan payouts paid by check, and its share of credited allowances.

    Amounts of invoices whose supplier number is unknown stand under a NULL supplier.
    """
    t = Tables(spark, data_dir)
    # Summed per check before the checks and suppliers are looked up.
    scans = (line_facts(t, t.payout_line.where("ledger_id IS NOT NULL")).groupBy("supplier_no", "ledger_id")
             .agg(F.count(F.lit(1)).alias("scan_lines"), _amount("total_payout"))
             .join(t.account_ledger.select("ledger_id", "check_date"), "ledger_id"))
    suppliers = t.supplier_site.select("supplier_id").distinct().withColumn("text", supplier_text_key("supplier_id"))
    scans = lookup(scans.withColumn("_number", F.rtrim("supplier_no")), suppliers, [("_number", "text")],
                   {"supplier_id": "supplier_id"})
    credited = t.allowance.where("credit_memo_date IS NOT NULL")
    approved = (approval_status_frame(credited, t.approval, keep=["supplier_id", "credit_memo_date"])
                .where(F.col("approval_status") == APPROVED))
    shares = one_row_per_key(t.allowance_line, LINE_KEY).join(approved, "allowance_id")
    facts = _under_each_other(
        scans.select("supplier_id", month_key("check_date").alias("month"), "scan_lines",
                     F.col("total_payout").alias("scan_amount")),
        shares.select("supplier_id", month_key("credit_memo_date").alias("month"), F.lit(1).alias("allowance_lines"),
                      F.col("supplier_amount").alias("allowance_amount")))
    return (facts.groupBy("supplier_id", "month")
            .agg(_number("scan_lines"), _amount("scan_amount"), _number("allowance_lines"), _amount("allowance_amount"))
            .withColumn("bill_amount", (F.col("scan_amount") + F.col("allowance_amount")).cast("decimal(29,2)")))


def customer_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer account received per month: scan payouts paid by check, and posted credits.

    A payout goes to the invoice's payout customer, or to its customer where none is named.
    ``received_to_date`` starts anew every calendar year.
    """
    t = Tables(spark, data_dir)
    account = F.coalesce("payout_customer_id", "customer_id").alias("account_id")
    # Summed per check before the checks are looked up.
    scans = (line_facts(t, t.payout_line.where("ledger_id IS NOT NULL")).groupBy(account, "ledger_id")
             .agg(F.count(F.lit(1)).alias("scan_lines"), _amount("total_payout"))
             .join(t.account_ledger.select("ledger_id", "check_date"), "ledger_id"))
    credits = one_row_per_key(t.credit_memo, ["entry_id"])
    facts = _under_each_other(
        scans.select("account_id", month_key("check_date").alias("month"), "scan_lines",
                     F.col("total_payout").alias("scan_amount")),
        credits.select(F.col("customer_id").alias("account_id"), month_key("posted_date").alias("month"),
                       F.lit(1).alias("credit_entries"), F.col("amount").alias("credit_amount")))
    this_year = Window.partitionBy("account_id", F.floor(F.col("month") / 100)).orderBy("month")
    return (facts.groupBy("account_id", "month")
            .agg(_number("scan_lines"), _amount("scan_amount"), _number("credit_entries"), _amount("credit_amount"))
            .withColumn("received", (F.col("scan_amount") + F.col("credit_amount")).cast("decimal(29,2)"))
            .withColumn("received_to_date", F.sum("received").over(this_year).cast("decimal(38,2)")))


def upload_batch_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processed upload batch: its claims, the payout that came of them and how much of that checks have paid.

    A claim is a contract and invoice number, and belongs to the latest processed batch that names it.
    """
    t = Tables(spark, data_dir)
    claims = latest_processed_batch(t.upload_row)
    contracts = t.scan_program.select("program_sk", "contract_id")
    # Summed per check first: most lines without a check share its NULL.
    lines = (line_facts(t).join(contracts, "program_sk").groupBy("contract_id", "invoice_number", "ledger_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_payout").alias("payout")))
    checks = t.account_ledger.select("ledger_id", "check_date", F.lit(True).alias("_paid"))
    lines = lines.join(checks, "ledger_id", "left")
    settled = lines.groupBy("contract_id", "invoice_number").agg(
        _number("lines"), _amount("payout"), F.sum(F.when(F.col("_paid"), F.col("lines"))).alias("paid_lines"),
        F.sum(F.when(F.col("_paid"), F.col("payout"))).alias("paid_payout"), F.max("check_date").alias("check_date"))
    return (claims.join(settled, ["contract_id", "invoice_number"], "left").groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("lines").isNull()).alias("open_claims"),
                 _number("lines"), _amount("payout"), _number("paid_lines"), _amount("paid_payout"),
                 F.max("check_date").alias("last_check_date")))


# Reference SQL of the reconciliations, for tests.
_LINES = "(SELECT DISTINCT * FROM payout_line)"

ALLOWANCE_CREDIT_RECONCILIATION_SQL = """
WITH owed AS (
    SELECT a.credit_memo_number, count(DISTINCT a.allowance_id) AS allowances, sum(l.total_allowance) AS amount
    FROM allowance a LEFT JOIN (SELECT DISTINCT * FROM allowance_line) l USING (allowance_id) GROUP BY 1),
posted AS (
    SELECT credit_memo_number, count(*) AS entries, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM credit_memo) GROUP BY 1)
SELECT credit_memo_number, coalesce(allowances, 0) AS allowances, coalesce(owed.amount, 0) AS lines_amount,
       coalesce(entries, 0) AS entries, coalesce(posted.amount, 0) AS credited,
       coalesce(posted.amount, 0) - coalesce(owed.amount, 0) AS difference
FROM owed FULL JOIN posted USING (credit_memo_number)
"""

PAYMENT_REF_RECONCILIATION_SQL = f"""
WITH refs AS (
    SELECT rtrim(ref_invoice, ' ') AS number, count(*) AS n, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM erp_import WHERE import_kind = 'PAY_REF') GROUP BY 1),
paid AS (
    SELECT invoice_id, sum(total_payout) AS amount FROM {_LINES} WHERE ledger_id IS NOT NULL GROUP BY 1),
issued AS (
    SELECT rtrim(invoice_number, ' ') AS number, count(*) AS n, sum(amount) AS amount
    FROM customer_invoice LEFT JOIN paid USING (invoice_id) GROUP BY 1)
SELECT coalesce(refs.number, issued.number) AS invoice_number, coalesce(refs.n, 0) AS ref_rows,
       coalesce(refs.amount, 0) AS ref_amount, coalesce(issued.n, 0) AS invoices,
       coalesce(issued.amount, 0) AS paid_payout, coalesce(refs.amount, 0) - coalesce(issued.amount, 0) AS difference
FROM refs FULL JOIN issued ON refs.number = issued.number
"""

REISSUED_INVOICE_DOUBLE_PAYMENTS_SQL = f"""
WITH issue AS (
    SELECT invoice_number, item_id, invoice_id, count(*) AS lines, sum(coalesce(total_payout, 0)) AS payout
    FROM {_LINES} JOIN customer_invoice USING (invoice_id) WHERE ledger_id IS NOT NULL GROUP BY ALL)
SELECT invoice_number, item_id, count(*) AS invoices, sum(lines) AS lines, sum(payout) AS payout,
       max(payout) AS largest_payout, sum(payout) - max(payout) AS at_risk
FROM issue GROUP BY ALL HAVING count(*) > 1
"""

SUPPLIER_MONTHLY_BILL_SQL = f"""
WITH entry AS (
    SELECT s.supplier_id, year(check_date) * 100 + month(check_date) AS month, 1 AS scan, total_payout AS scan_amount,
           0 AS allowed, NULL AS allowed_amount
    FROM {_LINES} JOIN customer_invoice i USING (invoice_id) JOIN account_ledger USING (ledger_id)
    LEFT JOIN (SELECT DISTINCT supplier_id FROM supplier_site) s
           ON CAST(s.supplier_id AS VARCHAR) = rtrim(i.supplier_no, ' ')
    UNION ALL
    SELECT supplier_id, year(credit_memo_date) * 100 + month(credit_memo_date), 0, NULL, 1, supplier_amount
    FROM (SELECT DISTINCT * FROM allowance_line) JOIN allowance USING (allowance_id)
    JOIN ({APPROVAL_STATUS_SQL}) decided USING (allowance_id)
    WHERE decided.approval_status = 'Approved' AND credit_memo_date IS NOT NULL)
SELECT supplier_id, month, sum(scan) AS scan_lines, coalesce(sum(scan_amount), 0) AS scan_amount,
       sum(allowed) AS allowance_lines, coalesce(sum(allowed_amount), 0) AS allowance_amount,
       coalesce(sum(scan_amount), 0) + coalesce(sum(allowed_amount), 0) AS bill_amount
FROM entry GROUP BY supplier_id, month
"""

CUSTOMER_MONTHLY_STATEMENT_SQL = f"""
WITH entry AS (
    SELECT coalesce(payout_customer_id, customer_id) AS account_id, year(check_date) * 100 + month(check_date) AS month,
           1 AS scan, total_payout AS scan_amount, 0 AS credit, NULL AS credit_amount
    FROM {_LINES} JOIN customer_invoice USING (invoice_id) JOIN account_ledger USING (ledger_id)
    UNION ALL
    SELECT customer_id, year(posted_date) * 100 + month(posted_date), 0, NULL, 1, amount
    FROM (SELECT DISTINCT * FROM credit_memo)),
total AS (
    SELECT account_id, month, sum(scan) AS scan_lines, coalesce(sum(scan_amount), 0) AS scan_amount,
           sum(credit) AS credit_entries, coalesce(sum(credit_amount), 0) AS credit_amount
    FROM entry GROUP BY account_id, month)
SELECT *, scan_amount + credit_amount AS received,
       (SELECT sum(e.scan_amount + e.credit_amount) FROM total e
        WHERE e.account_id = t.account_id AND e.month // 100 = t.month // 100 AND e.month <= t.month) AS received_to_date
FROM total t
"""

UPLOAD_BATCH_SETTLEMENT_SQL = f"""
WITH claim AS (
    SELECT contract_id, invoice_number, max(batch_id) AS batch_id
    FROM upload_row WHERE batch_status = 'PC' GROUP BY ALL),
line AS (
    SELECT contract_id, invoice_number, payout_line_id, total_payout, c.ledger_id AS paid_by, check_date
    FROM {_LINES} l JOIN customer_invoice USING (invoice_id) JOIN scan_program USING (program_sk)
    LEFT JOIN account_ledger c ON c.ledger_id = l.ledger_id)
SELECT batch_id, count(DISTINCT (contract_id, invoice_number)) AS claims,
       count(*) FILTER (payout_line_id IS NULL) AS open_claims, count(payout_line_id) AS lines,
       coalesce(sum(total_payout), 0) AS payout, count(paid_by) AS paid_lines,
       coalesce(sum(total_payout) FILTER (paid_by IS NOT NULL), 0) AS paid_payout, max(check_date) AS last_check_date
FROM claim LEFT JOIN line USING (contract_id, invoice_number) GROUP BY batch_id
"""
