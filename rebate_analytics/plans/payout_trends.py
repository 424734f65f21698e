"""Payout trends per supplier number, item, month and year.

Every trend starts from the distinct payout lines joined to their invoice
headers and aggregates before anything is ranked or compared, so windows
and joins run over one row per group (supplier number and month, or item)
rather than over lines. Group counts are bounded by the masters and the
calendar, not by the line volume.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.operators.lookups import lookup
from rebate_analytics.plans.payout_checks import distinct_lines, line_facts
from rebate_analytics.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch: a 1% deviation
# keeps the 5% error bound at five deviations.
DISTINCT_SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1/1000 of an item's lines.
QUANTILE_ACCURACY = 1000

AGING_BUCKETS = [(0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90")]
AGING_OVERFLOW = "90+"
DEFAULT_AS_OF = datetime.date(2024, 12, 31)


def customers_per_supplier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers, payout customers and invoices per supplier number and month."""
    inv = Tables(spark, data_dir).customer_invoice
    return inv.groupBy("supplier_no", "budget_month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("payout_customer_id").alias("payout_customers"),
        F.count(F.lit(1)).alias("invoices"))


def approx_customers_per_supplier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per supplier number and month from a HyperLogLog sketch.

    The sketch is a fixed-size buffer merged map-side, so the count needs no
    shuffle of customer ids; invoices stay an exact count.
    """
    return approx_customers(Tables(spark, data_dir).customer_invoice)


def approx_customers(customer_invoice: DataFrame) -> DataFrame:
    """Approximate distinct customers of the given invoices, at least one per group."""
    return customer_invoice.groupBy("supplier_no", "budget_month").agg(
        F.count(F.lit(1)).alias("invoices"),
        # Invoices that name no customer still have one.
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)), F.lit(1)).alias("approx_customers"))


def approx_payout_quantiles_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line payout per item (quantile sketch)."""
    lines = distinct_lines(Tables(spark, data_dir).payout_line).where(F.col("total_payout").isNotNull())
    q = F.percentile_approx("total_payout", [0.5, 0.95], QUANTILE_ACCURACY)
    return (lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("item_id", "lines", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p95")))


def payment_lag_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from invoice date to check date of paid lines, per supplier number and budget year."""
    t = Tables(spark, data_dir)
    checks = t.account_ledger.select("ledger_id", "check_date")
    paid = line_facts(t).where(F.col("ledger_id").isNotNull()).join(checks, "ledger_id", "inner")
    days = F.datediff("check_date", "invoice_date")
    return (paid.select("supplier_no", (F.col("budget_month") / 100).cast("int").alias("budget_year"),
                        days.alias("_days"))
            .groupBy("supplier_no", "budget_year")
            .agg(F.count(F.lit(1)).alias("paid_lines"), F.avg("_days").alias("avg_days"),
                 F.max("_days").alias("max_days")))


def _year(month_col: str = "budget_month"):
    return F.floor(F.col(month_col) / 100).cast("int")


def payout_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly payout per supplier number next to the previous year's."""
    facts = line_facts(Tables(spark, data_dir))
    yearly = facts.groupBy("supplier_no", _year().alias("year")).agg(F.sum("total_payout").alias("payout"))
    prior = yearly.select(F.col("supplier_no").alias("_sn"), (F.col("year") + 1).alias("_yr"),
                          F.col("payout").alias("prior_payout"))
    cond = F.col("supplier_no").eqNullSafe(F.col("_sn")) & (F.col("year") == F.col("_yr"))
    out = yearly.join(prior, cond, "left")
    ratio = F.when(F.col("prior_payout") != 0,
                   (F.col("payout") - F.col("prior_payout")).cast("double")
                   / F.col("prior_payout").cast("double"))
    return out.select("supplier_no", "year", "payout", "prior_payout", ratio.alias("change_ratio"))


def top_items_per_supplier_month(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` items by payout in each supplier number and budget month.

    Items are summed first, so each window partition holds at most one row
    per item of the master, not the lines behind them.
    """
    facts = line_facts(Tables(spark, data_dir))
    per_item = (facts.groupBy("supplier_no", "budget_month", "item_id")
                .agg(F.sum("total_payout").alias("payout")).where(F.col("payout").isNotNull()))
    w = Window.partitionBy("supplier_no", "budget_month").orderBy(F.col("payout").desc(), "item_id")
    return (per_item.withColumn("item_rank", F.row_number().over(w).cast("int"))
            .where(F.col("item_rank") <= top)
            .select("supplier_no", "budget_month", "item_rank", "item_id", "payout"))


def payout_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout per supplier number and its running total within the budget year."""
    facts = line_facts(Tables(spark, data_dir))
    monthly = facts.groupBy("supplier_no", "budget_month").agg(
        F.sum(F.coalesce(F.col("total_payout"), F.lit(0).cast("decimal(18,2)"))).alias("month_payout"))
    w = (Window.partitionBy("supplier_no", _year()).orderBy("budget_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("supplier_no", "budget_month", "month_payout",
                          F.sum("month_payout").over(w).cast("decimal(38,2)").alias("year_to_date"))


def item_payout_share(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` items by payout and their share of all payout.

    The grand total is a one-row aggregate; it is attached to the ``top``
    ranked rows, so neither side grows with the data.
    """
    lines = distinct_lines(Tables(spark, data_dir).payout_line)
    payout = F.coalesce(F.col("total_payout"), F.lit(0).cast("decimal(18,2)"))
    per_item = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(payout).alias("payout"))
    ranked = (per_item.orderBy(F.col("payout").desc(), F.col("item_id").asc()).limit(top)
              .withColumn("item_rank", F.row_number().over(
                  Window.orderBy(F.col("payout").desc(), F.col("item_id").asc())).cast("int")))
    total = lines.agg(F.sum(payout).alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("payout").cast("double") / F.col("_total").cast("double"))
    return (ranked.join(F.broadcast(total), how="inner")
            .select("item_rank", "item_id", "lines", "payout", share.alias("share")))


def aging_bucket(days) -> F.Column:
    expr = None
    for upper, label in AGING_BUCKETS:
        expr = F.when(days <= upper, F.lit(label)) if expr is None else expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit(AGING_OVERFLOW))


def open_invoice_aging(spark: SparkSession, data_dir: str,
                       as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices as of a date by site and days past due, with their line payout.

    Line payout is summed per invoice before it meets the invoices, so an
    invoice with many lines is counted once.
    """
    t = Tables(spark, data_dir)
    as_of_lit = F.lit(as_of)
    open_inv = (t.customer_invoice
                .where((F.col("status_code") == "O") & F.col("due_date").isNotNull()
                       & (F.col("invoice_date") <= as_of_lit))
                .select("invoice_id", "site_id",
                        aging_bucket(F.datediff(as_of_lit, F.col("due_date"))).alias("bucket")))
    per_invoice = (distinct_lines(t.payout_line).groupBy("invoice_id")
                   .agg(F.sum("total_payout").alias("_payout")))
    out = open_inv.join(per_invoice, "invoice_id", "left")
    return out.groupBy("site_id", "bucket").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.coalesce(F.col("_payout"), F.lit(0).cast("decimal(28,2)"))).cast("decimal(28,2)")
        .alias("payout"))


_FACTS = """(SELECT l.*, i.site_id, i.supplier_no, i.budget_month, i.invoice_date
  FROM (SELECT DISTINCT * FROM payout_line) l JOIN customer_invoice i ON l.invoice_id = i.invoice_id)"""

CUSTOMERS_PER_SUPPLIER_MONTH_SQL = """
SELECT supplier_no, budget_month, count(DISTINCT customer_id) AS customers,
       count(DISTINCT payout_customer_id) AS payout_customers, count(*) AS invoices
FROM customer_invoice GROUP BY supplier_no, budget_month
"""

PAYMENT_LAG_BY_SUPPLIER_SQL = f"""
SELECT f.supplier_no, f.budget_month // 100 AS budget_year, count(*) AS paid_lines,
       avg(a.check_date - f.invoice_date) AS avg_days, max(a.check_date - f.invoice_date) AS max_days
FROM {_FACTS} f JOIN account_ledger a ON f.ledger_id = a.ledger_id
GROUP BY 1, 2
"""

PAYOUT_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (SELECT supplier_no, budget_month // 100 AS year, sum(total_payout) AS payout
           FROM {_FACTS} f GROUP BY 1, 2)
SELECT y.supplier_no, y.year, y.payout, p.payout AS prior_payout,
       CASE WHEN p.payout <> 0 THEN (CAST(y.payout AS DOUBLE) - CAST(p.payout AS DOUBLE))
                                    / CAST(p.payout AS DOUBLE) END AS change_ratio
FROM y LEFT JOIN y p ON y.supplier_no IS NOT DISTINCT FROM p.supplier_no AND p.year = y.year - 1
"""

TOP_ITEMS_PER_SUPPLIER_MONTH_SQL = f"""
WITH s AS (SELECT supplier_no, budget_month, item_id, sum(total_payout) AS payout
           FROM {_FACTS} f GROUP BY 1, 2, 3 HAVING sum(total_payout) IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY supplier_no, budget_month
                                        ORDER BY payout DESC, item_id) AS item_rank FROM s)
SELECT supplier_no, budget_month, CAST(item_rank AS INTEGER) AS item_rank, item_id, payout
FROM r WHERE item_rank <= 5
"""

PAYOUT_RUNNING_TOTAL_SQL = f"""
WITH m AS (SELECT supplier_no, budget_month, sum(coalesce(total_payout, 0)) AS month_payout
           FROM {_FACTS} f GROUP BY 1, 2)
SELECT supplier_no, budget_month, month_payout,
       sum(month_payout) OVER (PARTITION BY supplier_no, budget_month // 100 ORDER BY budget_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM m
"""

ITEM_PAYOUT_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM payout_line),
     i AS (SELECT item_id, count(*) AS lines, sum(coalesce(total_payout, 0)) AS payout FROM l GROUP BY 1),
     t AS (SELECT sum(coalesce(total_payout, 0)) AS total FROM l),
     r AS (SELECT *, row_number() OVER (ORDER BY payout DESC, item_id) AS item_rank FROM i)
SELECT CAST(item_rank AS INTEGER) AS item_rank, item_id, lines, payout,
       CASE WHEN t.total <> 0 THEN CAST(payout AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM r, t WHERE item_rank <= 20
"""

OPEN_INVOICE_AGING_SQL = """
WITH o AS (
  SELECT invoice_id, site_id, DATE '2024-12-31' - due_date AS days FROM customer_invoice
  WHERE status_code = 'O' AND due_date IS NOT NULL AND invoice_date <= DATE '2024-12-31'),
     p AS (SELECT invoice_id, sum(total_payout) AS payout FROM (SELECT DISTINCT * FROM payout_line) GROUP BY 1)
SELECT site_id,
       CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoices, sum(coalesce(p.payout, 0)) AS payout
FROM o LEFT JOIN p ON o.invoice_id = p.invoice_id GROUP BY 1, 2
"""


def supplier_rebate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per supplier number and budget year for supplier reviews.

    From the distinct payout lines of known invoices: lines and payout, the
    payout already paid by an existing check and its share, the payout still
    unpaid, and the mean days from invoice date to check date of paid lines.
    A single aggregation after the join with the checks; the checks side is
    a lookup by ``ledger_id``.
    """
    t = Tables(spark, data_dir)
    facts = lookup(line_facts(t), t.account_ledger, ["ledger_id"], {"check_date": "check_date", "_check": "ledger_id"},
                   spread_nulls_by=["payout_line_id"])
    zero = F.lit(0).cast("decimal(18,2)")
    payout = F.coalesce(F.col("total_payout"), zero)
    paid = F.col("_check").isNotNull()
    grouped = facts.groupBy("supplier_no", _year().alias("budget_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(payout).alias("payout"),
        F.sum(F.when(paid, payout).otherwise(zero)).alias("paid_payout"),
        F.sum(F.when(~paid, payout).otherwise(zero)).alias("unpaid_payout"),
        F.avg(F.when(paid, F.datediff("check_date", "invoice_date"))).alias("avg_days_to_pay"))
    share = F.when(F.col("payout") != 0,
                   F.col("paid_payout").cast("double") / F.col("payout").cast("double"))
    return grouped.select("supplier_no", "budget_year", "lines", "payout", "paid_payout", "unpaid_payout",
                          share.alias("paid_share"), "avg_days_to_pay")


SUPPLIER_REBATE_SCORECARD_SQL = f"""
WITH f AS (SELECT f.*, a.check_date, a.ledger_id IS NOT NULL AS paid
           FROM {_FACTS} f LEFT JOIN account_ledger a ON f.ledger_id = a.ledger_id),
     g AS (SELECT supplier_no, budget_month // 100 AS budget_year, count(*) AS lines,
                  sum(coalesce(total_payout, 0)) AS payout,
                  sum(CASE WHEN paid THEN coalesce(total_payout, 0) ELSE 0 END) AS paid_payout,
                  sum(CASE WHEN NOT paid THEN coalesce(total_payout, 0) ELSE 0 END) AS unpaid_payout,
                  avg(CASE WHEN paid THEN check_date - invoice_date END) AS avg_days_to_pay
           FROM f GROUP BY 1, 2)
SELECT supplier_no, budget_year, lines, payout, paid_payout, unpaid_payout,
       CASE WHEN payout <> 0 THEN CAST(paid_payout AS DOUBLE) / CAST(payout AS DOUBLE) END AS paid_share,
       avg_days_to_pay
FROM g
"""


# Days from invoice date to check date, grouped for the payment speed histogram.
PAY_LAG_BUCKETS = [(0, "on or before invoice"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]
PAY_LAG_OVERFLOW = "over 180"


def payment_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid payout lines per invoice site and bucket of days from invoice date to check date."""
    t = Tables(spark, data_dir)
    checks = t.account_ledger.select("ledger_id", "check_date")
    paid = line_facts(t).join(checks, "ledger_id", "inner")
    days = F.datediff("check_date", "invoice_date")
    bucket = None
    for upper, label in PAY_LAG_BUCKETS:
        bucket = (F.when(days <= upper, F.lit(label)) if bucket is None
                  else bucket.when(days <= upper, F.lit(label)))
    bucket = bucket.otherwise(F.lit(PAY_LAG_OVERFLOW))
    return (paid.groupBy("site_id", bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_payout").alias("payout")))


def allowance_vs_scan_by_item_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and month, case-quantity allowance amounts next to scan-rebate payout.

    Allowance lines count in the month of their credit memo date; scan
    payout lines (each once, with a known invoice) in their budget month.
    Both sides are aggregated first and then joined on (item, month) with a
    full outer join, so an item funded by only one program still shows.
    """
    t = Tables(spark, data_dir)
    memo_month = (F.year("credit_memo_date") * 100 + F.month("credit_memo_date")).alias("month")
    allowances = (t.allowance_line.dropDuplicates(["allowance_id", "line_no"])
                  .join(t.allowance.select("allowance_id", memo_month), "allowance_id", "inner")
                  .where(F.col("month").isNotNull())
                  .groupBy("item_id", "month")
                  .agg(F.count(F.lit(1)).alias("allowance_lines"),
                       F.sum("total_allowance").alias("allowance_amount")))
    scan = (line_facts(t).groupBy("item_id", F.col("budget_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("scan_lines"), F.sum("total_payout").alias("scan_payout")))
    out = allowances.join(scan, ["item_id", "month"], "full_outer")
    return out.select("item_id", "month",
                      F.coalesce("allowance_lines", F.lit(0)).alias("allowance_lines"),
                      "allowance_amount",
                      F.coalesce("scan_lines", F.lit(0)).alias("scan_lines"), "scan_payout")


PAYMENT_LAG_HISTOGRAM_SQL = f"""
WITH p AS (SELECT f.site_id, f.total_payout, a.check_date - f.invoice_date AS days
           FROM {_FACTS} f JOIN account_ledger a ON f.ledger_id = a.ledger_id)
SELECT site_id,
       CASE WHEN days <= 0 THEN 'on or before invoice' WHEN days <= 30 THEN '1-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' WHEN days <= 180 THEN '91-180'
            ELSE 'over 180' END AS lag_bucket,
       count(*) AS lines, sum(total_payout) AS payout
FROM p GROUP BY 1, 2
"""

ALLOWANCE_VS_SCAN_BY_ITEM_MONTH_SQL = f"""
WITH al AS (SELECT l.item_id, year(a.credit_memo_date) * 100 + month(a.credit_memo_date) AS month,
                   count(*) AS allowance_lines, sum(l.total_allowance) AS allowance_amount
            FROM (SELECT DISTINCT * FROM allowance_line) l JOIN allowance a ON l.allowance_id = a.allowance_id
            WHERE a.credit_memo_date IS NOT NULL GROUP BY 1, 2),
     sc AS (SELECT item_id, budget_month AS month, count(*) AS scan_lines, sum(total_payout) AS scan_payout
            FROM {_FACTS} f GROUP BY 1, 2)
SELECT coalesce(al.item_id, sc.item_id) AS item_id, coalesce(al.month, sc.month) AS month,
       coalesce(al.allowance_lines, 0) AS allowance_lines, al.allowance_amount,
       coalesce(sc.scan_lines, 0) AS scan_lines, sc.scan_payout
FROM al FULL OUTER JOIN sc ON al.item_id = sc.item_id AND al.month = sc.month
"""
