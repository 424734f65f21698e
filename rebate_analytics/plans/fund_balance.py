"""Finance import feed: fund balances and payment references.

The feed holds two kinds of rows (``FUND_BAL`` and ``PAY_REF``) and repeats
whole rows when an import is re-run. A fund may be imported thousands of
times and many rows lack a fund description, so per-fund work never sends a
whole fund to one task: the newest row is a partial aggregation and
numbering spreads each fund over range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.operators.history import (
    latest_per_key, number_within_groups, one_row_per_key, previous_in_group,
    rows_with_repeated_key)
from rebate_analytics.sources.tables import Tables

FUND_KIND = "FUND_BAL"
PAY_REF_KIND = "PAY_REF"
FUND_COLUMNS = ["import_id", "company_code", "supplier_id", "supplier_name", "fund_desc", "fund_no",
                "fund_application", "fund_amount", "classification", "fund_type", "funding_source",
                "category", "created_at"]


def fund_rows(erp: DataFrame) -> DataFrame:
    return erp.where(F.col("import_kind") == F.lit(FUND_KIND)).select(*FUND_COLUMNS)


def pay_ref_rows(erp: DataFrame) -> DataFrame:
    return erp.where(F.col("import_kind") == F.lit(PAY_REF_KIND))


def latest_fund_balance_frame(erp: DataFrame) -> DataFrame:
    """Newest row per fund description (exact text; NULL is one group).

    Newest is the latest ``created_at`` (NULL last), then the highest
    ``import_id``. Supplier and company are not part of the group.
    """
    return latest_per_key(fund_rows(erp), ["fund_desc"], ["created_at", "import_id"])


def latest_fund_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest imported fund balance row for each fund description."""
    return latest_fund_balance_frame(Tables(spark, data_dir).erp_import)


def fund_balance_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fund balance row numbered by recency within its fund description."""
    rows = fund_rows(Tables(spark, data_dir).erp_import)
    order = [F.col("created_at").desc_nulls_last(), F.col("import_id").desc_nulls_last()]
    return number_within_groups(rows, ["fund_desc"], order, "version_rank")


def fund_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each fund's balance moved from one import to the next."""
    rows = fund_rows(Tables(spark, data_dir).erp_import).distinct()
    order = [F.col("created_at").asc_nulls_first(), F.col("import_id").asc_nulls_first()]
    pairs = previous_in_group(rows, ["fund_desc"], order,
                              {"prev_import_id": "import_id", "prev_fund_amount": "fund_amount"})
    return pairs.select("fund_desc", "import_id", "created_at", "prev_import_id", "prev_fund_amount",
                        "fund_amount",
                        (F.col("fund_amount") - F.col("prev_fund_amount")).alias("change"))


def duplicate_payment_refs_frame(erp: DataFrame) -> DataFrame:
    """Payment reference rows whose non-NULL ``ref_invoice`` occurs twice or more.

    Sorted by reference, then creation time. The sort range-partitions on
    both columns, so one heavily repeated reference still spreads by time.
    """
    rows = rows_with_repeated_key(pay_ref_rows(erp), "ref_invoice")
    return rows.orderBy(F.col("ref_invoice").asc_nulls_first(), F.col("created_at").asc_nulls_first())


def duplicate_payment_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payment reference rows whose invoice reference repeats, sorted for review."""
    return duplicate_payment_refs_frame(Tables(spark, data_dir).erp_import)


def erp_import_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finance import rows with repeated imports removed (one row per import id)."""
    return one_row_per_key(Tables(spark, data_dir).erp_import, ["import_id"])


def fund_vs_paid_by_supplier(spark: SparkSession, data_dir: str, paid_status: str = "P") -> DataFrame:
    """Each supplier's latest fund balances next to the payout already paid on its invoices."""
    t = Tables(spark, data_dir)
    funds = (latest_fund_balance_frame(t.erp_import).where(F.col("supplier_id").isNotNull())
             .groupBy("supplier_id").agg(F.sum("fund_amount").alias("fund_total")))
    lines = (one_row_per_key(t.payout_line, ["payout_line_id"])
             .where(F.col("payout_status") == F.lit(paid_status))
             .select("invoice_id", "total_payout"))
    paid = (lines.join(t.customer_invoice.select("invoice_id", "supplier_no"), "invoice_id")
            .groupBy("supplier_no").agg(F.sum("total_payout").alias("paid")))
    joined = funds.join(paid, funds["supplier_id"].cast("string") == paid["supplier_no"], "left")
    paid_payout = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(28,2)"))
    return joined.select("supplier_id", "fund_total", paid_payout.alias("paid_payout"),
                         (F.col("fund_total") - paid_payout).alias("remaining"))


_FUND_ROWS = """fund AS (
    SELECT import_id, company_code, supplier_id, supplier_name, fund_desc, fund_no, fund_application,
           fund_amount, classification, fund_type, funding_source, category, created_at
    FROM erp_import WHERE import_kind = 'FUND_BAL')"""

# Newest fund balance row per fund description, by row_number.
LATEST_FUND_BALANCE_SQL = f"""
WITH {_FUND_ROWS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY fund_desc
           ORDER BY created_at DESC NULLS LAST, import_id DESC) AS rn FROM fund)
SELECT import_id, company_code, supplier_id, supplier_name, fund_desc, fund_no, fund_application,
       fund_amount, classification, fund_type, funding_source, category, created_at
FROM ranked WHERE rn = 1
"""

# Every fund balance row with its recency rank within the fund description.
FUND_BALANCE_VERSIONS_SQL = f"""
WITH {_FUND_ROWS}
SELECT *, CAST(row_number() OVER (PARTITION BY fund_desc
       ORDER BY created_at DESC NULLS LAST, import_id DESC) AS INTEGER) AS version_rank
FROM fund
"""

# Balance movement between consecutive distinct imports of a fund.
FUND_BALANCE_CHANGES_SQL = f"""
WITH {_FUND_ROWS},
d AS (SELECT DISTINCT * FROM fund),
o AS (SELECT fund_desc, import_id, created_at, fund_amount,
             lag(import_id) OVER w AS prev_import_id, lag(fund_amount) OVER w AS prev_fund_amount,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY fund_desc ORDER BY created_at, import_id))
SELECT fund_desc, import_id, created_at, prev_import_id, prev_fund_amount, fund_amount,
       CAST(fund_amount - prev_fund_amount AS DECIMAL(19,2)) AS change
FROM o WHERE rn > 1
"""


# One row per import id.
ERP_IMPORT_DISTINCT_SQL = "SELECT DISTINCT * FROM erp_import"

# Latest fund totals per supplier against paid payout on its invoices.
FUND_VS_PAID_BY_SUPPLIER_SQL = f"""
WITH {_FUND_ROWS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_desc
           ORDER BY created_at DESC NULLS LAST, import_id DESC) AS rn FROM fund) WHERE rn = 1),
funds AS (SELECT supplier_id, CAST(sum(fund_amount) AS DECIMAL(28,2)) AS fund_total
          FROM latest WHERE supplier_id IS NOT NULL GROUP BY supplier_id),
lines AS (SELECT DISTINCT payout_line_id, invoice_id, total_payout FROM payout_line WHERE payout_status = 'P'),
paid AS (SELECT ci.supplier_no, sum(l.total_payout) AS paid
         FROM lines l JOIN customer_invoice ci ON ci.invoice_id = l.invoice_id GROUP BY ci.supplier_no)
SELECT f.supplier_id, f.fund_total, CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid_payout,
       CAST(f.fund_total - coalesce(p.paid, 0) AS DECIMAL(29,2)) AS remaining
FROM funds f LEFT JOIN paid p ON CAST(f.supplier_id AS VARCHAR) = p.supplier_no
"""


def supplier_fund_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's latest fund balances against the payout its checks paid since.

    The fund total of a supplier is the sum of its funds' newest rows; it
    counts from the month of the newest of those imports. Paid payout is the
    distinct payout lines of the supplier's invoices with an existing check,
    per check month from that month on. One row per supplier and check month
    with the month's paid payout, the paid total to date and what remains.
    Everything is aggregated to (supplier, month) before the running total,
    so the window holds one row per month.
    """
    t = Tables(spark, data_dir)
    funds = (latest_fund_balance_frame(t.erp_import).where(F.col("supplier_id").isNotNull())
             .groupBy("supplier_id")
             .agg(F.sum("fund_amount").alias("fund_total"),
                  F.max(F.year("created_at") * 100 + F.month("created_at")).alias("_from_month")))
    checks = t.account_ledger.select(
        "ledger_id", (F.year("check_date") * 100 + F.month("check_date")).alias("month"))
    lines = one_row_per_key(t.payout_line, ["payout_line_id"]).where(F.col("ledger_id").isNotNull()) \
        .select("invoice_id", "ledger_id", "total_payout")
    paid = (lines.join(checks, "ledger_id", "inner")
            .join(t.customer_invoice.select("invoice_id", "supplier_no"), "invoice_id", "inner")
            .groupBy("supplier_no", "month").agg(F.sum("total_payout").alias("paid_in_month")))
    joined = funds.join(paid, funds["supplier_id"].cast("string") == paid["supplier_no"], "inner") \
        .where(F.col("month") >= F.col("_from_month"))
    w = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.sum(F.coalesce(F.col("paid_in_month"), F.lit(0).cast("decimal(28,2)"))).over(w)
    return joined.select("supplier_id", "month", "fund_total", "paid_in_month",
                         to_date.cast("decimal(38,2)").alias("paid_to_date"),
                         (F.col("fund_total") - to_date).cast("decimal(38,2)").alias("remaining"))


SUPPLIER_FUND_BURN_DOWN_SQL = f"""
WITH {_FUND_ROWS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_desc
           ORDER BY created_at DESC NULLS LAST, import_id DESC) AS rn FROM fund) WHERE rn = 1),
funds AS (SELECT supplier_id, sum(fund_amount) AS fund_total,
                 max(year(created_at) * 100 + month(created_at)) AS from_month
          FROM latest WHERE supplier_id IS NOT NULL GROUP BY supplier_id),
paid AS (SELECT i.supplier_no, year(a.check_date) * 100 + month(a.check_date) AS month,
                sum(l.total_payout) AS paid_in_month
         FROM (SELECT DISTINCT * FROM payout_line) l
         JOIN account_ledger a ON l.ledger_id = a.ledger_id
         JOIN customer_invoice i ON l.invoice_id = i.invoice_id
         GROUP BY 1, 2),
j AS (SELECT f.supplier_id, p.month, f.fund_total, p.paid_in_month
      FROM funds f JOIN paid p ON CAST(f.supplier_id AS VARCHAR) = p.supplier_no
      WHERE p.month >= f.from_month)
SELECT supplier_id, month, fund_total, paid_in_month,
       sum(coalesce(paid_in_month, 0)) OVER w AS paid_to_date,
       fund_total - sum(coalesce(paid_in_month, 0)) OVER w AS remaining
FROM j WINDOW w AS (PARTITION BY supplier_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
