"""The warehouse tables behind the monthly payout report: payout facts and four dimensions.

All tables are kept by keyed upsert, so a repeated build changes nothing, one that
stopped is finished by running it again, and a grown feed adds and updates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.config import DEFAULT_RULES, RebateRules
from rebate_analytics.operators.history import one_row_per_key
from rebate_analytics.operators.lookups import has_key
from rebate_analytics.operators.upsert import read_table_at, upsert_by_key
from rebate_analytics.plans.loads import IDS_PER_BUCKET
from rebate_analytics.session import fresh_path, work_dir
from rebate_analytics.sources.tables import Tables

INVOICE_COLUMNS = ["site_id", "budget_month", "supplier_no", "payout_customer_id"]
FACT_COLUMNS = ["payout_line_id", "invoice_id", *INVOICE_COLUMNS, "program_id", "program_sk", "item_id", "ledger_id",
                "total_units", "admin_charge", "total_payout"]
# Dimensions are far smaller than the facts; each has this many buckets.
DIMENSION_BUCKETS = 8


def dimensions(t: Tables, rules: RebateRules = DEFAULT_RULES) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each dimension's source rows and its key."""
    return {
        "program": (t.scan_program, ["program_id", "program_sk"]),
        "customer": (t.party.where(t.party.party_kind == rules.payout_customer_kind), ["site_id", "party_id"]),
        "item": (t.item_site, ["site_id", "item_id"]),
        "supplier": (t.supplier_site, ["site_id", "supplier_id"]),
    }


def build_payout_warehouse(t: Tables, target: str, rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Bring the tables under ``target`` up to date and return ``payout_fact``.

    ``payout_fact`` has each payout line with a known invoice once; a looked-up
    dimension row never repeats it. Lines without an invoice go to
    ``payout_without_invoice`` and leave it when their invoice arrives.
    """
    work_dir(t.spark)
    for name, (rows, key) in dimensions(t, rules).items():
        upsert_by_key(one_row_per_key(rows, key).checkpoint(), f"{target}/{name}", key, buckets=DIMENSION_BUCKETS)
    invoices = t.customer_invoice.select("invoice_id", *INVOICE_COLUMNS)
    known = F.coalesce("_known", F.lit(False)).alias("_known")
    lines = t.payout_line.join(invoices.withColumn("_known", F.lit(True)), "invoice_id", "left")
    lines = lines.dropDuplicates(["invoice_id", "payout_line_id"]).select(*FACT_COLUMNS, known).checkpoint()
    known, unknown = (lines.where(test).select(*FACT_COLUMNS) for test in ("_known", "NOT _known"))
    key = ["payout_line_id"]
    for rows, others, name in ((known, unknown, "payout_fact"), (unknown, known, "payout_without_invoice")):
        upsert_by_key(rows, f"{target}/{name}", key, remove_keys=others.select(*key), range_width=IDS_PER_BUCKET)
    return read_table_at(t.spark, f"{target}/payout_fact", known.schema)


def payout_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse tables in a fresh folder and return the facts."""
    return build_payout_warehouse(Tables(spark, data_dir), fresh_path(spark, "payout_warehouse"))


# Reference SQL of the fact table, for tests.
PAYOUT_WAREHOUSE_BUILD_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}
FROM (SELECT DISTINCT * FROM payout_line) JOIN customer_invoice USING (invoice_id)
"""
