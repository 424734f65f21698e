"""Payout summaries that answer many questions without reading the lines again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.operators.lookups import lookup
from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.session import fresh_path
from rebate_analytics.sources.tables import Tables

CUBE_KEYS = ["site_id", "supplier_no", "category", "budget_month"]
# Size of a quantile sketch: ranks err by about 0.3%, merged sketches included, at some ten kilobytes each.
SKETCH_SIZE = 1000


def payout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout totals for every choice of site, supplier number, item category and budget month.

    ``level`` tells which keys a row is totalled over, so that a NULL value and a total stay
    apart. The lines are summed once, at the finest level; all other totals come from there.
    """
    t = Tables(spark, data_dir)
    lines = lookup(line_facts(t), t.item_site, ["site_id", "item_id"], {"category": "category"})
    finest = lines.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("total_units").alias("u"), F.sum("total_payout").alias("p"))
    totals = finest.cube(*CUBE_KEYS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("lines"), F.sum("u").alias("units"),
        F.sum("p").cast("decimal(28,2)").alias("payout"))
    return totals.select("level", *CUBE_KEYS, "lines", "units", "payout")


def store_payout_sketches(t: Tables, path: str) -> None:
    """Write one summary of line payouts per site and budget month to ``path``: their number and a quantile sketch."""
    lines = line_facts(t).where("total_payout IS NOT NULL")
    sketch = F.kll_sketch_agg_double(F.col("total_payout").cast("double"), SKETCH_SIZE)
    (lines.groupBy("site_id", "budget_month").agg(F.count(F.lit(1)).alias("lines"), sketch.alias("sketch"))
     .write.parquet(path))


def payout_quantiles(summaries: DataFrame, months: int) -> DataFrame:
    """Median and 95th percentile per site over the ``months`` calendar months up to each budget month.

    Only the summaries are read. Each is merged into the ranges that it belongs to, and a
    month without lines adds nothing and ends no range.
    """
    place = lambda month: F.floor(month / 100) * 12 + month % 100
    reached = summaries.withColumn("_place", place(F.col("budget_month")))
    ends = reached.select("site_id", "budget_month", F.col("_place").alias("_end"))
    spread = reached.select("site_id", "lines", "sketch", F.explode(F.sequence(F.col("_place"), F.col("_place") + months - 1)).alias("_end"))
    merged = (ends.join(spread, ["site_id", "_end"]).groupBy("site_id", "budget_month")
              .agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("sketch").alias("sketch")))

    def quantile(rank: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).cast("decimal(18,2)")

    return merged.select("site_id", "budget_month", "lines", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


def stored_payout_sketches(spark: SparkSession, data_dir: str, months: int = 12, path: str | None = None) -> DataFrame:
    """Line payout quantiles per site over any range of months, from summaries stored in ``path``.

    Without a path they are stored in the cluster's shared folder.
    """
    path = path or fresh_path(spark, "payout-sketches")
    store_payout_sketches(Tables(spark, data_dir), path)
    return payout_quantiles(spark.read.parquet(path), months)


# All 16 groupings of the distinct lines.
PAYOUT_CUBE_SQL = """
WITH facts AS (
    SELECT i.site_id, i.supplier_no, s.category, i.budget_month, l.total_units, l.total_payout
    FROM (SELECT DISTINCT * FROM payout_line) l JOIN customer_invoice i ON i.invoice_id = l.invoice_id
    LEFT JOIN item_site s ON s.site_id = i.site_id AND s.item_id = l.item_id)
SELECT CAST(grouping(site_id, supplier_no, category, budget_month) AS INTEGER) AS level,
       site_id, supplier_no, category, budget_month, count(*) AS lines,
       CAST(sum(total_units) AS BIGINT) AS units, CAST(sum(total_payout) AS DECIMAL(28,2)) AS payout
FROM facts GROUP BY CUBE (site_id, supplier_no, category, budget_month)
"""
