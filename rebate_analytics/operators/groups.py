"""Groups of things that are linked to each other directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebate_analytics.session import work_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the group of every linked ``node``, roots included.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Links are rewired, in turns, from a node's
    larger neighbours to its smallest one, and from its smaller neighbours to the smallest of them,
    until every node is linked to its root alone. Minimums are taken before
    rows are shuffled, so a node with very many links is no burden. Each turn is stored in
    the shared checkpoint folder.
    """
    work_dir(links.sparkSession)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Each link points from the larger to the smaller node.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = joined.union(least).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
