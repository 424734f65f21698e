"""History operators agree with plain windows when one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rebate_analytics.operators.history import latest_per_key, number_within_groups, previous_in_group


def _skewed(spark):
    # Made-up rows: key 'hot' holds a third of them, NULL keys form a group, and
    # the order column repeats so that ties occur.
    rows = [("hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 11}"), i % 17, i) for i in range(3000)]
    return spark.createDataFrame(rows, "key string, t int, id int").repartition(5)


def test_spread_numbering_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("t").desc(), F.col("id").desc()]
    spread = {(r.id): r.rank for r in number_within_groups(df, ["key"], order, "rank").collect()}
    plain = {r.id: r.rank for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))).collect()}
    assert spread == plain


def test_latest_and_previous_match_windows(spark):
    df = _skewed(spark)
    latest = {r.key: r.id for r in latest_per_key(df, ["key"], ["t", "id"]).collect()}
    w = Window.partitionBy("key").orderBy(F.col("t").desc(), F.col("id").desc())
    expected = {r.key: r.id for r in df.withColumn("n", F.row_number().over(w)).where("n = 1").collect()}
    assert latest == expected
    order = [F.col("t").asc(), F.col("id").asc()]
    prev = {r.id: r.prev_id for r in previous_in_group(df, ["key"], order, {"prev_id": "id"}).collect()}
    lag = {r.id: r.prev_id for r in df.withColumn("prev_id", F.lag("id").over(
        Window.partitionBy("key").orderBy(*order))).where("prev_id IS NOT NULL").collect()}
    assert prev == lag
