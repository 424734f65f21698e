"""Looking back along an order: running totals, and the last version known at a time.

Both need what lies before a row among the rows of its key, and one key may hold a
large share of all rows. So rows are range-partitioned by key and order, each
partition works on its own piece of a key, and what earlier pieces leave
behind is carried over as one row per piece.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebate_analytics.session import work_dir

PIECE = "_piece"


def _in_pieces(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with the number of its range partition, stored once, as range boundaries are sampled anew on each run."""
    spark = df.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys, *order).withColumn(PIECE, F.spark_partition_id()).checkpoint()


def _with_earlier(df: DataFrame, keys: Sequence[str], left: Column, carried: Column) -> DataFrame:
    """Add ``_earlier``: ``carried`` over what the earlier pieces of a row's key ``left``; NULL in a first piece."""
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    pieces = df.groupBy(PIECE, *keys).agg(left.alias("_left")).withColumn("_earlier", carried.over(before))
    # Only the first key of a piece can have begun in an earlier one, so there is at most one row for each partition.
    pieces = pieces.where("_earlier IS NOT NULL").select(*[F.col(c).alias(f"_of_{c}") for c in (PIECE, *keys)], "_earlier")
    same = F.col(PIECE) == F.col(f"_of_{PIECE}")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    return df.join(F.broadcast(pieces), same, "left").drop(*[f"_of_{c}" for c in (PIECE, *keys)])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys up to and including each row in ``order``.

    ``order`` must tell the rows of a key apart. NULL keys form one group, NULL orders come first.
    """
    pieces = _in_pieces(df, keys, order)
    inside = Window.partitionBy(PIECE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_earlier(pieces, keys, F.sum(value), F.sum("_left")).withColumn("_inside", F.sum(value).over(inside))
    total = F.coalesce(F.col("_earlier") + F.col("_inside"), F.col("_inside"), F.col("_earlier"))
    return summed.select(*df.columns, total.alias(name))


def as_of_join(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, columns: Mapping[str, str],
               latest: Sequence[str] = ()) -> DataFrame:
    """Every row of ``facts`` with ``columns`` (output name -> column) of the last version at or before it.

    Both sides have the ``keys`` and ``at``, the time or amount that orders versions. Of versions that share both,
    that with the largest ``latest`` columns counts. Facts without an earlier
    version, or with a NULL key or time, get NULLs. Only the distinct keys and times of the facts are
    put in order, so a hot key costs as many rows as it has times; the facts themselves are joined to
    the answers by equality.
    """
    found = F.struct(*[F.col(c).alias(f"_by_{c}") for c in latest], *[F.col(c).alias(name) for name, c in columns.items()])
    known = versions.where(F.col(at).isNotNull()).select(*keys, at, found.alias("_found"), F.lit(False).alias("_asked"))
    asked = facts.where(F.col(at).isNotNull()).select(*keys, at).distinct()
    asked = asked.select(*keys, at, F.lit(None).cast(known.schema["_found"].dataType).alias("_found"), F.lit(True).alias("_asked"))
    times = known.unionByName(asked).groupBy(*keys, at).agg(F.max("_found").alias("_found"), F.max("_asked").alias("_asked"))
    pieces = _in_pieces(times, keys, [at])
    inside = Window.partitionBy(PIECE, *keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    last = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col(at)))
    carried = _with_earlier(pieces, keys, last, F.last("_left", ignorenulls=True))
    answer = F.coalesce(F.last("_found", ignorenulls=True).over(inside), "_earlier")
    answers = (carried.withColumn("_answer", answer).where("_asked")
               .select(*keys, at, *[F.col(f"_answer.{name}").alias(name) for name in columns]))
    return facts.join(answers, [*keys, at], "left").select(*[facts[c] for c in facts.columns], *columns)
