"""Operators over append-only histories: newest row, numbering, previous row,
repeated keys.

A single key may hold a large share of all rows (a fund imported thousands of
times, or the NULL key). None of these operators sends a whole group to one
task: ``latest_per_key`` is a partial aggregation, and ``number_within_groups``
spreads a group over range partitions and stitches the pieces with per-piece
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebate_analytics.session import work_dir


def _sort_cols(keys: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys] + list(order)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole newest row of each key: largest ``order`` values, NULLs last.

    Ties on every ``order`` column keep any one of the tied rows. This is an
    aggregation of ``max(struct(...))``, so a hot key is reduced map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = []
    for c in order:
        ranking += [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(c)]
    best = F.max(F.struct(*ranking, *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "rank", spread: bool = True, kind: str = "int") -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... in ``order`` (``row_number``).

    Rows tied on the order get distinct, consecutive numbers in either order.
    The numbers are of type ``kind``; groups of over two billion rows need ``long``.

    With ``spread=False`` this is a plain window, which puts each group in one
    task. With ``spread=True`` (default) the rows are range-partitioned on
    ``(keys, order)``, so a hot group is split over several partitions; each
    row is numbered inside its partition, and each partition's piece of a
    group is shifted by the sizes of that group's pieces in earlier
    partitions.
    """
    if not spread:
        return df.withColumn(name, F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order)).cast(kind))
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(keys, order)
    work_dir(spark)
    # The positions are read twice (rows and piece offsets). Range boundaries
    # are sampled from the input, whose order after a shuffle can differ
    # between evaluations, so the positioned rows are checkpointed once to
    # the shared folder and both uses read the same copy.
    positioned = (df.repartitionByRange(parts, *sort_cols)
                  .sortWithinPartitions(*sort_cols)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    pieces = positioned.groupBy("_part", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("_part").alias("_piece_part"), *[F.col(k).alias(f"_piece_{k}") for k in keys],
        "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    cond = F.col("_part") == F.col("_piece_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_piece_{k}"))
    joined = positioned.join(pieces, cond, "inner")
    rank = (F.col("_pos") - F.col("_first") + F.col("_offset") + F.lit(1)).cast(kind)
    return joined.select(*df.columns, rank.alias(name))


def previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      columns: dict[str, str], spread: bool = True) -> DataFrame:
    """Rows that have a predecessor in their group, with its ``columns``.

    ``columns`` maps output names to columns of the previous row. The first
    row of each group gives no output row. Groups are compared null-safely,
    so NULL keys form one group.
    """
    numbered = number_within_groups(df, keys, order, "_seq", spread=spread)
    prev = numbered.select(*[F.col(k).alias(f"_pk_{k}") for k in keys],
                           (F.col("_seq") + 1).alias("_pseq"),
                           *[F.col(src).alias(out) for out, src in columns.items()])
    cond = F.col("_seq") == F.col("_pseq")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    joined = numbered.join(prev, cond, "inner")
    return joined.select(*df.columns, *columns)


def repeated_keys(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Non-NULL keys held by at least ``min_rows`` rows (``COUNT(key)`` skips NULL)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows).select(key))


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-NULL ``key`` occurs on two or more rows.

    Counting is a partial aggregation and the filter back is a semi-join, so
    a key repeated on a large share of rows is neither collected nor sent to a
    single task by a window.
    """
    return df.join(repeated_keys(df, key), on=key, how="left_semi").select(*df.columns)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are copies."""
    return df.dropDuplicates(list(keys))
