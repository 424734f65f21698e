"""Joining rows whose periods overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days per bin. Periods are listed once per bin that they touch.
BIN_DAYS = 92


def overlapping_pairs(periods: DataFrame, keys: Sequence[str], name: str, start: str, end: str,
                      bin_days: int = BIN_DAYS) -> DataFrame:
    """Pairs of rows with equal ``keys`` that share at least one day: ``name``, ``other_name``, ``overlap_from``, ``overlap_to``.

    ``start`` and ``end`` are dates, both included; a NULL end never comes, and
    then ``overlap_to`` is NULL if neither row ends. Two periods overlap if
    the later one starts during the other. So each start is looked up in the
    bin of its day, among the periods that run then, and every pair is found once. ``name``
    must tell the rows of a key apart, and the smaller one comes first.
    """
    last_start = periods.agg(F.max(start)).first()[0]
    bin_of = lambda day: F.floor(F.unix_date(day) / bin_days)
    # Nothing starts after the last start, so periods need no bins beyond it.
    until = F.least(F.coalesce(F.col(end), F.lit(last_start)), F.lit(last_start))
    rows = periods.where(F.col(end).isNull() | (F.col(end) >= F.col(start))).select(*keys, name, start, end)
    running = rows.select(*keys, F.col(name).alias("_first"), F.col(start).alias("_since"), F.col(end).alias("_until"),
                          F.explode(F.sequence(bin_of(F.col(start)), bin_of(until))).alias("_bin"))
    starting = rows.withColumn("_bin", bin_of(F.col(start)))
    later = (F.col(start) > F.col("_since")) | ((F.col(start) == F.col("_since")) & (F.col(name) > F.col("_first")))
    during = F.col("_until").isNull() | (F.col(start) <= F.col("_until"))
    return running.join(starting, [*keys, "_bin"]).where(later & during).select(
        *keys, F.least("_first", name).alias(name), F.greatest("_first", name).alias(f"other_{name}"),
        F.col(start).alias("overlap_from"), F.least("_until", end).alias("overlap_to"))
