"""Lookups of attributes in master tables.

Each lookup renames the master's columns before joining, so one master can be
joined several times (role-playing) without ambiguous references. Join
strategy is left to Spark: small masters are broadcast by their measured size
(``spark.sql.autoBroadcastJoinThreshold``, and at runtime by adaptive
execution), larger ones are shuffled, and adaptive skew handling splits hot
keys of the fact side.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()


def _pairs(on) -> list[tuple]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) if isinstance(k, str) else tuple(k) for k in on]


def lookup(df: DataFrame, dim: DataFrame, on, columns: Mapping[str, str],
           how: str = "left", dim_filter: Column | None = None, spread_nulls_by: Sequence[str] = ()) -> DataFrame:
    """Join ``dim`` to ``df`` and add ``columns`` (output name -> dim column).

    ``on`` lists join keys as names or ``(df_column, dim_column)`` pairs, or
    a mapping of the same. Keys compare with ``=``, so NULL keys never match.
    Several matching master rows repeat the row; no match gives NULLs (left).

    Where a large share of rows has a NULL key, ``spread_nulls_by`` names
    columns that tell such rows apart. They deal these rows over all tasks instead of one.
    """
    tag = f"_lk{next(_counter)}_"
    pairs = _pairs(on)
    if dim_filter is not None:
        dim = dim.where(dim_filter)
    needed = {r for _, r in pairs} | set(columns.values())
    right = dim.select(*[F.col(c).alias(tag + c) for c in sorted(needed)])
    cond = None
    for left_key, right_key in pairs:
        left_col = df[left_key] if isinstance(left_key, str) else left_key
        c = left_col == right[tag + right_key]
        cond = c if cond is None else cond & c
    if spread_nulls_by:
        keyless = reduce(or_, [(df[left] if isinstance(left, str) else left).isNull() for left, _ in pairs])
        place = F.when(keyless, F.xxhash64(*[df[c] for c in spread_nulls_by])).otherwise(F.lit(0).cast("long"))
        # Always 0, but no constant to the optimizer, which would take the second key away again.
        cond = cond & (place == F.pmod(F.xxhash64(right[tag + pairs[0][1]]), F.lit(1)))
    joined = df.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    out = joined.select(df["*"], *[F.col(tag + src).alias(name) for name, src in columns.items()])
    return out


def max_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """One row per key with the largest non-NULL value of each column."""
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    return df.groupBy(*keys).agg(*[F.max(src).alias(name) for name, src in columns.items()])


def key_marker(df: DataFrame, keys: Sequence[str], marker: str) -> DataFrame:
    """Distinct non-NULL keys of ``df`` with a constant ``True`` column.

    Joining this with ``left`` tells whether a row's key exists in ``df``
    without multiplying rows; it is the existence test behind quarantines
    and orphan checks.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).select(*keys).distinct().withColumn(marker, F.lit(True))


def has_key(df: DataFrame, other: DataFrame, on, marker: str) -> DataFrame:
    """Add boolean ``marker``: whether ``other`` has a row with the same keys."""
    pairs = _pairs(on)
    marks = key_marker(other, [r for _, r in pairs], "_present")
    out = lookup(df, marks, pairs, {marker: "_present"})
    return out.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def supplier_text_key(col) -> Column:
    """A supplier id written as decimal text, the form invoices carry."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")
