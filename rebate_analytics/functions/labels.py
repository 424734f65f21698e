"""Code-to-label expressions.

All of them compile to a searched ``CASE``: first match wins, and a NULL or an
unlisted code falls through to the default. Codes compare exactly (binary).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code, mapping: Mapping, default) -> Column:
    """Map a code to its label; NULL and unknown codes give ``default``."""
    code = _col(code)
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    expr = F.when(code == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, label in items[1:]:
        expr = expr.when(code == F.lit(key), F.lit(label))
    return expr.otherwise(_col(default) if isinstance(default, Column) else F.lit(default))


def override(key, mapping: Mapping, fallback) -> Column:
    """Fixed labels for listed keys, ``fallback`` (a column) for the rest."""
    return decode(key, mapping, _col(fallback))


def choose(code, columns: Mapping, default) -> Column:
    """Pick the column that ``code`` names, else ``default`` (a column).

    Unlike ``coalesce``, a chosen column that is NULL stays NULL.
    """
    code = _col(code)
    items = list(columns.items())
    expr = F.when(code == F.lit(items[0][0]), _col(items[0][1]))
    for key, col in items[1:]:
        expr = expr.when(code == F.lit(key), _col(col))
    return expr.otherwise(_col(default))


def split_label(key, target, attr, value, if_equal: str, if_other: str, fallback) -> Column:
    """Two labels for one entity by an attribute; otherwise ``fallback``.

    A NULL attribute satisfies neither ``= value`` nor ``!= value``, so it
    falls back instead of taking the second label.
    """
    key, attr = _col(key), _col(attr)
    return (F.when((key == F.lit(target)) & (attr == F.lit(value)), F.lit(if_equal))
            .when((key == F.lit(target)) & (attr != F.lit(value)), F.lit(if_other))
            .otherwise(_col(fallback)))
