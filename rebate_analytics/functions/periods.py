"""Month keys (``yyyyMM`` integers), day keys (``yyyyMMdd``) and fiscal windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date) -> Column:
    """``yyyyMM`` integer of a date or timestamp."""
    date = _col(date)
    return (F.year(date) * 100 + F.month(date)).cast("int")


def fixed_char(value, n: int = 8) -> Column:
    """Text of ``value`` right-padded with blanks to ``n`` characters, like ``CHAR(n)``."""
    return F.rpad(_col(value).cast("string"), n, " ")


def month_text_of_day_key(day_key) -> Column:
    """First six characters of a blank-padded day key: 20230415 -> '202304'.

    A placeholder ``0`` gives ``'0'`` followed by five blanks.
    """
    return F.substring(fixed_char(day_key, 8), 1, 6)


def month_start(month) -> Column:
    """First day of a ``yyyyMM`` month key as a date."""
    return F.to_date(F.concat(_col(month).cast("string"), F.lit("01")), "yyyyMMdd")


def years_back(month, n: int) -> Column:
    """The same month ``n`` years earlier, on month keys."""
    return _col(month) - F.lit(100 * n)


def month_sequence(month_from: int, month_to: int) -> Column:
    """Array of every month key from ``month_from`` to ``month_to`` inclusive."""
    months = F.sequence(month_start(F.lit(month_from)), month_start(F.lit(month_to)),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: month_key(d))


def fiscal_year(month, fiscal_from, fiscal_to, lookback: int = 3,
                prior_label: str = "calendar") -> Column:
    """Label a month key with the supplier fiscal year it falls in.

    The current window ``[fiscal_from, fiscal_to]`` is labelled with the year of
    ``fiscal_to``. Earlier windows, shifted back 1..``lookback`` years, are
    labelled with the month's calendar year (``prior_label="calendar"``, the
    rule of the delivered report) or with the fiscal end year minus the shift
    (``prior_label="fiscal"``). Anything else, or a NULL input, gives ``''``.
    """
    m = _col(month)
    lo = month_key(fiscal_from)
    hi = month_key(fiscal_to)
    end_year = F.year(_col(fiscal_to))
    expr = F.when(m.between(lo, hi), end_year.cast("string"))
    for k in range(1, lookback + 1):
        if prior_label == "calendar":
            label = F.substring(m.cast("string"), 1, 4)
        elif prior_label == "fiscal":
            label = (end_year - F.lit(k)).cast("string")
        else:
            raise ValueError(f"unknown prior_label {prior_label!r}")
        expr = expr.when(m.between(years_back(lo, k), years_back(hi, k)), label)
    return expr.otherwise(F.lit(""))
