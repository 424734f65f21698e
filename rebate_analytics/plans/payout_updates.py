"""Keeping the stored monthly payout report current from new lines alone.

Every stored row also holds what it amounted to at the last close. An update
totals only the lines loaded since then and puts them on top of the closed
amounts. So running it again, after a stop or with further lines, never counts a line twice.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebate_analytics.config import DEFAULT_RULES, RebateRules
from rebate_analytics.operators.upsert import BUCKET, buckets_between, read_if_present, upsert_by_key
from rebate_analytics.plans.monthly_payout import (
    MONTHLY_INPUTS, MONTHLY_PAYOUT_COLUMNS, MONTHLY_PAYOUT_KEYS, MONTHLY_PAYOUT_SQL, monthly_payout_frame)
from rebate_analytics.session import fresh_path
from rebate_analytics.sources.tables import Tables

# New lines mostly belong to the latest months, so each month is stored apart and most stay as they are.
KEYS = ["budget_month", *[key for key in MONTHLY_PAYOUT_KEYS if key != "budget_month"]]
MONTHS_PER_BUCKET = 1
SUMS = ["sum_units", "sum_pay_rate", "sum_payout"]
CLOSED_AT = datetime.datetime(2024, 7, 1)


def _report(t: Mapping[str, DataFrame], lines: DataFrame, month_from: int, rules: RebateRules) -> DataFrame:
    return monthly_payout_frame({**t, "payout_line": lines}, month_from, rules)


def close_payout(t: Mapping[str, DataFrame], target: str, closed_at: datetime.datetime,
                 month_from: int = DEFAULT_RULES.monthly_payout_from, rules: RebateRules = DEFAULT_RULES) -> None:
    """Store the monthly payout of all lines loaded before ``closed_at`` in ``target``, a new folder, as closed amounts."""
    report = _report(t, t["payout_line"].where(F.col("loaded_at") < F.lit(closed_at)), month_from, rules)
    closed = report.select("*", *[F.col(c).alias(f"closed_{c}") for c in SUMS], F.lit(True).alias("closed"))
    upsert_by_key(closed, target, KEYS, range_width=MONTHS_PER_BUCKET)


def update_payout(t: Mapping[str, DataFrame], target: str, closed_at: datetime.datetime,
                  month_from: int = DEFAULT_RULES.monthly_payout_from, rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Bring ``target`` up to date with the lines loaded from ``closed_at`` on, and return the rows that these belong to.

    ``prior_units`` and ``prior_payout`` are what a row amounted to at the close, and ``is_new`` tells that it was not there.
    Other rows of the table are not read, unless they share a month with a changed one.
    """
    fresh = _report(t, t["payout_line"].where(F.col("loaded_at") >= F.lit(closed_at)), month_from, rules).checkpoint()
    row = T.StructType([*fresh.schema.fields, *[T.StructField(f"closed_{c}", fresh.schema[c].dataType) for c in SUMS],
                        T.StructField("closed", T.BooleanType())])
    stored = read_if_present(fresh.sparkSession, target, T.StructType([*row.fields, T.StructField(BUCKET, T.LongType())]))
    if stored is None:
        stored = fresh.sparkSession.createDataFrame([], row).withColumn(BUCKET, F.lit(0).cast("long"))
    months = fresh.select(F.col("budget_month").cast("long").alias(BUCKET))
    known = buckets_between(stored, months).where("closed").select(
        *[F.col(key).alias(f"_{key}") for key in KEYS], *[f"closed_{c}" for c in SUMS], "closed")
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in KEYS])

    def together(name: str) -> Column:
        closed = F.col(f"closed_{name}")
        return F.coalesce(F.col(name) + closed, F.col(name), closed).cast(row[name].dataType).alias(name)

    changed = fresh.join(known, same, "left").select(
        *[together(c) if c in SUMS else F.col(c) for c in MONTHLY_PAYOUT_COLUMNS], *[f"closed_{c}" for c in SUMS],
        F.coalesce("closed", F.lit(False)).alias("closed")).checkpoint()
    upsert_by_key(changed, target, KEYS, range_width=MONTHS_PER_BUCKET)
    return changed.select(*MONTHLY_PAYOUT_COLUMNS, F.col("closed_sum_units").alias("prior_units"),
                          F.col("closed_sum_payout").alias("prior_payout"), (~F.col("closed")).alias("is_new"))


def monthly_payout_delta(spark: SparkSession, data_dir: str, closed_at: datetime.datetime = CLOSED_AT,
                         month_from: int = DEFAULT_RULES.monthly_payout_from, rules: RebateRules = DEFAULT_RULES,
                         target: str | None = None) -> DataFrame:
    """Close the monthly payout at ``closed_at``, add the lines loaded since, and return the rows that changed.

    Without a ``target`` the table is stored in the cluster's shared folder.
    """
    tables = Tables(spark, data_dir)
    t = {name: tables.get(name) for name in MONTHLY_INPUTS}
    target = target or fresh_path(spark, "monthly-payout-current")
    close_payout(t, target, closed_at, month_from, rules)
    return update_payout(t, target, closed_at, month_from, rules)


def _report_sql(lines: str) -> str:
    return MONTHLY_PAYOUT_SQL.replace("FROM payout_line pl", f"FROM (SELECT * FROM payout_line WHERE {lines}) pl")


def _same_sql(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{key} IS NOT DISTINCT FROM {b}.{key}" for key in KEYS)


# The report over all lines, where lines loaded since the close have a row with the same keys, next to the report at the close.
MONTHLY_PAYOUT_DELTA_SQL = f"""
WITH whole AS ({_report_sql("true")}),
closed AS ({_report_sql(f"loaded_at < TIMESTAMP '{CLOSED_AT}'")}),
fresh AS ({_report_sql(f"loaded_at >= TIMESTAMP '{CLOSED_AT}'")})
SELECT w.*, c.sum_units AS prior_units, c.sum_payout AS prior_payout, c.site_id IS NULL AS is_new
FROM whole w JOIN fresh f ON {_same_sql("w", "f")} LEFT JOIN closed c ON {_same_sql("w", "c")}
"""
