"""The stored monthly payout equals a full run after updates, stops and reruns."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from compare import normalized
from rebate_analytics.plans import monthly_payout, payout_updates
from rebate_analytics.sources.tables import Tables


def test_updates_bring_the_table_to_a_full_run(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    t = {name: tables.get(name) for name in monthly_payout.MONTHLY_INPUTS}
    # A third of the later lines is delivered once more later, so that old rows of the report change too.
    again_later = t["payout_line"].where("payout_line_id % 3 = 0 AND loaded_at >= '2023-03-01'").withColumn("loaded_at", F.lit(datetime.datetime(2024, 2, 1)).cast("timestamp_ntz"))
    t["payout_line"] = t["payout_line"].unionByName(again_later)
    closed_at, target = datetime.datetime(2023, 7, 1), str(tmp_path / "payout")
    payout_updates.close_payout(t, target, closed_at)
    before = {file.name for file in (tmp_path / "payout").glob("_bucket=2022*/*")}
    # First only a part of the new lines, then all, then all again.
    part = {**t, "payout_line": t["payout_line"].where("loaded_at < '2024-01-01'")}
    payout_updates.update_payout(part, target, closed_at)
    first = payout_updates.update_payout(t, target, closed_at).collect()
    again = payout_updates.update_payout(t, target, closed_at).collect()
    assert normalized(first) == normalized(again) and {r["is_new"] for r in first} == {True, False}
    stored = spark.read.parquet(target).select(*monthly_payout.MONTHLY_PAYOUT_COLUMNS)
    full = monthly_payout.monthly_payout_frame(t)
    assert normalized(stored.collect()) == normalized(full.collect())
    # Months without new lines keep their files.
    assert before & {file.name for file in (tmp_path / "payout").glob("_bucket=2022*/*.parquet")}
