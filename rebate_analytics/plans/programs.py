"""Scan programs over time: the version in force on a day, and programs that run side by side."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.operators.intervals import overlapping_pairs
from rebate_analytics.operators.ordered import as_of_join, running_total
from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.sources.tables import Tables

NEVER = datetime.date(9999, 12, 31)


def program_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payout line re-rated with the program version in force on its invoice date.

    A version holds from its start until the next one starts or its own end, whichever comes first. What
    the line claims plays no part, so a ``difference`` shows a line claimed at a wrong rate.
    """
    t = Tables(spark, data_dir)
    lines = line_facts(t).select("payout_line_id", "invoice_date", "program_id", "program_sk", "total_units", "total_payout")
    versions = t.scan_program.select("program_id", F.col("start_date").alias("invoice_date"), "program_sk", "pay_rate", "end_date")
    rated = as_of_join(lines, versions, ["program_id"], "invoice_date",
                       {"in_force_sk": "program_sk", "in_force_rate": "pay_rate", "_end": "end_date"}, latest=["program_sk"])
    holds = F.col("_end").isNull() | (F.col("_end") >= F.col("invoice_date"))
    for column in ("in_force_sk", "in_force_rate"):
        rated = rated.withColumn(column, F.when(holds, F.col(column)))
    expected = F.round(F.col("total_units") * F.col("in_force_rate"), 2).cast("decimal(20,2)")
    return rated.withColumn("expected_payout", expected).select(
        "payout_line_id", "invoice_date", "program_id", "program_sk", "in_force_sk", "in_force_rate", "expected_payout",
        (F.col("total_payout") - F.col("expected_payout")).cast("decimal(21,2)").alias("difference"))


def overlapping_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of programs of one contract that run at the same time, with what each paid meanwhile.

    A program runs from the start of its first version to the end of its last. Payouts are summed per program and
    day once; what was paid during an overlap is the total up to its last day less that before its first.
    The days asked for are added to those with payouts, so that of all running totals only theirs are kept.
    """
    t = Tables(spark, data_dir)
    programs = t.scan_program.groupBy("contract_id", "program_id").agg(
        F.min("start_date").alias("start_date"),
        F.when(F.count("end_date") == F.count(F.lit(1)), F.max("end_date")).alias("end_date"))
    pair = ["contract_id", "program_id", "other_program_id", "overlap_from", "overlap_to"]
    pairs = overlapping_pairs(programs, ["contract_id"], "program_id", "start_date", "end_date").select(*pair)
    edges = [F.struct(F.lit(side).alias("side"), F.col(side).alias("of"), day.alias("day"), F.lit(sign).alias("sign"))
             for side in ("program_id", "other_program_id")
             for day, sign in ((F.date_sub("overlap_from", 1), -1), (F.coalesce("overlap_to", F.lit(NEVER)), 1))]
    asked = pairs.select(*pair, F.inline(F.array(*edges)))
    days = asked.select(F.col("of").alias("program_id"), F.col("day").alias("invoice_date"), F.lit(True).alias("asked"))
    lines = line_facts(t).select("program_id", "invoice_date", "total_payout")
    daily = lines.unionByName(days, allowMissingColumns=True).groupBy("program_id", "invoice_date").agg(
        F.coalesce(F.sum("total_payout"), F.lit(0)).alias("payout"), F.max("asked").alias("asked"))
    totals = running_total(daily, ["program_id"], ["invoice_date"], "payout", "paid").where("asked")
    known = totals.select(F.col("program_id").alias("of"), F.col("invoice_date").alias("day"), "paid")
    paid = as_of_join(asked, known, ["of"], "day", {"paid": "paid"})

    def during(side: str):
        change = F.when(F.col("side") == side, F.col("sign") * F.col("paid"))
        return F.coalesce(F.sum(change), F.lit(0)).cast("decimal(28,2)")

    return paid.groupBy(*pair).agg(during("program_id").alias("payout"), during("other_program_id").alias("other_payout"))


_LINES = """lines AS (
    SELECT l.*, i.invoice_date, i.supplier_no FROM (SELECT DISTINCT * FROM payout_line) l
    JOIN customer_invoice i ON i.invoice_id = l.invoice_id)"""

# Each line with the latest version started by its invoice date, unless that has ended.
PROGRAM_IN_FORCE_SQL = f"""
WITH {_LINES},
started AS (
    SELECT l.payout_line_id, s.program_sk, s.pay_rate, s.end_date,
           row_number() OVER (PARTITION BY l.payout_line_id ORDER BY s.start_date DESC, s.program_sk DESC) AS rn
    FROM lines l JOIN scan_program s ON s.program_id = l.program_id AND s.start_date <= l.invoice_date),
rated AS (
    SELECT l.*, s.program_sk AS in_force_sk, s.pay_rate AS in_force_rate
    FROM lines l LEFT JOIN started s ON s.payout_line_id = l.payout_line_id AND s.rn = 1
        AND (s.end_date IS NULL OR s.end_date >= l.invoice_date))
SELECT payout_line_id, invoice_date, program_id, program_sk, in_force_sk, in_force_rate,
       CAST(round(total_units * in_force_rate, 2) AS DECIMAL(20,2)) AS expected_payout,
       CAST(total_payout - round(total_units * in_force_rate, 2) AS DECIMAL(21,2)) AS difference
FROM rated
"""

# Every two programs of a contract that share a day, each with its lines of those days.
OVERLAPPING_PROGRAMS_SQL = f"""
WITH {_LINES},
program AS (
    SELECT contract_id, program_id, min(start_date) AS since,
           CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS until
    FROM scan_program GROUP BY contract_id, program_id
    HAVING count(end_date) < count(*) OR max(end_date) >= min(start_date)),
pair AS (
    SELECT a.contract_id, a.program_id, b.program_id AS other_program_id,
           greatest(a.since, b.since) AS overlap_from, least(a.until, b.until) AS overlap_to
    FROM program a JOIN program b ON a.contract_id = b.contract_id AND a.program_id < b.program_id
    WHERE (a.until IS NULL OR a.until >= b.since) AND (b.until IS NULL OR b.until >= a.since))
SELECT p.*,
       CAST(coalesce(sum(l.total_payout) FILTER (WHERE l.program_id = p.program_id), 0) AS DECIMAL(28,2)) AS payout,
       CAST(coalesce(sum(l.total_payout) FILTER (WHERE l.program_id = p.other_program_id), 0) AS DECIMAL(28,2)) AS other_payout
FROM pair p LEFT JOIN lines l ON l.program_id IN (p.program_id, p.other_program_id)
    AND l.invoice_date >= p.overlap_from AND (p.overlap_to IS NULL OR l.invoice_date <= p.overlap_to)
GROUP BY p.contract_id, p.program_id, p.other_program_id, p.overlap_from, p.overlap_to
"""
