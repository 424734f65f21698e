"""Checks of the payout line feed and of the checks that pay it.

The feed repeats lines, points lines at missing invoices or program versions,
loads lines late and sometimes pays a rate or amount that does not add up.
Each check reads the feed once; lines sharing a ``payout_line_id`` are copies,
so they are collapsed by a partial aggregation on the id before any other
join. Masters (program versions, item and supplier masters) are joined on
their full keys and left to Spark's size-checked broadcast or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.config import DEFAULT_RULES, RebateRules
from rebate_analytics.functions.labels import decode
from rebate_analytics.operators.history import one_row_per_key
from rebate_analytics.operators.lookups import has_key, lookup
from rebate_analytics.sources.tables import Tables

PROGRAM_KEY = ["program_id", "program_sk"]


def distinct_lines(payout_line: DataFrame) -> DataFrame:
    """Each payout line once (rows sharing a ``payout_line_id`` are copies)."""
    return one_row_per_key(payout_line, ["payout_line_id"])


def line_facts(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Distinct payout lines, or those among ``lines``, with the columns of their invoice (inner join).

    Copies of a line name the same invoice, so they are dropped after the
    join, where they lie together, and the lines are shuffled once. A task keeps
    every line of its share in memory to find the copies, so the lines are dealt over
    all shuffle partitions, which adaptive execution would join to fewer, large ones.
    """
    inv = t.customer_invoice.select("invoice_id", "site_id", "customer_type", "customer_id",
                                    "payout_customer_id", "supplier_no", "invoice_number", "status_code",
                                    "invoice_date", "due_date", "budget_month",
                                    F.col("created_at").alias("invoice_created_at"))
    lines = t.payout_line if lines is None else lines
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.where("invoice_id IS NOT NULL").repartition(parts, "invoice_id")
    return lines.join(inv, "invoice_id", "inner").dropDuplicates(["invoice_id", "payout_line_id"])


def repeated_payout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids delivered on two or more rows, and whether the copies agree.

    The copies agree when the smallest and largest whole row are equal
    (NULLs equal), which is a map-side reducible aggregation.
    """
    pl = Tables(spark, data_dir).payout_line
    row = F.struct(*[F.col(c) for c in pl.columns])
    return (pl.groupBy("payout_line_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select("payout_line_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def payout_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose payout is not units times rate, rounded half away from zero to cents."""
    lines = distinct_lines(Tables(spark, data_dir).payout_line).where(
        F.col("total_units").isNotNull() & F.col("pay_rate").isNotNull()
        & F.col("total_payout").isNotNull())
    expected = F.round(F.col("total_units").cast("decimal(10,0)") * F.col("pay_rate"), 2) \
        .cast("decimal(20,2)")
    return (lines.select("payout_line_id", "total_units", "pay_rate", "total_payout",
                         expected.alias("expected_payout"))
            .where(F.col("total_payout") != F.col("expected_payout"))
            .withColumn("difference", (F.col("total_payout") - F.col("expected_payout"))
                        .cast("decimal(21,2)")))


def _program_versions(t: Tables) -> DataFrame:
    return t.scan_program.select(*PROGRAM_KEY, "contract_id", "description",
                                 F.col("pay_rate").alias("program_pay_rate"), "start_date",
                                 "end_date", "is_current")


def payout_lines_with_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payout line row with the exact program version it names, or NULLs."""
    t = Tables(spark, data_dir)
    lines = t.payout_line.select("payout_line_id", "invoice_id", *PROGRAM_KEY)
    versions = _program_versions(t).withColumn("version_found", F.lit(True))
    cols = ["contract_id", "description", "program_pay_rate", "start_date", "end_date",
            "is_current", "version_found"]
    out = lookup(lines, versions, PROGRAM_KEY, {c: c for c in cols})
    return out.withColumn("version_found", F.coalesce(F.col("version_found"), F.lit(False)))


def payout_rate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines paid at another rate than the program version they name."""
    t = Tables(spark, data_dir)
    lines = distinct_lines(t.payout_line).select(
        "payout_line_id", *PROGRAM_KEY, F.col("pay_rate").alias("line_pay_rate"))
    versions = t.scan_program.select(*PROGRAM_KEY, F.col("pay_rate").alias("program_pay_rate"))
    return (lines.join(versions, PROGRAM_KEY, "inner")
            .where(F.col("line_pay_rate") != F.col("program_pay_rate"))
            .select("payout_line_id", *PROGRAM_KEY, "line_pay_rate", "program_pay_rate",
                    (F.col("line_pay_rate") - F.col("program_pay_rate")).cast("decimal(10,4)")
                    .alias("difference")))


def lines_outside_program_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice date lies before the version's start or after its end."""
    t = Tables(spark, data_dir)
    facts = line_facts(t).select("payout_line_id", "invoice_date", *PROGRAM_KEY)
    versions = t.scan_program.select(*PROGRAM_KEY, "start_date", "end_date")
    side = (F.when(F.col("invoice_date") < F.col("start_date"), F.lit("before"))
            .when(F.col("invoice_date") > F.col("end_date"), F.lit("after")))
    return (facts.join(versions, PROGRAM_KEY, "inner")
            .select("payout_line_id", "invoice_date", "start_date", "end_date", side.alias("side"))
            .where(F.col("side").isNotNull()))


def orphan_payout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice, program version or item at the invoice's site is missing."""
    t = Tables(spark, data_dir)
    lines = distinct_lines(t.payout_line).select("payout_line_id", "invoice_id", "item_id", *PROGRAM_KEY)
    inv = t.customer_invoice.select("invoice_id", F.col("site_id").alias("_site"),
                                    F.lit(True).alias("_inv"))
    with_inv = lines.join(inv, "invoice_id", "left")
    with_prog = has_key(with_inv, t.scan_program, PROGRAM_KEY, "_prog")
    with_item = has_key(with_prog, t.item_site, [("item_id", "item_id"), ("_site", "site_id")], "_item")
    missing_invoice = F.col("_inv").isNull()
    out = with_item.select(
        "payout_line_id",
        missing_invoice.alias("missing_invoice"),
        (~F.col("_prog")).alias("missing_program"),
        F.when(missing_invoice, F.lit(None).cast("boolean")).otherwise(~F.col("_item"))
        .alias("missing_item"))
    return out.where(F.col("missing_invoice") | F.col("missing_program")
                     | F.coalesce(F.col("missing_item"), F.lit(False)))


def late_loaded_lines(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Lines loaded more than ``days`` days after their invoice header was created."""
    facts = line_facts(Tables(spark, data_dir))
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_created_at"), F.col("loaded_at"))
    late = facts.select("budget_month", "total_payout", delay.alias("_delay")) \
        .where(F.col("_delay") > F.lit(days * 86_400_000_000))
    return late.groupBy("budget_month").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("total_payout").alias("late_payout"),
        F.floor(F.max("_delay") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"))


def program_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program version next to the one before it.

    A program has a handful of versions, so a window per ``program_id`` holds a
    few rows however large the table grows.
    """
    sp = Tables(spark, data_dir).scan_program
    w = Window.partitionBy("program_id").orderBy("program_sk")
    prev = sp.select("program_id", "program_sk", "pay_rate", "start_period",
                     F.lag("program_sk").over(w).alias("prev_program_sk"),
                     F.lag("pay_rate").over(w).alias("prev_pay_rate"),
                     F.lag("start_period").over(w).alias("_prev_start"))
    return (prev.where(F.col("prev_program_sk").isNotNull())
            .select("program_id", "program_sk", "prev_program_sk", "prev_pay_rate", "pay_rate",
                    (F.col("pay_rate") - F.col("prev_pay_rate")).cast("decimal(10,4)").alias("rate_change"),
                    (~F.col("start_period").eqNullSafe(F.col("_prev_start"))).alias("start_changed")))


def invoice_line_status_labels(spark: SparkSession, data_dir: str,
                               rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Invoice and line status codes decoded to labels, one row per line row."""
    t = Tables(spark, data_dir)
    labels = rules.mapping("status_labels")
    inv = t.customer_invoice.select("invoice_id", "status_code")
    return (t.payout_line.select("payout_line_id", "invoice_id", "payout_status")
            .join(inv, "invoice_id", "inner")
            .select("payout_line_id", "invoice_id",
                    decode("status_code", labels, rules.status_default).alias("invoice_status"),
                    decode("payout_status", labels, rules.status_default).alias("payout_status")))


def unpaid_payout_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that no check pays yet, per invoice site and budget month."""
    facts = line_facts(Tables(spark, data_dir)).where(F.col("ledger_id").isNull())
    return facts.groupBy("site_id", "budget_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("total_units").cast("bigint")).alias("units"),
        F.sum("total_payout").alias("payout"))


def _lines_per_check(lines: DataFrame) -> DataFrame:
    """Per ledger id: distinct lines, distinct invoices and their payout.

    Unpaid lines (NULL ledger id) are dropped before the shuffle, so the
    largest group never reaches it.
    """
    return (lines.where(F.col("ledger_id").isNotNull()).groupBy("ledger_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("invoice_id").alias("invoice_count"),
                 F.sum("total_payout").alias("lines_payout")))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check next to the distinct payout lines it pays."""
    t = Tables(spark, data_dir)
    per_check = _lines_per_check(distinct_lines(t.payout_line))
    led = t.account_ledger.select("ledger_id", "check_number", "check_amount")
    out = led.join(per_check, "ledger_id", "left")
    return out.select("ledger_id", "check_number", "check_amount",
                      F.coalesce("line_count", F.lit(0)).alias("line_count"),
                      F.coalesce("invoice_count", F.lit(0)).alias("invoice_count"),
                      "lines_payout",
                      (F.col("check_amount") - F.col("lines_payout")).alias("difference"))


def uncleared_check_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks not cleared (anything but exactly 'Y') and the lines they pay, per check month."""
    return uncleared_payout(Tables(spark, data_dir))


def uncleared_payout(t: Tables) -> DataFrame:
    """Checks not cleared and the lines they pay, over the tables ``t``."""
    checks = t.account_ledger.where(~F.col("check_cleared").eqNullSafe(F.lit("Y"))) \
        .select("ledger_id", "check_amount",
                (F.year("check_date") * 100 + F.month("check_date")).alias("check_month"))
    per_month = checks.groupBy("check_month").agg(F.count(F.lit(1)).alias("checks"),
                                                  F.sum("check_amount").alias("check_total"))
    per_check = _lines_per_check(distinct_lines(t.payout_line))
    line_month = (checks.select("ledger_id", "check_month").join(per_check, "ledger_id", "inner")
                  .groupBy("check_month").agg(F.sum("line_count").alias("lines"),
                                              F.sum("lines_payout").alias("line_payout")))
    # Checks without a date form a month of their own.
    out = per_month.join(line_month, per_month["check_month"].eqNullSafe(line_month["check_month"]), "left")
    return out.select(per_month["check_month"], "checks", "check_total",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.col("line_payout").cast("decimal(28,2)").alias("line_payout"))


def reused_check_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check numbers carried by two or more ledger rows."""
    led = Tables(spark, data_dir).account_ledger
    return (led.groupBy("check_number")
            .agg(F.count(F.lit(1)).alias("ledger_rows"),
                 F.min("check_date").alias("first_check_date"),
                 F.max("check_date").alias("last_check_date"),
                 F.sum("check_amount").alias("total_amount"))
            .where(F.col("ledger_rows") >= 2))


_DISTINCT_LINES = "(SELECT DISTINCT * FROM payout_line)"

REPEATED_PAYOUT_LINES_SQL = """
SELECT payout_line_id, count(*) AS copies,
       count(DISTINCT (invoice_id, ledger_id, program_id, program_sk, item_id, total_units, pay_rate,
                       admin_charge, total_payout, payout_status, loaded_at)) = 1 AS identical
FROM payout_line GROUP BY payout_line_id HAVING count(*) >= 2
"""

PAYOUT_AMOUNT_MISMATCH_SQL = f"""
SELECT payout_line_id, total_units, pay_rate, total_payout,
       CAST(round(total_units * pay_rate, 2) AS DECIMAL(20,2)) AS expected_payout,
       total_payout - CAST(round(total_units * pay_rate, 2) AS DECIMAL(20,2)) AS difference
FROM {_DISTINCT_LINES} l
WHERE total_units IS NOT NULL AND pay_rate IS NOT NULL AND total_payout IS NOT NULL
  AND total_payout <> CAST(round(total_units * pay_rate, 2) AS DECIMAL(20,2))
"""

PAYOUT_LINES_WITH_PROGRAM_SQL = """
SELECT l.payout_line_id, l.invoice_id, l.program_id, l.program_sk, p.contract_id, p.description,
       p.pay_rate AS program_pay_rate, p.start_date, p.end_date, p.is_current,
       p.program_sk IS NOT NULL AS version_found
FROM payout_line l LEFT JOIN scan_program p ON l.program_id = p.program_id AND l.program_sk = p.program_sk
"""

PAYOUT_RATE_MISMATCH_SQL = f"""
SELECT l.payout_line_id, l.program_id, l.program_sk, l.pay_rate AS line_pay_rate,
       p.pay_rate AS program_pay_rate, l.pay_rate - p.pay_rate AS difference
FROM {_DISTINCT_LINES} l JOIN scan_program p
  ON l.program_id = p.program_id AND l.program_sk = p.program_sk
WHERE l.pay_rate <> p.pay_rate
"""

LINES_OUTSIDE_PROGRAM_PERIOD_SQL = f"""
SELECT l.payout_line_id, i.invoice_date, p.start_date, p.end_date,
       CASE WHEN i.invoice_date < p.start_date THEN 'before' ELSE 'after' END AS side
FROM {_DISTINCT_LINES} l
JOIN customer_invoice i ON l.invoice_id = i.invoice_id
JOIN scan_program p ON l.program_id = p.program_id AND l.program_sk = p.program_sk
WHERE i.invoice_date < p.start_date OR (p.end_date IS NOT NULL AND i.invoice_date > p.end_date)
"""

ORPHAN_PAYOUT_LINES_SQL = f"""
WITH f AS (
  SELECT l.payout_line_id,
         i.invoice_id IS NULL AS missing_invoice,
         NOT EXISTS (SELECT 1 FROM scan_program p
                     WHERE p.program_id = l.program_id AND p.program_sk = l.program_sk) AS missing_program,
         CASE WHEN i.invoice_id IS NULL THEN NULL
              ELSE NOT EXISTS (SELECT 1 FROM item_site s
                               WHERE s.item_id = l.item_id AND s.site_id = i.site_id) END AS missing_item
  FROM {_DISTINCT_LINES} l LEFT JOIN customer_invoice i ON l.invoice_id = i.invoice_id)
SELECT * FROM f WHERE missing_invoice OR missing_program OR coalesce(missing_item, false)
"""

LATE_LOADED_LINES_SQL = f"""
WITH f AS (
  SELECT i.budget_month, l.total_payout,
         (epoch_us(l.loaded_at) - epoch_us(i.created_at)) AS delay
  FROM {_DISTINCT_LINES} l JOIN customer_invoice i ON l.invoice_id = i.invoice_id)
SELECT budget_month, count(*) AS late_lines, sum(total_payout) AS late_payout,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM f WHERE delay > 30 * 86400000000 GROUP BY budget_month
"""

PROGRAM_RATE_CHANGES_SQL = """
WITH v AS (
  SELECT program_id, program_sk, pay_rate, start_period,
         lag(program_sk) OVER w AS prev_program_sk, lag(pay_rate) OVER w AS prev_pay_rate,
         lag(start_period) OVER w AS prev_start
  FROM scan_program WINDOW w AS (PARTITION BY program_id ORDER BY program_sk))
SELECT program_id, program_sk, prev_program_sk, prev_pay_rate, pay_rate,
       pay_rate - prev_pay_rate AS rate_change, start_period IS DISTINCT FROM prev_start AS start_changed
FROM v WHERE prev_program_sk IS NOT NULL
"""

_STATUS_LABEL = """CASE {c} WHEN 'P' THEN 'Paid' WHEN 'O' THEN 'Open' WHEN 'F' THEN 'Finalized'
                   ELSE 'Undefined' END"""

INVOICE_LINE_STATUS_LABELS_SQL = f"""
SELECT l.payout_line_id, l.invoice_id, {_STATUS_LABEL.format(c='i.status_code')} AS invoice_status,
       {_STATUS_LABEL.format(c='l.payout_status')} AS payout_status
FROM payout_line l JOIN customer_invoice i ON l.invoice_id = i.invoice_id
"""

UNPAID_PAYOUT_BY_SITE_MONTH_SQL = f"""
SELECT i.site_id, i.budget_month, count(*) AS lines, sum(l.total_units) AS units,
       sum(l.total_payout) AS payout
FROM {_DISTINCT_LINES} l JOIN customer_invoice i ON l.invoice_id = i.invoice_id
WHERE l.ledger_id IS NULL GROUP BY i.site_id, i.budget_month
"""

CHECK_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT ledger_id, count(*) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
         sum(total_payout) AS lines_payout
  FROM {_DISTINCT_LINES} l WHERE ledger_id IS NOT NULL GROUP BY ledger_id)
SELECT a.ledger_id, a.check_number, a.check_amount, coalesce(c.line_count, 0) AS line_count,
       coalesce(c.invoice_count, 0) AS invoice_count, c.lines_payout,
       a.check_amount - c.lines_payout AS difference
FROM account_ledger a LEFT JOIN c ON a.ledger_id = c.ledger_id
"""

UNCLEARED_CHECK_PAYOUT_SQL = f"""
WITH u AS (SELECT ledger_id, check_amount, year(check_date) * 100 + month(check_date) AS check_month
           FROM account_ledger WHERE check_cleared IS DISTINCT FROM 'Y'),
     m AS (SELECT check_month, count(*) AS checks, sum(check_amount) AS check_total FROM u GROUP BY 1),
     l AS (SELECT u.check_month, count(*) AS lines, sum(l.total_payout) AS line_payout
           FROM {_DISTINCT_LINES} l JOIN u ON l.ledger_id = u.ledger_id GROUP BY 1)
SELECT m.check_month, m.checks, m.check_total, coalesce(l.lines, 0) AS lines, l.line_payout
FROM m LEFT JOIN l ON m.check_month IS NOT DISTINCT FROM l.check_month
"""

REUSED_CHECK_NUMBERS_SQL = """
SELECT check_number, count(*) AS ledger_rows, min(check_date) AS first_check_date,
       max(check_date) AS last_check_date, sum(check_amount) AS total_amount
FROM account_ledger GROUP BY check_number HAVING count(*) >= 2
"""
