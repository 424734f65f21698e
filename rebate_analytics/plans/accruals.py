"""Month-end figures: what is still owed or awaits approval, and what late lines will add.

Lines are summed per site or budget month, month and check before anything
else happens, so the balances and estimates are worked out on a few rows per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebate_analytics.functions.periods import month_key
from rebate_analytics.functions.workflow import FINAL_ROLE, approval_flags, is_pending, status_from_flags
from rebate_analytics.operators.history import one_row_per_key
from rebate_analytics.plans.approvals import APPROVAL_STATUS_SQL, APPROVED
from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.sources.tables import Tables

LAST_CLOSED_MONTH = 202412


def rebate_liability_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid scan payout per site from month to month: opening, added, paid and closing balance.

    A line is owed from its budget month until the month of its check. A check
    that comes before the budget month makes the balance negative for a while.
    """
    t = Tables(spark, data_dir)
    owed = (line_facts(t).groupBy("site_id", "budget_month", "ledger_id")
            .agg(F.coalesce(F.sum("total_payout"), F.lit(0)).alias("payout"))
            .join(t.account_ledger.select("ledger_id", "check_date"), "ledger_id", "left"))
    none = F.lit(0).cast("decimal(28,2)")
    payout = F.col("payout").cast("decimal(28,2)")
    moves = F.array(
        F.struct(F.col("budget_month").alias("month"), payout.alias("added"), none.alias("paid")),
        F.struct(month_key("check_date").alias("month"), none.alias("added"), payout.alias("paid")))
    months = (owed.select("site_id", F.explode(moves).alias("move")).select("site_id", "move.*")
              .where("month IS NOT NULL").groupBy("site_id", "month")
              .agg(F.sum("added").cast("decimal(28,2)").alias("added"), F.sum("paid").cast("decimal(28,2)").alias("paid")))
    so_far = Window.partitionBy("site_id").orderBy("month")
    closing = F.sum(F.col("added") - F.col("paid")).over(so_far)
    return months.withColumn("_closing", closing).select(
        "site_id", "month", (F.col("_closing") - F.col("added") + F.col("paid")).cast("decimal(28,2)").alias("opening"),
        "added", "paid", F.col("_closing").cast("decimal(28,2)").alias("closing"))


def allowance_exposure_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-quantity allowances awaiting approval, per credit site from month to month.

    An allowance is added when it is created. It leaves with its final approval
    or its first refusal. One whose status is unknown, or that was decided at
    an unknown time, has no place in any month and is left out.
    """
    t = Tables(spark, data_dir)
    role, decision, at = F.col("role"), F.col("decision"), F.col("decided_at")
    decided = approval_flags(t.approval, [
        F.max(F.when((role == FINAL_ROLE) & (decision == "A"), at)).alias("approved_at"),
        F.min(F.when(decision == "D", at)).alias("declined_at")])
    amounts = (one_row_per_key(t.allowance_line, ["allowance_id", "line_no"]).groupBy("allowance_id")
               .agg(F.sum("total_allowance").alias("amount")))
    status = F.col("status")
    allowances = (t.allowance.select("allowance_id", "credit_site_id", "created_at")
                  .join(decided, "allowance_id", "left").join(amounts, "allowance_id", "left")
                  .withColumn("status", status_from_flags())
                  .withColumn("approved_at", F.when(status == APPROVED, F.col("approved_at")))
                  .withColumn("declined_at", F.when(status.startswith("Declined"), F.col("declined_at")))
                  .where(is_pending(status) | F.coalesce("approved_at", "declined_at").isNotNull()))
    moves = F.array(*[F.struct(month_key(when).alias("month"), F.lit(name).alias("move")) for name, when in
                      (("added", "created_at"), ("approved", "approved_at"), ("declined", "declined_at"))])
    total = lambda name: F.coalesce(F.sum(F.when(F.col("move") == name, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias(name)
    months = (allowances.select("credit_site_id", "amount", F.inline(moves)).where("month IS NOT NULL")
              .groupBy("credit_site_id", "month").agg(total("added"), total("approved"), total("declined")))
    change = F.col("added") - F.col("approved") - F.col("declined")
    closing = F.sum(change).over(Window.partitionBy("credit_site_id").orderBy("month"))
    return months.withColumn("_closing", closing).select(
        "credit_site_id", "month", (F.col("_closing") - change).cast("decimal(28,2)").alias("opening"),
        "added", "approved", "declined", F.col("_closing").cast("decimal(28,2)").alias("closing"))


def _months(month: Column) -> Column:
    """A month key as a number of months, for differences."""
    return F.floor(month / 100) * 12 + month % 100


def late_payout_estimate(spark: SparkSession, data_dir: str, as_of: int = LAST_CLOSED_MONTH) -> DataFrame:
    """The final payout to expect of each budget month, from how earlier months filled up with late lines.

    For every age in months, all budget months old enough to show it tell by
    what factor payout grew in the following month. What a month has so far is
    multiplied by the factors of the ages still ahead of it (``completion``).
    Lines loaded after ``as_of`` play no part.
    """
    t = Tables(spark, data_dir)
    month, loaded, now = F.col("budget_month"), month_key("loaded_at"), _months(F.lit(as_of))
    lines = line_facts(t).where((month <= as_of) & (loaded <= as_of))
    line_age = F.greatest(_months(loaded) - _months(month), F.lit(0)).cast("int")
    by_age = (lines.groupBy("budget_month", line_age.alias("line_age"))
              .agg(F.coalesce(F.sum("total_payout"), F.lit(0)).alias("payout")))
    # One row per budget month from here on, with its payout by age in a map.
    months = (by_age.groupBy("budget_month")
              .agg(F.map_from_entries(F.collect_list(F.struct("line_age", "payout"))).alias("by_age"),
                   F.sum("payout").cast("decimal(28,2)").alias("loaded_payout"))
              .withColumn("age", (now - _months(month)).cast("int")))
    reached = months.select("budget_month", "age", "by_age", F.explode(F.sequence(F.lit(0), "age")).alias("at"))
    in_order = Window.partitionBy("budget_month").orderBy("at")
    until = F.sum(F.coalesce(F.try_element_at("by_age", "at"), F.lit(0))).over(in_order)
    growth = reached.withColumn("until", until).withColumn("next", F.lead("until").over(in_order))
    grown, base = F.sum("next").cast("double"), F.sum("until").cast("double")
    factors = (growth.where("next IS NOT NULL").groupBy("at")
               .agg(F.when(base != 0, grown / base).otherwise(1.0).alias("factor")))
    # There is one factor per month of age, so a single task multiplies them from the oldest age down.
    ahead = factors.select(F.col("at").alias("age"), F.product("factor").over(Window.orderBy(F.desc("at"))).alias("completion"))
    completion = F.coalesce("completion", F.lit(1.0))
    return months.join(ahead, "age", "left").select(
        "budget_month", "age", "loaded_payout", completion.alias("completion"),
        (F.col("loaded_payout").cast("double") * completion).alias("expected_payout"))


# Reference SQL of the roll-forwards, for tests.
REBATE_LIABILITY_ROLLFORWARD_SQL = """
WITH line AS (
    SELECT site_id, budget_month, coalesce(total_payout, 0) AS payout,
           year(check_date) * 100 + month(check_date) AS paid_month
    FROM (SELECT DISTINCT * FROM payout_line) JOIN customer_invoice USING (invoice_id)
    LEFT JOIN account_ledger USING (ledger_id)),
change AS (
    SELECT site_id, month, sum(added) AS added, sum(paid) AS paid FROM (
        SELECT site_id, budget_month AS month, payout AS added, 0 AS paid FROM line
        UNION ALL SELECT site_id, paid_month, 0, payout FROM line WHERE paid_month IS NOT NULL)
    GROUP BY site_id, month)
SELECT c.site_id, c.month,
       coalesce((SELECT sum(e.added - e.paid) FROM change e WHERE e.site_id = c.site_id AND e.month < c.month), 0) AS opening,
       c.added, c.paid,
       (SELECT sum(e.added - e.paid) FROM change e WHERE e.site_id = c.site_id AND e.month <= c.month) AS closing
FROM change c
"""

ALLOWANCE_EXPOSURE_ROLLFORWARD_SQL = f"""
WITH line AS (
    SELECT allowance_id, sum(total_allowance) AS amount FROM (SELECT DISTINCT * FROM allowance_line) GROUP BY 1),
decided AS (
    SELECT allowance_id, max(decided_at) FILTER (role = 'FA' AND decision = 'A') AS approved_at,
           min(decided_at) FILTER (decision = 'D') AS declined_at
    FROM approval GROUP BY 1),
known AS (
    SELECT credit_site_id, created_at, coalesce(amount, 0) AS amount, approval_status,
           CASE WHEN approval_status = 'Approved' THEN approved_at
                WHEN approval_status LIKE 'Declined%' THEN declined_at END AS left_at
    FROM allowance JOIN ({APPROVAL_STATUS_SQL}) s USING (allowance_id)
    LEFT JOIN decided USING (allowance_id) LEFT JOIN line USING (allowance_id)
    WHERE approval_status LIKE 'Pending%' OR left_at IS NOT NULL),
change AS (
    SELECT credit_site_id, month, sum(added) AS added, sum(approved) AS approved, sum(declined) AS declined FROM (
        SELECT credit_site_id, year(created_at) * 100 + month(created_at) AS month, amount AS added, 0 AS approved, 0 AS declined
        FROM known
        UNION ALL
        SELECT credit_site_id, year(left_at) * 100 + month(left_at), 0, if(approval_status = 'Approved', amount, 0),
               if(approval_status = 'Approved', 0, amount)
        FROM known WHERE left_at IS NOT NULL)
    GROUP BY ALL)
SELECT credit_site_id, month, closing - added + approved + declined AS opening, added, approved, declined, closing
FROM (SELECT *, sum(added - approved - declined) OVER (PARTITION BY credit_site_id ORDER BY month) AS closing FROM change)
"""
