"""Allowance approval workflow: status per allowance, wide decisions, cycle
times, role statistics, stale and conflicting approvals, rep assignment and
allowance line checks.

Statuses come from one partial aggregation of the approval rows per
allowance (``approval_flags``), joined to the allowance once; no query joins
the approval table seven times unless its output really is the role-by-role
product (``approval_wide``).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.config import APPROVAL_ROLES, DEFAULT_RULES, PENDING_LABELS, RebateRules
from rebate_analytics.functions.labels import choose
from rebate_analytics.functions.periods import month_key
from rebate_analytics.functions.workflow import (
    approval_flags, is_pending, status_from_flags, waiting_role_from_flags)
from rebate_analytics.operators.lookups import lookup
from rebate_analytics.sources.tables import Tables

APPROVED = "Approved"


def approval_status_frame(allowance: DataFrame, approval: DataFrame,
                          keep: list[str] | None = None) -> DataFrame:
    """One row per allowance with ``approval_status`` and ``approval_rows``.

    Approval rows are reduced per allowance before the join, so the join
    sees at most one row per allowance on each side. ``keep`` lists further
    allowance columns to carry along.
    """
    flags = approval_flags(approval, [F.count(F.lit(1)).alias("approval_rows")])
    base = allowance.select("allowance_id", *(keep or []))
    joined = base.join(flags, "allowance_id", "left")
    return joined.select(
        "allowance_id", *(keep or []),
        status_from_flags().alias("approval_status"),
        F.coalesce(F.col("approval_rows"), F.lit(0)).cast("bigint").alias("approval_rows"),
        waiting_role_from_flags().alias("_waiting_role"))


def approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One workflow status per allowance from its role-by-role decisions."""
    t = Tables(spark, data_dir)
    return approval_status_frame(t.allowance, t.approval).select(
        "allowance_id", "approval_status", "approval_rows")


def role_columns(role: str) -> list[str]:
    r = role.lower()
    return [f"{r}_decision", f"{r}_decided_at"]


def approval_wide_frame(approval: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per combination of one approval row per role, per allowance.

    Every role is a left join on ``allowance_id``; all joins share that key,
    so after the first exchange the intermediate keeps its hash partitioning
    and only each role's rows are shuffled. A role with two rows doubles the
    allowance's rows, which is the meaning of the wide form. ``ids`` gives
    the allowances to widen (default: every allowance with approval rows).
    """
    wide = ids if ids is not None else approval.select("allowance_id").distinct()
    for role in APPROVAL_ROLES:
        dec, at = role_columns(role)
        rows = approval.where(F.col("role") == F.lit(role)).select(
            "allowance_id", F.col("decision").alias(dec), F.col("decided_at").alias(at))
        wide = wide.join(rows, "allowance_id", "left")
    return wide


def approval_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role-by-role approval rows turned into wide rows per allowance."""
    approval = Tables(spark, data_dir).approval
    cols = [c for r in APPROVAL_ROLES for c in role_columns(r)]
    return approval_wide_frame(approval).select("allowance_id", *cols)


def approval_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to final approval for each finally approved allowance.

    The final approval is the latest FA approval with a time; its approver is
    the smallest id among rows tied on that time (NULL ids last), found with
    one ``max(struct)`` aggregation instead of a window.
    """
    t = Tables(spark, data_dir)
    status = approval_status_frame(t.allowance, t.approval, keep=["created_at"]) \
        .where(F.col("approval_status") == F.lit(APPROVED))
    finals = (t.approval
              .where((F.col("role") == "FA") & (F.col("decision") == "A") & F.col("decided_at").isNotNull())
              .groupBy("allowance_id")
              .agg(F.max(F.struct(F.col("decided_at"), F.col("approver_id").isNotNull(),
                                  F.expr("~approver_id"))).alias("_best")))
    joined = status.join(finals, "allowance_id", "inner")
    approved_at = F.col("_best.decided_at")
    # Times without a zone are subtracted as they are; a session's zone must not shift them.
    seconds = (approved_at - F.col("created_at")).cast("interval second").cast("decimal(20,6)")
    return joined.select(
        "allowance_id", "created_at", approved_at.alias("approved_at"),
        (seconds.cast("double") / F.lit(86400.0)).alias("cycle_days"),
        F.expr("~_best.col3").alias("final_approver"))


def decisions_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, distinct allowances approved, pending, declined or otherwise decided.

    Two partial aggregations: first per (role, allowance) with one flag per
    decision class, then per role summing the flags, so no distinct count
    multiplies the input.
    """
    t = Tables(spark, data_dir)
    rows = t.approval.join(t.allowance.select("allowance_id"), "allowance_id", "left_semi")
    d = F.col("decision")

    def has(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    per_allowance = rows.groupBy("role", "allowance_id").agg(
        has(d == "A").alias("a"), has(d == "P").alias("p"), has(d == "D").alias("d"),
        has(d.isNull() | ~d.isin("A", "P", "D")).alias("o"))
    return per_allowance.groupBy("role").agg(
        F.count(F.lit(1)).alias("allowances"),
        F.sum("a").cast("bigint").alias("approved"),
        F.sum("p").cast("bigint").alias("pending"),
        F.sum("d").cast("bigint").alias("declined"),
        F.sum("o").cast("bigint").alias("other_decision"))


def stale_pending_allowances(spark: SparkSession, data_dir: str,
                             as_of: str | datetime.datetime = "2024-12-31 00:00:00",
                             min_days: int = 90) -> DataFrame:
    """Pending allowances created at least ``min_days`` days before ``as_of``."""
    t = Tables(spark, data_dir)
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    status = approval_status_frame(t.allowance, t.approval, keep=["created_at"])
    cutoff = as_of_ts - F.make_dt_interval(F.lit(min_days))
    return (status.where(is_pending("approval_status") & (F.col("created_at") <= cutoff))
            .select("allowance_id", "approval_status", F.col("_waiting_role").alias("waiting_role"),
                    "created_at",
                    F.datediff(F.to_date(as_of_ts), F.to_date("created_at")).cast("int").alias("age_days")))


def approval_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowances per creation month and workflow status."""
    t = Tables(spark, data_dir)
    status = approval_status_frame(t.allowance, t.approval, keep=["created_at"])
    return status.groupBy(month_key("created_at").alias("created_month"), "approval_status") \
        .agg(F.count(F.lit(1)).alias("allowances"))


def approval_role_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(allowance, role) pairs with two or more approval rows.

    The list of decisions is a set of distinct codes, so it stays as small
    as the code list however many rows a pair has.
    """
    approval = Tables(spark, data_dir).approval
    grouped = approval.groupBy("allowance_id", "role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("decision").alias("_non_null"),
        F.max(F.col("decision").isNull().cast("int")).alias("_has_null"),
        F.array_sort(F.collect_set("decision")).alias("decision_list"))
    return grouped.where(F.col("rows") >= 2).select(
        "allowance_id", "role", "rows",
        (F.col("_non_null") + F.col("_has_null")).cast("bigint").alias("decisions"),
        "decision_list")


def allowances_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowances that no allowance line refers to (an anti-join)."""
    t = Tables(spark, data_dir)
    return (t.allowance.join(t.allowance_line.select("allowance_id"), "allowance_id", "left_anti")
            .select("allowance_id", "program_id", "supplier_id", "program_type", "program_status",
                    "created_at"))


def responsible_rep(rules: RebateRules = DEFAULT_RULES) -> Column:
    """``rep_id_n`` for company ``n`` in 1..``rep_companies``, else ``rep_id_1``."""
    columns = {n: f"rep_id_{n}" for n in range(1, rules.rep_companies + 1)}
    return choose("company_id", columns, "rep_id_1")


def rep_rows(party: DataFrame) -> DataFrame:
    """Distinct sales rep rows per site: (site, rep id, name, team)."""
    return (party.where(F.col("party_kind") == F.lit("REP"))
            .select("site_id", "party_id", "name", "team_number", "team_name").distinct())


def allowance_rep_assignment(spark: SparkSession, data_dir: str,
                             rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """The responsible sales rep and team of each allowance, by its company."""
    t = Tables(spark, data_dir)
    allowances = t.allowance.select("allowance_id", "company_id", "credit_site_id",
                                    responsible_rep(rules).alias("rep_id"))
    out = lookup(allowances, rep_rows(t.party), [("credit_site_id", "site_id"), ("rep_id", "party_id")],
                 {"rep_name": "name", "team_number": "team_number", "team_name": "team_name"})
    return out


def allowance_split_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct allowance lines whose company and supplier shares miss the total."""
    lines = Tables(spark, data_dir).allowance_line
    total, company, supplier = F.col("total_allowance"), F.col("company_amount"), F.col("supplier_amount")
    bad = lines.where(total.isNotNull() & company.isNotNull() & supplier.isNotNull()
                      & ((company + supplier) != total))
    return bad.distinct().select("allowance_id", "line_no", "total_allowance", "company_amount",
                                 "supplier_amount", (total - company - supplier).alias("difference"))


def pending_exposure_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowances awaiting approval and their allowance amount per company and state.

    Lines are summed per allowance before they meet the allowances, so the
    join carries one row per allowance instead of every line.
    """
    t = Tables(spark, data_dir)
    status = approval_status_frame(t.allowance, t.approval, keep=["company_id", "state_id"])
    pending = status.where(F.col("approval_status").startswith("Pending"))
    per_allowance = t.allowance_line.groupBy("allowance_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_allowance").alias("_payout"))
    joined = pending.join(per_allowance, "allowance_id", "left")
    return joined.groupBy("company_id", "state_id").agg(
        F.count(F.lit(1)).alias("pending_allowances"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("_payout").cast("decimal(28,2)").alias("pending_payout"))


_STATUS_CASE = """
CASE WHEN bool_or(role = 'FA' AND decision = 'D') THEN 'Declined by FA'
     WHEN bool_or(role = 'SU' AND decision = 'D') THEN 'Declined by SU'
     WHEN bool_or(role = 'CE' AND decision = 'D') THEN 'Declined by CE'
     WHEN bool_or(role = 'AE' AND decision = 'D') THEN 'Declined by AE'
     WHEN bool_or(role = 'EX' AND decision = 'D') THEN 'Declined by EX'
     WHEN bool_or(role = 'DM' AND decision = 'D') THEN 'Declined by DM'
     WHEN bool_or(role = 'SR' AND decision = 'D') THEN 'Declined by SR'
     WHEN bool_or(role = 'SR' AND decision = 'P') THEN 'Pending REP/AE Approval'
     WHEN bool_or(role = 'DM' AND decision = 'P') THEN 'Pending DM Approval'
     WHEN bool_or(role = 'EX' AND decision = 'P') THEN 'Pending EX/CE Approval'
     WHEN bool_or(role = 'AE' AND decision = 'P') THEN 'Pending REP/AE Approval'
     WHEN bool_or(role = 'CE' AND decision = 'P') THEN 'Pending EX/CE Approval'
     WHEN bool_or(role = 'SU' AND decision = 'P') THEN 'Pending Supplier Approval'
     WHEN bool_or(role = 'FA' AND decision = 'P') THEN 'Pending Final Approval'
     WHEN bool_or(role = 'FA' AND decision = 'A') THEN 'Approved'
     ELSE 'Unknown' END"""

# Status per allowance: approval rows grouped per allowance, rules in order.
APPROVAL_STATUS_CTE = f"""
st AS (SELECT allowance_id, {_STATUS_CASE} AS approval_status, count(*) AS approval_rows
       FROM approval GROUP BY allowance_id),
status AS (SELECT a.allowance_id, coalesce(st.approval_status, 'Unknown') AS approval_status,
                  coalesce(st.approval_rows, 0) AS approval_rows
           FROM allowance a LEFT JOIN st ON st.allowance_id = a.allowance_id)"""

APPROVAL_STATUS_SQL = f"""
WITH {APPROVAL_STATUS_CTE}
SELECT allowance_id, approval_status, CAST(approval_rows AS BIGINT) AS approval_rows FROM status
"""

# One row per combination of one approval row per role.
APPROVAL_WIDE_SQL = """
WITH ids AS (SELECT DISTINCT allowance_id FROM approval)
SELECT ids.allowance_id,
       sr.decision AS sr_decision, sr.decided_at AS sr_decided_at,
       dm.decision AS dm_decision, dm.decided_at AS dm_decided_at,
       ex.decision AS ex_decision, ex.decided_at AS ex_decided_at,
       ae.decision AS ae_decision, ae.decided_at AS ae_decided_at,
       ce.decision AS ce_decision, ce.decided_at AS ce_decided_at,
       su.decision AS su_decision, su.decided_at AS su_decided_at,
       fa.decision AS fa_decision, fa.decided_at AS fa_decided_at
FROM ids
LEFT JOIN approval sr ON sr.allowance_id = ids.allowance_id AND sr.role = 'SR'
LEFT JOIN approval dm ON dm.allowance_id = ids.allowance_id AND dm.role = 'DM'
LEFT JOIN approval ex ON ex.allowance_id = ids.allowance_id AND ex.role = 'EX'
LEFT JOIN approval ae ON ae.allowance_id = ids.allowance_id AND ae.role = 'AE'
LEFT JOIN approval ce ON ce.allowance_id = ids.allowance_id AND ce.role = 'CE'
LEFT JOIN approval su ON su.allowance_id = ids.allowance_id AND su.role = 'SU'
LEFT JOIN approval fa ON fa.allowance_id = ids.allowance_id AND fa.role = 'FA'
"""

# Latest FA approval time per approved allowance, smallest approver on ties.
APPROVAL_CYCLE_TIME_SQL = f"""
WITH {APPROVAL_STATUS_CTE},
fa AS (SELECT allowance_id, decided_at, approver_id,
              row_number() OVER (PARTITION BY allowance_id
                                 ORDER BY decided_at DESC, approver_id ASC NULLS LAST) AS rn
       FROM approval WHERE role = 'FA' AND decision = 'A' AND decided_at IS NOT NULL)
SELECT a.allowance_id, a.created_at, fa.decided_at AS approved_at,
       CAST(epoch_us(fa.decided_at) - epoch_us(a.created_at) AS DOUBLE) / 86400e6 AS cycle_days,
       fa.approver_id AS final_approver
FROM allowance a JOIN status s ON s.allowance_id = a.allowance_id
JOIN fa ON fa.allowance_id = a.allowance_id AND fa.rn = 1
WHERE s.approval_status = 'Approved'
"""

# Distinct allowances per role and decision class.
DECISIONS_BY_ROLE_SQL = """
WITH r AS (SELECT * FROM approval WHERE allowance_id IN (SELECT allowance_id FROM allowance))
SELECT role, count(DISTINCT allowance_id) AS allowances,
       count(DISTINCT CASE WHEN decision = 'A' THEN allowance_id END) AS approved,
       count(DISTINCT CASE WHEN decision = 'P' THEN allowance_id END) AS pending,
       count(DISTINCT CASE WHEN decision = 'D' THEN allowance_id END) AS declined,
       count(DISTINCT CASE WHEN decision IS NULL OR decision NOT IN ('A', 'P', 'D')
                           THEN allowance_id END) AS other_decision
FROM r GROUP BY role
"""

# Pending allowances created at least 90 days before 2024-12-31.
STALE_PENDING_ALLOWANCES_SQL = f"""
WITH {APPROVAL_STATUS_CTE},
w AS (SELECT allowance_id,
             CASE WHEN bool_or(role = 'SR' AND decision = 'P') THEN 'SR'
                  WHEN bool_or(role = 'DM' AND decision = 'P') THEN 'DM'
                  WHEN bool_or(role = 'EX' AND decision = 'P') THEN 'EX'
                  WHEN bool_or(role = 'AE' AND decision = 'P') THEN 'AE'
                  WHEN bool_or(role = 'CE' AND decision = 'P') THEN 'CE'
                  WHEN bool_or(role = 'SU' AND decision = 'P') THEN 'SU'
                  WHEN bool_or(role = 'FA' AND decision = 'P') THEN 'FA' END AS waiting_role
      FROM approval GROUP BY allowance_id)
SELECT a.allowance_id, s.approval_status, w.waiting_role, a.created_at,
       CAST(date_diff('day', CAST(a.created_at AS DATE), DATE '2024-12-31') AS INTEGER) AS age_days
FROM allowance a JOIN status s ON s.allowance_id = a.allowance_id
LEFT JOIN w ON w.allowance_id = a.allowance_id
WHERE s.approval_status ILIKE '%pending%'
  AND a.created_at <= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY
"""

APPROVAL_STATUS_BY_MONTH_SQL = f"""
WITH {APPROVAL_STATUS_CTE}
SELECT CAST(year(a.created_at) * 100 + month(a.created_at) AS INTEGER) AS created_month,
       s.approval_status, count(*) AS allowances
FROM allowance a JOIN status s ON s.allowance_id = a.allowance_id
GROUP BY 1, 2
"""

APPROVAL_ROLE_CONFLICTS_SQL = """
SELECT allowance_id, role, count(*) AS rows,
       count(DISTINCT decision) + max(CASE WHEN decision IS NULL THEN 1 ELSE 0 END) AS decisions,
       coalesce(list_sort(list(DISTINCT decision) FILTER (WHERE decision IS NOT NULL)), []) AS decision_list
FROM approval GROUP BY allowance_id, role HAVING count(*) >= 2
"""

ALLOWANCES_WITHOUT_LINES_SQL = """
SELECT allowance_id, program_id, supplier_id, program_type, program_status, created_at
FROM allowance a WHERE NOT EXISTS (SELECT 1 FROM allowance_line l WHERE l.allowance_id = a.allowance_id)
"""

ALLOWANCE_REP_ASSIGNMENT_SQL = """
WITH reps AS (SELECT DISTINCT site_id, party_id, name, team_number, team_name FROM party WHERE party_kind = 'REP'),
a AS (SELECT allowance_id, company_id, credit_site_id,
             CASE company_id WHEN 1 THEN rep_id_1 WHEN 2 THEN rep_id_2 WHEN 3 THEN rep_id_3
                             WHEN 4 THEN rep_id_4 WHEN 5 THEN rep_id_5 ELSE rep_id_1 END AS rep_id
      FROM allowance)
SELECT a.allowance_id, a.company_id, a.credit_site_id, a.rep_id, r.name AS rep_name, r.team_number, r.team_name
FROM a LEFT JOIN reps r ON r.site_id = a.credit_site_id AND r.party_id = a.rep_id
"""

ALLOWANCE_SPLIT_MISMATCH_SQL = """
SELECT allowance_id, line_no, total_allowance, company_amount, supplier_amount,
       CAST(total_allowance - company_amount - supplier_amount AS DECIMAL(20,2)) AS difference
FROM (SELECT DISTINCT * FROM allowance_line)
WHERE total_allowance IS NOT NULL AND company_amount IS NOT NULL AND supplier_amount IS NOT NULL
  AND company_amount + supplier_amount <> total_allowance
"""

PENDING_EXPOSURE_BY_COMPANY_SQL = f"""
WITH {APPROVAL_STATUS_CTE}
SELECT a.company_id, a.state_id, count(DISTINCT a.allowance_id) AS pending_allowances,
       count(l.allowance_id) AS lines, CAST(sum(l.total_allowance) AS DECIMAL(28,2)) AS pending_payout
FROM allowance a JOIN status s ON s.allowance_id = a.allowance_id
LEFT JOIN allowance_line l ON l.allowance_id = a.allowance_id
WHERE s.approval_status LIKE 'Pending%'
GROUP BY a.company_id, a.state_id
"""
