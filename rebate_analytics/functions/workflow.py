"""Approval workflow: one status per allowance from role-by-role decisions.

Decisions are reduced per allowance with one partial aggregation (flags per
role), so the status never needs the seven role joins and a hot allowance with
many approval rows is combined map-side before any shuffle.

Rules, first match wins (roles in ``APPROVAL_ROLES`` order):

1. any ``D``: ``Declined by <role>`` naming the last declining role;
2. any ``P``: the label of the first pending role;
3. a final-approval (``FA``) ``A``: ``Approved``;
4. otherwise ``Unknown``.

Codes compare exactly, so lower case and NULL decisions count as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebate_analytics.config import APPROVAL_ROLES, PENDING_LABELS

FINAL_ROLE = "FA"


def _flag_name(role: str, decision: str) -> str:
    return f"_{role.lower()}_{decision.lower()}"


def decision_flags(role="role", decision="decision") -> list[Column]:
    """Aggregate expressions: per role, whether it has a D, P or A row."""
    role_c, dec_c = F.col(role), F.col(decision)
    flags = []
    for r in APPROVAL_ROLES:
        for d in ("D", "P"):
            flags.append(F.max(F.when((role_c == r) & (dec_c == d), F.lit(True))
                               .otherwise(F.lit(False))).alias(_flag_name(r, d)))
    flags.append(F.max(F.when((role_c == FINAL_ROLE) & (dec_c == "A"), F.lit(True))
                       .otherwise(F.lit(False))).alias(_flag_name(FINAL_ROLE, "A")))
    return flags


def flag_columns() -> list[str]:
    names = [_flag_name(r, d) for r in APPROVAL_ROLES for d in ("D", "P")]
    return names + [_flag_name(FINAL_ROLE, "A")]


def status_from_flags() -> Column:
    """Status label from the flag columns made by ``decision_flags``.

    Missing flags (an allowance without approval rows) count as false.
    """
    def flag(r, d):
        return F.coalesce(F.col(_flag_name(r, d)), F.lit(False))

    expr = None
    for r in reversed(APPROVAL_ROLES):
        cond, label = flag(r, "D"), F.lit(f"Declined by {r}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    for r in APPROVAL_ROLES:
        expr = expr.when(flag(r, "P"), F.lit(PENDING_LABELS[r]))
    expr = expr.when(flag(FINAL_ROLE, "A"), F.lit("Approved"))
    return expr.otherwise(F.lit("Unknown"))


def waiting_role_from_flags() -> Column:
    """First role in workflow order with a pending (``P``) row, else NULL."""
    expr = None
    for r in APPROVAL_ROLES:
        cond = F.coalesce(F.col(_flag_name(r, "P")), F.lit(False))
        expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    return expr


def approval_flags(approval: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per ``allowance_id`` of ``approval`` with the decision flags."""
    return approval.groupBy("allowance_id").agg(*decision_flags(), *(extra_aggs or []))


def is_pending(status) -> Column:
    """The exposure reports' test: the status contains 'pending' in any case."""
    status = F.col(status) if isinstance(status, str) else status
    return status.ilike("%pending%")
