"""The workflow status of every combination of decisions: seven roles, each approving, pending, declining or absent."""

from __future__ import annotations

from itertools import product

from rebate_analytics.plans.approvals import approval_status_frame

# In order of the workflow: what is shown while the role's decision is pending.
WAITING = {
    "SR": "Pending REP/AE Approval", "DM": "Pending DM Approval", "EX": "Pending EX/CE Approval",
    "AE": "Pending REP/AE Approval", "CE": "Pending EX/CE Approval", "SU": "Pending Supplier Approval",
    "FA": "Pending Final Approval",
}


def _status(decisions: dict[str, str]) -> str:
    declined = [role for role in WAITING if decisions.get(role) == "D"]
    pending = [role for role in WAITING if decisions.get(role) == "P"]
    if declined:
        return f"Declined by {declined[-1]}"
    if pending:
        return WAITING[pending[0]]
    return "Approved" if decisions.get("FA") == "A" else "Unknown"


def test_status_of_every_combination(spark):
    combinations = [{r: d for r, d in zip(WAITING, chosen) if d} for chosen in product(["A", "P", "D", None], repeat=7)]
    rows = [(i, role, decision, None) for i, chosen in enumerate(combinations) for role, decision in chosen.items()]
    approval = spark.createDataFrame(rows, "allowance_id bigint, role string, decision string, decided_at timestamp_ntz")
    allowance = spark.range(len(combinations)).withColumnRenamed("id", "allowance_id")
    found = {r.allowance_id: r for r in approval_status_frame(allowance, approval).collect()}
    assert len(found) == 4 ** 7
    for i, chosen in enumerate(combinations):
        assert (found[i].approval_status, found[i].approval_rows) == (_status(chosen), len(chosen)), chosen
