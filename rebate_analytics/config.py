"""Business rules of the reports, as configuration.

Defaults are the rules the delivered reports use. Callers can pass another
``RebateRules`` to any report, for example with other sites or supplier names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Approval roles in workflow order: sales rep, district manager, executive,
# account executive, category executive, supplier, final approval.
APPROVAL_ROLES = ("SR", "DM", "EX", "AE", "CE", "SU", "FA")

# Label shown while a role's decision is pending.
PENDING_LABELS = {
    "SR": "Pending REP/AE Approval",
    "DM": "Pending DM Approval",
    "EX": "Pending EX/CE Approval",
    "AE": "Pending REP/AE Approval",
    "CE": "Pending EX/CE Approval",
    "SU": "Pending Supplier Approval",
    "FA": "Pending Final Approval",
}


def _frozen(mapping):
    return tuple(mapping.items())


@dataclass(frozen=True)
class RebateRules:
    # Invoice status and monthly payout: sites in scope and their labels.
    report_sites: tuple = (20, 25)
    site_labels: tuple = _frozen({20: "Socal", 25: "Nocal"})
    site_label_default: str = "Unknown"
    # Customer type code -> party kind of the master that names the customer.
    customer_masters: tuple = _frozen({"CH": "CH", "CU": "CU", "CC": "CC"})
    payout_customer_kind: str = "CU"
    # Supplier numbers reported under a fixed name instead of the master name.
    virtual_suppliers: tuple = _frozen({
        "200003": "Virtual supplier 200003",
        "200009": "Virtual supplier 200009",
        "200044": "Virtual supplier 200044",
        "200999": "Virtual supplier 200999",
    })
    # Invoice and payout line status codes.
    status_labels: tuple = _frozen({"P": "Paid", "O": "Open", "F": "Finalized"})
    status_default: str = "Undefined"
    # Upload batches that count as processed.
    processed_batch_status: str = "PC"
    monthly_payout_from: int = 202201

    # Exposure report.
    program_states: tuple = (5,)
    program_statuses: tuple = ("F", "I", "P", "R", "X")
    location_labels: tuple = _frozen({0: "Statewide", 25: "N-Cal", 20: "S-Cal"})
    location_default: str = "Unknown"
    credit_site_labels: tuple = _frozen({20: "S-Cal"})
    credit_site_default: str = "N-Cal"
    split_supplier_id: int = 200017
    split_supplier_wine: str = "Supplier 200017 (Wines)"
    split_supplier_spirits: str = "Supplier 200017 (Spirits)"
    wine_category: str = "W"
    company_labels: tuple = _frozen({1: "Company 1", 2: "Company 2", 3: "Company 3",
                                     4: "Company 4", 5: "Company 5"})
    company_default: str = "Unknown"
    # The pending lines and the placeholder rows map program type SS differently.
    pending_program_types: tuple = _frozen({"CH": "Chains", "BM": "GM", "SS": "Chains"})
    scaffold_program_types: tuple = _frozen({"CH": "Chains", "BM": "GM", "SS": "GM"})
    program_type_default: str = "Unknown"
    billing_labels: tuple = _frozen({"O": "Open", "P": "Paid", "I": "In-Process"})
    billing_default: str = "Unknown"
    system_user_id: int = 1
    system_user_name: str = "system"
    rep_companies: int = 5
    scaffold_month_floor: int = 202001
    scaffold_text: str = "fill"
    scaffold_status: str = "Pending DM Approval"
    # Captions that the placeholder rows carry in the two user-name columns.
    scaffold_user_captions: tuple = ("Modified By", "Created By")
    placeholder_date: str = "1900-01-01"

    extra: dict = field(default_factory=dict, compare=False)

    def mapping(self, name: str) -> dict:
        return dict(getattr(self, name))


DEFAULT_RULES = RebateRules()
