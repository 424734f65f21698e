"""Column expressions: label decoding, period arithmetic, approval workflow."""

from rebate_analytics.functions.labels import choose, decode, override, split_label
from rebate_analytics.functions.periods import (
    fiscal_year, fixed_char, month_key, month_sequence, month_start,
    month_text_of_day_key, years_back)
from rebate_analytics.functions.workflow import (
    approval_flags, decision_flags, is_pending, status_from_flags, waiting_role_from_flags)

__all__ = [
    "approval_flags", "choose", "decision_flags", "decode", "fiscal_year", "fixed_char",
    "is_pending", "month_key", "month_sequence", "month_start",
    "month_text_of_day_key", "override", "split_label", "status_from_flags",
    "waiting_role_from_flags", "years_back",
]
