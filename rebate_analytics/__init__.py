"""Supplier rebate and allowance analytics on Spark.

Reports, checks and loads over scan-rebate invoices, payout lines, checks, upload
files, finance imports and case-quantity allowances. Every job is a lazy
DataFrame plan: sources are read with declared schemas, operators compose
built-in Spark expressions, and Catalyst plans the joins and aggregations.
"""

from rebate_analytics.config import RebateRules
from rebate_analytics.session import build_session, work_dir

__all__ = ["RebateRules", "build_session", "work_dir"]
