"""Tables read from folders, from catalog views, or registered frames give the same reports."""

from __future__ import annotations

import pytest

from compare import normalized
from rebate_analytics.plans import fund_balance
from rebate_analytics.sources.tables import SchemaMismatch, Tables


def _bag(df):
    return normalized([tuple(r) for r in df.collect()])


def test_registered_frame_replaces_a_table(spark, small_dir):
    t = Tables(spark, small_dir)
    erp = t.erp_import.where("import_kind = 'FUND_BAL'")
    t.register("erp_import", erp)
    assert t.erp_import.count() == erp.count()
    assert fund_balance.latest_fund_balance_frame(t.erp_import).count() == \
        fund_balance.latest_fund_balance(spark, small_dir).count()


def test_a_mistyped_column_fails_naming_table_and_column(spark, small_dir):
    t = Tables(spark, small_dir)
    bad = t.payout_line.withColumn("total_units", t.payout_line.total_units.cast("string"))
    with pytest.raises(SchemaMismatch, match="payout_line: column total_units"):
        t.register("payout_line", bad)
