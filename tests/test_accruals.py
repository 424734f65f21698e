"""The estimate of late payout against a plain loop over the lines, and against figures worked out by hand."""

from __future__ import annotations

import datetime
import decimal
from collections import defaultdict

import pytest

from compare import duck
from rebate_analytics.plans import accruals
from rebate_analytics.sources.schemas import SCHEMAS


def _months(key: int) -> int:
    return key // 100 * 12 + key % 100


def _estimate(lines: list[tuple], as_of: int) -> dict:
    """``lines``: budget month, month loaded and payout."""
    payout = defaultdict(lambda: defaultdict(float))
    for month, loaded, amount in lines:
        if month <= as_of and loaded <= as_of:
            payout[month][max(0, _months(loaded) - _months(month))] += float(amount or 0)
    until = lambda month, age: sum(v for a, v in payout[month].items() if a <= age)

    def factor(age: int) -> float:
        old = [m for m in payout if _months(as_of) - _months(m) >= age + 1]
        base = sum(until(m, age) for m in old)
        return sum(until(m, age + 1) for m in old) / base if base else 1.0

    oldest = max((_months(as_of) - _months(m) for m in payout), default=0)
    out = {}
    for month in payout:
        age, completion = _months(as_of) - _months(month), 1.0
        for a in range(age, oldest + 1):
            completion *= factor(a)
        out[month] = (age, until(month, age), completion)
    return out


@pytest.mark.parametrize("as_of", [202412, 202203])
def test_estimate_equals_a_plain_loop(spark, odd_dir, as_of):
    _, lines = duck(odd_dir, """
        SELECT budget_month, year(loaded_at) * 100 + month(loaded_at), total_payout
        FROM (SELECT DISTINCT * FROM payout_line) JOIN customer_invoice USING (invoice_id)""")
    want = _estimate(lines, as_of)
    got = {r.budget_month: r for r in accruals.late_payout_estimate(spark, odd_dir, as_of).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for month, (age, loaded, completion) in want.items():
        row = got[month]
        assert row.age == age
        assert [float(row.loaded_payout), row.completion, row.expected_payout] == pytest.approx(
            [loaded, completion, loaded * completion])


def test_estimate_by_hand(spark, tmp_path):
    def line(line_id, invoice, payout, year, month):
        return (line_id, invoice, None, 1, 1, 1, 1, decimal.Decimal(1), decimal.Decimal(0), decimal.Decimal(payout), "O",
                datetime.datetime(year, month, 3))

    rows = [line(1, 1, 100, 2024, 10), line(1, 1, 100, 2024, 10), line(2, 1, 50, 2024, 11), line(3, 2, 80, 2024, 12),
            line(4, 2, 999, 2025, 1)]
    spark.createDataFrame(rows, SCHEMAS["payout_line"]).write.parquet(str(tmp_path / "payout_line.parquet"))
    names = SCHEMAS["customer_invoice"].fieldNames()
    invoices = [tuple({"invoice_id": i, "budget_month": m}.get(n) for n in names) for i, m in ((1, 202410), (2, 202412))]
    spark.createDataFrame(invoices, SCHEMAS["customer_invoice"]).write.parquet(str(tmp_path / "customer_invoice.parquet"))
    got = sorted(map(tuple, accruals.late_payout_estimate(spark, str(tmp_path)).collect()))
    # October grew from 100 to 150 in its first month and stayed there; December is expected to do the same.
    assert got == [(202410, 2, decimal.Decimal("150.00"), 1.0, 150.0), (202412, 0, decimal.Decimal("80.00"), 1.5, 120.0)]
