"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from rebate_analytics.plans import payout_checks, payout_trends


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_approx_customers_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r.supplier_no, r.budget_month): (r.customers, r.invoices)
             for r in payout_trends.customers_per_supplier_month(spark, data_dir).collect()}
    approx = {(r.supplier_no, r.budget_month): (r.approx_customers, r.invoices)
              for r in payout_trends.approx_customers_per_supplier_month(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, (customers, invoices) in exact.items():
        estimate, approx_invoices = approx[key]
        assert approx_invoices == invoices
        assert estimate >= 1
        assert abs(estimate - customers) <= 0.05 * customers, (key, estimate, customers)


def _exact_rank_values(values):
    values = sorted(values)
    n = len(values)
    return values, n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_approx_quantiles_within_one_percent_of_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = (payout_checks.distinct_lines(
        payout_checks.Tables(spark, data_dir).payout_line)
        .where("total_payout IS NOT NULL").select("item_id", "total_payout").collect())
    per_item = {}
    for r in lines:
        per_item.setdefault(r.item_id, []).append(r.total_payout)
    got = {r.item_id: r for r in payout_trends.approx_payout_quantiles_per_item(spark, data_dir).collect()}
    assert got.keys() == per_item.keys()
    for item, values in per_item.items():
        values, n = _exact_rank_values(values)
        row = got[item]
        assert row.lines == n
        slack = math.ceil(0.01 * n)
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            allowed = values[max(target - slack, 1) - 1:min(target + slack, n)]
            assert est in allowed, (item, q, est)
