"""Monthly payout: customers are named once per invoice, and repeated master rows still count as often as they match."""

from __future__ import annotations

import decimal

from rebate_analytics.plans import monthly_payout
from rebate_analytics.sources.schemas import SCHEMAS


def _inputs(spark):
    """Customer 1 is in the master twice under one name, 2 has no name, and 3 is missing; the second invoice comes twice."""
    invoice = {"site_id": 20, "budget_month": 202401, "supplier_no": "9"}
    line = {"item_id": 5, "program_id": 1, "program_sk": 1, "total_units": 2, "admin_charge": decimal.Decimal(1), "total_payout": decimal.Decimal(10)}
    customer = {"site_id": 20, "party_kind": "CU"}
    tables = {
        "customer_invoice": [{**invoice, "invoice_id": i, "payout_customer_id": of} for i, of in ((1, 1), (2, 2), (2, 2), (3, 3), (4, None))],
        "payout_line": [{**line, "payout_line_id": i, "invoice_id": i} for i in range(1, 5)] + [{**line, "payout_line_id": 5, "invoice_id": None}],
        "party": [{**customer, "party_id": 1, "name": "One"}, {**customer, "party_id": 1, "name": "One"}, {**customer, "party_id": 2}],
        "item_site": [{"item_id": 5, "site_id": 20}],
        "scan_program": [{"program_id": 1, "program_sk": 1, "pay_rate": decimal.Decimal(3)}],
        "supplier_site": []}
    return {name: spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].fieldNames()) for row in rows], SCHEMAS[name])
            for name, rows in tables.items()}


def test_repeated_and_missing_customers(spark):
    got = {(r["customer_name"], r["sum_units"], r["sum_pay_rate"], r["sum_payout"]) for r in monthly_payout.monthly_payout_frame(_inputs(spark)).collect()}
    assert got == {("One", 4, 6, 20), (None, 4, 6, 20)}


def test_customers_are_looked_up_before_lines_join(spark, monkeypatch):
    named = []

    def watched(df, dim, on, columns, **kwargs):
        if "customer_name" in columns:
            named.append(df.columns)
        return lookup(df, dim, on, columns, **kwargs)

    lookup = monthly_payout.lookup
    monkeypatch.setattr(monthly_payout, "lookup", watched)
    monthly_payout.monthly_payout_frame(_inputs(spark))
    assert len(named) == 1 and "invoice_id" in named[0] and "item_id" not in named[0]
