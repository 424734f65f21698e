"""Reports over a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rebate_analytics.operators.lookups import lookup
from rebate_analytics.plans import approvals, fund_balance, monthly_payout, payout_checks, payout_trends
from rebate_analytics.sources.schemas import SCHEMAS
from rebate_analytics.sources.tables import Tables

DAY = datetime.datetime(2024, 3, 1)


def table(spark, name: str, *rows: dict):
    """A raw table with the given values; everything else is null."""
    fields = SCHEMAS[name].fields
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], SCHEMAS[name])


def test_repeated_payment_references(spark):
    ref = lambda i, invoice, kind="PAY_REF": dict(import_id=i, import_kind=kind, ref_invoice=invoice, created_at=DAY + datetime.timedelta(i))
    rows = table(spark, "erp_import", ref(4, "B"), ref(1, "B"), ref(2, "A"), ref(3, None), ref(5, None), ref(6, "A", "FUND_BAL"), ref(7, "B "))
    assert [r["import_id"] for r in fund_balance.duplicate_payment_refs_frame(rows).collect()] == [1, 4]


def test_payout_type(spark, small_dir):
    assert dict(monthly_payout.monthly_payout(spark, small_dir).dtypes)["sum_payout"] == "decimal(28,2)"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_cycle_time_does_not_depend_on_the_session_zone(spark, small_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = approvals.approval_cycle_time(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows and all(
        abs((r["approved_at"] - r["created_at"]).total_seconds() / 86400 - r["cycle_days"]) < 1e-9 for r in rows)


def test_checks_without_a_date_and_groups_without_customers(spark):
    tables = Tables(spark, "unused")
    check = dict(ledger_id=1, check_amount=Decimal("5.00"))
    tables.register("account_ledger", table(spark, "account_ledger", check, {**check, "ledger_id": 2, "check_date": datetime.date(2024, 3, 1)}))
    tables.register("payout_line", table(spark, "payout_line", dict(payout_line_id=1, ledger_id=1, total_payout=Decimal("3.00")),
                                         dict(payout_line_id=2, total_payout=Decimal("9.00"))))
    found = payout_checks.uncleared_payout(tables).select("check_month", "checks", "lines").collect()
    assert {tuple(r) for r in found} == {(None, 1, 1), (202403, 1, 0)}
    invoices = table(spark, "customer_invoice", dict(invoice_id=1, supplier_no="7", budget_month=202403))
    assert payout_trends.approx_customers(invoices).first()["approx_customers"] == 1


def test_lookup_of_rows_that_mostly_lack_the_key(spark):
    df = spark.createDataFrame([(i, 5 if i % 10 == 0 else None) for i in range(2000)], "id long, key long")
    master = spark.createDataFrame([(5, "five"), (None, "none")], "key long, name string")
    found = lookup(df.hint("merge"), master, ["key"], {"name": "name"}, spread_nulls_by=["id"])
    assert {r["id"] for r in found.where("name = 'five'").collect()} == set(range(0, 2000, 10))
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) < 1000
