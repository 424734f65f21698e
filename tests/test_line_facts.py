"""Payout lines with their invoices: copies are dropped, and tasks stay small."""

from __future__ import annotations

from rebate_analytics.plans.payout_checks import line_facts
from rebate_analytics.sources.schemas import SCHEMAS
from rebate_analytics.sources.tables import Tables

# Tables too large to broadcast, and small partitions that may be joined.
SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "true", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def _rows(spark, table, *rows):
    """Rows of ``table`` with the given values, and NULL elsewhere."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_lines_are_dealt_over_all_partitions(spark):
    t = Tables(spark, "")
    t.register("customer_invoice", _rows(spark, "customer_invoice", *[{"invoice_id": i, "site_id": 20} for i in range(50)]))
    lines = [{"payout_line_id": i, "invoice_id": i % 60} for i in range(240)]
    t.register("payout_line", _rows(spark, "payout_line", *lines, *lines[:30], {"payout_line_id": 999}))
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        facts = line_facts(t)
        assert facts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert sorted(r.payout_line_id for r in facts.collect()) == [i for i in range(240) if i % 60 < 50]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
