"""The warehouse build: dimensions by key, lines without an invoice, reruns and grown input."""

from __future__ import annotations

from rebate_analytics.plans import warehouse
from rebate_analytics.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_build_again_and_with_more_invoices(spark, odd_dir, tmp_path):
    target = str(tmp_path)
    t = Tables(spark, odd_dir)
    t.register("customer_invoice", t.customer_invoice.where("invoice_id % 2 = 0"))
    first = _rows(warehouse.build_payout_warehouse(t, target))
    assert _rows(warehouse.build_payout_warehouse(t, target)) == first
    for name, (source, key) in warehouse.dimensions(t).items():
        stored = spark.read.parquet(f"{target}/{name}")
        assert stored.count() == stored.select(*key).distinct().count() == source.select(*key).distinct().count() > 0
    whole = Tables(spark, odd_dir)
    facts = warehouse.build_payout_warehouse(whole, target)
    assert len(first) < facts.count()
    apart = spark.read.parquet(f"{target}/payout_without_invoice")
    assert apart.join(whole.customer_invoice, "invoice_id").count() == 0
    assert facts.count() + apart.count() == whole.payout_line.select("payout_line_id").distinct().count()
