"""Suppliers and payment references that likely mean the same despite how they are spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.operators.groups import connected_groups
from rebate_analytics.operators.history import one_row_per_key
from rebate_analytics.operators.lookups import has_key
from rebate_analytics.operators.spelling import alike_pairs, one_error_pairs
from rebate_analytics.plans.fund_balance import pay_ref_rows
from rebate_analytics.sources.tables import Tables

# One error is allowed for so many characters of the longer name.
CHARACTERS_PER_ERROR = 5


def compared_form(name: str) -> Column:
    """A name in lower case, without white space around it and with single blanks inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def identity_groups(named: DataFrame) -> DataFrame:
    """Group the names in ``named`` (``supplier_name``, ``supplier_id``) that are alike, or joined by a chain of alike names."""
    named = named.withColumn("form", compared_form("supplier_name")).where("form != ''").distinct().checkpoint()
    groups = connected_groups(alike_pairs(named, "form", CHARACTERS_PER_ERROR)).withColumnRenamed("node", "form")
    grouped = named.join(groups, "form", "left").withColumn("group_name", F.coalesce("root", "form"))
    sizes = grouped.groupBy("group_name").agg(F.countDistinct("supplier_name").alias("names"),
                                              F.countDistinct("supplier_id").alias("supplier_ids"))
    return grouped.select("supplier_name", "group_name").distinct().join(sizes, "group_name").select(
        "supplier_name", "group_name", "names", "supplier_ids")


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier name of the site masters and finance imports with the group of names that likely mean one supplier.

    Ids play no part in the grouping: a group with several ``supplier_ids`` may be one supplier kept twice.
    """
    t = Tables(spark, data_dir)
    return identity_groups(t.supplier_site.select("supplier_name", "supplier_id")
                           .unionByName(t.erp_import.select("supplier_name", "supplier_id")))


def mistyped_payment_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported payment references one typing error apart that carry the same amount, and which of them are invoices.

    Such a payment may have been booked twice, once under a mistyped number.
    """
    t = Tables(spark, data_dir)
    rows = (one_row_per_key(pay_ref_rows(t.erp_import), ["import_id"])
            .groupBy(F.rtrim("ref_invoice").alias("ref"), "amount").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    pairs = one_error_pairs(rows, "ref", ["amount"])
    numbers = t.customer_invoice.select(F.rtrim("invoice_number").alias("invoice_number"))
    for side, names in (("a", ("rows", "is_invoice")), ("b", ("other_rows", "other_is_invoice"))):
        pairs = pairs.join(rows.select(F.col("ref").alias(side), "amount", F.col("rows").alias(names[0])), [side, "amount"])
        pairs = has_key(pairs, numbers, [(side, "invoice_number")], names[1])
    return pairs.select(F.col("a").alias("ref_invoice"), F.col("b").alias("other_ref"), "amount", "rows", "other_rows",
                        "is_invoice", "other_is_invoice")


# Every two references with one amount and an edit distance of 1.
MISTYPED_PAYMENT_REFS_SQL = """
WITH refs AS (
    SELECT rtrim(ref_invoice, ' ') AS ref, amount, count(*) AS n
    FROM (SELECT DISTINCT * FROM erp_import WHERE import_kind = 'PAY_REF')
    WHERE rtrim(ref_invoice, ' ') <> '' GROUP BY 1, 2),
number AS (SELECT DISTINCT rtrim(invoice_number, ' ') AS number FROM customer_invoice)
SELECT a.ref AS ref_invoice, b.ref AS other_ref, a.amount, a.n AS rows, b.n AS other_rows,
       a.ref IN (SELECT number FROM number) AS is_invoice, b.ref IN (SELECT number FROM number) AS other_is_invoice
FROM refs a JOIN refs b ON a.amount = b.amount AND a.ref < b.ref
WHERE levenshtein(a.ref, b.ref) = 1
"""
