"""Master data and code checks: names, repeated keys and unknown codes.

The masters are dirty in known ways: a supplier is spelled differently per
site, accounts appear at two sites, invoice and check numbers are reused,
upload files repeat rows and code columns carry values that the label maps
do not know. Each check is one aggregation (map-side partial) or one
existence join, and the naming lookups keep every invoice row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.config import DEFAULT_RULES, RebateRules
from rebate_analytics.functions.labels import override
from rebate_analytics.operators.lookups import lookup, supplier_text_key
from rebate_analytics.sources.tables import Tables

ACCOUNT_KINDS = ("CH", "CU", "CC")

# Values the label maps know, per table and code column.
KNOWN_CODES = {
    ("customer_invoice", "customer_type"): ("CH", "CU", "CC"),
    ("customer_invoice", "status_code"): ("P", "O", "F"),
    ("payout_line", "payout_status"): ("P", "O", "F"),
    ("upload_row", "batch_status"): ("PC", "ER", "IP"),
    ("allowance", "billing_status"): ("O", "P", "I"),
    ("allowance", "program_type"): ("CH", "BM", "SS"),
    ("approval", "decision"): ("A", "P", "D"),
}


def folded(col) -> Column:
    """Name with surrounding blanks removed and letters lower-cased (Unicode-aware)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose names differ across sites, exactly and after folding."""
    ss = Tables(spark, data_dir).supplier_site
    return (ss.groupBy("supplier_id")
            .agg(F.countDistinct("supplier_name").alias("exact_names"),
                 F.countDistinct(folded("supplier_name")).alias("folded_names"),
                 F.count(F.lit(1)).alias("sites"))
            .where(F.col("exact_names") >= 2))


def multi_site_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, chain and cc accounts listed at two or more sites, with their name variants."""
    party = Tables(spark, data_dir).party.where(F.col("party_kind").isin(*ACCOUNT_KINDS))
    return (party.groupBy("party_kind", "party_id")
            .agg(F.countDistinct("site_id").alias("sites"),
                 F.countDistinct("name").alias("names"),
                 F.countDistinct(folded("name")).alias("folded_names"))
            .where(F.col("sites") >= 2))


def reissued_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers carried by two or more invoice headers."""
    inv = Tables(spark, data_dir).customer_invoice
    return (inv.groupBy("invoice_number")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.countDistinct("invoice_suffix").alias("suffixes"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date"),
                 F.countDistinct("site_id").alias("sites"))
            .where(F.col("invoices") >= 2))


def repeated_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows that arrived two or more times with identical content."""
    up = Tables(spark, data_dir).upload_row
    return up.groupBy(*up.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def unmatched_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows whose invoice number matches no invoice header, per batch and number."""
    t = Tables(spark, data_dir)
    known = t.customer_invoice.select("invoice_number")
    rows = t.upload_row.join(known, "invoice_number", "left_anti")
    return rows.groupBy("batch_id", "invoice_number").agg(
        F.max("batch_status").alias("batch_status"), F.count(F.lit(1)).alias("rows"))


def unknown_code_values(spark: SparkSession, data_dir: str,
                        known: Mapping[tuple, tuple] = KNOWN_CODES) -> DataFrame:
    """Counts of code values outside the label maps, per table and column.

    Each table is scanned once: its code columns are unpivoted into
    (column, value) pairs, unknown values kept, and the pairs counted with a
    partial aggregation.
    """
    t = Tables(spark, data_dir)
    by_table: dict[str, list[tuple[str, tuple]]] = {}
    for (table, column), values in known.items():
        by_table.setdefault(table, []).append((column, values))
    parts = []
    for table, columns in by_table.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                   (~F.coalesce(F.col(c).isin(*vals), F.lit(False))).alias("unknown"))
                          for c, vals in columns])
        part = (t.get(table).select(F.explode(pairs).alias("p"))
                .where(F.col("p.unknown"))
                .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def customer_name_by_type(spark: SparkSession, data_dir: str,
                          rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Each invoice's customer named from the master its customer type points to.

    Known types look up the party of that kind at the invoice's site (NULL
    when missing); other types get an empty name.
    """
    t = Tables(spark, data_dir)
    masters = rules.mapping("customer_masters")
    inv = t.customer_invoice.select("invoice_id", "site_id", "customer_type", "customer_id")
    inv = inv.withColumn("_kind", F.when(F.col("customer_type").isin(*masters),
                                         override("customer_type", masters, F.lit(None))))
    named = lookup(inv, t.party, [("_kind", "party_kind"), ("site_id", "site_id"),
                                  ("customer_id", "party_id")], {"_name": "name"})
    name = F.when(F.col("_kind").isNull(), F.lit("")).otherwise(F.col("_name"))
    return named.select("invoice_id", "site_id", "customer_type", "customer_id", name.alias("customer_name"))


def supplier_display_name(spark: SparkSession, data_dir: str,
                          fixed_names: Mapping[str, str] | None = None,
                          rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Each invoice's supplier name: a fixed name for listed supplier numbers, else the site master's."""
    t = Tables(spark, data_dir)
    names = rules.mapping("virtual_suppliers") if fixed_names is None else dict(fixed_names)
    inv = t.customer_invoice.select("invoice_id", "site_id", "supplier_no")
    master = (t.supplier_site.dropDuplicates(["site_id", "supplier_id"])
              .select("site_id", supplier_text_key("supplier_id").alias("_sno"), "supplier_name"))
    named = lookup(inv, master, [("site_id", "site_id"), ("supplier_no", "_sno")], {"_master": "supplier_name"})
    return named.select("invoice_id", "site_id", "supplier_no",
                        override("supplier_no", names, F.col("_master")).alias("supplier_name"))


SUPPLIER_NAME_VARIANTS_SQL = """
SELECT supplier_id, count(DISTINCT supplier_name) AS exact_names,
       count(DISTINCT lower(trim(supplier_name))) AS folded_names, count(*) AS sites
FROM supplier_site GROUP BY supplier_id HAVING count(DISTINCT supplier_name) >= 2
"""

MULTI_SITE_ACCOUNTS_SQL = """
SELECT party_kind, party_id, count(DISTINCT site_id) AS sites, count(DISTINCT name) AS names,
       count(DISTINCT lower(trim(name))) AS folded_names
FROM party WHERE party_kind IN ('CH', 'CU', 'CC')
GROUP BY party_kind, party_id HAVING count(DISTINCT site_id) >= 2
"""

REISSUED_INVOICE_NUMBERS_SQL = """
SELECT invoice_number, count(*) AS invoices, count(DISTINCT invoice_suffix) AS suffixes,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       count(DISTINCT site_id) AS sites
FROM customer_invoice GROUP BY invoice_number HAVING count(*) >= 2
"""

REPEATED_UPLOAD_ROWS_SQL = """
SELECT batch_id, batch_status, contract_id, invoice_number, row_number, uploaded_at, count(*) AS copies
FROM upload_row GROUP BY ALL HAVING count(*) >= 2
"""

UNMATCHED_UPLOAD_ROWS_SQL = """
SELECT batch_id, invoice_number, max(batch_status COLLATE "binary") AS batch_status, count(*) AS rows
FROM upload_row u
WHERE NOT EXISTS (SELECT 1 FROM customer_invoice i WHERE i.invoice_number = u.invoice_number)
GROUP BY batch_id, invoice_number
"""

UNKNOWN_CODE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value,
       count(*) AS rows FROM {table}
       WHERE {column} IS NULL OR {column} NOT IN ({", ".join(f"'{v}'" for v in values)}) GROUP BY {column}"""
    for (table, column), values in KNOWN_CODES.items())

CUSTOMER_NAME_BY_TYPE_SQL = """
SELECT i.invoice_id, i.site_id, i.customer_type, i.customer_id,
       CASE WHEN i.customer_type IN ('CH', 'CU', 'CC') THEN p.name ELSE '' END AS customer_name
FROM customer_invoice i LEFT JOIN party p
  ON i.customer_type IN ('CH', 'CU', 'CC') AND p.party_kind = i.customer_type
 AND p.site_id = i.site_id AND p.party_id = i.customer_id
"""

SUPPLIER_DISPLAY_NAME_SQL = """
SELECT i.invoice_id, i.site_id, i.supplier_no,
       CASE i.supplier_no WHEN '200003' THEN 'Virtual supplier 200003'
                          WHEN '200009' THEN 'Virtual supplier 200009'
                          WHEN '200044' THEN 'Virtual supplier 200044'
                          WHEN '200999' THEN 'Virtual supplier 200999'
                          ELSE s.supplier_name END AS supplier_name
FROM customer_invoice i LEFT JOIN supplier_site s
  ON s.site_id = i.site_id AND CAST(s.supplier_id AS VARCHAR) = i.supplier_no
"""
