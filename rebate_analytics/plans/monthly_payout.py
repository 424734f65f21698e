"""Monthly payout: units, program rate and payout per contract, site, supplier,
item, payout customer and budget month, with supplier fiscal-year labels.

Plan shape: the payout customer depends on the invoice alone, so invoices get
its name before their lines join. Facts (payout lines of invoices at the report
sites from a first month on) are then reduced by a partial aggregation on the
keys the other lookups use (site, month, customer name, item, program version,
supplier number and the admin amount). Those dimension joins run on that much
smaller intermediate instead of on every line, and a second aggregation produces the
report's groups. Sums stay exact: units and payout add up across the two
steps, and the program pay rate is counted once per fact by multiplying it
with the number of facts behind each partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebate_analytics.config import DEFAULT_RULES, RebateRules
from rebate_analytics.functions.periods import fiscal_year, month_key
from rebate_analytics.operators.lookups import lookup, supplier_text_key
from rebate_analytics.sources.tables import Tables

MONTHLY_PAYOUT_KEYS = [
    "contract_info", "site_id", "program_description", "supplier_id", "supplier_name", "item_id",
    "item_description", "size", "brand", "admin_amount", "customer_name", "account_type",
    "budget_month", "start_date", "end_date", "fiscal_month", "fiscal_from", "fiscal_to",
]
MONTHLY_PAYOUT_COLUMNS = [
    "contract_info", "site_id", "program_description", "supplier_id", "supplier_name", "item_id",
    "item_description", "size", "brand", "sum_units", "sum_pay_rate", "admin_amount", "sum_payout",
    "customer_name", "account_type", "budget_month", "start_date", "end_date", "fiscal_month",
    "fiscal_from", "fiscal_to",
]


def monthly_payout_frame(t, month_from: int = DEFAULT_RULES.monthly_payout_from,
                         rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """The monthly payout report over DataFrames ``t[name]``."""
    invoices = (t["customer_invoice"]
                .where(F.col("site_id").isin(list(rules.report_sites))
                       & (F.col("budget_month") >= F.lit(month_from)))
                .select("invoice_id", "site_id", "budget_month", "payout_customer_id", "supplier_no"))
    invoices = lookup(invoices, t["party"], [("site_id", "site_id"), ("payout_customer_id", "party_id")],
                      {"customer_name": "name"}, how="inner",
                      dim_filter=F.col("party_kind") == F.lit(rules.payout_customer_kind))
    lines = t["payout_line"].select("invoice_id", "item_id", "program_id", "program_sk",
                                    "total_units", "admin_charge", "total_payout")
    facts = invoices.join(lines, "invoice_id", "inner").withColumn(
        "admin_amount", F.col("total_units") * F.col("admin_charge"))
    partial_keys = ["site_id", "budget_month", "customer_name", "item_id", "program_id",
                    "program_sk", "supplier_no", "admin_amount"]
    partial = facts.groupBy(*partial_keys).agg(
        F.sum("total_units").alias("units"),
        F.sum("total_payout").alias("payout"),
        F.count(F.lit(1)).alias("facts"))

    partial = lookup(partial, t["item_site"], [("site_id", "site_id"), ("item_id", "item_id")],
                     {"item_description": "description", "size": "size", "brand": "brand_name"},
                     how="inner")
    partial = lookup(partial, t["scan_program"], ["program_id", "program_sk"],
                     {"contract_info": "contract_info", "program_description": "description",
                      "program_pay_rate": "pay_rate", "account_type": "account_type",
                      "start_date": "start_date", "end_date": "end_date"})
    suppliers = t["supplier_site"].withColumn("_supplier_text", supplier_text_key("supplier_id"))
    partial = lookup(partial, suppliers, [("site_id", "site_id"), ("supplier_no", "_supplier_text")],
                     {"supplier_id": "supplier_id", "supplier_name": "supplier_name",
                      "fiscal_month": "fiscal_month", "fiscal_from": "fiscal_from",
                      "fiscal_to": "fiscal_to"})
    grouped = partial.groupBy(*MONTHLY_PAYOUT_KEYS).agg(
        F.sum("units").alias("sum_units"),
        F.sum(F.col("program_pay_rate") * F.col("facts")).alias("_rate_total"),
        F.sum("payout").cast("decimal(28,2)").alias("sum_payout"))
    return grouped.select(
        *[F.col(c) if c != "sum_pay_rate" else F.col("_rate_total").cast("decimal(19,4)").alias(c)
          for c in MONTHLY_PAYOUT_COLUMNS])


def with_fiscal_year(report: DataFrame, prior_label: str = "calendar") -> DataFrame:
    """Add ``fiscal_year``: the supplier fiscal year holding each budget month."""
    return report.withColumn("fiscal_year", fiscal_year("budget_month", "fiscal_from", "fiscal_to",
                                                        prior_label=prior_label))


MONTHLY_INPUTS = ["customer_invoice", "payout_line", "party", "item_site", "scan_program",
                  "supplier_site"]


def _inputs(spark, data_dir):
    tables = Tables(spark, data_dir)
    return {n: tables.get(n) for n in MONTHLY_INPUTS}


def monthly_payout(spark: SparkSession, data_dir: str,
                   month_from: int = DEFAULT_RULES.monthly_payout_from,
                   rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Units, program rate and payout per contract, site, supplier, item, customer and month."""
    return monthly_payout_frame(_inputs(spark, data_dir), month_from, rules)


def monthly_payout_fiscal(spark: SparkSession, data_dir: str,
                          month_from: int = DEFAULT_RULES.monthly_payout_from,
                          rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Monthly payout labelled with the supplier fiscal year, as the delivered report does.

    Earlier windows are labelled with the month's calendar year.
    """
    return with_fiscal_year(monthly_payout_frame(_inputs(spark, data_dir), month_from, rules))


def monthly_payout_fiscal_end_year(spark: SparkSession, data_dir: str,
                                   month_from: int = DEFAULT_RULES.monthly_payout_from,
                                   rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Monthly payout labelled with the fiscal end year of every window, counted consistently."""
    return with_fiscal_year(monthly_payout_frame(_inputs(spark, data_dir), month_from, rules),
                            prior_label="fiscal")


def supplier_fiscal_windows(spark: SparkSession, data_dir: str, lookback: int = 3) -> DataFrame:
    """Each supplier's current fiscal window and the ``lookback`` before it, as month ranges."""
    suppliers = Tables(spark, data_dir).supplier_site.where(
        F.col("fiscal_from").isNotNull() & F.col("fiscal_to").isNotNull())
    shifted = suppliers.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
    return shifted.select(
        "supplier_id", "site_id", F.col("offset").cast("int").alias("offset"),
        (month_key("fiscal_from") - F.col("offset") * 100).cast("int").alias("from_month"),
        (month_key("fiscal_to") - F.col("offset") * 100).cast("int").alias("to_month"),
        (F.year("fiscal_to") - F.col("offset")).cast("int").alias("end_year"))


def payout_by_supplier_fiscal_year(spark: SparkSession, data_dir: str,
                                   month_from: int = DEFAULT_RULES.monthly_payout_from,
                                   rules: RebateRules = DEFAULT_RULES) -> DataFrame:
    """Total payout and units per supplier and fiscal year label."""
    fiscal = monthly_payout_fiscal(spark, data_dir, month_from, rules).where(F.col("fiscal_year") != "")
    return fiscal.groupBy("supplier_id", "fiscal_year").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.sum("sum_units").alias("sum_units"),
        F.sum("sum_payout").cast("decimal(38,2)").alias("sum_payout"),
        F.count_distinct("budget_month").alias("months"))


_MONTHLY_PAYOUT_SELECT = """
SELECT sp.contract_info, ci.site_id, sp.description AS program_description,
       su.supplier_id, su.supplier_name, pl.item_id, im.description AS item_description,
       im.size, im.brand_name AS brand,
       CAST(sum(pl.total_units) AS BIGINT) AS sum_units,
       CAST(sum(sp.pay_rate) AS DECIMAL(19,4)) AS sum_pay_rate,
       CAST(pl.total_units * pl.admin_charge AS DECIMAL(20,4)) AS admin_amount,
       CAST(sum(pl.total_payout) AS DECIMAL(28,2)) AS sum_payout,
       cu.name AS customer_name, sp.account_type, ci.budget_month, sp.start_date, sp.end_date,
       su.fiscal_month, su.fiscal_from, su.fiscal_to
FROM payout_line pl
JOIN customer_invoice ci ON ci.invoice_id = pl.invoice_id
LEFT JOIN scan_program sp ON sp.program_id = pl.program_id AND sp.program_sk = pl.program_sk
JOIN party cu ON cu.party_kind = 'CU' AND cu.site_id = ci.site_id AND cu.party_id = ci.payout_customer_id
JOIN item_site im ON im.site_id = ci.site_id AND im.item_id = pl.item_id
LEFT JOIN supplier_site su ON su.site_id = ci.site_id AND CAST(su.supplier_id AS VARCHAR) = ci.supplier_no
WHERE ci.site_id IN (20, 25) AND ci.budget_month >= 202201
GROUP BY sp.contract_info, ci.site_id, sp.description, su.supplier_id, su.supplier_name, pl.item_id,
         im.description, im.size, im.brand_name, CAST(pl.total_units * pl.admin_charge AS DECIMAL(20,4)),
         cu.name, sp.account_type, ci.budget_month, sp.start_date, sp.end_date,
         su.fiscal_month, su.fiscal_from, su.fiscal_to
"""

# Monthly payout from 202201 in plain join form, one aggregation over every fact.
MONTHLY_PAYOUT_SQL = _MONTHLY_PAYOUT_SELECT


def _fiscal_sql(prior: str) -> str:
    return f"""
WITH r AS ({_MONTHLY_PAYOUT_SELECT}),
w AS (SELECT r.*, year(fiscal_from) * 100 + month(fiscal_from) AS lo,
             year(fiscal_to) * 100 + month(fiscal_to) AS hi FROM r)
SELECT contract_info, site_id, program_description, supplier_id, supplier_name, item_id,
       item_description, size, brand, sum_units, sum_pay_rate, admin_amount, sum_payout,
       customer_name, account_type, budget_month, start_date, end_date, fiscal_month,
       fiscal_from, fiscal_to,
       CASE WHEN budget_month BETWEEN lo AND hi THEN CAST(year(fiscal_to) AS VARCHAR)
            WHEN budget_month BETWEEN lo - 100 AND hi - 100 THEN {prior.format(k=1)}
            WHEN budget_month BETWEEN lo - 200 AND hi - 200 THEN {prior.format(k=2)}
            WHEN budget_month BETWEEN lo - 300 AND hi - 300 THEN {prior.format(k=3)}
            ELSE '' END AS fiscal_year
FROM w
"""


# Fiscal labels as delivered: earlier windows carry the month's calendar year.
MONTHLY_PAYOUT_FISCAL_SQL = _fiscal_sql("substr(CAST(budget_month AS VARCHAR), 1, 4)")
# Fiscal labels counted consistently: earlier windows carry the end year minus k.
MONTHLY_PAYOUT_FISCAL_END_YEAR_SQL = _fiscal_sql("CAST(year(fiscal_to) - {k} AS VARCHAR)")

# Fiscal windows per supplier and site, k = 0..3 years back.
SUPPLIER_FISCAL_WINDOWS_SQL = """
SELECT s.supplier_id, s.site_id, CAST(k AS INTEGER) AS "offset",
       CAST(year(fiscal_from) * 100 + month(fiscal_from) - 100 * k AS INTEGER) AS from_month,
       CAST(year(fiscal_to) * 100 + month(fiscal_to) - 100 * k AS INTEGER) AS to_month,
       CAST(year(fiscal_to) - k AS INTEGER) AS end_year
FROM supplier_site s, range(0, 4) AS t(k)
WHERE fiscal_from IS NOT NULL AND fiscal_to IS NOT NULL
"""

# Payout and units per supplier and fiscal year label.
PAYOUT_BY_SUPPLIER_FISCAL_YEAR_SQL = f"""
WITH f AS ({MONTHLY_PAYOUT_FISCAL_SQL})
SELECT supplier_id, fiscal_year, max(supplier_name) AS supplier_name,
       CAST(sum(sum_units) AS BIGINT) AS sum_units, CAST(sum(sum_payout) AS DECIMAL(38,2)) AS sum_payout,
       count(DISTINCT budget_month) AS months
FROM f WHERE fiscal_year <> ''
GROUP BY supplier_id, fiscal_year
"""
