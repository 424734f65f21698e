"""Declared schemas of the raw tables.

Every job reads its inputs with these schemas. A file that lacks a declared
column, or stores it with another type, is rejected before any work starts;
extra columns are allowed and ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "supplier_site": _schema(
        ("supplier_id", _B), ("site_id", _I), ("supplier_name", _S), ("fiscal_month", _I),
        ("fiscal_from", _D), ("fiscal_to", _D), ("updated_at", _TS)),
    "party": _schema(
        ("party_id", _B), ("party_kind", _S), ("site_id", _I), ("name", _S),
        ("team_number", _I), ("team_name", _S), ("updated_at", _TS)),
    "item_site": _schema(
        ("item_id", _B), ("site_id", _I), ("brand_id", _I), ("brand_name", _S),
        ("description", _S), ("category", _S), ("size", _S), ("units_per_case", _I)),
    "scan_program": _schema(
        ("program_sk", _B), ("program_id", _B), ("contract_id", _B), ("contract_info", _S),
        ("description", _S), ("account_type", _S), ("pay_rate", RATE), ("start_period", _I),
        ("end_period", _I), ("start_date", _D), ("end_date", _D), ("control_number", _B),
        ("control_seq", _I), ("is_current", _BOOL)),
    "customer_invoice": _schema(
        ("invoice_id", _B), ("site_id", _I), ("customer_type", _S), ("customer_id", _B),
        ("supplier_no", _S), ("invoice_number", _S), ("invoice_suffix", _S), ("status_code", _S),
        ("invoice_date", _D), ("due_date", _D), ("payout_customer_id", _B), ("budget_month", _I),
        ("created_at", _TS)),
    "payout_line": _schema(
        ("payout_line_id", _B), ("invoice_id", _B), ("ledger_id", _B), ("program_id", _B),
        ("program_sk", _B), ("item_id", _B), ("total_units", _I), ("pay_rate", RATE),
        ("admin_charge", RATE), ("total_payout", MONEY), ("payout_status", _S), ("loaded_at", _TS)),
    "account_ledger": _schema(
        ("ledger_id", _B), ("check_date", _D), ("check_number", _B), ("check_amount", MONEY),
        ("check_cleared", _S)),
    "upload_row": _schema(
        ("batch_id", _B), ("batch_status", _S), ("contract_id", _B), ("invoice_number", _S),
        ("row_number", _I), ("uploaded_at", _TS)),
    "erp_import": _schema(
        ("import_id", _B), ("import_kind", _S), ("created_at", _TS), ("company_code", _S),
        ("supplier_id", _B), ("supplier_name", _S), ("fund_desc", _S), ("fund_no", _S),
        ("fund_application", _S), ("fund_amount", MONEY), ("classification", _S),
        ("fund_type", _S), ("funding_source", _S), ("category", _S), ("ref_invoice", _S),
        ("amount", MONEY)),
    "allowance": _schema(
        ("allowance_id", _B), ("program_id", _B), ("program_site_id", _I), ("supplier_id", _B),
        ("company_id", _I), ("program_description", _S), ("program_type", _S),
        ("start_period", _I), ("end_period", _I), ("control_number", _B), ("control_seq", _I),
        ("program_status", _S), ("state_id", _I), ("credit_site_id", _I),
        ("credit_customer_id", _B), ("payment_ref", _B), ("credit_memo_number", _B),
        ("credit_memo_date", _D), ("external_program_number", _B), ("billing_status", _S),
        ("invoice_group_number", _B), ("rep_id_1", _B), ("rep_id_2", _B), ("rep_id_3", _B),
        ("rep_id_4", _B), ("rep_id_5", _B), ("created_at", _TS), ("created_by", _B),
        ("modified_by", _B)),
    "allowance_line": _schema(
        ("allowance_id", _B), ("line_no", _I), ("item_id", _B), ("total_units", _I),
        ("pay_rate", RATE), ("total_allowance", MONEY), ("company_amount", MONEY),
        ("supplier_amount", MONEY), ("bank_amount", MONEY)),
    "approval": _schema(
        ("allowance_id", _B), ("role", _S), ("decision", _S), ("decided_at", _TS),
        ("approver_id", _B)),
    "credit_memo": _schema(
        ("entry_id", _B), ("credit_memo_number", _B), ("customer_id", _B), ("posted_date", _D),
        ("amount", MONEY)),
}

TABLE_NAMES = tuple(SCHEMAS)
