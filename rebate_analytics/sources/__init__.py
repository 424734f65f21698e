"""Sources (raw tables with declared schemas) and sinks (files and tables)."""

from rebate_analytics.sources.schemas import SCHEMAS, TABLE_NAMES
from rebate_analytics.sources.tables import SchemaMismatch, Tables, check_columns, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "Tables", "check_columns", "read_table"]
