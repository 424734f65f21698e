"""Reading raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rebate_analytics.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table's file lacks a declared column or stores it with another type."""


def check_columns(table: str, actual: T.StructType, declared: T.StructType,
                  required: list[str] | None = None) -> None:
    """Raise ``SchemaMismatch`` naming the table and column that does not fit.

    Only the ``required`` columns are checked when given; otherwise every
    declared column is. Names compare case-insensitively, as Spark resolves them.
    """
    found = {f.name.lower(): f for f in actual.fields}
    wanted = declared.fields if required is None else [declared[c] for c in required]
    for field in wanted:
        have = found.get(field.name.lower())
        if have is None:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if have.dataType != field.dataType:
            raise SchemaMismatch(
                f"table {table}: column {field.name} is {have.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


# A location of the form ``catalog:<database>`` names catalog tables or views
# ``<database>.<table>`` instead of Parquet files in a folder.
CATALOG_PREFIX = "catalog:"


def declared_columns(name: str, df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Check ``df`` against the declaration of table ``name`` and return its declared columns.

    A report fails before running when an input column is missing or
    mistyped. Selecting the declared columns lets Catalyst prune the scan to
    what a plan uses.
    """
    declared = SCHEMAS[name]
    check_columns(name, df.schema, declared, required)
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, location: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Read one raw table from ``location``: a folder of ``<name>.parquet`` or ``catalog:<database>``."""
    if location.startswith(CATALOG_PREFIX):
        database = location[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{name}" if database else name)
    else:
        df = spark.read.parquet(table_path(location, name))
    return declared_columns(name, df, required)


class Tables:
    """Lazy access to the raw tables of one data folder, by table name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (a view, a filtered copy, a stream's batch) as table ``name``."""
        self._cache[name] = declared_columns(name, df)
