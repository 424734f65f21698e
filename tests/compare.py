"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import tempfile

import duckdb

from rebate_analytics.sources.schemas import TABLE_NAMES
from rebate_analytics.sources.tables import table_path


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        # Compare decimals by value, whatever scale each engine gives them.
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


# Results larger than this are compared inside DuckDB rather than in Python.
LARGE_RESULT = 100_000


def _views(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _rounded(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    return ", ".join(f'round("{c[0]}", 9) AS "{c[0]}"' if c[1] in ("DOUBLE", "FLOAT") else f'"{c[0]}"'
                     for c in cols)


def assert_same_bag_large(df, data_dir: str, sql: str):
    """Bag equality of a large result, checked with EXCEPT ALL in DuckDB.

    Spark writes the result to Parquet in a fresh temporary folder and DuckDB
    reads it there, so no rows pass through the Python process.
    """
    out = tempfile.mkdtemp(prefix="compare-") + "/got"
    df.write.parquet(out)
    con = _views(data_dir)
    con.execute(f"CREATE VIEW got_rows AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE expected_rows AS {sql}")
    assert list(df.columns) == [c[0] for c in con.execute("DESCRIBE expected_rows").fetchall()]
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchone()[0]
    n_expected = con.execute("SELECT count(*) FROM expected_rows").fetchone()[0]
    assert n_got == n_expected, (n_got, n_expected)
    g, e = _rounded(con, "got_rows"), _rounded(con, "expected_rows")
    for a, b in ((f"SELECT {g} FROM got_rows", f"SELECT {e} FROM expected_rows"),
                 (f"SELECT {e} FROM expected_rows", f"SELECT {g} FROM got_rows")):
        extra = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {b})").fetchone()[0]
        assert extra == 0, (extra, a[:80])


def assert_same_bag(df, data_dir: str, sql: str, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same columns and rows (as bags)."""
    if not ordered and df.count() > LARGE_RESULT:
        assert_same_bag_large(df, data_dir, sql)
        return
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e
        return
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
