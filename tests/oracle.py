"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

LEDGER_TABLES = ["transactions", "blocks", "contracts", "scam_registry", "daily_prices", "ledger_lines"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LEDGER_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sort_text(v) -> str:
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.6e}"
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return repr(v)


def _key(row):
    return tuple((0, "") if v is None else (1, _sort_text(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Rows of ``spark_df`` equal DuckDB's rows for ``sql`` (as multisets unless ``ordered``)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got)
