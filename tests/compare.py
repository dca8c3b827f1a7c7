"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ["listen_events", "song_catalog", "landing_files", "user_dim_prior", "bike_trips"]


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6g}", v)
    if isinstance(v, int):
        return (1, f"{float(v):.6g}", float(v)) if abs(v) < 2**53 else (1, str(v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat(sep=" ", timespec="milliseconds"))
    if isinstance(v, date):
        return (1, v.isoformat())
    if hasattr(v, "as_py"):
        return _norm(v.as_py())
    return (1, str(v))


def normalized_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalized_rows(rel.fetchall())


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[:2] != y[:2] and not (len(x) == 3 and len(y) == 3 and math.isclose(x[2], y[2], rel_tol=1e-9)):
            return False
    return True


def rows_equal(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))


# Spark type names and the DuckDB types that hold the same values.
SPARK_TO_DUCKDB = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
                   "timestamp": "TIMESTAMP", "date": "DATE", "boolean": "BOOLEAN",
                   "array<bigint>": "BIGINT[]"}


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == [str(t) for t in rel.types], (spark_types, rel.types)
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if not rows_equal(got, expected):
        from collections import Counter

        g, e = Counter(got), Counter(expected)
        missing = list((e - g).keys())[:5]
        extra = list((g - e).keys())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(expected)}\nmissing: {missing}\nextra: {extra}"
        )
