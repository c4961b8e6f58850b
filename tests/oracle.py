"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from streamlens.tables import TABLES


def data_folder(scale: str) -> str:
    """Folder of one scale, under the directory named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col:
        return _norm(json.loads(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((repr(_norm(k)), repr(_norm(x))) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalized_rows(rows, columns, json_cols=()):
    out = []
    for r in rows:
        out.append(tuple(repr(_norm(r[i], c in json_cols)) for i, c in enumerate(columns)))
    return sorted(out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = []
    for r in rel.fetchall():
        rows.append(tuple(dict(v) if isinstance(v, dict) else v for v in r))
    return cols, rows


def assert_same(df, sql: str, folder: str, json_cols=()):
    """Assert the DataFrame and the SQL return the same multiset of rows."""
    cols = df.columns
    got = normalized_rows(spark_rows(df), cols, json_cols)
    dcols, drows = duck_rows(duck(folder), sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = normalized_rows(drows, cols, json_cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws)[:5]
        missing = sorted(ws - gs)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
