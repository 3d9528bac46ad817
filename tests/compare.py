"""Compare a Spark result with a DuckDB reference result, order-free, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "ledger_txns", "card_txns", "card_feed_lines", "txn_records", "txn_identity", "expected_schemas",
]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-6, abs_: float = 1e-6, key: list[str] | None = None) -> None:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duckdb(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs reference {len(drows)}"
    if key:
        idx = [scols.index(k) for k in key]
        srows = sorted(srows, key=lambda r: _sort_key([r[i] for i in idx]))
        drows = sorted(drows, key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        srows = sorted(srows, key=_sort_key)
        drows = sorted(drows, key=_sort_key)
    bad = 0
    first = None
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad += 1
            first = first or (a, b)
    assert bad == 0, f"{bad} rows differ; first: spark {first[0]} vs reference {first[1]}"
