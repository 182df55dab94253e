"""Comparison helpers: run reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "territories",
    "hcp_master",
    "pharma_sales",
    "prescriptions",
    "rep_activity",
    "promotion_campaigns",
    "drug_label_pages",
    "atc_sales_wide",
    "sales_reps",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6, key=None) -> None:
    """Spark result equals the DuckDB result as a multiset (floats within tolerance)."""
    cols, duck = duckdb_rows(sql, data_dir)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    mine = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    idx = [cols.index(k) for k in key] if key is not None else list(range(len(cols)))

    def sort(r):
        # floats may differ in the last bits, so order on a rounded form
        return _key([round(r[i], 4) if isinstance(r[i], float) else r[i] for i in idx])

    mine.sort(key=sort)
    theirs.sort(key=sort)
    bad = [(m, t) for m, t in zip(mine, theirs) if not all(_close(a, b, rel, abs_) for a, b in zip(m, t))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
