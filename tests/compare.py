"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

LOG_TABLES = ("txn_log", "flag_log", "store_changelog", "buffer_log", "commit_log")
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def run_reference(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the log tables in ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        d = v - EPOCH
        return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same(spark_df, reference: tuple[list[str], list[tuple]], float_tol: float = 1e-6) -> None:
    cols, ref_rows = reference
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    a = normalise(tuple(r) for r in spark_df.collect())
    b = normalise(ref_rows)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    bad = []
    for x, y in zip(a, b):
        ok = all(u == v or (isinstance(u, (int, float)) and isinstance(v, (int, float))
                            and not isinstance(u, bool)
                            and abs(u - v) <= float_tol * max(1.0, abs(v)))
                 for u, v in zip(x, y))
        if not ok:
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
