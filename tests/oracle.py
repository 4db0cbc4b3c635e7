"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "applications", "bureau_reports", "bank_months", "obligations", "pan_registry", "kyc_results",
    "otp_sessions", "otp_attempts", "coded_applicants", "retail_loans", "score_requests", "score_log",
    "rescore_log", "loan_outcomes",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r: tuple):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in r)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_matches_sql(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Rows must agree as multisets (floats within ``rel``); returns the row count."""
    rel_ = duck(tables_dir).sql(sql)
    want_cols = [d[0] for d in rel_.description]
    want = rel_.fetchall()
    got = spark_df.collect()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    g, w = sorted(_rows(got), key=_key), sorted(_rows(want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)
