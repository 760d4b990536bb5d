"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "assoc_stats", "study_files", "upload_lines", "panel_variants", "ld_entries", "target_variants",
    "cohort_samples", "genotype_dosages", "prior_scores", "score_requests",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (as multisets)."""
    ref = con.execute(sql).df()
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of(ref.to_dict("records"), cols)
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"] + _first_mismatch(got, want, limit)
    return _first_mismatch(got, want, limit)


def _first_mismatch(got, want, limit):
    out = []
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            out.append(f"spark {g} != reference {w}")
            if len(out) >= limit:
                break
    return out
