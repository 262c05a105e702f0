"""Compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["fault_log", "asset_register", "score_feed", "feature_rankings"]


def run_sql(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def frames_equal(spark_df, source_dir: str, sql: str, float_tol: float = 1e-6):
    """Return (ok, message). Rows compare as multisets; floats within tolerance."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_raw = run_sql(source_dir, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    if len(s_rows) != len(d_rows):
        return False, f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        for x, y, c in zip(a, b, s_cols):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=float_tol, abs_tol=float_tol):
                    return False, f"column {c}: {x} != {y} in rows {a} / {b}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=float_tol, abs_tol=float_tol):
                    return False, f"column {c}: {x} != {y}"
            elif x != y:
                return False, f"column {c}: {x!r} != {y!r} in rows {a} / {b}"
    return True, "ok"
