import math

import duckdb
import pandas as pd

TABLES = ("usage_messages", "usage_time", "login_departments")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def same_frames(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two frames joined on `keys` (empty when equal)."""
    problems = []
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    g = got.copy()
    w = want.copy()
    for k in keys:
        g[k] = g[k].map(key_text)
        w[k] = w[k].map(key_text)
    merged = g.merge(w, on=keys, how="outer", suffixes=("_g", "_w"), indicator=True)
    unmatched = merged[merged["_merge"] != "both"]
    if len(unmatched):
        problems.append(f"{len(unmatched)} unmatched keys")
    both = merged[merged["_merge"] == "both"]
    for c in [c for c in want.columns if c not in keys]:
        for a, b in zip(both[f"{c}_g"], both[f"{c}_w"]):
            if not close(a, b, rel):
                problems.append(f"{c}: {a!r} != {b!r}")
                break
    return problems


def close(a, b, rel: float = 1e-9) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return str(a) == str(b)


def key_text(v) -> str:
    """Join-key text that is the same for equal values from either engine."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if hasattr(v, "date") and callable(v.date):
        return str(v.date())
    return str(v)
