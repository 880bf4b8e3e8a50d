"""Order-insensitive comparison of query results, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("athlete_bio", "athlete_event_results", "result_messages", "stat_messages", "landed_csv", "athlete_bio_changes")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if v is None:
        return ("null",)
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    return ("v", v)


def _sort_key(row):
    # Exact fields first, floats last and rounded, so near-equal floats sort together.
    exact = [x for x in row if x[0] != "f"]
    floats = [("f", round(x[1], 6)) if x[0] == "f" else x for x in row if x[0] == "f"]
    return tuple(repr(x) for x in exact + floats)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both hold the same rows in any order, else a description of the difference."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for x, y in zip(ra, re_):
            if x[0] == "f" and y[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} != {re_}"
            elif x != y:
                return f"row {i}: {ra} != {re_}"
    return None


def spark_rows(df, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    keep = [c for c in df.columns if c not in drop]
    rows = df.select(*keep).collect()
    return keep, [tuple(r) for r in rows]


def frame(cols, rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=cols)
