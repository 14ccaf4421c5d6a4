"""Row-set comparison of a Spark result with a DuckDB result of the same SQL intent."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = (
    "shot_chart", "player_bio_stats", "team_list", "game_log_pages", "match_feed",
    "match_events", "fetch_log", "fixture_responses", "fetched_payloads", "refetched_payloads",
)


def duckdb_with_feeds(data_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(data_root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"column counts differ: {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
