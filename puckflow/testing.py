"""Helpers to compare a job's rows with a DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

FEED_VIEWS = [
    "team_docs",
    "roster_docs",
    "profile_docs",
    "boxscore_docs",
    "play_docs",
    "story_docs",
    "schedule_docs",
    "manifest_entries",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(landing_dir: str, sql: str):
    """Run `sql` in DuckDB with the landed tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_rows, sql_rows, limit: int = 5):
    """Rows only in one side, as (missing_from_spark, extra_in_spark); empty when equal."""
    a = Counter(normalise(spark_rows))
    b = Counter(normalise(sql_rows))
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return missing, extra
