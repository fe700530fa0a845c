"""Compare a Spark DataFrame with the rows of a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["rsvp_feed", "rsvp_archive", "capture_lines", "topic_state", "board_requests"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return normalise(float(value)) if value != value.to_integral_value() else int(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = Counter(normalise(tuple(r)) for r in spark_df.collect())
    want = Counter(normalise(tuple(r)) for r in expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())}; only in spark: {extra}; "
            f"only in sql: {missing}")
