"""The sliced de-duplication equals a plain per-id lag rule, also across hour-slice edges."""

from __future__ import annotations

import datetime as dt
import random

from trendwell.operators import rsvps

SCHEMA = "feed_topic string, feed_partition int, msg_offset bigint, arrival_ts timestamp, rsvp_id bigint"
EDGE = dt.datetime(2026, 6, 2, 10, 0)


def brute_force(rows, within=dt.timedelta(minutes=10)):
    kept = set()
    by_id = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2])):
        by_id.setdefault(r[4], []).append(r)
    for group in by_id.values():
        previous = None
        for r in group:
            if previous is None or r[3] - previous >= within:
                kept.add(r[2])
            previous = r[3]
    return kept


def random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        # Arrivals cluster around hour edges, where rows reach into the next slice.
        hour = rng.randint(-2, 2)
        seconds = rng.choice([rng.uniform(-900, 900), rng.uniform(-60, 60), 0.0, 600.0, -600.0])
        arrival = EDGE + dt.timedelta(hours=hour, seconds=round(seconds, 3))
        rows.append((rng.choice(["rsvps", "rsvps-backfill"]), rng.randint(0, 2), offset, arrival,
                     rng.choice([0, 0, 0, 1, 2, 3, 4])))
    return rows


def test_sliced_lag_equals_brute_force(spark):
    for seed in range(4):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        kept = {r.msg_offset for r in rsvps.dedup_rsvps(df).collect()}
        assert kept == brute_force(rows), seed


def test_dedup_is_idempotent(spark):
    df = spark.createDataFrame(random_rows(7), SCHEMA)
    once = rsvps.dedup_rsvps(df)
    twice = rsvps.dedup_rsvps(once)
    assert sorted(r.msg_offset for r in once.collect()) == sorted(r.msg_offset for r in twice.collect())
