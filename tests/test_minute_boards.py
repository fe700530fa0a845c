"""Boards of every minute from a stream, against separate rankings, and publishing without repeats.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from tests.helpers import FEED_SCHEMA, at, feed, millis, rsvp
from trendwell.plans import state
from trendwell.streaming import jobs as stream
from trendwell.streaming import minutes, publish

HOUR = millis(at()) // 3_600_000


def run_in_parts(spark, messages, cuts, run):
    """Write the messages part by part, running the job after each; rows are (value, arrival)."""
    base = tempfile.mkdtemp(prefix="trendwell-minutes-")
    rows = feed(spark, messages).collect()
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run(stream.read_feed_folder(spark, f"{base}/in"), base, f"{base}/checkpoint")
    return base


def made_up_feed():
    """Four hours with re-deliveries, equal arrivals, a long silence and whole-minute arrivals."""
    rng, rows = random.Random(8), []
    for k in range(60):
        minute = rng.choice([rng.randrange(60), rng.randrange(170, 235)])
        arrival = at(minute, rng.choice([0, 0, 17.5]))
        rows.append(rsvp(k % 40, arrival, rng.sample(["A", "B", "C", "D"], 2), rng.choice(["E", " "]), k % 4,
                         arrival - dt.timedelta(hours=rng.choice([0, 0, 1, 30]))))
        if k % 5 == 0:
            rows.append((rows[-1][0], arrival + dt.timedelta(minutes=rng.choice([0, 4, 12]))))
    rows += [("{broken", at(100)), (None, at(236))]
    return sorted(rows, key=lambda r: r[1])


SEED = [("A", HOUR - 2, 9, at(-5)), ("A", HOUR - 2, 9, at(-5)), ("Q", HOUR - 1, 40, at(-69)), ("idle", HOUR, 5, at(-200)),
        ("quiet", None, None, at(-1)), ("soon", HOUR, 7, at(3))]


@pytest.mark.parametrize("cuts", [[], [8, 31]])
def test_every_minute_equals_a_separate_ranking(spark, cuts):
    messages = made_up_feed()
    seed = spark.createDataFrame(SEED, "topic string, bucket long, count long, last_seen timestamp")
    base = run_in_parts(spark, messages, cuts, lambda f, b, c: minutes.minute_boards_stream(
        f, b, c, at(), seed, n=4, trigger=stream.AVAILABLE_NOW))
    boards = {r.as_of: [tuple(e) for e in r.board] for r in minutes.read_boards(spark, base).collect()}
    assert sorted(boards) == [at(m) for m in range(237)]
    table = feed(spark, messages).cache()
    for minute in (0, 3, 9, 59, 60, 61, 118, 140, 171, 180, 236):
        ranked = state.trending_topics_resume(seed, table, at(minute), n=4).orderBy("rank").collect()
        assert boards[at(minute)] == [(r.topic, r.trend) for r in ranked], minute
    assert boards[at(160)] == []


def test_late_messages_revise_open_minutes(spark):
    messages = [rsvp(1, at(0.5), ["A"], ""), rsvp(2, at(5.5), ["A"], ""), rsvp(3, at(3.5), ["B"], ""),
                rsvp(4, at(9.5), ["A"], ""), rsvp(5, at(1.5), ["C"], "")]
    base = run_in_parts(spark, messages, [1, 2, 3, 4], lambda f, b, c: minutes.minute_boards_stream(
        f, b, c, at(), late_minutes=2, trigger=stream.AVAILABLE_NOW))
    boards = {r.as_of: dict(map(tuple, r.board)) for r in minutes.read_boards(spark, base).collect()}
    # B came late, but its minutes were still open; C came too late for its own minute.
    assert [boards[at(m)] for m in (0, 1, 2, 3, 4, 5)] == [{}, {"A": 1}, {"A": 1}, {"A": 1}, {"A": 1, "B": 1}, {"A": 1, "B": 1}]
    assert boards[at(9)] == {"A": 2, "B": 1, "C": 1}


def test_settings_are_checked_first(spark):
    for wrong in ({"n": 0}, {"days": -1}, {"decay": float("nan")}, {"late_minutes": -1}):
        with pytest.raises(ValueError):
            minutes.minute_boards_stream(feed(spark, []), "unused", "unused", at(), **wrong)
    with pytest.raises(ValueError):
        stream.broker_options("", ["rsvps"])
    assert stream.broker_options("b:1", ["x", "y"], "team", options={"maxOffsetsPerTrigger": "9"}) == {
        "kafka.bootstrap.servers": "b:1", "subscribe": "x,y", "startingOffsets": "earliest", "kafka.group.id": "team",
        "maxOffsetsPerTrigger": "9"}


def test_records_are_published_once(spark):
    texts = ["a", "", None, "a", "two\nlines\x1e{", "late", "x", "y"]
    records = [("rsvps", k % 2, 10**6 - 2 + k // 2 * (1 if k < 6 else 3), "key", t, at(k)) for k, t in enumerate(texts)]
    batches = [records[:3] + records[:1], records[1:5] + records[6:], records, records[5:6]]
    base = tempfile.mkdtemp(prefix="trendwell-publish-")
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        publish.publish_stream(stream.read_feed_folder(spark, f"{base}/in"), base, f"{base}/c", trigger=stream.AVAILABLE_NOW)
    found = publish.read_published(spark, base)
    assert found.columns == ["value"]
    assert Counter(r.value for r in found.collect()) == Counter(t for t in texts if t is not None)
    ranges, _ = stream.latest_batch(spark, f"{base}/published", publish.RANGE_SCHEMA)
    assert sorted((r.feed_partition, r.first, r["last"]) for r in ranges.collect()) == sorted(
        (p, a, b) for p in (0, 1) for a, b in [(999_998, 999_999), (1_000_000, 1_000_000), (1_000_007, 1_000_007)])
