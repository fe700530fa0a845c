"""Counts checked by brute force; landing and encoding checked by round trip."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendwell.operators import decode, land, rsvps
from trendwell.plans import counts, leaderboard, state
from trendwell.sources import tables


def topic_rows(spark, folder="sf0.001"):
    return rsvps.explode_topics(rsvps.dedup_rsvps(rsvps.interested_rsvps(tables.read_feed(spark, data_dir(folder)))))


def test_hourly_counts_keep_total_weight(spark):
    rows = topic_rows(spark, "odd")
    total = rows.agg(F.sum("weight")).first()[0]
    assert counts.hourly_topic_counts(rows).agg(F.sum("count")).first()[0] == total


def test_merge_counts_by_brute_force(spark):
    rows = [r.asDict() for r in topic_rows(spark, "odd").collect()]
    def order(r):
        return (r["arrival_ts"], r["feed_topic"], r["feed_partition"], r["msg_offset"], r["pos"])

    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r)
    expected = {}
    for topic, group in by_topic.items():
        group.sort(key=order)
        seen = {}
        for r in group:
            seen.setdefault(r["rsvp_id"], r)
        expected[topic] = (sum(r["weight"] for r in seen.values()), len(seen), group[0]["bucket"], group[0]["rsvp_id"])
    got = {r.topic: (r.weight, r.rsvps, r.first_bucket, r.first_rsvp_id)
           for r in counts.merge_counts(topic_rows(spark, "odd")).collect()}
    assert got == expected


def test_reach_estimates_within_bounds(spark):
    rows = topic_rows(spark, "sf0.01")
    exact = {r.topic: r.n for r in rows.groupBy("topic").agg(F.countDistinct("rsvp_id").alias("n")).collect()}
    estimates = {r.topic: r.rsvps_estimate for r in counts.approx_topic_rsvps(rows).collect()}
    assert set(estimates) == set(exact)
    for topic, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(estimates[topic] - n) <= bound, topic


def test_daily_reach_within_bounds(spark):
    rows = topic_rows(spark, "sf0.01")
    exact = {(r.topic, r.day): (r.n, r.w) for r in rows.groupBy("topic", F.to_date("arrival_ts").alias("day")).agg(
        F.countDistinct("rsvp_id").alias("n"), F.sum("weight").alias("w")).collect()}
    got = {(r.topic, r.day): (r.rsvps_estimate, r.attendees) for r in counts.topic_reach_history(rows).collect()}
    assert set(got) == set(exact)
    for key, (n, w) in exact.items():
        estimate, attendees = got[key]
        assert attendees == w
        assert abs(estimate - n) <= (2 if n < 40 else 0.05 * n), key


def test_heavy_topics_meet_share_bounds(spark):
    feed = tables.read_feed(spark, data_dir("sf0.01"))
    as_of = "2026-06-20 12:00:00"
    heavy = {r.topic: r.score_estimate for r in counts.approx_trending_topics(feed, as_of=as_of).collect()}
    slots, _ = leaderboard.live_topic_slots(
        leaderboard.feed_topic_rows(feed, as_of, leaderboard.BoardSettings()), F.lit(as_of).cast("timestamp"),
        leaderboard.BoardSettings())
    from trendwell.operators.scoring import decayed_sum
    from trendwell.functions.columns import hour_of_ts
    exact = {r.topic: r.s for r in slots.groupBy("topic").agg(
        decayed_sum(F.col("weight"), F.col("bucket"), hour_of_ts(F.lit(as_of).cast("timestamp")), 1, 1.0)
        .alias("s")).collect()}
    total = sum(exact.values())
    for topic, s in exact.items():
        if s >= 0.01 * total:
            assert topic in heavy
        if s < 0.005 * total:
            assert topic not in heavy
    for topic, est in heavy.items():
        assert abs(est - exact[topic]) <= 0.02 * exact[topic]


def test_encode_round_trip(spark):
    archive = tables.read_archive(spark, data_dir("odd"))
    encoded = land.encode_rsvp_json(archive)
    schema = archive.drop("landed_ts").schema
    back = encoded.select(F.from_json("value", schema).alias("r")).select("r.*")
    assert back.exceptAll(archive.drop("landed_ts")).count() == 0
    assert archive.drop("landed_ts").exceptAll(back).count() == 0
    sample = json.loads(encoded.filter(F.col("value").contains('"venue":null')).first().value)
    assert sample["venue"] is None


def test_land_is_idempotent_and_quarantines(spark, tmp_path):
    feed = tables.read_feed(spark, data_dir("odd"))
    records, quarantine = str(tmp_path / "records"), str(tmp_path / "quarantine")
    first = land.append_new(land.land_rsvp_feed(feed), records, decode.COORDINATES)
    again = land.append_new(land.land_rsvp_feed(feed), records, decode.COORDINATES)
    land.append_new(land.quarantined_records(feed), quarantine, decode.COORDINATES)
    distinct = feed.select(*decode.COORDINATES).distinct().count()
    malformed = decode.quarantine_malformed(feed).select(*decode.COORDINATES).distinct().count()
    assert again == 0 and first == distinct - malformed
    assert spark.read.parquet(quarantine).count() == malformed
    assert os.path.isdir(records)


def test_state_table_versions(spark, tmp_path):
    path = str(tmp_path / "state")
    assert state.read_state_table(spark, path) is None
    saved = tables.read_topic_state(spark, data_dir("sf0.001"))
    state.write_state_table(saved, path)
    compacted = state.compact_topic_state(state.read_state_table(spark, path))
    state.write_state_table(compacted, path)
    current = state.read_state_table(spark, path)
    assert current.exceptAll(compacted).count() == 0 and compacted.exceptAll(current).count() == 0
    empty = current.filter(F.col("topic").isin("hello", "world")).collect()
    assert empty and all(r["bucket"] is None and r["count"] is None for r in empty)
