"""Streaming jobs on a few messages made up for the test: late arrivals, restarts, empty boards."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from trendwell.streaming import jobs as stream


def write_messages(spark, folder, first_offset, messages):
    """One file of messages: (minutes after noon UTC, RSVP id, response)."""
    noon = dt.datetime(2026, 6, 3, 12, tzinfo=dt.timezone.utc)
    rows = []
    for k, (minutes, rsvp_id, response) in enumerate(messages):
        at = noon + dt.timedelta(minutes=minutes)
        value = {"response": response, "rsvp_id": rsvp_id, "mtime": int(at.timestamp() * 1000), "guests": 0,
                 "event": {"event_name": f"event {rsvp_id}"}}
        rows.append(("rsvps", 0, first_offset + k, None, json.dumps(value), at))
    spark.createDataFrame(rows, stream.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_messages_count_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="trendwell-stream-")
    feed = lambda: stream.read_feed_folder(spark, f"{base}/in")
    batches = [[(60, 1, "yes"), (61, 2, "yes")], [(30, 3, "yes"), (65, 1, "yes"), (-600, 4, "yes")], [(75, 1, "yes")]]
    for k, messages in enumerate(batches):
        write_messages(spark, f"{base}/in", 10 * k, messages)
        stream.dedup_rsvps_stream(feed(), f"{base}/kept", f"{base}/c1", stream.AVAILABLE_NOW)
        stream.land_feed_stream(feed(), f"{base}/records", f"{base}/bad", f"{base}/c2", stream.AVAILABLE_NOW)
        if k == 0:
            write_messages(spark, f"{base}/in", 0, messages)  # the same records, landed twice
    kept = sorted(r.msg_offset for r in stream.read_batches(spark, f"{base}/kept").collect())
    assert kept == [0, 1, 10, 12, 20]
    landed = sorted(r.msg_offset for r in stream.read_batches(spark, f"{base}/records").collect())
    assert landed == [0, 1, 10, 11, 12, 20]


def test_quiet_feed_gives_an_empty_board(spark):
    base = tempfile.mkdtemp(prefix="trendwell-stream-")
    boards = []
    for k, messages in enumerate([[(0, 1, "yes")], [(120, 2, "no")], [(110, 3, "no")]]):
        write_messages(spark, f"{base}/in", 10 * k, messages)
        stream.trending_stream(stream.read_feed_folder(spark, f"{base}/in"), base, f"{base}/c",
                               trigger=stream.AVAILABLE_NOW)
        boards.append([r.topic for r in stream.latest_board(spark, base).collect()])
    assert boards == [["event 1"], [], []]
    assert [(r["rank"], r.topic) for r in stream.all_boards(spark, base).collect()] == [(1, "event 1")]
    assert stream.latest_state(spark, base).isEmpty()
