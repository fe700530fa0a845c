"""Small hand-built feeds for unit tests.

All messages built here are made up for the tests; names, ids and times are
invented.
"""

from __future__ import annotations

import datetime as dt
import json

FEED_SCHEMA = ("feed_topic string, feed_partition int, msg_offset bigint, msg_key string, value string, "
               "arrival_ts timestamp")

DAY = dt.datetime(2026, 6, 2)


def at(minutes: float = 0.0, seconds: float = 0.0, base: dt.datetime = DAY) -> dt.datetime:
    return base + dt.timedelta(minutes=minutes, seconds=seconds)


def millis(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def message(rsvp_id=None, response="yes", guests=0, topics=(), event_name="", mtime=None, **extra) -> str:
    body = {"response": response, "guests": guests,
            "group": {"group_topics": [{"urlkey": t and t.strip().lower(), "topic_name": t} for t in topics]},
            "event": {"event_name": event_name}}
    if rsvp_id is not None:
        body["rsvp_id"] = rsvp_id
    if mtime is not None:
        body["mtime"] = mtime
    body.update(extra)
    return json.dumps(body)


def feed(spark, rows):
    """rows: (value, arrival) pairs, or (value, arrival, feed_topic) triples."""
    data = []
    for offset, row in enumerate(rows):
        value, arrival = row[0], row[1]
        topic = row[2] if len(row) > 2 else "rsvps"
        data.append((topic, 0, offset, None, value, arrival))
    return spark.createDataFrame(data, FEED_SCHEMA)


def rsvp(rsvp_id, arrival, topics=("A",), event_name="E", guests=0, mtime_ts=None, response="yes"):
    """A (value, arrival) pair whose mtime equals the arrival unless given."""
    mtime = millis(mtime_ts or arrival)
    return (message(rsvp_id, response, guests, topics, event_name, mtime), arrival)
