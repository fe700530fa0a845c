"""Decoding, quarantine, interest and schema-free reads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.helpers import DAY, at, feed, message, millis
from trendwell.operators import decode, rsvps


def decode_one(spark, value):
    return decode.decode_rsvps(feed(spark, [(value, DAY)])).first()


def test_single_message_fields(spark):
    # A made-up message shaped like a real RSVP, with extra fields to ignore.
    topics = ["Fitness", "Volleyball", "Sports", "Outdoors", "Beach", "Teams", "Social", "Games", "Health",
              "Friends", "Weekend", "Running"]
    value = message(1658733801, "no", 0, topics, "Play Intermediate Volleyball", 1489925470960,
                    visibility="public", member={"member_id": 1, "member_name": "Test Person"},
                    venue={"venue_id": 2, "lat": 1.5, "lon": 2.5})
    row = decode_one(spark, value)
    assert (row.rsvp_id, row.mtime, row.event_name, row.response) == (
        1658733801, 1489925470960, "Play Intermediate Volleyball", "no")
    assert len(row.topic_names) == 12 and row.topic_names[0] == "Fitness"
    assert not row.malformed

    df = feed(spark, [(value, DAY)])
    assert rsvps.interested_rsvps(df).count() == 0
    yes = feed(spark, [(value.replace('"response": "no"', '"response": "yes"'), DAY)])
    rows = rsvps.explode_topics(rsvps.interested_rsvps(yes)).collect()
    assert len(rows) == 13 and {r.weight for r in rows} == {1} and {r.bucket for r in rows} == {413868}
    first = rsvps.explode_first_topic(rsvps.interested_rsvps(yes)).collect()
    assert [r.topic for r in first] == ["Fitness"]


CASES = [
    # value, malformed, interested, weight of an interested row
    ('{"response":"\\tYeS\\n"}', False, True, 1),
    ('{"response":"waitlist"}', False, False, None),
    ('{"response":null}', False, False, None),
    ("{}", False, False, None),
    ('{"Response":"yes"}', False, False, None),
    ('{"response":"yes","guests":"2"}', False, True, 3),
    ('{"response":"yes","guests":2.7}', False, True, 3),
    ('{"response":"yes","guests":"2.7"}', False, True, 3),
    ('{"response":"yes","guests":-1}', False, True, 0),
    ('{"response":"yes","guests":"x"}', True, False, None),
    ('{"response":"yes","guests":true}', True, False, None),
    ('{"response":"yes","group":{}}', False, True, 1),
    ('{"response":"yes","rsvp_id":', True, False, None),
    ("{'response':'yes'}", True, False, None),
    ('[{"response":"yes"}]', True, False, None),
    ('{"response":"yes"} trailing', True, False, None),
    ("", True, False, None),
    ("   ", True, False, None),
    ("null", True, False, None),
    (None, True, False, None),
]


def test_decode_edge_cases(spark):
    df = feed(spark, [(v, DAY) for v, *_ in CASES])
    decoded = {r.msg_offset: r for r in decode.decode_rsvps(df).collect()}
    interested = {r.msg_offset: r for r in rsvps.interested_rsvps(df).collect()}
    for i, (value, malformed, is_interested, weight) in enumerate(CASES):
        row = decoded[i]
        assert row.malformed == malformed, value
        assert (i in interested) == is_interested, value
        if malformed:
            assert (row.response, row.rsvp_id, row.guests, row.event_name, row.topic_names) == ("no", 0, 0, "", [])
        if weight is not None:
            assert 1 + interested[i].guests == weight, value


def test_quarantine_reasons(spark):
    values = [None, "", " \t", "{'a':1}", '{"a":1', "[1]", "null", '{"mtime":"x"}', '{"guests":[1]}',
              '{"response":"yes"}']
    df = feed(spark, [(v, DAY) for v in values])
    reasons = {r.msg_offset: r.reason for r in decode.quarantine_malformed(df).collect()}
    assert reasons == {0: "null", 1: "empty", 2: "empty", 3: "syntax", 4: "syntax", 5: "not_object",
                       6: "not_object", 7: "bad_number", 8: "bad_number"}


def test_escaped_and_raw_unicode_decode_alike(spark):
    raw = json.dumps({"response": "yes", "event": {"event_name": "Café"}}, ensure_ascii=False)
    escaped = json.dumps({"response": "yes", "event": {"event_name": "Café"}}, ensure_ascii=True)
    rows = decode.decode_rsvps(feed(spark, [(raw, DAY), (escaped, DAY)])).collect()
    assert {r.event_name for r in rows} == {"Café"}


def test_json_fields_are_typed_strictly(spark):
    values = ['{"response":"yes","rsvp_id":5,"group":{"group_id":7,"group_topics":[1,2]},"event":{"event_id":"e1"}}',
              '{"response":5,"rsvp_id":"5","group":{"group_id":"7","group_topics":"x"},"event":{"event_id":9}}',
              '[{"response":"yes"}]', "{'response':'yes'}"]
    rows = {r.msg_offset: r for r in decode.json_fields(feed(spark, [(v, DAY) for v in values])).collect()}
    assert (rows[0].response, rows[0].rsvp_id, rows[0].group_id, rows[0].event_id, rows[0].topic_count) == (
        "yes", 5, 7, "e1", 2)
    for i in (1, 2, 3):
        assert (rows[i].response, rows[i].rsvp_id, rows[i].group_id, rows[i].event_id, rows[i].topic_count) == (
            None, None, None, None, None)


def test_decode_parses_each_message_once(spark):
    df = rsvps.interested_rsvps(feed(spark, [(message(1), DAY)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_filter_pushdown_reaches_scan(spark, tmp_path):
    path = str(tmp_path / "feed")
    feed(spark, [(message(1), DAY)]).write.parquet(path)
    df = rsvps.interested_rsvps(spark.read.parquet(path)).filter(F.col("arrival_ts") <= F.lit(DAY))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), LessThanOrEqual(arrival_ts" in plan
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_harmless_bad_input(spark):
    """One message of each kind that used to stop a job or to be read wrongly; all made up."""
    from trendwell.plans.leaderboard import trending_topics

    good = message(1, "yes", 0, ["A"], "E", millis(at()))
    values = [good + good, good + " junk", "[1,2] junk", '{"response":"no","response":"yes","guests":2.9999999999}',
              message(2, "yes", 9223372036854775807, ["A"], "E", millis(at())), message(3, mtime=1780000000123456789)]
    rows = feed(spark, [(v, at(k)) for k, v in enumerate(values)])
    found = {r.msg_offset: r for r in decode.decode_rsvps(rows).collect()}
    assert [found[k].malformed for k in range(6)] == [True, True, True, False, False, False]
    assert (found[3].response, found[3].guests) == ("yes", 2)
    assert {r.reason for r in decode.quarantine_malformed(rows).collect()} == {"syntax"}
    assert trending_topics(rows).count() == 2
