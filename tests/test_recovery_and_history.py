"""Recovered messages, successive answers, group suggestions and surges against plain Python.

All messages and records built here are made up for the tests, the damaged ones deliberately.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

import pytest

from tests.conftest import data_dir
from tests.helpers import at, feed, message
from trendwell.operators.decode import quarantine_malformed
from trendwell.operators.recover import complete_fields, recover_malformed
from trendwell.plans import jobs
from trendwell.plans.answers import attendance_at, rsvp_history
from trendwell.plans.suggestions import suggest_groups
from trendwell.plans.surges import topic_surges

WHITE = "".join(map(chr, range(33)))
RECORD = ("rsvp_id long, mtime long, response string, guests long, event struct<event_id:string, event_name:string>, "
          "`group` struct<group_id:long>, member struct<member_id:long>, landed_ts timestamp")


def test_any_cut_of_an_object_keeps_its_whole_fields():
    whole = {"response": "yes", "a\\\"}": [1, {"b": [True, None]}, "é\n"], "guests": -12.5e3, "last": {"x": {}}, "n": 7}
    text = json.dumps(whole)
    for end in range(1, len(text)):
        left = json.loads(complete_fields(text[:end]))
        assert list(left.items()) == list(whole.items())[:len(left)]
        done = sum(text[:end].find(json.dumps(k) + ": " + json.dumps(v) + ("," if isinstance(v, (int, float)) else "")) >= 0
                   for k, v in whole.items())
        assert len(left) == done
    for other in [None, "", " ", text, text + "x", '{"a" 1', '{"a": 01', '{"a": yes', "{'a': 1", '[{"a": 1', '{"a": [1}', '{,', '{"a": 1,}']:
        assert complete_fields(other) is None


def test_recovers_what_can_be_read(spark):
    good = message(1, guests=2, topics=["A", None], event_name="O'Brien", mtime=5)
    quoted = "{'response': 'yes', 'rsvp_id': 4, 'event': {'event_name': 'say \"hi\"'}}"
    values = [good, f'[{good}, 3, {message(2, guests="x")}, {{"response": 5}}]', quoted, good[:-1], good[:-9], '{"response": "no", "guests": 2',
              '{"response": "no", "guests": 2 ', '{"response": "yes", "guests": "many", "mtime": 8}', None, "", "null", "{oops}", quoted + "x",
              '{"response": null, "guests": true}', quoted + ", " + quoted]
    table = feed(spark, [(v, at(k)) for k, v in enumerate(values)])
    found = {(r.msg_offset, r.item): tuple(r)[4:] for r in recover_malformed(quarantine_malformed(table.union(table))).collect()}
    whole = ("yes", 1, 5, 2, "O'Brien", ["A", None])
    assert found.pop((4, 0))[:3] == ("cut", "yes", 1)
    assert found == {
        (1, 0): ("array", *whole), (1, 2): ("array", "yes", 2, 0, 0, "", []),
        (2, 0): ("quotes", "yes", 4, 0, 0, 'say "hi"', []), (3, 0): ("cut", *whole[:2], 0, *whole[3:]),
        (5, 0): ("cut", "no", 0, 0, 0, "", []), (6, 0): ("cut", "no", 0, 0, 2, "", []),
        (7, 0): ("number", "yes", 0, 8, 0, "", [])}


def answer_rows(records):
    """Periods of unchanged answers, record by record."""
    by_rsvp = defaultdict(dict)
    for r in records:
        event, member = r.event and r.event.event_id, r.member and r.member.member_id
        yes = (r.response or "").strip(WHITE).lower() == "yes"
        order = (-r.landed_ts.timestamp(), yes, r.guests or 0, event is not None, event or "", member is not None, member or 0)
        times = by_rsvp[r.rsvp_id or (member, event)]
        new = (order, (r.rsvp_id or 0, member, event, yes, r.guests or 0))
        times[r.mtime or 0] = min(times.get(r.mtime or 0, new), new, key=lambda x: x[0])
    for times in by_rsvp.values():
        periods = [(key, next(same)[0]) for key, same in groupby(sorted(times.items()), key=lambda x: x[1][1])]
        for k, (key, start) in enumerate(periods):
            yield (*key, start, periods[k + 1][1] if k + 1 < len(periods) else None)


def test_history_of_answers(spark):
    folder = data_dir("odd")
    records = jobs._all_records(spark, folder)
    history = jobs.rsvp_history(spark, folder)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(answer_rows(records.collect()), key=repr)
    now = {r.event_id: (r.going, r.not_going, r.headcount) for r in attendance_at(history).collect()}
    assert now == {r.event_id: (r.going, r.not_going, r.headcount) for r in jobs.event_attendance(spark, folder).collect()}


def test_answers_over_days_and_without_ids(spark):
    day = 86_400_000
    record = lambda rsvp, time, response, guests=0, event="e": (rsvp, time, response, guests, (event, "x"), None, (7,), at(0))
    rows = [record(1, 0, "yes"), record(1, 5, "yes"), record(1, 3 * day, "yes"), record(1, 3 * day + 1, "no"), record(1, 9 * day, "yes", 2),
            record(0, day, "yes"), record(None, 2 * day, "no"), record(0, 2 * day, "yes", event="f"), record(2, None, None, None)]
    history = rsvp_history(spark.createDataFrame(rows + rows, RECORD))
    assert {(r.rsvp_id, r.event_id, r.interested, r.valid_from, r.valid_to) for r in history.collect()} == {
        (1, "e", True, 0, 3 * day + 1), (1, "e", False, 3 * day + 1, 9 * day), (1, "e", True, 9 * day, None),
        (0, "e", True, day, 2 * day), (0, "e", False, 2 * day, None), (0, "f", True, 2 * day, None), (2, "e", False, 0, None)}
    then = {r.event_id: tuple(r)[1:] for r in attendance_at(history, day).collect()}
    assert then == {"e": (2, 1, 2)}


@pytest.mark.parametrize("n", [1, 3, 10])
def test_group_suggestions(spark, n):
    records = jobs._all_records(spark, data_dir("odd"))
    # Members 1 to 60 of made-up groups overlap far more than those of the table.
    made_up = [(1, 1, "YES " if k % 9 else "no", 0, ("e", "x"), (g,), (k,), at(0)) for k in range(1, 61) for g in range(1, 26) if k % g < 2]
    records = records.select("response", "group.group_id", "member.member_id").union(
        spark.createDataFrame(made_up, RECORD).select("response", "group.group_id", "member.member_id")).selectExpr(
        "response", "struct(group_id) AS `group`", "struct(member_id) AS member")
    groups, own = defaultdict(set), defaultdict(set)
    for r in records.collect():
        if (r.response or "").strip(WHITE).lower() == "yes" and None not in (r.group.group_id, r.member.member_id):
            groups[r.group.group_id].add(r.member.member_id)
            own[r.member.member_id].add(r.group.group_id)
    like = {(g, h): len(a & b) / len(a | b) for g, a in groups.items() for h, b in groups.items() if g != h and a & b}
    expected = set()
    for member, mine in own.items():
        best = sorted((min((-like.get((g, h), 0.0), g) for g in mine), h) for h in groups.keys() - mine)
        best = sorted(((score, h, g) for (score, g), h in best if score < 0))[:n]
        expected |= {(member, k + 1, h, -score, g) for k, (score, h, g) in enumerate(best)}
    found = suggest_groups(records, n).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_surges(spark):
    arrivals = feed(spark, [(None, at(0)), (None, at(60 * 30))])
    first = int(at(0).timestamp()) // 3600
    counts = {"new": {20: 10, 21: 9, 22: 200}, "steady": {k: 50 for k in range(31)}, "early": {5: 99}, "late": {31: 99}, "negative": {9: -5, 12: 10}}
    rows = [(t, first + h, c) for t, hours in counts.items() for h, c in hours.items()]
    found = topic_surges(spark.createDataFrame(rows, "topic string, bucket long, count long"), arrivals, history=10).collect()
    assert {(r.topic, r.bucket - first, r.usual) for r in found} == {("new", 20, 0.0), ("new", 22, 1.9), ("negative", 12, -0.5)}
    assert topic_surges(spark.createDataFrame(rows, "topic string, bucket long, count long"), arrivals.limit(0)).isEmpty()
