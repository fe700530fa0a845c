"""Attendance, spellings, backtests and capture files against plain Python.

Small records and names are made up for the tests.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import at, feed, message, rsvp
from trendwell.operators import decode, land, rsvps
from trendwell.plans import jobs
from trendwell.plans.aliases import topic_aliases
from trendwell.plans.attendance import event_attendance
from trendwell.plans.backtest import decay_backtest
from trendwell.plans.leaderboard import trending_topics
from trendwell.sources.tables import read_archive, read_capture_files, read_feed

HUGE = 9_000_000_000_000_000_000


def test_attendance_by_plain_python(spark):
    folder = data_dir("odd")
    landed = land.land_rsvp_feed(read_feed(spark, folder))
    archived = read_archive(spark, folder)
    latest, names = {}, defaultdict(set)
    for r in archived.unionByName(landed.select(*archived.columns)).collect():
        event, member = r.event and r.event.event_id, r.member and r.member.member_id
        names[event].add(r.event and r.event.event_name)
        yes = (r.response or "").strip("".join(map(chr, range(33)))).lower() == "yes"
        order = (-(r.mtime or 0), -r.landed_ts.timestamp(), yes, r.guests or 0, event is not None, event or "")
        key = r.rsvp_id or (member, event)
        latest[key] = min(latest.get(key, order + (event,)), order + (event,), key=lambda o: o[:6])
    expected = defaultdict(lambda: [0, 0, 0])
    for *_, yes, guests, _, _, event in latest.values():
        expected[event][0 if yes else 1] += 1
        expected[event][2] += yes * (1 + guests)
    found = {r.event_id: r for r in jobs.event_attendance(spark, folder).collect()}
    assert {k: [r.going, r.not_going, r.headcount] for k, r in found.items()} == dict(expected)
    assert all(r.event_name in names[k] for k, r in found.items())


def test_absurd_guests_end_at_the_limit(spark):
    messages = [(message(k, guests=g, event={"event_id": "e", "event_name": "x"}), at(k)) for k, g in
                [(1, 5_000_000_000), (2, HUGE), (3, "1e31"), (4, -1), (5, 2)]]
    table = feed(spark, messages)
    weights = {r.rsvp_id: r.weight for r in rsvps.attendee_weight(rsvps.interested_rsvps(table)).collect()}
    assert weights == {1: 5_000_000_001, 2: HUGE + 1, 3: 2**63 - 1, 4: 0, 5: 3}
    assert trending_topics(table, decay=0.0).first().topic == "x"
    assert event_attendance(land.land_rsvp_feed(table)).first().headcount == 2**63 - 1
    assert event_attendance(land.land_rsvp_feed(table.filter("msg_offset in (0, 4)"))).first().headcount == 5_000_000_004


def test_numbers_of_any_size_are_numbers(spark):
    values = [("1e31", 2**63 - 1), ("-1e31", -(2**63 - 1)), ('"1e-40"', 0), ('"-99999999999999999999"', -(2**63 - 1)),
              ('"NaN"', None), ('"1.0f"', None), ("true", None), ('"x"', None)]
    table = feed(spark, [(f'{{"response": "yes", "mtime": {v}}}', at(k)) for k, (v, _) in enumerate(values)])
    found = {r.msg_offset: None if r.malformed else r.mtime for r in decode.decode_rsvps(table).collect()}
    assert found == {k: n for k, (_, n) in enumerate(values)}


def test_nested_values_are_landed_by_type(spark):
    body = message(1, event={"event_id": 123, "event_name": {"a": 1}, "event_url": "{not an object"},
                   group={"group_city": ["x"], "group_country": True, "group_lat": "1.5", "group_lon": True,
                          "group_topics": [{"urlkey": {}, "topic_name": "[odd]"}, None, {"topic_name": 7}, "text"]})
    row = land.land_rsvp_feed(feed(spark, [(body, at())])).first()
    assert tuple(row.event) == ("123", None, None, "{not an object")
    assert (row.group.group_city, row.group.group_country, row.group.group_lat, row.group.group_lon) == (None, "true", 1.5, None)
    assert [t and tuple(t) for t in row.group.group_topics] == [(None, "[odd]"), None, (None, "7"), None]


def test_spellings(spark):
    names = {"Straße": 5, "STRASSE": 5, "strasse ": 1, "strase": 3, "Café　Bar": 2, "café  bar": 9, "cafe bar": 1,
             "ΌΣΟΣ": 4, "όσος": 6, "a\tb": 0, "A b": 0, " ": 1, " ": 2, "Ｆull": 1, "full": 1}
    table = spark.createDataFrame([(n, h, w) for n, w in names.items() for h in (1, 2)] + [("Straße", None, None)],
                                  "topic string, bucket long, count long")
    found = {r.topic: r for r in topic_aliases(table).collect()}
    assert {t: r.weight for t, r in found.items()} == {t: 2 * w for t, w in names.items()}
    main = {t: r.main_topic for t, r in found.items()}
    assert main == {**{t: t for t in names}, "Straße": "STRASSE", "strasse ": "STRASSE", "Café　Bar": "café  bar",
                    "ΌΣΟΣ": "όσος", "a\tb": "A b" if "A b" < "a\tb" else "a\tb", " ": " "}


def test_spellings_of_stored_topics(spark):
    folder = data_dir("sf0.001")
    counts = jobs.seed_topics(spark, folder).collect()
    weight = Counter()
    for r in counts:
        weight[r.topic] += r["count"]
    nfd = lambda t: unicodedata.normalize("NFD", t)
    groups = defaultdict(list)
    for t in weight:
        groups[nfd(nfd(" ".join(t.split())).casefold())].append(t)
    main = {t: min(g, key=lambda s: (-weight[s], s.encode())) for g in groups.values() for t in g}
    assert any(t != m for t, m in main.items())
    found = jobs.topic_aliases(spark, folder).collect()
    assert {r.topic: (r.main_topic, r.weight) for r in found} == {t: (m, weight[t]) for t, m in main.items()}


def test_backtest_equals_separate_rankings(spark):
    messages = [rsvp(k, at(k * 17 % 400 + 0.5), ["A", "B", "C", "D", "E"][k % 5:][:2], "", k % 7, at(k * 17 % 400 - 60 * (k % 3)))
                for k in range(60)] + [rsvp(99, at(180), ["A"], ""), rsvp(100, at(0), ["Z"], ""), rsvp(101, at(420), ["Z"], "")]
    table = feed(spark, messages).cache()
    rows = rsvps.topic_rows(table).collect()
    found = {r.decay: r for r in decay_backtest(table, (0, 2), n=2).collect()}
    for decay, r in found.items():
        sums = [0, 0, 0]
        for hour in range(7):
            board = {x.topic for x in trending_topics(table, at(60 * hour), n=2, decay=decay).collect()}
            after = Counter()
            for x in rows:
                if at(60 * hour) < x.arrival_ts <= at(60 * hour + 60):
                    after[x.topic] += x.weight
            best = set(sorted(after, key=lambda t: (-after[t], t))[:2])
            sums = [a + b for a, b in zip(sums, (len(board), len(best), len(board & best)))]
        assert [r.instants, r.forecast, r.outcome, r.hits] == [7, *sums] and r.recall == sums[2] / sums[1]
    assert [tuple(r) for r in decay_backtest(table.limit(0), (1,)).collect()] == [(1.0, 0, 0, 0, 0, None)]


def test_capture_files(spark, tmp_path):
    good = message(7, topics=["A"])
    (tmp_path / "one.txt").write_bytes("\r\n".join(["﻿" + good, "", good]).encode() + b"\n\n")
    (tmp_path / "two.txt").write_bytes(("\r".join([good, "﻿" + good]) + "\n" + good[:20]).encode())
    found = decode.decode_lines(read_capture_files(spark, str(tmp_path))).collect()
    assert Counter((r.malformed, r.rsvp_id, tuple(r.topic_names)) for r in found) == {(False, 7, ("A",)): 4, (True, 0, ()): 3}
