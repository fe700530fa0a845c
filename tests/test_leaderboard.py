"""Scores, ranking and the leaderboard rules on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import DAY, at, feed, millis, rsvp
from trendwell.operators import scoring
from trendwell.plans import leaderboard


def board(spark, rows, as_of, **settings):
    out = leaderboard.trending_topics(feed(spark, rows), as_of=as_of, **settings).collect()
    return [(r.topic, r.trend) for r in out]


def state_df(spark, rows):
    return spark.createDataFrame([(t, b, c, DAY) for t, b, c in rows],
                                 "topic string, bucket bigint, count bigint, last_seen timestamp")


@pytest.mark.parametrize("decay,expected", [(1.0, 11), (2.0, 6), (0.0, 24)])
def test_trend_of_saved_counts(spark, decay, expected):
    state = state_df(spark, [("t", 427339, 15), ("t", 427340, 6), ("t", 427341, 3)])
    row = scoring.trend_scores(state, F.lit(427341), decay).first()
    assert row.trend == expected


def test_truncation_after_rounding(spark):
    state = state_df(spark, [("t", 0, 49), ("u", 1, 1)])
    trends = {r.topic: r.trend for r in scoring.trend_scores(state, F.lit(48), 1.0).collect()}
    assert trends["t"] == 1


def test_top_topics_order_ties_and_prefix(spark):
    scores = spark.createDataFrame([("b", 5), ("a", 5), ("c", 0), ("d", 7)], "topic string, trend bigint")
    top3 = [(r.rank, r.topic) for r in scoring.top_topics(scores, 3).collect()]
    assert top3 == [(1, "d"), (2, "a"), (3, "b")]
    top4 = [(r.rank, r.topic) for r in scoring.top_topics(scores, 4).collect()]
    assert top4[:3] == top3 and top4[3] == (4, "c")
    with pytest.raises(ValueError):
        scoring.top_topics(scores, 0)


def test_documented_against_literal_counting(spark):
    rows = [rsvp(1, at(0, 30), ("A", "B"), "E", guests=1), rsvp(2, at(9, 30), ("C",), "E", guests=4)]
    as_of = at(10)
    assert board(spark, rows, as_of) == [("E", 7), ("C", 5), ("A", 2), ("B", 2)]
    assert board(spark, rows, as_of, fanout="first", replay=True) == [("A", 20), ("C", 5)]


def test_redelivery_window(spark):
    once = [rsvp(1, at(0)), rsvp(1, at(9, 59))]
    twice = [rsvp(1, at(0)), rsvp(1, at(10))]
    assert board(spark, once, at(20), idle_minutes=None) == [("A", 1), ("E", 1)]
    assert board(spark, twice, at(20), idle_minutes=None) == [("A", 2), ("E", 2)]


def test_later_no_does_not_retract(spark):
    rows = [rsvp(1, at(0)), rsvp(1, at(1), response="no")]
    assert board(spark, rows, at(2)) == [("A", 1), ("E", 1)]


def test_retention_is_inclusive(spark):
    now = dt.datetime(2026, 6, 2, 12, 30)
    kept = rsvp(1, now, mtime_ts=now - dt.timedelta(hours=24))
    dropped = rsvp(2, now, ("B",), "F", mtime_ts=now - dt.timedelta(hours=25))
    result = dict(board(spark, [kept, dropped], now, decay=0.0))
    assert result == {"A": 1, "E": 1, "B": 0, "F": 0}


def test_late_and_future_event_times(spark):
    now = dt.datetime(2026, 6, 2, 12, 30)
    late = rsvp(1, now, ("A",), "", guests=3, mtime_ts=now - dt.timedelta(hours=3))
    future = rsvp(2, now, ("F",), "", guests=3, mtime_ts=now + dt.timedelta(hours=1))
    assert dict(board(spark, [late, future], now)) == {"A": 1, "F": 2}


def test_idle_gap_boundary(spark):
    kept = [rsvp(1, at(0)), rsvp(2, at(70))]
    reset = [rsvp(1, at(0)), rsvp(2, at(70, 1))]
    assert board(spark, kept, at(70, 1), decay=0.0) == [("A", 2), ("E", 2)]
    assert board(spark, reset, at(70, 1), decay=0.0) == [("A", 1), ("E", 1)]
    assert board(spark, [rsvp(1, at(0))], at(70, 1)) == []


def test_event_name_equal_to_topic_counts_twice(spark):
    assert board(spark, [rsvp(1, at(0), ("A",), "A")], at(1)) == [("A", 2)]


def test_names_are_trimmed_not_folded(spark):
    rows = [rsvp(1, at(0), (" Yoga\t", "yoga", None, "  "), "")]
    assert board(spark, rows, at(1)) == [("Yoga", 1), ("yoga", 1)]


def test_empty_input_gives_empty_board(spark):
    out = leaderboard.trending_topics(feed(spark, []), as_of=DAY)
    assert out.columns == ["as_of", "rank", "topic", "trend"] and out.count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    rows = [rsvp(i % 7, at(i * 3), (f"T{i % 5}", f"U{i % 3}"), f"E{i % 2}", guests=i % 3) for i in range(60)]
    df = feed(spark, rows)
    a = leaderboard.trending_topics(df, as_of=at(200), idle_minutes=None).collect()
    b = leaderboard.trending_topics(df.repartition(5), as_of=at(200), idle_minutes=None).collect()
    assert a == b


def test_decay_zero_equals_topic_totals(spark):
    rows = [rsvp(i, at(i * 7), (f"T{i % 4}",), "", guests=i % 2,
                 mtime_ts=at(i * 7) - dt.timedelta(hours=i % 30)) for i in range(40)]
    df = feed(spark, rows)
    popular = {r.topic: r.trend for r in leaderboard.popular_topics(df, as_of=at(300), n=50).collect()}
    totals = {r.topic: r.total for r in leaderboard.topic_totals(df, as_of=at(300)).collect()}
    assert popular == totals


def test_settings_are_validated():
    for bad in (dict(n=0), dict(days=-1), dict(decay=float("nan")), dict(fanout="most"),
                dict(idle_minutes=-5)):
        with pytest.raises(ValueError):
            leaderboard.BoardSettings(**bad).validated()
    assert leaderboard.BoardSettings(fanout=" First ").validated().fanout == "first"


def test_millis_helper_matches_bucket():
    assert millis(dt.datetime(1970, 1, 1, 1)) // 3_600_000 == 1
