"""Many leaderboards in one job equal separate single-instant rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import at, feed, rsvp
from trendwell.operators import rsvps
from trendwell.plans import history, leaderboard, requests


def sample_feed(spark):
    rows = []
    for i in range(45):
        arrival = at(i * 11 + (i % 4) * 37)
        rows.append(rsvp(i % 9, arrival, (f"T{i % 4}", f"U{i % 3}"), f"E{i % 2}", guests=i % 3,
                         mtime_ts=arrival - dt.timedelta(hours=(i % 5) * 6, minutes=i % 13)))
    return feed(spark, rows)


def single(df, as_of, **settings):
    return [(r.rank, r.topic, r.trend) for r in leaderboard.trending_topics(df, as_of=as_of, **settings).collect()]


def test_history_equals_ranking_at_every_tick(spark):
    df = sample_feed(spark)
    start, end = at(0), at(700)
    series = history.leaderboard_history(df, start=start, end=end, step_minutes=7).cache()
    checked = 0
    by_tick = {}
    for r in series.collect():
        by_tick.setdefault(r.as_of, []).append((r.rank, r.topic, r.trend))
    tick = start
    while tick <= end:
        assert sorted(by_tick.get(tick, [])) == single(df, tick), tick
        checked += 1
        tick += dt.timedelta(minutes=7 * 9)
    assert checked >= 10


def test_literal_history_equals_literal_ranking(spark):
    df = sample_feed(spark)
    series = history.leaderboard_history_literal(df, start=at(0), end=at(600), step_minutes=13).collect()
    by_tick = {}
    for r in series:
        by_tick.setdefault(r.as_of, []).append((r.rank, r.topic, r.trend))
    for k in range(0, 47, 9):
        tick = at(k * 13)
        assert sorted(by_tick.get(tick, [])) == single(df, tick, fanout="first", replay=True), tick


def test_text_history_has_every_tick(spark):
    df = sample_feed(spark)
    texts = history.leaderboard_text_history(df, start=at(0), end=at(100), step_minutes=10).collect()
    assert len(texts) == 11
    for r in texts:
        expected = "\n".join(t for _, t, _ in single(df, r.as_of))
        assert r.text == expected


def test_requests_equal_single_runs(spark):
    df = sample_feed(spark)
    reqs = spark.createDataFrame(
        [(1, at(300), 5, 1, 1.0, 70, "all", False), (2, at(500), 3, 2, 0.5, None, "first", False),
         (3, at(420), 10, 1, 2.0, 30, "all", True), (4, at(450), 0, 1, 1.0, 70, "all", False),
         (5, at(450), 4, 1, float("nan"), 70, "all", False), (6, at(600), 4, 1, 1.0, 70, " FIRST ", True)],
        "request_id bigint, as_of timestamp, top_n int, days int, decay double, idle_minutes int, "
        "fanout string, replay boolean")
    valid = {r.request_id: r.reason for r in requests.validate_board_requests(reqs).collect()}
    assert valid == {1: None, 2: None, 3: None, 4: "top_n", 5: "decay", 6: None}
    got = {}
    for r in requests.board_request_leaderboards(df, reqs).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.topic, r.trend))
    assert sorted(got.get(1, [])) == single(df, at(300), n=5)
    assert sorted(got.get(2, [])) == single(df, at(500), n=3, days=2, decay=0.5, idle_minutes=None, fanout="first")
    assert sorted(got.get(3, [])) == single(df, at(420), idle_minutes=30, decay=2.0, replay=True)
    assert sorted(got.get(6, [])) == single(df, at(600), n=4, fanout="first", replay=True)
    assert 4 not in got and 5 not in got


def test_daily_boards_equal_popular_at_day_end(spark):
    rows = [rsvp(i, at(i * 95), (f"T{i % 3}",), "", guests=i % 2) for i in range(40)]
    df = feed(spark, rows)
    daily = requests.daily_popular_topics(df).collect()
    days = sorted({r.day for r in daily})
    last = max(r[1] for r in rows)
    for day in days:
        end = min(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) - dt.timedelta(microseconds=1), last)
        expected = [(r.rank, r.topic, r.trend) for r in leaderboard.popular_topics(df, as_of=end).collect()]
        assert sorted((r.rank, r.topic, r.trend) for r in daily if r.day == day) == expected
        assert {r.as_of for r in daily if r.day == day} == {end}


def test_series_plan_limits_each_tick_before_the_shuffle(spark):
    df = sample_feed(spark)
    plan = history.leaderboard_history(df, start=at(0), end=at(100))._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in plan.toString()


def test_zero_timeout_requests_equal_single_runs(spark):
    rows = [rsvp(1, at(0)), rsvp(2, at(5), ("B",)), rsvp(3, at(5), ("C",), "F"), rsvp(4, at(9, 30), ("A",))]
    df = feed(spark, rows)
    reqs = spark.createDataFrame(
        [(1, at(5), 10, 1, 1.0, 0, "all", False), (2, at(6), 10, 1, 1.0, 0, "all", False),
         (3, at(9, 30), 10, 1, 0.0, 0, "all", False), (4, at(9, 30), 10, 1, 0.0, 5, "all", False)],
        "request_id bigint, as_of timestamp, top_n int, days int, decay double, idle_minutes int, "
        "fanout string, replay boolean")
    got = {}
    for r in requests.board_request_leaderboards(df, reqs).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.topic, r.trend))
    assert sorted(got.get(1, [])) == single(df, at(5), idle_minutes=0)
    assert 2 not in got and single(df, at(6), idle_minutes=0) == []
    assert sorted(got.get(3, [])) == single(df, at(9, 30), idle_minutes=0, decay=0.0)
    assert sorted(got.get(4, [])) == single(df, at(9, 30), idle_minutes=5, decay=0.0)


def test_history_without_timeout_equals_ranking(spark):
    df = sample_feed(spark)
    series = history.leaderboard_history(df, start=at(0), end=at(600), step_minutes=60, idle_minutes=None,
                                         days=2, decay=0.5).collect()
    by_tick = {}
    for r in series:
        by_tick.setdefault(r.as_of, []).append((r.rank, r.topic, r.trend))
    for k in range(0, 11, 3):
        tick = at(k * 60)
        assert sorted(by_tick.get(tick, [])) == single(df, tick, idle_minutes=None, days=2, decay=0.5), tick


def test_busy_topics_give_few_cells_between_requests(spark):
    minute = F.col("id").cast("int")
    rows = spark.range(600).select(
        F.lit("A").alias("topic"), F.lit(1).cast("long").alias("weight"), F.lit(0).cast("long").alias("bucket"),
        (F.lit(at(0)).cast("timestamp") + F.make_dt_interval(mins=minute)).alias("arrival_ts"))
    reqs = spark.createDataFrame([(1, at(330)), (2, at(405))], "request_id bigint, as_of timestamp")
    cells = requests.request_cells(rows, reqs, [], [(70,)]).orderBy("at").collect()
    assert sum(c.weight for c in cells) == 600
    # Ten hours, two of them split around the minute of a request.
    assert len(cells) == 14


def test_scores_of_quiet_topics_are_runs_not_ticks(spark):
    df = feed(spark, [rsvp(1, at(10), ("A",), ""), rsvp(2, at(300), ("B",), "")])
    settings = leaderboard.BoardSettings()
    rows = leaderboard.feed_topic_rows(df, None, settings).select("topic", "weight", "bucket", "arrival_ts")
    start, end = F.lit(at(0)).cast("timestamp"), F.lit(at(300)).cast("timestamp")
    runs = history.score_series(history.series_cells(rows, start, end, 1, settings), start, 1, settings)
    found = sorted((r.topic, r.first_tick, r.last_tick, r.trend) for r in runs.collect())
    assert found == [("A", 10, 59, 1), ("A", 60, 80, 0), ("B", 300, 300, 1)]


def test_history_with_more_topics_than_places_equals_ranking(spark):
    rows = [rsvp(1000 * k + i, at(i * 20, k), (f"Busy{k}",), "", guests=k) for k in range(4) for i in range(13)]
    rows += [rsvp(9000 + i, at(i * 7), (f"Quiet{i}",), "", guests=i % 9) for i in range(34)]
    df = feed(spark, rows)
    by_tick = {}
    for r in history.leaderboard_history(df, start=at(0), end=at(240), step_minutes=1, n=3).collect():
        by_tick.setdefault(r.as_of, []).append((r.rank, r.topic, r.trend))
    assert len(by_tick) == 241
    for minute in (0, 59, 60, 119, 147, 200, 240):
        assert sorted(by_tick[at(minute)]) == single(df, at(minute), n=3), minute


def test_first_topic_rows_need_one_name(spark):
    df = feed(spark, [rsvp(1, at(0), (None, " A", "B"), "E"), rsvp(2, at(1), (), "F"), rsvp(3, at(2), (" ", "C"), "G")])
    full = rsvps.interested_rsvps(df)
    kept = rsvps.keep_first_topic(full)
    found = [(r.topic_names, r.event_name) for r in kept.orderBy("rsvp_id").collect()]
    assert found == [([" A"], None), ([], "F"), ([" "], None)]
    assert sorted(rsvps.explode_first_topic(kept).collect()) == sorted(rsvps.explode_first_topic(full).collect())
