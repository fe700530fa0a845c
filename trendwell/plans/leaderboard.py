"""Leaderboards at one instant.

The flagship job ranks topics by decayed attendee weight at ``as_of``::

    raw messages -> decode -> keep "yes" -> drop re-deliveries -> one row per topic
      -> idle rule -> retention -> decayed score -> top N

Every mode below is the same plan with a different source of topic rows or
different settings, so they share one optimised physical shape: the only shuffle
of row-level data is the de-duplication by RSVP id; everything after it works on
partial aggregates of (topic, slot, bucket).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.functions.columns import as_timestamp, hour_of_ts, total, truncated_trend
from trendwell.operators.rsvps import latest_arrival, topic_rows
from trendwell.operators.scoring import decayed_sum, retention_limit, top_topics
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES, last_sessions

BOARD_COLUMNS = ["as_of", "rank", "topic", "trend"]


@dataclass(frozen=True)
class BoardSettings:
    """How a leaderboard is computed.

    n: topics kept; days: days of hourly buckets retained (one day keeps 25 hours);
    decay: power-law exponent (0 gives plain sums); idle_minutes: silence after
    which a topic forgets its history (None turns the rule off); fanout: "all"
    topics of an RSVP or only the "first"; replay: re-count each RSVP in every
    ten-minute sliding window instead of de-duplicating it.
    """

    n: int = 10
    days: int = 1
    decay: float = 1.0
    idle_minutes: int | None = DEFAULT_IDLE_MINUTES
    fanout: str = "all"
    replay: bool = False

    def validated(self) -> "BoardSettings":
        if self.n is None or int(self.n) < 1:
            raise ValueError("n must be at least 1")
        if self.days is None or int(self.days) < 0:
            raise ValueError("days must be 0 or more")
        if self.decay is None or not math.isfinite(float(self.decay)):
            raise ValueError("decay must be a finite number")
        fanout = (self.fanout or "").strip().lower()
        if fanout not in ("all", "first"):
            raise ValueError("fanout must be 'all' or 'first'")
        if self.replay is None:
            raise ValueError("replay must be true or false")
        if self.idle_minutes is not None and int(self.idle_minutes) < 0:
            raise ValueError("idle_minutes must be 0 or more")
        return replace(self, fanout=fanout)


def resolve_as_of(feed: DataFrame, as_of) -> Column:
    """A literal instant, or the feed's latest arrival when ``as_of`` is None."""
    return latest_arrival(feed) if as_of is None else as_timestamp(as_of)


def live_topic_slots(rows: DataFrame, as_of: Column, settings: BoardSettings) -> tuple[DataFrame, DataFrame]:
    """Idle rule at ``as_of``: (slots of last sessions, live topics)."""
    return last_sessions(rows, as_of, settings.idle_minutes)


def score_slots(slots: DataFrame, as_of: Column, settings: BoardSettings) -> DataFrame:
    """(topic, trend) for every live topic; 0 when no bucket is retained."""
    now_hour = hour_of_ts(as_of)
    score = decayed_sum(F.col("weight"), F.col("bucket"), now_hour, settings.days, settings.decay)
    return slots.groupBy("topic").agg(truncated_trend(score).alias("trend"))


def rank_topic_rows(rows: DataFrame, as_of: Column, settings: BoardSettings) -> DataFrame:
    """Rank topic rows (topic, weight, bucket, arrival_ts) at ``as_of``."""
    settings = settings.validated()
    slots, _ = live_topic_slots(rows, as_of, settings)
    board = top_topics(score_slots(slots, as_of, settings), settings.n)
    return board.select(as_of.alias("as_of"), "rank", "topic", "trend")


def feed_topic_rows(feed: DataFrame, as_of, settings: BoardSettings) -> DataFrame:
    """Topic rows of the feed for these settings, cut at a literal ``as_of`` at the scan."""
    cut = None if as_of is None else as_timestamp(as_of)
    return topic_rows(feed, settings.fanout, settings.replay, cut)


def trending_topics(feed: DataFrame, as_of=None, n: int = 10, days: int = 1, decay: float = 1.0,
                    idle_minutes: int | None = DEFAULT_IDLE_MINUTES, fanout: str = "all",
                    replay: bool = False) -> DataFrame:
    """The N topics with the most decayed yes-RSVP attendee weight at ``as_of``.

    ``as_of`` defaults to the feed's latest arrival.  Output: as_of, rank, topic, trend.
    """
    settings = BoardSettings(n, days, decay, idle_minutes, fanout, replay).validated()
    as_of_col = resolve_as_of(feed, as_of)
    rows = feed_topic_rows(feed, as_of, settings)
    return rank_topic_rows(rows, as_of_col, settings)


def popular_topics(feed: DataFrame, as_of=None, n: int = 10, days: int = 1,
                   idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Decay 0: the most popular topics of the last ``days`` days by plain attendee weight."""
    return trending_topics(feed, as_of, n=n, days=days, decay=0.0, idle_minutes=idle_minutes)


def topic_totals(feed: DataFrame, as_of=None, days: int = 1,
                 idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Each live topic's undecayed weight over its retained hours (0 when none is left)."""
    settings = BoardSettings(days=days, idle_minutes=idle_minutes).validated()
    as_of_col = resolve_as_of(feed, as_of)
    slots, _ = live_topic_slots(feed_topic_rows(feed, as_of, settings), as_of_col, settings)
    retained = F.col("bucket") >= retention_limit(hour_of_ts(as_of_col), days)
    weight = total(F.when(retained, F.col("weight")).otherwise(F.lit(0)))
    return slots.groupBy("topic").agg(F.coalesce(weight, F.lit(0)).alias("total"))


def topic_states(rows: DataFrame, as_of: Column, settings: BoardSettings) -> DataFrame:
    """Per live topic: its retained hours as a map (bucket -> weight), and last_seen.

    Every total carries its topic's last_seen, so two aggregates do, without a join.  A map
    holds retained hours only: its size is bounded by the retention, not by the data.
    """
    slots, _ = live_topic_slots(rows, as_of, settings)
    hours = slots.groupBy("topic", "bucket").agg(total("weight").alias("count"),
                                                 F.max("last_seen").alias("last_seen"))
    retained = F.col("bucket") >= retention_limit(hour_of_ts(as_of), settings.days)
    return hours.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.when(retained, F.struct("bucket", "count")))).alias("counts"),
        F.max("last_seen").alias("last_seen"))


def state_rows(states: DataFrame) -> DataFrame:
    """One row per topic and hour; a topic with no hour gives one null row."""
    return states.select("topic", F.explode_outer("counts").alias("bucket", "count"), "last_seen")


def track_topics(feed: DataFrame, as_of=None, days: int = 1,
                 idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """One packed state per live topic: counts map (bucket -> weight) and last_seen."""
    settings = BoardSettings(days=days, idle_minutes=idle_minutes).validated()
    as_of_col = resolve_as_of(feed, as_of)
    return topic_states(feed_topic_rows(feed, as_of, settings), as_of_col, settings)


def pack_counts(counts: DataFrame, live: DataFrame) -> DataFrame:
    """(topic, bucket, count) + (topic, last_seen) -> (topic, counts map, last_seen).

    A topic's map holds only its retained hours, so ``collect_list`` is bounded by
    the retention window, not by the data.
    """
    packed = counts.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("counts"))
    empty = F.create_map().cast("map<bigint,bigint>")
    return live.join(packed, "topic", "left").select(
        "topic", F.coalesce(F.col("counts"), empty).alias("counts"), "last_seen")


def topic_snapshot(feed: DataFrame, as_of=None, days: int = 1,
                   idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """The state of every live topic in long form; a topic with no hour gives one null row."""
    return state_rows(track_topics(feed, as_of, days, idle_minutes))


def unpack_counts(counts: DataFrame, live: DataFrame) -> DataFrame:
    return live.join(counts, "topic", "left").select("topic", "bucket", "count", "last_seen")
