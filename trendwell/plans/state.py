"""Saved topic state: clean it, seed counting with it, merge new counts into it.

A state table has one row per (topic, bucket): count and the topic's last_seen.
A topic with an empty state keeps one row with null bucket and count.  State
rows join the feed's topic rows as rows of their own (weight = count, arrival =
last_seen), so the idle rule, retention and scoring treat both alike.

Writes replace the state atomically: each run writes a new version folder and
then appends a commit row naming it.  Readers take the latest committed
version, so they see either the old or the new state, never a half-written one;
nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, as_timestamp, hour_of_ts, total
from trendwell.operators.scoring import retention_limit
from trendwell.plans.leaderboard import (BoardSettings, feed_topic_rows, rank_topic_rows, resolve_as_of,
                                         state_rows, topic_states, unpack_counts)
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES
from trendwell.sources.tables import read_if_exists

STATE_COLUMNS = ["topic", "bucket", "count", "last_seen"]
# The instant at which the saved state was taken, and its hour number.
STATE_STOP = "2026-06-01 00:00:00"
STATE_STOP_HOUR = 494_520


def distinct_state(state: DataFrame) -> DataFrame:
    """Exactly repeated state rows count once."""
    return state.select(*STATE_COLUMNS).dropDuplicates()


def retain_state_days(state: DataFrame, now_hour: int = STATE_STOP_HOUR, days: int = 1) -> DataFrame:
    """Keep state rows whose bucket is at or after ``now_hour - 24 * days``; null buckets go."""
    kept = state.filter(F.col("bucket") >= retention_limit(F.lit(int(now_hour)), days))
    return kept.select(*STATE_COLUMNS).dropDuplicates()


def seed_rows(state: DataFrame) -> DataFrame:
    """State rows as topic rows: weight = count, arrival = last_seen (repeats once).

    A row with null bucket or count carries no weight; it only keeps its topic
    alive at ``last_seen``.
    """
    return distinct_state(state).select(
        "topic",
        F.when(F.col("bucket").isNotNull(), F.col("count")).alias("weight"),
        F.when(F.col("count").isNotNull(), F.col("bucket")).alias("bucket"),
        F.col("last_seen").alias("arrival_ts"))


def seed_topics(state: DataFrame, counts: DataFrame) -> DataFrame:
    """Hourly counts plus a saved starting state: one row per (topic, bucket) in either.

    A state topic with only null buckets, and no other row, appears once with a
    null bucket and count 0.  Topics match exactly as written.
    """
    from_state = distinct_state(state).select(
        "topic", "bucket", F.when(F.col("bucket").isNotNull(), F.col("count")).alias("count"))
    both = counts.select("topic", "bucket", "count").unionByName(from_state)
    summed = both.groupBy("topic", "bucket").agg(F.coalesce(total("count"), F.lit(0)).alias("count"))
    has_hours = F.max(F.col("bucket").isNotNull().cast("int")).over(Window.partitionBy("topic"))
    return summed.withColumn("_hours", has_hours).filter(
        F.col("bucket").isNotNull() | (F.col("_hours") == 0)).drop("_hours")


def compact_topic_state(state: DataFrame, as_of=STATE_STOP, days: int = 1,
                        idle_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Collapse repeats, drop expired hours, forget topics idle at ``as_of``.

    Returns topic, bucket, count, last_seen (the topic's latest); a remaining topic
    without hours keeps one row with null bucket and count.
    """
    as_of_col = as_timestamp(as_of)
    rows = distinct_state(state)
    latest = F.max("last_seen").over(Window.partitionBy("topic"))
    rows = rows.withColumn("last_seen", latest).filter(
        F.unix_micros(as_of_col) - F.unix_micros(F.col("last_seen")) <= F.lit(idle_minutes * MICROS_PER_MINUTE))
    live = rows.select("topic", "last_seen").distinct()
    kept = rows.filter(F.col("bucket") >= retention_limit(hour_of_ts(as_of_col), days))
    counts = kept.groupBy("topic", "bucket").agg(total("count").alias("count"))
    return unpack_counts(counts, live)


def resumed_rows(state: DataFrame, feed: DataFrame, as_of, settings: BoardSettings) -> DataFrame:
    """Saved state rows followed by the feed's topic rows, one topic-row table."""
    feed_rows = feed_topic_rows(feed, as_of, settings).select("topic", "weight", "bucket", "arrival_ts")
    return seed_rows(state).unionByName(feed_rows)


def upsert_topic_state(state: DataFrame, feed: DataFrame, as_of=None, days: int = 1,
                       idle_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Merge the feed into saved state, expiring old hours and idle topics.

    One row per live topic and retained bucket with the summed count and the
    topic's latest arrival; a live topic with no bucket gives one null row.
    """
    settings = BoardSettings(days=days, idle_minutes=idle_minutes).validated()
    as_of_col = resolve_as_of(feed, as_of)
    return state_rows(topic_states(resumed_rows(state, feed, as_of, settings), as_of_col, settings))


def trending_topics_resume(state: DataFrame, feed: DataFrame, as_of=None, n: int = 10, days: int = 1,
                           decay: float = 1.0, idle_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """The leaderboard after a restart: saved state first, then the feed."""
    settings = BoardSettings(n, days, decay, idle_minutes).validated()
    as_of_col = resolve_as_of(feed, as_of)
    return rank_topic_rows(resumed_rows(state, feed, as_of, settings), as_of_col, settings)


# -- atomic state table ------------------------------------------------------------

COMMITS = "_commits"


def read_state_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of a state table, or None when none was committed."""
    commits = read_if_exists(spark, os.path.join(path, COMMITS))
    if commits is None:
        return None
    version = commits.agg(F.max_by("version", "committed")).first()[0]
    if version is None:
        return None
    return spark.read.parquet(os.path.join(path, version))


def write_state_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the state table at ``path`` and commit it.

    The data lands in its own folder first; only then is one commit row appended,
    so a failure part-way leaves the previous version current, and readers never
    see a half-written version.  Earlier versions are kept, nothing is deleted.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(path, version))
    spark.createDataFrame([(version, time.time_ns())], "version string, committed bigint").coalesce(1) \
        .write.mode("append").parquet(os.path.join(path, COMMITS))
    return version
