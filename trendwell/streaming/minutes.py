"""A leaderboard for every minute of a live feed, started from saved topic state.

Each micro-batch publishes the boards of the minutes that have passed since the last one,
also of minutes without a message.  Between batches the job keeps three small tables, one
version per batch:

* ``state``: hourly counts per live topic, up to an instant called the hold;
* ``recent``: interested RSVPs that arrived after the hold, which are counted again with the
  next batch, and those of the ten minutes before it, which re-deliveries are compared with;
* ``boards``: the boards the batch published.

State and recent RSVPs expire by themselves, so a batch costs the same after a day and after
a year.  A batch that is replayed after a failure reads the same earlier versions, so nothing
is counted twice, and the starting state is only read by the very first batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, as_timestamp
from trendwell.operators import rsvps
from trendwell.operators.decode import COORDINATES
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES
from trendwell.plans import history, leaderboard, state as saved_state
from trendwell.streaming import jobs as stream

RECENT_SCHEMA = ("feed_topic string, feed_partition int, msg_offset bigint, arrival_ts timestamp, rsvp_id bigint, "
                 "mtime bigint, guests bigint, event_name string, topic_names array<string>")
BOARD_TYPE = "array<struct<topic:string,trend:bigint>>"


def with_pulses(feed: DataFrame) -> DataFrame:
    """The feed with an empty message every second, stamped with the current time.

    A streaming query runs no batch without new rows.  Pulses let a live job publish boards
    while the feed is quiet; they count as malformed messages.
    """
    ticks = feed.sparkSession.readStream.format("rate").load()
    empty = {f.name: F.lit(None).cast(f.dataType) for f in feed.schema}
    return feed.unionByName(ticks.select(*[
        (F.col("timestamp") if name == "arrival_ts" else value).alias(name) for name, value in empty.items()]))


def pack_boards(ranked: DataFrame, first_us: int, last_us: int) -> DataFrame:
    """One row per minute with its ranked topics as a list, empty where nothing is ranked."""
    minutes = ranked.sparkSession.range(first_us // MICROS_PER_MINUTE, last_us // MICROS_PER_MINUTE + 1).select(
        F.timestamp_micros(F.col("id") * MICROS_PER_MINUTE).alias("as_of"))
    ordered = F.array_sort(F.collect_list(F.struct("rank", "topic", "trend")))
    boards = ranked.groupBy("as_of").agg(F.transform(ordered, lambda e: F.struct(e["topic"], e["trend"])).alias("board"))
    return minutes.join(boards, "as_of", "left").select(
        "as_of", F.coalesce("board", F.array().cast(BOARD_TYPE)).cast(BOARD_TYPE).alias("board"))


def minute_boards_stream(feed: DataFrame, base: str, checkpoint: str, start, seed: DataFrame | None = None,
                         n: int = 10, days: int = 1, decay: float = 1.0,
                         idle_minutes: int | None = DEFAULT_IDLE_MINUTES, late_minutes: int = 0,
                         trigger: dict | None = None):
    """Publish the leaderboard of every whole minute from ``start`` on, continuously.

    ``seed`` is topic state that an earlier run saved (topic, bucket, count, last_seen).
    A minute's board counts every message that arrived up to it.  Messages read up to
    ``late_minutes`` after later ones revise the boards since their arrival; messages read
    later still count from the first open minute.  A live job that runs on a quiet feed needs
    :func:`with_pulses`, with ``late_minutes`` of 1 or more for the time messages take.

    Read the boards with :func:`read_boards`.
    """
    settings = leaderboard.BoardSettings(n, days, decay, idle_minutes).validated()
    if late_minutes is None or int(late_minutes) < 0:
        raise ValueError("late_minutes must be 0 or more")
    spark = feed.sparkSession
    state_path, recent_path, board_path = (os.path.join(base, name) for name in ("state", "recent", "boards"))
    start_us = spark.range(1).select(F.unix_micros(as_timestamp(start))).first()[0]
    first_minute = -(-start_us // MICROS_PER_MINUTE) * MICROS_PER_MINUTE

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts, hold = stream.latest_batch(spark, state_path, stream.STATE_SCHEMA, before=batch_id)
        recent, latest = stream.latest_batch(spark, recent_path, RECENT_SCHEMA, before=batch_id)
        if hold is None:
            counts = spark.createDataFrame([], stream.STATE_SCHEMA) if seed is None else seed
            recent, hold = spark.createDataFrame([], RECENT_SCHEMA), first_minute - MICROS_PER_MINUTE
        batch = batch.cache()
        newest = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        latest = max(us for us in (newest, latest, hold) if us is not None)
        # A message may still arrive in the very instant of the latest one, so that instant stays open.
        next_hold = max(hold, ((latest - 1) // MICROS_PER_MINUTE - int(late_minutes)) * MICROS_PER_MINUTE)
        last_minute = latest // MICROS_PER_MINUTE * MICROS_PER_MINUTE
        instant = lambda us: F.timestamp_micros(F.lit(us))

        columns = recent.columns
        seen = recent.select("*", (F.col("arrival_ts") > instant(hold)).alias("_open")).unionByName(
            batch.filter("interested").select(*columns, F.lit(True).alias("_open")))
        # Of rows with the same arrival, those that the state already counts come first.
        kept = rsvps.dedup_rsvps(seen, tiebreak=["_open", *COORDINATES]).filter("_open")
        rows = saved_state.seed_rows(counts).unionByName(
            rsvps.explode_topics(kept).select("topic", "weight", "bucket", "arrival_ts")).cache()
        try:
            if last_minute > hold:
                first = instant(hold + MICROS_PER_MINUTE)
                cells = history.series_cells(rows, first, instant(last_minute), 1, settings)
                ranked = history.rank_series(history.score_series(cells, first, 1, settings), first, 1, settings.n)
                stream.write_batch(pack_boards(ranked, hold + MICROS_PER_MINUTE, last_minute), board_path, batch_id)
            states = leaderboard.topic_states(rows, instant(next_hold), settings)
            later = counts.select(*saved_state.STATE_COLUMNS).filter(F.col("last_seen") > instant(next_hold))
            stream.write_batch(leaderboard.state_rows(states).unionByName(later), state_path, batch_id, next_hold)
            oldest = next_hold - rsvps.DUPLICATE_WINDOW_MINUTES * MICROS_PER_MINUTE
            stream.write_batch(seen.filter(F.col("arrival_ts") > instant(oldest)).select(*columns), recent_path,
                               batch_id, latest)
        finally:
            rows.unpersist()
            batch.unpersist()

    return stream.run(stream.rsvp_stream(feed).writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_boards(spark: SparkSession, base: str) -> DataFrame:
    """The board of every published minute: as_of, board.  Of a revised board the latest counts."""
    return stream.read_batches(spark, os.path.join(base, "boards")).groupBy("as_of").agg(
        F.max_by("board", "batch_id").alias("board"))
