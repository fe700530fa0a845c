"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs, with the default settings of its purpose,
and returns a lazy DataFrame.  Jobs first apply the session settings they are
defined under (UTC, adaptive execution).  Jobs whose purpose includes writing (state
tables, landed records, quarantine) write under the folder named by the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.operators import decode, land, recover, rsvps, scoring, sessions
from trendwell.plans import (aliases, answers, archive, attendance, audits, backtest, counts, history, leaderboard,
                             requests, state, suggestions, surges)
from trendwell.session import REQUIRED_CONF, checkpoint_dir
from trendwell.sources import tables


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs are defined under: UTC times and adaptive execution."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed(prepare(spark), data_dir)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "trendwell", f"{name}-{uuid.uuid4().hex}")


def _interested(spark, data_dir):
    return rsvps.interested_rsvps(_feed(spark, data_dir))


def _topic_rows(spark, data_dir):
    return rsvps.explode_topics(rsvps.dedup_rsvps(_interested(spark, data_dir)))


# -- decoding ------------------------------------------------------------------------

def decode_rsvps(spark, data_dir):
    return decode.decode_rsvps(_feed(spark, data_dir))


def quarantine_malformed(spark, data_dir):
    return decode.quarantine_malformed(_feed(spark, data_dir))


def json_fields(spark, data_dir):
    return decode.json_fields(_feed(spark, data_dir))


def encode_rsvp_json(spark, data_dir):
    return land.encode_rsvp_json(tables.read_archive(prepare(spark), data_dir))


def read_capture_lines(spark, data_dir):
    return audits.read_capture_lines(tables.read_capture(prepare(spark), data_dir))


def land_rsvp_feed(spark, data_dir):
    """Land the feed: quarantine malformed records, append the rest to a records table.

    Both appends skip coordinates already present, so running again on the same folder adds nothing.
    """
    feed = _feed(spark, data_dir)
    base = work_dir(spark, "land_rsvp_feed")
    records, quarantine = os.path.join(base, "records"), os.path.join(base, "quarantine")
    land.append_new(land.quarantined_records(feed), quarantine, decode.COORDINATES)
    land.append_new(land.land_rsvp_feed(feed), records, decode.COORDINATES)
    return spark.read.parquet(records)


def recover_malformed(spark, data_dir):
    """Move what can be read of the malformed messages to a table; the rest stays in quarantine."""
    base = work_dir(spark, "recover_malformed")
    malformed, recovered, rest = (os.path.join(base, name) for name in ("malformed", "recovered", "quarantine"))
    decode.quarantine_malformed(_feed(spark, data_dir)).dropDuplicates(decode.COORDINATES).write.parquet(malformed)
    quarantined = spark.read.parquet(malformed)
    recover.recover_malformed(quarantined).write.parquet(recovered)
    found = spark.read.parquet(recovered)
    quarantined.join(found, decode.COORDINATES, "left_anti").write.parquet(rest)
    return found


def publish_feed_lines(spark, data_dir):
    """Publish every non-null message unchanged and unkeyed to a folder; read it back."""
    from trendwell.streaming import jobs as streaming_jobs
    path = os.path.join(work_dir(spark, "publish_feed_lines"), "outbound")
    streaming_jobs.publish_messages(_feed(spark, data_dir), path)
    return spark.read.parquet(path)


# -- row operators -------------------------------------------------------------------

def filter_interested(spark, data_dir):
    return rsvps.filter_interested(decode.decode_rsvps(_feed(spark, data_dir)))


def attendee_weight(spark, data_dir):
    return rsvps.attendee_weight(_interested(spark, data_dir))


def hour_bucket(spark, data_dir):
    feed = _feed(spark, data_dir)
    return rsvps.hour_bucket(rsvps.interested_rsvps(feed), rsvps.latest_arrival(feed))


def dedup_rsvps(spark, data_dir):
    kept = rsvps.dedup_rsvps(_interested(spark, data_dir))
    return kept.select(*decode.COORDINATES, "arrival_ts", "rsvp_id", "mtime", "guests")


def sliding_rsvps(spark, data_dir):
    return rsvps.sliding_rsvps(_interested(spark, data_dir))


def explode_topics(spark, data_dir):
    return _topic_rows(spark, data_dir)


def explode_topics_first(spark, data_dir):
    return rsvps.explode_first_topic(rsvps.dedup_rsvps(_interested(spark, data_dir)))


# -- counts --------------------------------------------------------------------------

def hourly_topic_counts(spark, data_dir):
    return counts.hourly_topic_counts(_topic_rows(spark, data_dir))


def topic_surges(spark, data_dir):
    return surges.topic_surges(hourly_topic_counts(spark, data_dir), _feed(spark, data_dir))


def merge_counts(spark, data_dir):
    return counts.merge_counts(_topic_rows(spark, data_dir))


def approx_topic_rsvps(spark, data_dir):
    return counts.approx_topic_rsvps(_topic_rows(spark, data_dir))


def topic_reach_history(spark, data_dir):
    return counts.topic_reach_history(_topic_rows(spark, data_dir))


def approx_trending_topics(spark, data_dir):
    return counts.approx_trending_topics(_feed(spark, data_dir))


def decay_weight(spark, data_dir):
    feed = _feed(spark, data_dir)
    hourly = counts.hourly_topic_counts(rsvps.explode_topics(rsvps.dedup_rsvps(rsvps.interested_rsvps(feed))))
    return scoring.decay_weight(hourly, rsvps.latest_arrival(feed))


def expire_idle_topics(spark, data_dir):
    feed = _feed(spark, data_dir)
    rows = rsvps.explode_topics(rsvps.dedup_rsvps(rsvps.interested_rsvps(feed)))
    return sessions.expire_idle_topics(rows, rsvps.latest_arrival(feed))


# -- saved state ---------------------------------------------------------------------

def _state(spark, data_dir):
    return tables.read_topic_state(prepare(spark), data_dir)


def trend_scores(spark, data_dir):
    return scoring.trend_scores(_state(spark, data_dir), F.lit(state.STATE_STOP_HOUR))


def top_topics(spark, data_dir):
    return scoring.top_topics(scoring.trend_scores(_state(spark, data_dir), F.lit(state.STATE_STOP_HOUR)))


def retain_days(spark, data_dir):
    return state.retain_state_days(_state(spark, data_dir))


def seed_topics(spark, data_dir):
    return state.seed_topics(_state(spark, data_dir), counts.hourly_topic_counts(_topic_rows(spark, data_dir)))


def compact_topic_state(spark, data_dir):
    """Compact the saved state and write it as the new current state version."""
    path = work_dir(spark, "topic_state")
    state.write_state_table(_state(spark, data_dir), path)
    compacted = state.compact_topic_state(state.read_state_table(spark, path))
    state.write_state_table(compacted, path)
    return state.read_state_table(spark, path)


def upsert_topic_state(spark, data_dir):
    """Merge the feed into the saved state and replace the state table atomically."""
    path = work_dir(spark, "topic_state")
    state.write_state_table(_state(spark, data_dir), path)
    merged = state.upsert_topic_state(state.read_state_table(spark, path), _feed(spark, data_dir))
    state.write_state_table(merged, path)
    return state.read_state_table(spark, path)


def trending_topics_resume(spark, data_dir):
    """Rank from saved state plus the feed, then save the merged state for the next run."""
    path = work_dir(spark, "topic_state")
    state.write_state_table(_state(spark, data_dir), path)
    saved = state.read_state_table(spark, path)
    feed = _feed(spark, data_dir)
    board = state.trending_topics_resume(saved, feed)
    state.write_state_table(state.upsert_topic_state(saved, feed), path)
    return board


# -- leaderboards --------------------------------------------------------------------

def trending_topics(spark, data_dir):
    return leaderboard.trending_topics(_feed(spark, data_dir))


def trending_topics_no_idle(spark, data_dir):
    return leaderboard.trending_topics(_feed(spark, data_dir), idle_minutes=None)


def trending_topics_first_topic(spark, data_dir):
    return leaderboard.trending_topics(_feed(spark, data_dir), fanout="first")


def trending_topics_replay(spark, data_dir):
    return leaderboard.trending_topics(_feed(spark, data_dir), replay=True)


def trending_topics_literal(spark, data_dir):
    return leaderboard.trending_topics(_feed(spark, data_dir), fanout="first", replay=True)


def popular_topics(spark, data_dir):
    return leaderboard.popular_topics(_feed(spark, data_dir))


def topic_totals(spark, data_dir):
    return leaderboard.topic_totals(_feed(spark, data_dir))


def track_topics(spark, data_dir):
    return leaderboard.track_topics(_feed(spark, data_dir))


def topic_snapshot(spark, data_dir):
    return leaderboard.topic_snapshot(_feed(spark, data_dir))


def render_leaderboard(spark, data_dir):
    feed = _feed(spark, data_dir)
    board = leaderboard.trending_topics(feed)
    instant = feed.agg(F.max("arrival_ts").alias("as_of"))
    return scoring.render_boards(board, instant, ["as_of"])


def leaderboard_history(spark, data_dir):
    return history.leaderboard_history(_feed(spark, data_dir))


def leaderboard_history_literal(spark, data_dir):
    return history.leaderboard_history_literal(_feed(spark, data_dir))


def leaderboard_text_history(spark, data_dir):
    return history.leaderboard_text_history(_feed(spark, data_dir))


def decay_backtest(spark, data_dir):
    return backtest.decay_backtest(_feed(spark, data_dir))


def topic_aliases(spark, data_dir):
    return aliases.topic_aliases(seed_topics(spark, data_dir))


def _all_records(spark, data_dir):
    """The archive and the landed feed together."""
    landed = land.land_rsvp_feed(_feed(spark, data_dir))
    archived = tables.read_archive(spark, data_dir)
    return archived.unionByName(landed.select(*archived.columns))


def event_attendance(spark, data_dir):
    """Expected attendance from the archive and the landed feed together."""
    return attendance.event_attendance(_all_records(spark, data_dir))


def rsvp_history(spark, data_dir):
    """Keep all answers with their times as a table; the current ones lie in a partition of their own."""
    path = os.path.join(work_dir(spark, "rsvp_history"), "answers")
    found = answers.rsvp_history(_all_records(spark, data_dir))
    found.withColumn("current", F.col("valid_to").isNull()).write.partitionBy("current").parquet(path)
    return spark.read.parquet(path).select(*found.columns)


def suggest_groups(spark, data_dir):
    return suggestions.suggest_groups(_all_records(spark, data_dir))


def validate_board_requests(spark, data_dir):
    return requests.validate_board_requests(tables.read_board_requests(prepare(spark), data_dir))


def board_request_leaderboards(spark, data_dir):
    return requests.board_request_leaderboards(_feed(spark, data_dir), tables.read_board_requests(prepare(spark), data_dir))


def daily_popular_topics(spark, data_dir):
    return requests.daily_popular_topics(_feed(spark, data_dir))


def archive_hourly_topic_counts(spark, data_dir):
    return archive.archive_hourly_topic_counts(tables.read_archive(prepare(spark), data_dir))


def archive_trending_topics(spark, data_dir):
    return archive.archive_trending_topics(tables.read_archive(prepare(spark), data_dir))


def trending_topics_with_history(spark, data_dir):
    return archive.trending_topics_with_history(tables.read_archive(prepare(spark), data_dir), _feed(spark, data_dir))


# -- audits --------------------------------------------------------------------------

def ingest_audit(spark, data_dir):
    return audits.ingest_audit(_feed(spark, data_dir))


def redelivery_audit(spark, data_dir):
    return audits.redelivery_audit(_feed(spark, data_dir))


def capture_ingest_audit(spark, data_dir):
    return audits.capture_ingest_audit(tables.read_capture(prepare(spark), data_dir))
