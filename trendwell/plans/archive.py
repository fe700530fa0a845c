"""Rank from RSVPs that an earlier loader already decoded, alone or with the live feed.

Archived rows stand in for decoded messages: a null response is not interested,
null guests or mtime count as 0, a null group or topic list gives no topics, a
null event or name gives the event name "".  ``landed_ts`` is the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.functions.columns import as_timestamp, is_yes, total
from trendwell.operators.rsvps import RSVP_COLUMNS, dedup_rsvps, fan_out, interested_rsvps
from trendwell.plans.leaderboard import BoardSettings, rank_topic_rows
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES

ARCHIVE_TOPIC = "archive"
# Archive copies of one id may land at the same instant with different content;
# the earliest by these columns is kept, so reruns keep the same copy.
ARCHIVE_TIEBREAK = ["feed_topic", "feed_partition", "msg_offset", "mtime", "guests", "event_name", "topic_names"]
HISTORY_AS_OF = "2026-06-01 06:00:00"


def archive_rsvps(archive: DataFrame) -> DataFrame:
    """Interested archive rows in the RSVP row layout of the feed path.

    Archive rows have no broker coordinates; they get the topic "archive",
    partition 0 and offset 0, so ties in arrival keep one row either way.
    """
    rows = archive.filter(is_yes(F.col("response"))).select(
        F.lit(ARCHIVE_TOPIC).alias("feed_topic"), F.lit(0).alias("feed_partition"),
        F.lit(0).cast("long").alias("msg_offset"),
        F.col("landed_ts").alias("arrival_ts"), "response", "rsvp_id",
        F.coalesce(F.col("mtime"), F.lit(0)).cast("long").alias("mtime"),
        F.coalesce(F.col("guests"), F.lit(0)).cast("long").alias("guests"),
        F.coalesce(F.col("event.event_name"), F.lit("")).alias("event_name"),
        F.coalesce(F.col("group.group_topics.topic_name"), F.array().cast("array<string>")).alias("topic_names"))
    return rows.select(*RSVP_COLUMNS)


def archive_topic_rows(archive: DataFrame, fanout: str = "all") -> DataFrame:
    return fan_out(dedup_rsvps(archive_rsvps(archive), tiebreak=ARCHIVE_TIEBREAK), fanout)


def archive_hourly_topic_counts(archive: DataFrame) -> DataFrame:
    """Attendee weight per topic and event-time hour over the archive (no retention, no idle)."""
    rows = archive_topic_rows(archive)
    return rows.groupBy("topic", "bucket").agg(total("weight").alias("count"))


def archive_trending_topics(archive: DataFrame, as_of=None, n: int = 10, days: int = 1, decay: float = 1.0,
                            idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """The leaderboard of the archive; ``as_of`` defaults to its latest ``landed_ts``."""
    settings = BoardSettings(n, days, decay, idle_minutes).validated()
    as_of = archive.agg(F.max("landed_ts")).first()[0] if as_of is None else as_of
    as_of_col = as_timestamp(as_of)
    return rank_topic_rows(archive_topic_rows(archive), as_of_col, settings)


def trending_topics_with_history(archive: DataFrame, feed: DataFrame, as_of=HISTORY_AS_OF, n: int = 10,
                                 days: int = 1, decay: float = 1.0,
                                 idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Rank shortly after a restart with archived RSVPs as history.

    Archive and feed rows are pooled before de-duplication, so an id seen in both
    within ten minutes counts once.
    """
    settings = BoardSettings(n, days, decay, idle_minutes).validated()
    as_of_col = as_timestamp(as_of)
    pooled = archive_rsvps(archive).unionByName(interested_rsvps(feed))
    pooled = pooled.filter(F.col("arrival_ts") <= as_of_col)
    rows = fan_out(dedup_rsvps(pooled, tiebreak=ARCHIVE_TIEBREAK), settings.fanout)
    return rank_topic_rows(rows, as_of_col, settings)
