"""Topic counts over the whole feed: hourly sums, per-id merges, reach and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.functions.columns import hour_of_ts, total
from trendwell.operators.decode import COORDINATES
from trendwell.operators.scoring import decayed_sum
from trendwell.plans.leaderboard import BoardSettings, feed_topic_rows, live_topic_slots, resolve_as_of
from trendwell.session import reliable_checkpoint

# Sketches of 2^14 buckets err by 0.8% (one standard deviation): far inside a 5% bound.
REACH_BUCKETS = 14
# Heavy-hitter cut, as a share of the total score: between "must report" (1%)
# and "must not report" (0.5%), so a 2% error on either side keeps both promises.
HEAVY_SHARE = 0.0075


def hourly_topic_counts(topic_rows: DataFrame) -> DataFrame:
    """Sum of weight per (topic, bucket); a partial aggregate, so hot topics combine map-side."""
    return topic_rows.groupBy("topic", "bucket").agg(total("weight").alias("count"))


def merge_counts(topic_rows: DataFrame) -> DataFrame:
    """Per topic, every RSVP id counted once at its first row.

    weight sums the first rows of the distinct ids, rsvps counts them, and
    first_bucket and first_rsvp_id come from the topic's earliest row (by
    arrival, then coordinates and position).  Two partial aggregates: per
    (topic, id), then per topic.
    """
    order = F.struct("arrival_ts", *COORDINATES, "pos")
    per_id = topic_rows.groupBy("topic", "rsvp_id").agg(
        F.min_by(F.struct("weight", "bucket"), order).alias("_row"), F.min(order).alias("_order"))
    return per_id.groupBy("topic").agg(
        total("_row.weight").alias("weight"),
        F.count(F.lit(1)).alias("rsvps"),
        F.min_by(F.col("_row.bucket"), F.col("_order")).alias("first_bucket"),
        F.min_by(F.col("rsvp_id"), F.col("_order")).alias("first_rsvp_id"))


def approx_topic_rsvps(topic_rows: DataFrame, buckets: int = REACH_BUCKETS) -> DataFrame:
    """Estimated distinct RSVP ids per topic from a mergeable HyperLogLog sketch.

    A sketch starts as a short list, so the many topics with few ids cost bytes.
    """
    return topic_rows.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rsvp_id", buckets)).cast("double").alias("rsvps_estimate"))


def topic_reach_history(topic_rows: DataFrame, buckets: int = REACH_BUCKETS) -> DataFrame:
    """Per topic and UTC day of arrival: estimated distinct RSVPs and total attendee weight.

    One partial aggregate per (topic, day); the distinct count is a
    HyperLogLog estimate, so a day of a popular topic costs a sketch of bounded size
    per task instead of a set of ids.
    """
    return topic_rows.groupBy("topic", F.to_date("arrival_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rsvp_id", buckets)).cast("double").alias("rsvps_estimate"),
        total("weight").alias("attendees"))


def approx_trending_topics(feed: DataFrame, as_of=None, days: int = 1, decay: float = 1.0,
                           idle_minutes: int | None = 70) -> DataFrame:
    """Topics holding a heavy share of the total decayed score, with their score.

    Scores are summed per topic with partial aggregation (each task ships one
    value per topic it saw), then every topic at or above 0.75% of the total is
    reported.  The per-topic scores are checkpointed to the shared checkpoint
    folder, so the total (a partial aggregate to one value, never a window over
    all topics) does not run the pipeline again.  The score reported is the
    untruncated decayed sum.
    """
    settings = BoardSettings(days=days, decay=decay, idle_minutes=idle_minutes).validated()
    as_of_col = resolve_as_of(feed, as_of)
    slots, _ = live_topic_slots(feed_topic_rows(feed, as_of, settings), as_of_col, settings)
    score = decayed_sum(F.col("weight"), F.col("bucket"), hour_of_ts(as_of_col), days, decay)
    scores = reliable_checkpoint(slots.groupBy("topic").agg(score.alias("score_estimate")))
    total = scores.agg(F.sum("score_estimate")).first()[0] or 0.0
    return scores.filter(F.col("score_estimate") >= F.lit(HEAVY_SHARE * total))
