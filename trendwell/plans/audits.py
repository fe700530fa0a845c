"""Counts that tell an operator what the feed and the captures hold.

Each audit is one pass: the decode, the interest test and the duplicate marks are
columns of the same rows, and a single aggregate counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import is_yes
from trendwell.operators.decode import COORDINATES, with_decoded
from trendwell.operators.rsvps import mark_duplicates


def _flagged(feed: DataFrame) -> DataFrame:
    decoded = with_decoded(feed.select(*COORDINATES, "arrival_ts", "value"))
    return decoded.select(*COORDINATES, "arrival_ts", "rsvp_id", "malformed",
                          (~F.col("malformed") & is_yes(F.col("response"))).alias("interested"))


def ingest_audit(feed: DataFrame) -> DataFrame:
    """messages, malformed, interested, deduplicated: one row for the whole feed.

    Duplicates are marked among interested rows only (the interest flag is part of
    the partitioning key), so the whole audit needs one shuffle.
    """
    marked = mark_duplicates(_flagged(feed), key=["interested", "rsvp_id"])
    return marked.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(F.col("interested")).alias("interested"),
        F.count_if(F.col("interested") & ~F.col("duplicate")).alias("deduplicated"))


def redelivery_audit(feed: DataFrame) -> DataFrame:
    """Per feed topic: interested rows, rows dropped as duplicates, rows counted again, distinct ids.

    Duplicates are judged over both feed topics together.  A row is counted again
    when it is kept although an earlier row of its id exists anywhere in the feed;
    an id's first row is always kept, so per feed topic that is the kept rows minus
    the ids whose first row arrived there.
    """
    rows = _flagged(feed).filter("interested").drop("interested", "malformed")
    marked = mark_duplicates(rows)
    first_order = F.struct("arrival_ts", *COORDINATES)
    per_id = marked.groupBy("rsvp_id", "feed_topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("duplicate").alias("dropped"),
        F.min(first_order).alias("_first"))
    earliest = F.min("_first").over(Window.partitionBy("rsvp_id"))
    per_id = per_id.withColumn("_is_first", F.col("_first") == earliest)
    return per_id.groupBy("feed_topic").agg(
        F.sum("rows").cast("long").alias("interested"),
        F.sum("dropped").cast("long").alias("dropped"),
        (F.sum(F.col("rows") - F.col("dropped")) - F.count_if("_is_first")).cast("long").alias("recounted"),
        F.count(F.lit(1)).alias("ids"))


def read_capture_lines(capture: DataFrame) -> DataFrame:
    """line_no and value with a leading byte-order mark and one trailing carriage return removed."""
    value = F.col("value")
    value = F.when(F.startswith(value, F.lit("﻿")), value.substr(F.lit(2), F.length(value))).otherwise(value)
    value = F.when(F.endswith(value, F.lit("\r")), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)
    return capture.select("line_no", value.alias("value"))


def capture_ingest_audit(capture: DataFrame) -> DataFrame:
    """records, malformed, interested of a captured message file (blank lines are malformed)."""
    decoded = with_decoded(read_capture_lines(capture))
    return decoded.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(~F.col("malformed") & is_yes(F.col("response"))).alias("interested"))
