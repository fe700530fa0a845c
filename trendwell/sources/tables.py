"""Batch readers for the RSVP tables.

Each reader takes the folder that holds the tables and returns a lazy DataFrame
with only a table's own columns.  Column pruning and filters applied later reach
the Parquet scan, so a job reads only what it uses.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED = "rsvp_feed"
ARCHIVE = "rsvp_archive"
CAPTURE = "capture_lines"
TOPIC_STATE = "topic_state"
BOARD_REQUESTS = "board_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is no such path.

    Any other failure is raised: a table that can't be read must not pass for a new one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster has.

    Decoding JSON costs far more CPU than the shuffle of the raw text, so a small
    input that arrives as one Parquet row group is spread round-robin before it is
    decoded.  A large input already has many more partitions than cores and is
    left untouched, and so is a stream.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broker messages: feed_topic, feed_partition, msg_offset, msg_key, value, arrival_ts."""
    return read_table(spark, data_dir, FEED)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSVPs decoded by an earlier loader, one row per landed record."""
    return read_table(spark, data_dir, ARCHIVE)


def read_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A captured message file as (line_no, value)."""
    return read_table(spark, data_dir, CAPTURE)


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Captured text files as (value), one row per line, without byte-order marks.

    A line ends at a line feed, a carriage return or both.
    """
    return spark.read.text(path).select(F.regexp_replace("value", "^\ufeff", "").alias("value"))


def read_topic_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic hourly counts saved by an earlier run: topic, bucket, count, last_seen."""
    return read_table(spark, data_dir, TOPIC_STATE)


def read_board_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored leaderboard requests."""
    return read_table(spark, data_dir, BOARD_REQUESTS)
