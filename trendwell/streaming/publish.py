"""Forward feed messages to other consumers as they arrive, each record once.

Records are known by their coordinates: topic, partition, offset.  Offsets of a partition
are dense, so what was published is kept as a few ranges of offsets, however many messages
went by and however late a record is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.operators.decode import COORDINATES
from trendwell.streaming import jobs as stream

RANGE_SCHEMA = "feed_topic string, feed_partition int, block bigint, first bigint, last bigint"
BLOCK = 1_000_000  # ranges end at multiples of this many offsets, so that no partition becomes a hot key
KEYS = ["feed_topic", "feed_partition", "block"]


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of offsets that touch or overlap."""
    ordered = Window.partitionBy(*KEYS).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_gap", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long"))
    islands = starts.withColumn("_island", F.sum("_gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*KEYS, "_island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_island")


def unpublished(batch: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct records of ``batch`` outside the ranges in ``published``, with their block."""
    records = batch.select(*COORDINATES, "value", F.floor(F.col("msg_offset") / BLOCK).alias("block")) \
        .dropDuplicates(COORDINATES)
    r, p = records.alias("r"), published.alias("p")
    same = [F.col(f"r.{k}") == F.col(f"p.{k}") for k in KEYS]
    return r.join(p, [*same, F.col("r.msg_offset").between(F.col("p.first"), F.col("p.last"))], "left_anti")


def publish_stream(feed: DataFrame, base: str, checkpoint: str, brokers: str | None = None, topic: str | None = None,
                   trigger: dict | None = None):
    """Publish every record whose value is not null: unchanged, without a key, once.

    Messages are written under ``base``; read them with :func:`read_published`.  With
    ``brokers`` and ``topic`` they are also sent to that topic.  Brokers take part in no
    commit: if the job dies between sending and committing a batch, its messages are sent again.
    """
    if (brokers is None) != (topic is None):
        raise ValueError("brokers and topic go together")
    spark, out, seen = feed.sparkSession, os.path.join(base, "messages"), os.path.join(base, "published")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ranges, _ = stream.latest_batch(spark, seen, RANGE_SCHEMA, before=batch_id)
        ranges = spark.createDataFrame([], RANGE_SCHEMA) if ranges is None else ranges
        fresh = unpublished(batch, ranges).cache()
        try:
            messages = fresh.filter(F.col("value").isNotNull()).select("value")
            if topic is not None:
                stream.publish_topic(messages, brokers, topic)
            stream.write_batch(messages, out, batch_id)
            offsets = fresh.select(*KEYS, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
            stream.write_batch(merge_ranges(ranges.unionByName(offsets)), seen, batch_id)
        finally:
            fresh.unpersist()

    return stream.run(feed.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """Every published message: value."""
    return stream.read_batches(spark, os.path.join(base, "messages")).select("value")
