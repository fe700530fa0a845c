"""The idle rule: a topic forgets its whole history after a silence longer than the timeout.

Per topic, arrivals are split into sessions at gaps longer than ``idle``; only the
last session counts, and only while its last arrival is at most ``idle`` before
the ranking instant.  ``idle`` None turns the rule off.

Scale: sorting every row of a popular topic in one task would not survive a topic
holding a third of the feed.  Rows are first reduced, with a partial aggregate,
to (topic, slot, bucket) where a slot is ``idle`` wide.  Two arrivals in one slot
are less than ``idle`` apart, so a session boundary always falls between slots
and the per-topic window only sees one row per non-empty slot: a number bounded
by the time span, not by the data volume.  The split is done with window
functions over those totals (one exchange, no self-join).

The ranking instant and the timeout may be literals or columns, so the same code
answers many ranking requests at once: ``keys`` then holds the request key next
to the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, total

DEFAULT_IDLE_MINUTES = 70


def _idle_column(idle_minutes) -> Column:
    if isinstance(idle_minutes, Column):
        return idle_minutes.cast("long") * F.lit(MICROS_PER_MINUTE)
    if idle_minutes is None:
        return F.lit(None).cast("long")
    return F.lit(int(idle_minutes) * MICROS_PER_MINUTE).cast("long")


def slot_column(idle_minutes, ts: str = "arrival_ts") -> Column:
    """Slot number of an arrival: ``idle`` wide (0 for everything when there is no timeout)."""
    idle_us = _idle_column(idle_minutes)
    width = F.greatest(idle_us, F.lit(1).cast("long"))
    return F.coalesce(F.floor(F.unix_micros(F.col(ts)) / width), F.lit(0)).cast("long")


def slot_totals(rows: DataFrame, idle_minutes, keys: list[str]) -> DataFrame:
    """(keys, slot, bucket) -> weight, rows, first and last arrival (a partial aggregate)."""
    return rows.groupBy(*keys, slot_column(idle_minutes).alias("slot"), "bucket").agg(
        total("weight").alias("weight"),
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))


def last_sessions(rows: DataFrame, as_of: Column, idle_minutes=DEFAULT_IDLE_MINUTES,
                  keys: list[str] | None = None, cut: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply the idle rule at ``as_of`` to topic rows (keys, weight, bucket, arrival_ts).

    Returns ``(slots, live)``.  ``slots`` holds the (keys, slot, bucket) totals of
    the live topics' last sessions only, with ``last_seen``; ``live`` has one row
    per live topic: keys, session_start, last_seen.  Without a timeout every topic
    that has a row at or before ``as_of`` is live with all its rows.
    """
    keys = ["topic"] if keys is None else list(keys)
    if cut:
        rows = rows.filter(F.col("arrival_ts") <= as_of)
    return sessions_from_totals(slot_totals(rows, idle_minutes, keys), as_of, idle_minutes, keys)


def sessions_from_totals(totals: DataFrame, as_of: Column, idle_minutes, keys: list[str]
                         ) -> tuple[DataFrame, DataFrame]:
    """The idle rule on (keys, slot, bucket) totals; see :func:`last_sessions`."""
    idle_us = _idle_column(idle_minutes)
    by_topic = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("slot")
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    same = ordered.rangeBetween(0, 0)
    marked = totals.select(
        "*",
        F.max("last_arrival").over(before).alias("_prev_last"),
        F.min("first_arrival").over(same).alias("_slot_first"),
        F.max("last_arrival").over(by_topic).alias("last_seen"))
    gap = F.unix_micros(F.col("_slot_first")) - F.unix_micros(F.col("_prev_last"))
    starts = F.col("_prev_last").isNull() | F.coalesce(gap > idle_us, F.lit(False))
    marked = marked.withColumn("_start_slot", F.max(F.when(starts, F.col("slot"))).over(by_topic))
    quiet = F.unix_micros(as_of) - F.unix_micros(F.col("last_seen"))
    slots = marked.filter(
        (F.col("slot") >= F.col("_start_slot")) & F.coalesce(quiet <= idle_us, F.lit(True))
    ).drop("_prev_last", "_slot_first", "_start_slot")
    live = slots.groupBy(*keys).agg(F.min("first_arrival").alias("session_start"),
                                    F.max("last_seen").alias("last_seen"))
    return slots, live


def expire_idle_topics(rows: DataFrame, as_of: Column,
                       idle_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Topics still live at ``as_of``: session_start, last_seen and rows of the last session."""
    slots, _ = last_sessions(rows, as_of, idle_minutes)
    return slots.groupBy("topic").agg(
        F.min("first_arrival").alias("session_start"),
        F.max("last_arrival").alias("last_seen"),
        F.sum("rows").alias("rows"))
