"""Row-level RSVP operators: interest, weight, hour, de-duplication, replay, fan-out.

All of them are narrow projections except the two that must see every copy of an
RSVP id together (``dedup_rsvps`` and ``sliding_rsvps``); those shuffle by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, hour_of_millis, hour_of_ts, is_yes, strip_ws, weight_of
from trendwell.operators.decode import COORDINATES, with_decoded

DUPLICATE_WINDOW_MINUTES = 10
REPLAY_WINDOWS = 10

# RSVP rows carry everything the later steps need; the JSON text is gone.
RSVP_COLUMNS = COORDINATES + ["arrival_ts", "response", "rsvp_id", "mtime", "guests", "event_name",
                              "topic_names"]


def interested_rsvps(feed: DataFrame) -> DataFrame:
    """Decoded, well-formed feed rows whose response means yes (all RSVP columns)."""
    decoded = with_decoded(feed.select(*COORDINATES, "arrival_ts", "value"))
    return decoded.filter(~F.col("malformed") & is_yes(F.col("response"))).select(*RSVP_COLUMNS)


def filter_interested(decoded: DataFrame) -> DataFrame:
    """Keep decoded rows whose trimmed response equals "yes" in any case.

    Malformed rows never pass; nothing is de-duplicated.
    """
    return decoded.filter(~F.col("malformed") & is_yes(F.col("response"))).select(
        *COORDINATES, "arrival_ts", "rsvp_id", "mtime", "guests", "response")


def attendee_weight(rows: DataFrame) -> DataFrame:
    """Weight = 1 + guests, not clamped (guests -1 weighs 0)."""
    return rows.select(*COORDINATES, "rsvp_id", "guests", weight_of(F.col("guests")).alias("weight"))


def hour_bucket(rows: DataFrame, as_of: Column) -> DataFrame:
    """Event-time hour of each RSVP and the hour of the ranking instant."""
    return rows.select(*COORDINATES, "rsvp_id", "mtime",
                       hour_of_millis(F.col("mtime")).alias("bucket"),
                       hour_of_ts(as_of).alias("now_hour"))


def dedup_rsvps(rows: DataFrame, within_minutes: int = DUPLICATE_WINDOW_MINUTES,
                key: str | list[str] = "rsvp_id", ts: str = "arrival_ts",
                tiebreak: list[str] | None = None) -> DataFrame:
    """Rows kept by :func:`mark_duplicates` (the re-deliveries removed)."""
    marked = mark_duplicates(rows, within_minutes, key, ts, tiebreak)
    return marked.filter(~F.col("duplicate")).drop("duplicate")


def mark_duplicates(rows: DataFrame, within_minutes: int = DUPLICATE_WINDOW_MINUTES,
                    key: str | list[str] = "rsvp_id", ts: str = "arrival_ts",
                    tiebreak: list[str] | None = None) -> DataFrame:
    """Flag a row as ``duplicate`` when the previous row of its key arrived less than ``within`` earlier.

    The previous row counts whether it was itself dropped or not, so the rule is a
    plain ``lag``; a gap of exactly ``within`` counts again.  Rows with equal
    arrival keep exactly one (the first by ``tiebreak``).
    """
    within_us = within_minutes * MICROS_PER_MINUTE
    lagged = with_previous_arrival(rows, within_minutes, key, ts, tiebreak)
    recent = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev")) < F.lit(within_us)
    return lagged.select(*rows.columns, F.coalesce(recent, F.lit(False)).alias("duplicate"))


def with_previous_arrival(rows: DataFrame, within_minutes: int = DUPLICATE_WINDOW_MINUTES,
                          key: str | list[str] = "rsvp_id", ts: str = "arrival_ts",
                          tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``_prev``: the arrival of the previous row of the same key, when it is
    less than ``within`` earlier or in the same hour slice (otherwise it may be null).

    Skew: rows without an id all share id 0, so one key may hold a large share of
    the feed.  Rows are therefore partitioned by (key, hour slice), not by key
    alone.  A slice is at least as wide as ``within``, so only rows in the last
    ``within`` of a slice can be the predecessor of a row in the next one: those
    rows are also sent to the next slice as probes, which only serve as ``lag``
    values and are dropped afterwards.  One shuffle, no join, exact within
    ``within``.
    """
    tiebreak = COORDINATES if tiebreak is None else tiebreak
    keys = [key] if isinstance(key, str) else list(key)
    within_us = within_minutes * MICROS_PER_MINUTE
    slice_us = max(60 * MICROS_PER_MINUTE, within_us)
    us = F.unix_micros(F.col(ts))
    home = F.floor(us / F.lit(slice_us))
    in_tail = us >= (home + 1) * F.lit(slice_us) - F.lit(within_us)
    copies = F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    payload = [c for c in rows.columns if c not in {*keys, ts, *tiebreak}]
    expanded = rows.select(
        *keys, ts, *tiebreak, *payload, home.alias("_home"), F.explode(copies).alias("_probe"))
    expanded = expanded.select(
        *keys, ts, *tiebreak,
        *[F.when(~F.col("_probe"), F.col(c)).alias(c) for c in payload],
        (F.col("_home") + F.col("_probe").cast("long")).alias("_slice"), "_probe")
    order = Window.partitionBy(*keys, "_slice").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    return expanded.withColumn("_prev", F.lag(ts).over(order)).filter(~F.col("_probe")) \
        .select(*rows.columns, "_prev")


def replay_windows(rows: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    """Each RSVP id once per ten-minute window that starts on a whole minute.

    Returns one row per (window, rsvp_id) with at least one row in the window:
    window_start, window_end, copies and the earliest row's columns (ties broken by
    coordinates).  One copy lands in ten windows.  The aggregate is partial, so a
    popular id is combined before the shuffle.
    """
    payload = [c for c in rows.columns if c not in ("rsvp_id",)]
    minute = F.date_trunc("minute", F.col(ts))
    exploded = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(REPLAY_WINDOWS - 1)))) \
        .withColumn("window_start", minute - F.make_dt_interval(mins=F.col("_k")))
    order = F.struct(F.col(ts), *[F.col(c) for c in COORDINATES])
    grouped = exploded.groupBy("window_start", "rsvp_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_first"))
    return grouped.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {REPLAY_WINDOWS} MINUTES")).alias("window_end"),
        "rsvp_id", "copies", "_first.*")


def sliding_rsvps(interested: DataFrame) -> DataFrame:
    """Every minute, each RSVP id seen in the ten minutes before: the replay window list."""
    windows = replay_windows(interested.select(*COORDINATES, "arrival_ts", "rsvp_id"))
    return windows.select("window_start", "window_end", "rsvp_id", "copies", *COORDINATES)


def replayed_rsvps(interested: DataFrame) -> DataFrame:
    """RSVP rows as a ten-minute sliding window re-delivers them: arrival = window end.

    Each window that starts on a whole minute yields each id once, as its earliest
    copy.  A copy is the earliest of its id in exactly those of its ten windows
    that start after the previous copy arrived, so one ``lag`` per id and a
    filtered explode give the replay without grouping the row payloads by window.
    """
    lagged = with_previous_arrival(interested, REPLAY_WINDOWS)
    minute = F.date_trunc("minute", F.col("arrival_ts"))
    starts = lagged.select("*", F.explode(F.sequence(F.lit(0), F.lit(REPLAY_WINDOWS - 1))).alias("_k")) \
        .withColumn("_start", minute - F.make_dt_interval(mins=F.col("_k")))
    owned = starts.filter(F.col("_prev").isNull() | (F.col("_start") > F.col("_prev")))
    window_end = F.col("_start") + F.make_dt_interval(mins=F.lit(REPLAY_WINDOWS))
    return owned.select(*[window_end.alias(c) if c == "arrival_ts" else F.col(c) for c in interested.columns])


def explode_topics(rsvps: DataFrame) -> DataFrame:
    """One weighted row per group topic, in order, then one for the event name.

    Names are trimmed of U+0000 to U+0020; null and blank names are dropped.  Case
    and Unicode form are kept, and repeats are not merged.
    """
    names = F.concat(F.coalesce(F.col("topic_names"), F.array().cast("array<string>")),
                     F.array(F.col("event_name")))
    exploded = rsvps.select(*COORDINATES, "rsvp_id", "guests", "mtime", "arrival_ts",
                            F.posexplode(names).alias("pos", "_name"))
    topic = strip_ws(F.col("_name"))
    return exploded.select(
        *COORDINATES, F.col("pos").cast("int").alias("pos"), topic.alias("topic"), "rsvp_id",
        weight_of(F.col("guests")).alias("weight"),
        hour_of_millis(F.col("mtime")).alias("bucket"), "arrival_ts",
    ).filter(F.col("topic").isNotNull() & (F.col("topic") != F.lit("")))


def keep_first_topic(rsvps: DataFrame) -> DataFrame:
    """RSVP rows with only the name that :func:`explode_first_topic` uses, so that shuffles carry no others."""
    first = F.slice(F.filter(F.coalesce(F.col("topic_names"), F.array().cast("array<string>")),
                             lambda x: x.isNotNull()), 1, 1)
    return rsvps.withColumns({"topic_names": first, "event_name": F.when(F.size(first) == 0, F.col("event_name"))})


def explode_first_topic(rsvps: DataFrame) -> DataFrame:
    """One row per RSVP: its first non-null group topic, else its event name.

    The name is trimmed but kept even when empty.
    """
    present = F.filter(F.coalesce(F.col("topic_names"), F.array().cast("array<string>")),
                       lambda x: x.isNotNull())
    first = F.coalesce(F.get(present, 0), F.col("event_name"))
    return rsvps.select(
        *COORDINATES, strip_ws(first).alias("topic"), "rsvp_id",
        weight_of(F.col("guests")).alias("weight"),
        hour_of_millis(F.col("mtime")).alias("bucket"), "arrival_ts")


def fan_out(rsvps: DataFrame, fanout: str = "all") -> DataFrame:
    """Topic rows (topic, weight, bucket, arrival_ts, ...) under either fan-out."""
    if fanout == "all":
        return explode_topics(rsvps)
    if fanout == "first":
        return explode_first_topic(rsvps)
    raise ValueError(f"fanout must be 'all' or 'first', not {fanout!r}")


def topic_rows(feed: DataFrame, fanout: str = "all", replay: bool = False,
               as_of: Column | None = None) -> DataFrame:
    """The weighted topic rows that every leaderboard ranks.

    Interested RSVPs are de-duplicated (or, with ``replay``, re-counted once per
    sliding window, arriving at the window's end) and fanned out.  Both steps only
    look backwards in arrival time, so cutting at ``as_of`` afterwards gives the
    same rows as cutting first; when the cut is a literal it is also pushed to the
    scan.
    """
    rows = interested_rsvps(feed)
    if as_of is not None:
        rows = rows.filter(F.col("arrival_ts") <= as_of)
    if fanout == "first":
        rows = keep_first_topic(rows)
    rows = replayed_rsvps(rows) if replay else dedup_rsvps(rows)
    if as_of is not None and replay:
        rows = rows.filter(F.col("arrival_ts") <= as_of)
    return fan_out(rows, fanout)


def latest_arrival(feed: DataFrame) -> Column:
    """The feed's latest arrival as a timestamp literal.

    One small aggregate job computes the value once; as a literal it folds into
    the hour arithmetic and reaches the Parquet scan as a pushed filter, where a
    scalar subquery would be planned again in every stage that uses it.
    """
    value = feed.agg(F.max("arrival_ts")).first()[0]
    return F.lit(value).cast("timestamp")
