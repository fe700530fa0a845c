"""Structured Streaming forms of the jobs.

The stream reads broker messages (Kafka, subscribed by topic names) or, for
replays, Parquet files dropped into a folder.  Offsets are checkpointed by
Spark; everything a job writes is keyed by micro-batch id, so a batch replayed
after a failure replaces its own output for readers instead of adding to it.

* Re-deliveries are dropped per micro-batch by the batch operator.  It also sees the
  ids and arrival times that earlier batches saw around the same time.  There is no
  watermark: a message that is read late still counts and is landed.
* Per-batch outputs are append-only: each attempt writes its own folder and
  then a commit row; readers take the latest committed attempt per batch.
* Topic state is a table with one version per micro-batch.  Batch N merges the
  version of the latest earlier batch with its own topic rows using the same
  upsert as the batch job (idle rule, retention), writes version N, and ranks
  it.  A replayed batch reads the same earlier version and rewrites the same
  version N, so restarts neither lose nor double-count.
* Ingest counts are published per batch with ``observe`` (visible in the
  query's progress) and also written per batch.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, hour_of_ts, is_yes, total
from trendwell.operators import decode, land, rsvps, scoring
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES
from trendwell.plans import leaderboard, state as saved_state
from trendwell.plans.counts import hourly_topic_counts
from trendwell.sources.tables import read_if_exists

FEED_SCHEMA = ("feed_topic string, feed_partition int, msg_offset bigint, msg_key string, value string, "
               "arrival_ts timestamp")
SEEN_SCHEMA = ("feed_topic string, feed_partition int, msg_offset bigint, arrival_ts timestamp, rsvp_id bigint, "
               "batch_id bigint")
STATE_SCHEMA = "topic string, bucket bigint, count bigint, last_seen timestamp"
BOARD_SCHEMA = "as_of timestamp, rank int, topic string, trend bigint"
# Live jobs run one micro-batch a minute; replays of stored files run everything available, then stop.
EVERY_MINUTE = {"processingTime": "1 minute"}
AVAILABLE_NOW = {"availableNow": True}
COMMITS, SEEN = "_commits", "_seen"
COMMIT_SCHEMA = "attempt string, committed bigint, as_of_us bigint, batch_id bigint"


# -- sources and sinks ---------------------------------------------------------------

def broker_options(bootstrap_servers: str, topics: list[str], group_id: str | None = None,
                   starting_offsets: str = "earliest", options: dict | None = None) -> dict:
    """Settings of the broker source; ``options`` adds any other, such as ``kafka.security.protocol``."""
    if not bootstrap_servers or not topics or not all(topics):
        raise ValueError("brokers and topic names are needed")
    found = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics),
             "startingOffsets": starting_offsets, **({"kafka.group.id": group_id} if group_id else {})}
    return found | (options or {})


def read_feed_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], group_id: str | None = None,
                     starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to broker topics by name; one row per message with its coordinates."""
    settings = broker_options(bootstrap_servers, topics, group_id, starting_offsets, options)
    raw = spark.readStream.format("kafka").options(**settings).load()
    return raw.select(
        F.col("topic").alias("feed_topic"), F.col("partition").alias("feed_partition"),
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrival_ts"))


def read_feed_folder(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Replay feed rows from Parquet files in a folder, oldest file first (None: all files at once)."""
    limit = {"maxFilesPerTrigger": int(files_per_batch)} if files_per_batch else {}
    return spark.readStream.schema(FEED_SCHEMA).options(**limit).parquet(path)


def publish_messages(feed: DataFrame, path: str) -> None:
    """Write raw messages unchanged and without keys to a folder.

    The folder holds Parquet, as no separator is safe in text: broken messages may hold any
    character.
    """
    feed.filter(F.col("value").isNotNull()).select("value").write.mode("errorifexists").parquet(path)


def publish_topic(feed: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish raw messages to a broker topic; no key column, so messages are unkeyed."""
    (feed.filter(F.col("value").isNotNull()).select("value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def write_batch(df: DataFrame, path: str, batch_id: int, as_of_us: int | None = None) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of a table, without touching earlier writes.

    The rows land in a folder of their own (``batch_id=N/attempt=...``); then one
    row naming the attempt, and the instant the rows hold for, is appended to the
    batch's folder in ``_commits``.  Readers see only the latest committed attempt of each batch, so a
    batch replayed after a failure replaces its rows for readers, and an attempt that
    died before its commit is never read.  Nothing is deleted.
    """
    attempt = f"a{uuid.uuid4().hex}"
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy("batch_id", "attempt").parquet(path))
    df.sparkSession.createDataFrame([(int(batch_id), attempt, time.time_ns(), as_of_us)],
                                    "batch_id bigint, attempt string, committed bigint, as_of_us bigint") \
        .coalesce(1).write.mode("append").partitionBy("batch_id").parquet(os.path.join(path, COMMITS))


def read_batches(spark: SparkSession, path: str, per: str = "batch_id") -> DataFrame | None:
    """The committed rows of a per-batch table, or None.

    Of several attempts at a batch the latest counts; with ``per="as_of_us"``, the latest
    batch of each instant.
    """
    commits = read_if_exists(spark, os.path.join(path, COMMITS), COMMIT_SCHEMA)
    if commits is None:
        return None
    latest = commits.groupBy(per).agg(
        F.max_by("attempt", F.struct("batch_id", "committed")).alias("attempt")).select("attempt")
    return spark.read.parquet(path).join(latest, "attempt", "left_semi").drop("attempt")


def latest_batch(spark: SparkSession, path: str, schema: str,
                 before: int | None = None) -> tuple[DataFrame | None, int | None]:
    """Rows and instant of the last committed batch (before batch ``before``), from its folder alone.

    A batch that wrote no rows gives an empty table, not an older batch's rows.  The batch
    just before ``before`` is looked for first, so the cost doesn't grow with their number.
    """
    find = lambda commits: commits.agg(F.max(F.struct("batch_id", "committed", "attempt", "as_of_us"))).first()[0]
    folder, last = os.path.join(path, COMMITS), None
    if before == 0:
        return None, None
    if before is not None:
        one = read_if_exists(spark, os.path.join(folder, f"batch_id={int(before) - 1}"), COMMIT_SCHEMA)
        last = None if one is None else find(one.withColumn("batch_id", F.lit(int(before) - 1)))
    if last is None:
        commits = read_if_exists(spark, folder, COMMIT_SCHEMA)
        if commits is not None:
            last = find(commits if before is None else commits.filter(F.col("batch_id") < F.lit(int(before))))
    if last is None:
        return None, None
    folder = os.path.join(path, f"batch_id={last.batch_id}", f"attempt={last.attempt}")
    rows = read_if_exists(spark, folder, schema)
    return spark.createDataFrame([], schema) if rows is None else rows, last.as_of_us


# -- what earlier batches saw ----------------------------------------------------------

def _earlier(batch: DataFrame, path: str, batch_id: int, within_minutes: int = 0) -> DataFrame | None:
    """Coordinates, ids and arrivals of earlier batches' rows, around the time of this batch's arrivals.

    Only the folders of the days in question are listed and read, so older days cost nothing.
    """
    spark = batch.sparkSession
    first, last = batch.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    if first is None:
        return None
    within = within_minutes * MICROS_PER_MINUTE
    since, until = (F.timestamp_micros(F.lit(us)) for us in (first - within, last))
    day_before = lambda us: F.to_date(F.timestamp_micros(F.unix_micros("arrival_ts") - us)).cast("string")
    days = batch.select(F.explode(F.array(day_before(0), day_before(within)))).where("col is not null").distinct()
    seen = [read_if_exists(spark, os.path.join(path, f"day={day}"), SEEN_SCHEMA) for day, in days.collect()]
    seen = [s for s in seen if s is not None]
    if not seen:
        return None
    return reduce(DataFrame.unionByName, seen).filter(
        (F.col("batch_id") < int(batch_id)) & F.col("arrival_ts").between(since, until)).drop("batch_id")


def _remember(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep what later batches compare with.  A replayed batch ignores its own rows, so repeats do no harm."""
    rows.select(*decode.COORDINATES, "arrival_ts", "rsvp_id", F.to_date("arrival_ts").alias("day"),
                F.lit(int(batch_id)).cast("long").alias("batch_id")) \
        .write.mode("append").partitionBy("day", "batch_id").parquet(path)


def fresh_rsvps(batch: DataFrame, path: str, batch_id: int, within_minutes: int = 10) -> DataFrame:
    """The interested rows of a micro-batch that are no re-deliveries, of earlier batches' rows included.

    A message that is read late counts unless a copy arrived up to ``within_minutes``
    before it; if its own re-delivery was read first, both count.
    """
    rows = batch.filter(F.col("interested")).drop("interested")
    earlier = _earlier(rows, path, batch_id, within_minutes)
    _remember(rows, path, batch_id)
    if earlier is None:
        return rsvps.dedup_rsvps(rows, within_minutes)
    both = rows.withColumn("_new", F.lit(True)).unionByName(
        earlier.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    # Of rows with the same arrival, those that were counted before come first.
    kept = rsvps.dedup_rsvps(both, within_minutes, tiebreak=["_new", *decode.COORDINATES])
    return kept.filter(F.col("_new")).drop("_new")


def rsvp_stream(feed: DataFrame, metrics: str | None = None) -> DataFrame:
    """Decoded rows of a feed stream with an ``interested`` flag.

    Rows that are not interested keep only their coordinates, id and arrival.
    With ``metrics``, each micro-batch's messages, malformed and interested counts
    are published under that name in the query's progress (``observe``).
    """
    decoded = decode.with_decoded(feed.select(*decode.COORDINATES, "arrival_ts", "value"))
    interested = ~F.col("malformed") & is_yes(F.col("response"))
    if metrics:
        decoded = decoded.observe(metrics, F.count(F.lit(1)).alias("messages"),
                                  F.count_if(F.col("malformed")).alias("malformed"),
                                  F.count_if(interested).alias("interested"))
    payload = ["response", "mtime", "guests", "event_name", "topic_names"]
    return decoded.select(
        *decode.COORDINATES, "arrival_ts",
        *[F.when(interested, F.col(c)).alias(c) for c in payload[:1]], "rsvp_id",
        *[F.when(interested, F.col(c)).alias(c) for c in payload[1:]],
        interested.alias("interested"))


def run(stream_writer, checkpoint: str, trigger: dict | None = None):
    """Start the query; a run of everything available is awaited, a live query is returned."""
    trigger = EVERY_MINUTE if trigger is None else trigger
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# -- jobs ------------------------------------------------------------------------------

def copy_feed(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Land the raw stream unchanged (exactly once through the file sink's log)."""
    writer = feed.select("feed_topic", "feed_partition", "msg_offset", "value", "arrival_ts") \
        .writeStream.format("parquet").option("path", out)
    return run(writer, checkpoint, trigger)


def dedup_rsvps_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Write the de-duplicated interested rows of the stream, keyed by batch id."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = fresh_rsvps(batch, os.path.join(out, SEEN), batch_id)
        write_batch(kept.select(*decode.COORDINATES, "arrival_ts", "rsvp_id", "mtime", "guests"), out, batch_id)

    return run(rsvp_stream(feed).writeStream.foreachBatch(per_batch), checkpoint, trigger)


def hourly_counts_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Per micro-batch, the (topic, bucket) weight added by that batch, keyed by batch id."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = fresh_rsvps(batch, os.path.join(out, SEEN), batch_id)
        write_batch(hourly_topic_counts(rsvps.explode_topics(kept)), out, batch_id)

    return run(rsvp_stream(feed).writeStream.foreachBatch(per_batch), checkpoint, trigger)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    deltas = read_batches(spark, out)
    return deltas.groupBy("topic", "bucket").agg(total("count").alias("count"))


def ingest_counts_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Messages, malformed and interested per micro-batch, published as metrics and written."""
    decoded = decode.with_decoded(feed.select(*decode.COORDINATES, "arrival_ts", "value"))
    flags = decoded.select(F.col("malformed"), (~F.col("malformed") & is_yes(F.col("response"))).alias("interested"))
    observed = flags.observe("ingest", F.count(F.lit(1)).alias("messages"),
                             F.count_if("malformed").alias("malformed"),
                             F.count_if("interested").alias("interested"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count(F.lit(1)).alias("messages"), F.count_if("malformed").alias("malformed"),
                           F.count_if("interested").alias("interested"))
        write_batch(counts, out, batch_id)

    return run(observed.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def total_ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                         for c in ("messages", "malformed", "interested")])


def land_feed_stream(feed: DataFrame, records: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None):
    """Typed records and a quarantine, per micro-batch, each record once.

    Exact repeats share their arrival time, so each batch is compared with what earlier
    batches landed of the same days.
    """
    seen = os.path.join(records, SEEN)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier(batch, seen, batch_id)
        if earlier is not None:
            batch = batch.join(earlier, [*decode.COORDINATES, "arrival_ts"], "left_anti")
        _remember(batch.withColumn("rsvp_id", F.lit(None).cast("long")), seen, batch_id)
        write_batch(land.quarantined_records(batch), quarantine, batch_id)
        write_batch(land.land_rsvp_feed(batch), records, batch_id)

    return run(feed.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def trending_stream(feed: DataFrame, base: str, checkpoint: str, n: int = 10, days: int = 1,
                    decay: float = 1.0, idle_minutes: int | None = DEFAULT_IDLE_MINUTES,
                    trigger: dict | None = None):
    """The continuous leaderboard: state, snapshot and leaderboard written per micro-batch.

    Settings are validated before the stream starts.  ``base`` receives
    ``state/`` (the topic state per batch, also the snapshot) and
    ``leaderboard/`` (each batch's leaderboard at the latest arrival so far).
    """
    settings = leaderboard.BoardSettings(n, days, decay, idle_minutes).validated()
    spark = feed.sparkSession
    state_path, board_path = os.path.join(base, "state"), os.path.join(base, "leaderboard")
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous, previous_us = latest_batch(spark, state_path, STATE_SCHEMA, before=batch_id)
        batch = batch.cache()
        try:
            # The instant is the latest arrival of any message so far, kept or not.
            latest_us = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
            instants = [us for us in (latest_us, previous_us) if us is not None]
            if not instants:
                return
            as_of_us = max(instants)
            as_of = F.timestamp_micros(F.lit(as_of_us))
            kept = fresh_rsvps(batch, os.path.join(state_path, SEEN), batch_id)
            rows = rsvps.explode_topics(kept).select("topic", "weight", "bucket", "arrival_ts")
            if previous is not None:
                rows = saved_state.seed_rows(previous).unionByName(rows)
            states = leaderboard.topic_states(rows, as_of, settings)
            write_batch(leaderboard.state_rows(states), state_path, batch_id, as_of_us)
            write_batch(leaderboard.rank_topic_rows(rows, as_of, settings), board_path, batch_id, as_of_us)
        finally:
            batch.unpersist()

    return run(rsvp_stream(feed, metrics="ingest").writeStream.foreachBatch(per_batch), checkpoint, trigger)


def latest_board(spark: SparkSession, base: str) -> DataFrame | None:
    """The leaderboard written by the last micro-batch (empty if no topic was live), or None."""
    return latest_batch(spark, os.path.join(base, "leaderboard"), BOARD_SCHEMA)[0]


def all_boards(spark: SparkSession, base: str) -> DataFrame:
    """Every leaderboard written, one per instant."""
    return read_batches(spark, os.path.join(base, "leaderboard"), per="as_of_us").select(*leaderboard.BOARD_COLUMNS)


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """The topic state after the last micro-batch, packed per topic."""
    version, _ = latest_batch(spark, os.path.join(base, "state"), STATE_SCHEMA)
    counts = version.filter(F.col("bucket").isNotNull()).select("topic", "bucket", "count")
    return leaderboard.pack_counts(counts, version.select("topic", "last_seen").distinct())


# -- the wall-clock loop ---------------------------------------------------------------

def wall_clock_stream(feed: DataFrame, base: str, checkpoint: str, n: int = 10, days: int = 1,
                      decay: float = 1.0, idle_minutes: int = DEFAULT_IDLE_MINUTES, fanout: str = "first",
                      clock=None, trigger: dict | None = None):
    """Rank against the wall clock, continuously.

    Unlike :func:`trending_stream`, the instant is the processing time of each
    micro-batch, a topic's old hours are pruned only when that topic receives
    new rows, and a topic is forgotten after ``idle_minutes`` of processing time
    without an update.  Results depend on when batches run, so they are not
    reproducible; ``clock`` (a function returning a naive UTC ``datetime``) can
    pin the time.
    """
    import datetime as dt

    settings = leaderboard.BoardSettings(n, days, decay, idle_minutes, fanout).validated()
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    spark = feed.sparkSession
    state_path, board_path = os.path.join(base, "state"), os.path.join(base, "leaderboard")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = fresh_rsvps(batch, os.path.join(state_path, SEEN), batch_id).cache()
        now_us = (clock() - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        now_col = F.timestamp_micros(F.lit(now_us))
        now_hour = hour_of_ts(now_col)
        added = rsvps.fan_out(batch, settings.fanout).groupBy("topic", "bucket").agg(
            total("weight").alias("count"))
        previous, _ = latest_batch(spark, state_path, "topic string, bucket bigint, count bigint, updated_at timestamp",
                                   before=batch_id)
        touched = added.select("topic").distinct()
        fresh = added
        if previous is not None:
            kept_hours = previous.join(touched, "topic", "left_semi") \
                .filter(F.col("bucket") >= now_hour - F.lit(24 * settings.days)).select("topic", "bucket", "count")
            fresh = kept_hours.unionByName(added)
        fresh = fresh.groupBy("topic", "bucket").agg(total("count").alias("count")) \
            .withColumn("updated_at", now_col)
        state = fresh if previous is None else previous.join(touched, "topic", "left_anti").unionByName(fresh)
        state = state.filter(F.unix_micros(now_col) - F.unix_micros(F.col("updated_at"))
                             <= F.lit(settings.idle_minutes * MICROS_PER_MINUTE))
        state = state.cache()
        try:
            write_batch(state, state_path, batch_id, now_us)
            scores = scoring.trend_scores(state.withColumn("last_seen", F.col("updated_at")), now_hour,
                                          settings.decay)
            board = scoring.top_topics(scores, settings.n).select(now_col.alias("as_of"), "rank", "topic", "trend")
            write_batch(board, board_path, batch_id, now_us)
        finally:
            state.unpersist()
            batch.unpersist()

    return run(rsvp_stream(feed).writeStream.foreachBatch(per_batch), checkpoint, trigger)
