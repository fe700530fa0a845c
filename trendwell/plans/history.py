"""The leaderboards a running job would have printed every minute, rebuilt in one job.

Ranking anew at every tick would repeat the whole plan tens of thousands of
times.  Instead the series is built incrementally:

1. Topic rows are reduced to (topic, slot, bucket, tick of first count), where
   the tick of first count is the first tick at or after the arrival.
2. Sessions (the idle rule) are found once over the whole series with window
   functions per topic.  Cutting the rows at a tick keeps the sessions before
   it, so a session is live exactly at the ticks in [start, end + idle].
3. Inside one hour the decay coefficients and the retention limit are fixed, so
   a topic's score at a tick is the hour's base (rows counted before the hour,
   re-weighted for it) plus a running sum of the rows counted in the hour so far.
   Each row is re-weighted only for the hours it stays retained in.
4. A score is kept as runs of ticks between two changes.  Runs that cannot reach the
   top N of their hour are left out, and only the others become one row per tick.
5. The top N per tick uses a literal limit, which Spark plans as a partial
   per-partition group limit before the shuffle by tick.

The result equals a separate ranking at every tick.  The cells are checkpointed
(``spark.checkpoint.dir``), so a lost executor never sends the job back to the
raw messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, decay_coefficient, total, truncated_trend
from trendwell.operators.scoring import render_boards
from trendwell.operators.sessions import slot_column
from trendwell.plans.leaderboard import BoardSettings, feed_topic_rows
from trendwell.session import reliable_checkpoint

MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def default_ticks(feed: DataFrame) -> tuple[Column, Column]:
    """First whole minute at or after the earliest arrival, last at or before the latest.

    Computed once by a small aggregate and returned as literals.
    """
    lo_us = F.unix_micros(F.min("arrival_ts"))
    start = F.timestamp_micros(
        F.ceil(lo_us / F.lit(MICROS_PER_MINUTE)).cast("long") * F.lit(MICROS_PER_MINUTE))
    end = F.date_trunc("minute", F.max("arrival_ts"))
    row = feed.agg(start.alias("start"), end.alias("end")).first()
    return F.lit(row["start"]).cast("timestamp"), F.lit(row["end"]).cast("timestamp")


def _hour_of_tick_us(tick_us: Column) -> Column:
    return F.floor(tick_us / F.lit(MICROS_PER_HOUR)).cast("long")


def series_cells(rows: DataFrame, start: Column, end: Column, step_minutes: int, settings: BoardSettings) -> DataFrame:
    """Topic rows reduced to cells with their session (``sid``) and the ticks at which it is live.

    The decay factor plays no part, so the cells serve any number of factors.
    """
    step_us = F.lit(int(step_minutes) * MICROS_PER_MINUTE)
    start_us, end_us = F.unix_micros(start), F.unix_micros(end)
    last_index = F.floor((end_us - start_us) / step_us).cast("long")
    idle_us = None if settings.idle_minutes is None else F.lit(int(settings.idle_minutes) * MICROS_PER_MINUTE)

    arrival_us = F.unix_micros(F.col("arrival_ts"))
    first_index = F.greatest(F.ceil((arrival_us - start_us) / step_us).cast("long"), F.lit(0).cast("long"))
    counted = rows.filter(F.col("arrival_ts") <= end).select(
        "topic", "weight", "bucket", "arrival_ts",
        slot_column(settings.idle_minutes).alias("slot"), first_index.alias("tick_index"))
    cells = counted.groupBy("topic", "slot", "bucket", "tick_index").agg(
        total("weight").alias("weight"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))

    # Sessions over the whole series: window functions per topic on the cells.
    ordered = Window.partitionBy("topic").orderBy("slot")
    if idle_us is None:
        cells = cells.withColumn("sid", F.lit(0).cast("long"))
    else:
        cells = cells.select(
            "*",
            F.max("last_arrival").over(ordered.rangeBetween(Window.unboundedPreceding, -1)).alias("_prev"),
            F.min("first_arrival").over(ordered.rangeBetween(0, 0)).alias("_first"))
        gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.col("_prev"))
        starts = F.col("_prev").isNull() | (gap > idle_us)
        cells = cells.withColumn("sid", F.max(F.when(starts, F.col("slot"))).over(
            ordered.rangeBetween(Window.unboundedPreceding, 0))).drop("_prev", "_first")
    session = Window.partitionBy("topic", "sid")
    s_start_us = F.unix_micros(F.min("first_arrival").over(session))
    if idle_us is None:
        live_last = last_index
    else:
        s_end_us = F.unix_micros(F.max("last_arrival").over(session))
        live_last = F.least(F.floor((s_end_us + idle_us - start_us) / step_us).cast("long"), last_index)
    live_first = F.greatest(F.ceil((s_start_us - start_us) / step_us).cast("long"), F.lit(0).cast("long"))
    # Sessions that ended before the first tick are live at none.
    cells = cells.withColumn("live_first", live_first).withColumn("live_last", live_last) \
        .filter(F.col("live_first") <= F.col("live_last"))
    # The cells feed three branches of the scores; a reliable checkpoint in the shared
    # checkpoint folder computes them once and cuts the lineage back to the raw feed.
    return reliable_checkpoint(cells)


def score_series(cells: DataFrame, start: Column, step_minutes: int, settings: BoardSettings) -> DataFrame:
    """Scores of live topics from :func:`series_cells`, one row for each run of ticks with the same sum.

    Returns hour, topic, first_tick, last_tick, trend and ``low``: where a topic is live at all ticks
    of an hour, the first of its runs has the lowest trend of them; elsewhere ``low`` is null.
    """
    step_us, start_us = F.lit(int(step_minutes) * MICROS_PER_MINUTE), F.unix_micros(start)
    days, decay = int(settings.days), F.lit(float(settings.decay))

    def hour_of_index(index: Column) -> Column:
        return _hour_of_tick_us(start_us + index * step_us)

    def first_index(hour: Column) -> Column:
        """The first tick at or after the start of an hour."""
        return F.greatest(F.ceil((hour * F.lit(MICROS_PER_HOUR) - start_us) / step_us).cast("long"), F.lit(0).cast("long"))

    def weighted(hour: Column) -> Column:
        retained = F.col("bucket") >= hour - F.lit(24 * days)
        term = F.col("weight") * decay_coefficient(hour, F.col("bucket"), decay)
        return F.when(retained, term).otherwise(F.lit(0.0))

    # Rows counted inside their own hour: increments at their first tick.
    own_hour, last_live_hour = hour_of_index(F.col("tick_index")), hour_of_index(F.col("live_last"))
    increments = cells.select("topic", "sid", "live_last", "tick_index", own_hour.alias("hour"),
                              weighted(own_hour).alias("amount"))
    # Rows carried into each later hour while retained and the session is live.
    last_hour = F.least(F.col("bucket") + F.lit(24 * days), last_live_hour)
    carried = cells.where(last_hour > own_hour).select(
        "topic", "sid", "bucket", "weight", "live_first", "live_last",
        F.explode(F.sequence(own_hour + 1, last_hour)).alias("hour"))
    base_index = F.greatest(first_index(F.col("hour")), F.col("live_first"))
    bases = carried.select("topic", "sid", "live_last", base_index.alias("tick_index"), "hour",
                           weighted(F.col("hour")).alias("amount"))
    # A live topic has a score in every hour, even when no row of it is retained.
    sessions = cells.select("topic", "sid", "live_first", "live_last").distinct()
    zeros = sessions.select("*", F.explode(F.sequence(hour_of_index(F.col("live_first")), last_live_hour)).alias("hour"))
    zeros = zeros.select("topic", "sid", "live_last", base_index.alias("tick_index"), "hour", F.lit(0.0).alias("amount"))

    # Amounts are summed up per tick first, so the running sums only see ticks at which a score changes.
    changes = increments.unionByName(bases).unionByName(zeros).groupBy("topic", "sid", "hour", "tick_index").agg(
        F.sum("amount").alias("amount"), F.max("live_last").alias("live_last"))
    of_hour = Window.partitionBy("topic", "sid", "hour")
    running = of_hour.orderBy("tick_index")
    hour_end = first_index(F.col("hour") + 1) - 1
    runs = changes.select(
        "topic", "sid", "hour", F.col("tick_index").alias("first_tick"),
        F.coalesce(F.lead("tick_index").over(running) - 1, F.least("live_last", hour_end)).alias("last_tick"),
        truncated_trend(F.sum("amount").over(running.rowsBetween(Window.unboundedPreceding, 0))).alias("trend"))
    runs = runs.where(F.col("hour").isNotNull() & (F.col("first_tick") <= F.col("last_tick")))
    whole = (F.col("first_tick") == first_index(F.col("hour"))) & (F.max("last_tick").over(of_hour) == hour_end)
    return runs.select("hour", "topic", "first_tick", "last_tick", "trend",
                       F.when(whole, F.min("trend").over(of_hour)).alias("low"))


def rank_series(runs: DataFrame, start: Column, step_minutes: int, n: int) -> DataFrame:
    """Top ``n`` per tick from :func:`score_series`: as_of, rank, topic, trend.

    Where ``n`` topics are live for a whole hour and never fall below some trend, no topic below
    it is ranked in that hour.  Such runs are left out before the others become one row per tick.
    """
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("low").desc()))
    best = runs.where("low is not null").select("hour", "low", place.alias("_place")).where(F.col("_place") <= F.lit(int(n)))
    floors = best.groupBy("hour").agg(F.min("low").alias("floor"), F.count("*").alias("_n")).where(F.col("_n") == F.lit(int(n)))
    likely = runs.join(floors, "hour", "left").where(F.col("floor").isNull() | (F.col("trend") >= F.col("floor")))
    scores = likely.select("topic", "trend", F.explode(F.sequence("first_tick", "last_tick")).alias("_tick"))
    as_of = F.timestamp_micros(F.unix_micros(start) + F.col("_tick") * F.lit(int(step_minutes) * MICROS_PER_MINUTE))
    order = Window.partitionBy("as_of").orderBy(F.col("trend").desc(), F.col("topic").asc())
    ranked = scores.select(as_of.alias("as_of"), "topic", "trend").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= F.lit(int(n))).select("as_of", F.col("rank").cast("int").alias("rank"), "topic", "trend")


def leaderboard_history(feed: DataFrame, start=None, end=None, step_minutes: int = 1, n: int = 10,
                        days: int = 1, decay: float = 1.0, idle_minutes: int | None = 70,
                        fanout: str = "all", replay: bool = False) -> DataFrame:
    """The trending leaderboard at every tick from ``start`` to ``end``."""
    settings = BoardSettings(n, days, decay, idle_minutes, fanout, replay).validated()
    if step_minutes is None or int(step_minutes) < 1:
        raise ValueError("step_minutes must be at least 1")
    lo, hi = default_ticks(feed)
    start_col = lo if start is None else F.lit(start).cast("timestamp")
    end_col = hi if end is None else F.lit(end).cast("timestamp")
    rows = feed_topic_rows(feed, end, settings).select("topic", "weight", "bucket", "arrival_ts")
    cells = series_cells(rows, start_col, end_col, step_minutes, settings)
    return rank_series(score_series(cells, start_col, step_minutes, settings), start_col, step_minutes, settings.n)


def leaderboard_history_literal(feed: DataFrame, **kwargs) -> DataFrame:
    """The per-minute series in the literal counting mode: first topic only, ten-window replay."""
    return leaderboard_history(feed, fanout="first", replay=True, **kwargs)


def tick_table(feed: DataFrame, start=None, end=None, step_minutes: int = 1) -> DataFrame:
    """Every tick of the series as one column ``as_of`` (bounded by the time span, not the data)."""
    lo, hi = default_ticks(feed)
    start_col = lo if start is None else F.lit(start).cast("timestamp")
    end_col = hi if end is None else F.lit(end).cast("timestamp")
    step = F.make_dt_interval(mins=F.lit(int(step_minutes)))
    one = feed.agg(F.count(F.lit(1)).alias("_n"))
    return one.select(F.explode(F.sequence(start_col, end_col, step)).alias("as_of"))


def leaderboard_text_history(feed: DataFrame, start=None, end=None, step_minutes: int = 1,
                             **kwargs) -> DataFrame:
    """One printed text per tick, empty when nothing is ranked."""
    board = leaderboard_history(feed, start, end, step_minutes, **kwargs)
    return render_boards(board, tick_table(feed, start, end, step_minutes), ["as_of"])
