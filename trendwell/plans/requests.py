"""Many leaderboards in one job: stored requests and one board per day.

A request carries its own instant and settings.  All requests share one scan, one decode and
one de-duplication.  Topic rows are reduced to totals per hour or so, cut at the requests' instants.
They know the span of instants at which they can still score, and an interval join brings them to
the requests in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import MICROS_PER_MINUTE, hour_of_ts, total, truncated_trend
from trendwell.operators.rsvps import dedup_rsvps, fan_out, interested_rsvps, replayed_rsvps
from trendwell.operators.scoring import decayed_sum
from trendwell.plans.history import MICROS_PER_HOUR

SETTING_COLUMNS = ["as_of", "top_n", "days", "decay", "idle_minutes"]


def validate_board_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, reason: the first failing check names the reason.

    Checks, in order: as_of null; top_n null or below 1; days null or below 0;
    decay null, NaN or infinite; fanout (trimmed, lower-cased) not "all" or
    "first"; replay null; idle_minutes below 0 (null is valid: no idle rule).
    """
    decay = F.col("decay")
    fanout = F.lower(F.trim(F.col("fanout")))
    reason = (
        F.when(F.col("as_of").isNull(), F.lit("as_of"))
        .when(F.col("top_n").isNull() | (F.col("top_n") < 1), F.lit("top_n"))
        .when(F.col("days").isNull() | (F.col("days") < 0), F.lit("days"))
        .when(decay.isNull() | F.isnan(decay) | (F.abs(decay) == F.lit(float("inf"))), F.lit("decay"))
        .when(fanout.isNull() | ~fanout.isin("all", "first"), F.lit("fanout"))
        .when(F.col("replay").isNull(), F.lit("replay"))
        .when(F.col("idle_minutes") < 0, F.lit("idle_minutes"))
    )
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def request_cells(rows: DataFrame, requests: DataFrame, variant: list[str], timeouts: list) -> DataFrame:
    """Topic rows as totals per (variant, timeout, topic, bucket, stretch of time), with first and last arrival.

    ``timeouts`` are the distinct (variant values, idle_minutes) of the requests.  A stretch
    begins ``at`` an instant.  It is no longer than any timeout of its variant, so that no
    session ends within it, and it never reaches over a minute that holds a request's instant;
    in such a minute, rows stay apart per exact arrival.
    """
    of_variant = lambda values: reduce(Column.__and__, [F.col(v) == F.lit(x) for v, x in zip(variant, values)], F.lit(True))
    by_variant = {}
    for *values, idle in timeouts:
        by_variant.setdefault(tuple(values), []).append(idle)
    idles, width = F.lit(None), F.lit(MICROS_PER_HOUR)
    for values, found in by_variant.items():
        idles = F.when(of_variant(values), F.array(*[F.lit(i).cast("int") for i in found])).otherwise(idles)
        shortest = min([MICROS_PER_HOUR, *(i * MICROS_PER_MINUTE for i in found if i is not None)])
        width = F.when(of_variant(values), F.lit(max(shortest, 1))).otherwise(width)
    begin = lambda us, step: F.floor(us / step).cast("long") * step
    minute = lambda us: begin(us, F.lit(MICROS_PER_MINUTE))

    instant = F.unix_micros("as_of")
    # A stretch is at most an hour long, so it holds at most 60 such minutes.
    edges = requests.groupBy(*variant, begin(instant, width).alias("_slot")).agg(
        F.collect_set(minute(instant)).alias("_edges"))
    marked = rows.withColumn("_us", F.unix_micros("arrival_ts")).withColumn("_slot", begin(F.col("_us"), width)).join(
        edges, [*variant, "_slot"], "left")
    own = minute(F.col("_us"))
    after_edge = F.array_max(F.filter("_edges", lambda edge: edge < own)) + MICROS_PER_MINUTE
    at = F.when(F.array_contains("_edges", own), F.col("_us")).otherwise(F.greatest("_slot", after_edge))
    cells = marked.groupBy(*variant, "topic", "bucket", at.alias("at")).agg(
        total("weight").alias("weight"), F.min("_us").alias("first"), F.max("_us").alias("last"))
    return cells.withColumn("idle_minutes", F.explode(idles))


def scorable_cells(cells: DataFrame, variant: list[str], max_days: int, last_us: int) -> DataFrame:
    """Cells with the span of instants, ``since`` to ``until``, at which they can add to a score.

    A cell counts from its arrival until its session has been idle for too long or its hour is
    no longer retained.  Each session adds a cell without weight for as long as it is live, as
    live topics are ranked even when no hour of theirs is retained.
    """
    topic = [*variant, "idle_minutes", "topic"]
    ordered = Window.partitionBy(*topic).orderBy("at")
    idle_us = F.col("idle_minutes").cast("long") * MICROS_PER_MINUTE
    gap = F.min("first").over(ordered.rangeBetween(0, 0)) - F.max("last").over(
        ordered.rangeBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("_gap", gap)
    starts = F.when(F.col("_gap").isNull() | (F.col("_gap") > idle_us), F.col("at"))
    cells = cells.withColumn("_session", F.max(starts).over(ordered.rangeBetween(Window.unboundedPreceding, 0)))
    session = Window.partitionBy(*topic, "_session")
    live_until = F.least(F.coalesce(F.max("last").over(session) + idle_us, F.lit(last_us)), F.lit(last_us))
    cells = cells.select(*topic, "bucket", "weight", F.col("first").alias("since"), live_until.alias("until"),
                         (F.col("at") == F.col("_session")).alias("_opens"))
    retained = (F.least(F.col("bucket") + 24 * max_days, F.lit(last_us // MICROS_PER_HOUR)) + 1) * MICROS_PER_HOUR - 1
    counted = F.struct("bucket", "weight", "since", F.least("until", retained).alias("until"))
    marker = F.struct(F.lit(None).cast("long").alias("bucket"), F.lit(None).cast("long").alias("weight"), "since", "until")
    both = F.when(F.col("_opens"), F.array(counted, marker)).otherwise(F.array(counted))
    return cells.select(*topic, F.inline(both)).filter(F.col("since") <= F.col("until"))


def rank_requests(rows: DataFrame, requests: DataFrame, key: list[str],
                  variant: list[str] | None = None, max_n: int | None = None) -> DataFrame:
    """Rank topic rows once per request.

    ``rows``: topic rows (topic, weight, bucket, arrival_ts) plus ``variant``
    columns.  ``requests``: ``key`` columns, the settings as_of, top_n, days,
    decay, idle_minutes, and the same ``variant`` columns, which pick the rows a
    request ranks.  Returns key, as_of, rank, topic, trend.

    Sessions are found once per distinct timeout, so each cell of rows knows the instants
    at which it can score.  Cells and requests meet by day: a cell is sent to the days of
    its span, which the retention keeps short, and not to every later request.
    """
    variant = list(variant or [])
    timeouts = requests.select(*variant, "idle_minutes").distinct().collect()
    max_days, last_us = requests.agg(F.max("days"), F.unix_micros(F.max("as_of"))).first()
    if not timeouts:
        return requests.select(*key, "as_of", F.lit(1).alias("rank"), F.lit("").alias("topic"),
                               F.lit(0).cast("long").alias("trend")).limit(0)
    cells = scorable_cells(request_cells(rows, requests, variant, timeouts), variant, max_days, last_us)
    day = lambda us: F.floor(us / F.lit(24 * MICROS_PER_HOUR)).cast("long")
    c = cells.withColumn("_day", F.explode(F.sequence(day(F.col("since")), day(F.col("until"))))).alias("c")
    r = requests.withColumn("_at", F.unix_micros("as_of")).withColumn("_day", day(F.col("_at"))).alias("r")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"r.{k}")) for k in [*variant, "idle_minutes"]]
    joined = c.join(r, [F.col("c._day") == F.col("r._day"), *same, F.col("_at").between(F.col("since"), F.col("until"))])
    score = decayed_sum(F.col("weight"), F.col("bucket"), hour_of_ts(F.col("as_of")), F.col("days"),
                        F.col("decay").cast("double"))
    settings = ["as_of", "top_n", "days", "decay"]
    scores = joined.groupBy(*key, *settings, "topic").agg(truncated_trend(score).alias("trend"))
    order = Window.partitionBy(*key).orderBy(F.col("trend").desc(), F.col("topic").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order))
    if max_n is not None:
        ranked = ranked.filter(F.col("rank") <= F.lit(int(max_n)))
    ranked = ranked.filter(F.col("rank") <= F.col("top_n"))
    return ranked.select(*key, "as_of", F.col("rank").cast("int").alias("rank"), "topic", "trend")


def variant_topic_rows(feed: DataFrame, variants: list[tuple[str, bool]],
                       as_of_bound: Column | None = None) -> DataFrame:
    """Topic rows for each needed (fanout, replay) pair, tagged with both columns.

    The feed is decoded once per replay mode; both fan-outs of a mode share it.
    """
    interested = interested_rsvps(feed)
    if as_of_bound is not None:
        interested = interested.filter(F.col("arrival_ts") <= as_of_bound)
    parts = []
    for replay in sorted({r for _, r in variants}):
        rsvps = replayed_rsvps(interested) if replay else dedup_rsvps(interested)
        for fanout in sorted({f for f, r in variants if r == replay}):
            rows = fan_out(rsvps, fanout).select("topic", "weight", "bucket", "arrival_ts")
            parts.append(rows.withColumn("fanout", F.lit(fanout)).withColumn("replay", F.lit(replay)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def board_request_leaderboards(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every valid stored request: request_id, as_of, rank, topic, trend.

    Invalid requests give no rows.  ``fanout`` "first" and ``replay`` switch on the
    first-topic fan-out and the sliding-window replay.
    """
    checked = validate_board_requests(requests).filter("valid").select("request_id")
    valid = requests.join(checked, "request_id").select(
        "request_id", *SETTING_COLUMNS,
        F.lower(F.trim(F.col("fanout"))).alias("fanout"), F.col("replay").cast("boolean").alias("replay"))
    # The distinct settings that change the topic rows: at most four pairs.
    summary = valid.groupBy("fanout", "replay").agg(F.max("top_n").alias("n"), F.max("as_of").alias("last"))
    pairs = summary.collect()
    if not pairs:
        return valid.select("request_id", "as_of", F.lit(1).alias("rank"), F.lit("").alias("topic"),
                            F.lit(0).cast("long").alias("trend")).limit(0)
    variants = [(r["fanout"], bool(r["replay"])) for r in pairs]
    bound = max(r["last"] for r in pairs)
    rows = variant_topic_rows(feed, variants, F.lit(bound).cast("timestamp"))
    max_n = max(int(r["n"]) for r in pairs)
    return rank_requests(rows, valid, ["request_id"], variant=["fanout", "replay"], max_n=max_n)


def daily_requests(feed: DataFrame, n: int = 10, days: int = 1, decay: float = 0.0,
                   idle_minutes: int | None = 70) -> DataFrame:
    """One request per UTC day with an arrival, at the day's last microsecond or the last arrival."""
    per_day = feed.groupBy(F.to_date("arrival_ts").alias("day")).agg(F.max("arrival_ts").alias("_last"))
    latest = F.lit(feed.agg(F.max("arrival_ts")).first()[0]).cast("timestamp")
    day_end = F.col("day").cast("timestamp") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")
    return per_day.select(
        "day", F.least(day_end, latest).alias("as_of"), F.lit(int(n)).alias("top_n"),
        F.lit(int(days)).alias("days"), F.lit(float(decay)).alias("decay"),
        F.lit(idle_minutes).cast("int").alias("idle_minutes"))


def daily_popular_topics(feed: DataFrame, n: int = 10, days: int = 1,
                         idle_minutes: int | None = 70) -> DataFrame:
    """For each day of the feed, the most popular topics of that day (decay 0).

    Output day, as_of, rank, topic, trend; a day with nothing ranked has no rows.
    """
    requests = daily_requests(feed, n=n, days=days, decay=0.0, idle_minutes=idle_minutes)
    rows = fan_out(dedup_rsvps(interested_rsvps(feed)), "all").select("topic", "weight", "bucket", "arrival_ts")
    return rank_requests(rows, requests, ["day"], max_n=n)
