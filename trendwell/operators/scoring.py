"""Decayed scores, retention, top N and the printed leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import decay_coefficient, hour_of_ts, truncated_trend


def retention_limit(now_hour: Column, days) -> Column:
    """Oldest hour kept: ``now_hour - 24 * days`` (inclusive, so one day keeps 25 hours)."""
    return now_hour - F.lit(24) * (days if isinstance(days, Column) else F.lit(days))


def retain_days(state: DataFrame, now_hour: Column, days: int = 1) -> DataFrame:
    """Keep hours at or after the retention limit; future hours stay, null hours go.

    Exact repeated rows collapse to one.
    """
    return state.filter(F.col("bucket") >= retention_limit(now_hour, days)).dropDuplicates()


def decay_weight(counts: DataFrame, as_of: Column, decay: float = 1.0) -> DataFrame:
    """The decay coefficient of every (topic, bucket) relative to the hour of ``as_of``."""
    now_hour = hour_of_ts(as_of)
    return counts.select(
        "topic", "bucket", F.abs(now_hour - F.col("bucket")).alias("age"),
        decay_coefficient(now_hour, F.col("bucket"), F.lit(float(decay))).alias("coefficient"))


def decayed_sum(weight: Column, bucket: Column, now_hour: Column, days, decay) -> Column:
    """Aggregate: sum of weight x coefficient over retained buckets (0 when none)."""
    decay_col = decay if isinstance(decay, Column) else F.lit(float(decay))
    retained = bucket >= retention_limit(now_hour, days)
    term = F.when(retained & weight.isNotNull(),
                  weight * decay_coefficient(now_hour, bucket, decay_col)).otherwise(F.lit(0.0))
    return F.sum(term)


def trend_scores(state: DataFrame, now_hour: Column, decay: float = 1.0) -> DataFrame:
    """Score saved hourly counts without retention: one row per topic, 0 when it has no counts.

    Exact repeated rows count once; rows of one (topic, bucket) add up.
    """
    distinct = state.select("topic", "bucket", "count", "last_seen").dropDuplicates()
    coefficient = decay_coefficient(now_hour, F.col("bucket"), F.lit(float(decay)))
    term = F.when(F.col("bucket").isNotNull() & F.col("count").isNotNull(), F.col("count") * coefficient)
    score = F.sum(term.otherwise(F.lit(0.0)))
    return distinct.groupBy("topic").agg(truncated_trend(score).alias("trend"))


def top_topics(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best (topic, trend) rows with their rank: trend descending, topic ascending.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps its
    own top ``n`` and only those rows reach the final merge, so nothing is sorted
    in full.  Topic order is binary (code point) order.
    """
    if n is None or int(n) < 1:
        raise ValueError("n must be at least 1")
    best = scores.orderBy(F.col("trend").desc(), F.col("topic").asc()).limit(int(n))
    rank = F.row_number().over(Window.orderBy(F.col("trend").desc(), F.col("topic").asc()))
    return best.select(rank.cast("int").alias("rank"), "topic", "trend")


def render_leaderboard(board: DataFrame, key: list[str]) -> DataFrame:
    """One text per leaderboard: its topics in rank order, joined by line feeds.

    A leaderboard holds at most N rows, so collecting one into an array is bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", "topic")))
    return board.groupBy(*key).agg(F.array_join(ordered["topic"], "\n").alias("text"))


def render_boards(board: DataFrame, instants: DataFrame, key: list[str]) -> DataFrame:
    """Texts for every instant in ``instants``; an instant with nothing ranked gets ""."""
    texts = render_leaderboard(board, key)
    return instants.select(*key).join(texts, key, "left").select(
        *key, F.coalesce(F.col("text"), F.lit("")).alias("text"))
