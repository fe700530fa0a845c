"""Choose the decay factor from evidence: which would have foretold the next hour best?"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import total
from trendwell.operators.sessions import DEFAULT_IDLE_MINUTES
from trendwell.plans.history import MICROS_PER_HOUR, rank_series, score_series, series_cells
from trendwell.plans.leaderboard import BoardSettings, feed_topic_rows
from trendwell.session import reliable_checkpoint

SCHEMA = "decay double, instants bigint, forecast bigint, outcome bigint, hits bigint, recall double"


def hourly_favourites(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` topics with the most weight in each hour after an instant: as_of, topic."""
    before = (F.ceil(F.unix_micros("arrival_ts") / MICROS_PER_HOUR).cast("long") - 1) * MICROS_PER_HOUR
    weights = rows.groupBy(F.timestamp_micros(before).alias("as_of"), "topic").agg(total("weight").alias("weight"))
    order = Window.partitionBy("as_of").orderBy(F.desc("weight"), "topic")
    return weights.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).select("as_of", "topic")


def decay_backtest(feed: DataFrame, decays: tuple = (0.0, 0.5, 1.0, 2.0), n: int = 10, days: int = 1,
                   idle_minutes: int | None = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Compare leaderboards of the past with the hour that followed, for several decay factors.

    At every whole hour that has a full hour of feed after it, the leaderboard's topics are the
    forecast and the next hour's ``n`` heaviest topics the outcome.  Returns one row per factor:
    ``instants``, the topics in all forecasts, in all outcomes and in both (``hits``), and
    ``recall``, the share of outcome topics that were forecast.

    Messages are decoded and sessions found once; only the scores are computed per factor.
    """
    spark, settings = feed.sparkSession, BoardSettings(n, days, 1.0, idle_minutes).validated()
    settings = [replace(settings, decay=float(d)).validated() for d in dict.fromkeys(map(float, decays))]
    first, last = feed.agg(F.unix_micros(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts"))).first()
    start = end = 0
    if first is not None:
        start, end = -(-first // MICROS_PER_HOUR) * MICROS_PER_HOUR, (last // MICROS_PER_HOUR - 1) * MICROS_PER_HOUR
    if first is None or end < start:
        return spark.createDataFrame([(s.decay, 0, 0, 0, 0, None) for s in settings], SCHEMA)
    instant = lambda us: F.timestamp_micros(F.lit(us))

    rows = reliable_checkpoint(feed_topic_rows(feed, None, settings[0]).select("topic", "weight", "bucket", "arrival_ts"))
    cells = series_cells(rows, instant(start), instant(end), 60, settings[0])
    marked = lambda df, decay, forecast: df.select(
        decay.alias("decay"), "as_of", "topic", F.lit(forecast).alias("forecast"), F.lit(not forecast).alias("outcome"))
    ranked = lambda s: rank_series(score_series(cells, instant(start), 60, s), instant(start), 60, n)
    parts = [marked(ranked(s), F.lit(s.decay), True) for s in settings]
    after = (F.col("arrival_ts") > instant(start)) & (F.col("arrival_ts") <= instant(end + MICROS_PER_HOUR))
    every = F.explode(F.array(*[F.lit(s.decay) for s in settings]))
    parts.append(marked(hourly_favourites(rows.filter(after), n), every, False))
    topics = reduce(DataFrame.unionByName, parts).groupBy("decay", "as_of", "topic").agg(
        F.max("forecast").alias("forecast"), F.max("outcome").alias("outcome"))
    found = topics.groupBy("decay").agg(
        F.count_if("forecast").alias("forecast"), F.count_if("outcome").alias("outcome"),
        F.count_if(F.col("forecast") & F.col("outcome")).alias("hits"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    return spark.createDataFrame([(s.decay,) for s in settings], "decay double").join(found, "decay", "left").select(
        "decay", F.lit((end - start) // MICROS_PER_HOUR + 1).cast("long").alias("instants"),
        count("forecast").alias("forecast"), count("outcome").alias("outcome"), count("hits").alias("hits"),
        F.when(F.col("outcome") > 0, F.col("hits") / F.col("outcome")).alias("recall"))
