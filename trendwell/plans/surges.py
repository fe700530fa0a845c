"""Hours in which a topic draws far more attendees than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import hour_of_ts


def topic_surges(hourly: DataFrame, feed: DataFrame, history: int = 168, factor: float = 3.0,
                 least: int = 10) -> DataFrame:
    """Topic hours whose count is at least ``least`` and above usual + ``factor`` deviations.

    ``hourly`` has topic, bucket (hour number) and count.  ``usual`` is the mean over the
    ``history`` hours before, hours without a count included.  Judged are the hours that have
    that much feed before them, up to its last one.

    Quiet hours are never filled in: sums over the hours present give mean and deviation.  Both
    sides of the comparison are multiplied by the number of hours, so small counts compare exactly.
    """
    if history < 1 or least < 1:
        raise ValueError("history and least must be at least 1")
    before = Window.partitionBy("topic").orderBy("bucket").rangeBetween(-history, -1)
    count = F.col("count").cast("double")
    past = hourly.withColumns({"_sum": F.coalesce(F.sum(count).over(before), F.lit(0.0)),
                               "_squares": F.coalesce(F.sum(count * count).over(before), F.lit(0.0))})
    spread = F.sqrt(F.greatest(history * F.col("_squares") - F.col("_sum") * F.col("_sum"), F.lit(0.0)))
    first, last = feed.agg(hour_of_ts(F.min("arrival_ts")), hour_of_ts(F.max("arrival_ts"))).first()
    judged = F.lit(False) if first is None else F.col("bucket").between(first + history, last)
    surge = (F.col("count") >= least) & (history * count - F.col("_sum") > factor * spread)
    return past.filter(judged & surge).select("topic", "bucket", "count", (F.col("_sum") / history).alias("usual"))
