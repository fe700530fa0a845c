"""Find the spellings of one topic."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import total


def spelling_key(name: Column) -> Column:
    """Equal for names that differ only in case, white space or the encoding of accents.

    White space is any run of Unicode white space; the rest is Unicode's canonical caseless
    match, which needs full case folding ("ß" equals "SS").  Spark has no function for that,
    so Python computes it; apply this to distinct names, not to rows.
    """
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        from unicodedata import normalize
        return names.map(lambda n: normalize("NFD", normalize("NFD", n).casefold()), na_action="ignore")

    return fold(F.btrim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))


def topic_aliases(counts: DataFrame) -> DataFrame:
    """Map every topic name in ``counts`` (topic, count) to its main spelling: topic, main_topic, weight.

    The main spelling is the one with the greatest weight; of equals, the first in binary order.
    """
    weights = counts.groupBy("topic").agg(F.coalesce(total("count"), F.lit(0)).alias("weight"))
    keyed = weights.withColumn("_key", spelling_key(F.col("topic")))
    heaviest = Window.partitionBy("_key").orderBy(F.desc("weight"), "topic")
    return keyed.select("topic", F.first("topic").over(heaviest).alias("main_topic"), "weight")
