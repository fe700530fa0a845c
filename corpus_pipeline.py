"""From raw documents to a training mix: five stages, each over all that the one before kept.

    run(spark, data_dir)

reads the documents table of ``data_dir`` and returns the mix.  Each stage's result is
written to the shared folder that ``spark.checkpoint.dir`` names before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm import benchmark, language, lines, mixing, similar
from trendwell.llm.common import documents, staged
from trendwell.llm.jobs import held_out
from trendwell.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    found = language.identify(docs, language.fit(docs.where(~held_out())))
    clear = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    return lines.drop_repeated_lines(docs).select(*docs.columns).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return benchmark.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.take_mix(docs)


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near duplicates", unique_documents),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
