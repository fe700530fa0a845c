"""Ready-to-run jobs over the tables of a folder, one result row per document or page."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm import benchmark, credentials, exact, language, lines, mixing, personal, quality
from trendwell.llm import search, similar, tokens, warc
from trendwell.llm.common import documents, shared_folder
from trendwell.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as WARC records and report each from what the archives hold."""
    folder = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_warc(spark, folder, ["record_id", "record_type", "refers_to", "stored_digest",
                                             "stored_length", "payload_digest", "target_uri"])
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.col("stored_length").alias("payload_bytes"),
        F.coalesce("payload_digest", F.substring_index("stored_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact.exact_copies(documents(spark, data_dir))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to source weights takes."""
    return mixing.mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat, by digest."""
    return lines.drop_repeated_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document; the tokenizer's folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return tokens.count_tokens(documents(spark, data_dir), file).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def _digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per kind of pattern match, the matches' digest, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _digest(credentials.find_secrets(documents(spark, data_dir)), credentials.KINDS[:3])


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _digest(personal.find_personal_data(documents(spark, data_dir)), personal.KINDS[:4])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar.near_duplicates(documents(spark, data_dir))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on those not held out."""
    docs = documents(spark, data_dir)
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark items."""
    return benchmark.find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by rules learned from the labels of two thirds of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = quality.score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by BM25."""
    return search.rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
