"""Exact de-duplication of texts by chunk recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.common import ascii_lower, join_groups, staged

# A chunk ends at the first sentence or line end after 1,000 characters, or after 4,000:
# the cuts depend on the text alone.
CHUNK = r"(?s).{1000,3999}?[.!?\n]|.{1,4000}"


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z.

    Each text is cut once into chunks, and becomes the ordered list of its chunks'
    64-bit identifiers.  Identifiers are verified against the chunks' SHA-256: texts with
    an identifier that two different chunks share are told apart by their own digest.
    Only these short lists are shuffled and compared, never the texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the equal texts),
    ``group_size``, ``kept``, ``text_sha256``.  A null text equals an empty one.  A null id
    ranks below all others.  Where rows repeat the largest id, exactly one of them is kept.
    """
    body = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    recipes = staged(
        docs.select(F.col(doc_id).alias("doc_id"), body.alias("_body"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("_body", 256).alias("text_sha256"),
                F.regexp_extract_all("_body", F.lit(CHUNK), F.lit(0)).alias("_chunks"))
        .select("doc_id", "row", "text_sha256",
                F.transform("_chunks", lambda c: F.xxhash64(c)).alias("recipe"),
                F.transform("_chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests")),
        "recipes")

    chunks = recipes.select("row", F.explode(F.arrays_zip("recipe", "digests")).alias("c")).select(
        "row", F.col("c.recipe").alias("chunk"), F.col("c.digests").alias("digest"))
    shared_ids = chunks.select("chunk", "digest").distinct().groupBy("chunk").count().where("count > 1")
    unsafe = join_groups(chunks, shared_ids.select("chunk"), ["chunk"], "leftsemi").select("row").distinct()

    lists = recipes.drop("digests").join(unsafe.withColumn("unsafe", F.lit(True)), "row", "left").withColumn(
        "apart", F.when(F.col("unsafe"), F.col("text_sha256")).otherwise(""))
    groups = lists.groupBy("recipe", "apart").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return join_groups(lists, groups, ["recipe", "apart"], "inner").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
