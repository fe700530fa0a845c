"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm.common import WHITE_SPACE, staged

ROWS_PER_BLOCK = 500_000
SLOTS = 16
OFFSETS = 16


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words that each source should give, from (source, size) rows.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the words of
    all documents.  No source gives more than ``max_repeats`` times its own words; what
    that cuts off goes to the others by weight.  The level at which all this settles is
    found directly: sources are full in the order of capacity per weight, and the right
    number of full sources is the first that leaves the next one below its capacity.
    Returns source, source_size, target; one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.select("source", "source_size", (F.col("source_size") * max_repeats).alias("cap"),
                            ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.select("*", (
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / F.sum("weight").over(rest)).alias("level"))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    settled = levels.select("*", F.first(F.when(fits, F.col("level")), ignorenulls=True).over(everyone).alias("settled"))
    return settled.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("settled") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document, so that sources meet their targets.

    Documents of a source stand in a fixed order by size.  Each is expected target /
    source size times.  The running sum of expected copies, shifted by one random offset
    per source, crosses some integers within a document: that is its number of copies.
    Because neighbours are of like size, the words taken stay near the target.  In a source
    of few documents a single long one can still tip the sum, so each source takes that of
    ``OFFSETS`` random offsets whose words come nearest.

    The running sum is distributed: documents fall into blocks by size and id hash, the
    blocks' counts are summed first, and each block continues from its offset.

    Returns the columns of ``docs`` (a column of one of the new names is replaced) and
    ``size`` (words), ``source_size``, ``target``, ``copies``.  A null text has size 0; a
    null source is a source; a source without words gives nothing.  Rows that repeat an id
    are documents of their own.  The same input gives the same mix.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), f"[{WHITE_SPACE}]+"), lambda w: w != "")
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", F.size(words).cast("long"))
    band = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")

    counts = docs.select(F.col(source).alias("source"), "size", band.alias("band"), F.pmod(F.xxhash64(doc_id), F.lit(
        1 << 20)).alias("slot"))
    per_slot = staged(counts.groupBy("source", "band", F.pmod("slot", F.lit(SLOTS)).alias("slot")).agg(
        F.sum("size").alias("size"), F.count("*").alias("n")), "mix-counts")
    largest = per_slot.agg(F.max("n")).first()[0] or 0
    finer = 1
    while largest / finer > ROWS_PER_BLOCK:
        finer *= 2
    slots = SLOTS * finer
    if finer > 1:
        per_slot = staged(counts.groupBy("source", "band", F.pmod("slot", F.lit(slots)).alias("slot")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")), "mix-counts")

    earlier = Window.partitionBy("source").orderBy("band", "slot").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_slot.select("source", "band", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    targets = staged(source_targets(per_slot, max_repeats), "mix-targets")
    plan = staged(blocks.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("band").alias("_band"), F.col("slot").alias("_slot"),
        F.col("before").alias("_before"), "source_size", "target"), "mix-plan")

    place = Window.partitionBy("_source", "_band", "_slot").orderBy("size", doc_id, F.xxhash64(text))
    match = (F.col(source).eqNullSafe(F.col("_source")) & (band == F.col("_band"))
             & (F.pmod(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)), F.lit(slots)) == F.col("_slot")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("_before") + F.row_number().over(place)
    copies = lambda offset: F.floor(F.col("_rank") * share + offset) - F.floor((F.col("_rank") - 1) * share + offset)

    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), F.col("_source")), F.lit(1_000_003)) / 1_000_003.0 for k in range(OFFSETS)]
    trials = docs.join(plan, match).withColumn("_rank", rank).groupBy("_source", "target").agg(
        *[F.sum(F.col("size") * copies(offset)).alias(f"_taken{k}") for k, offset in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_taken{k}") - F.col("target")).alias("off"), offset.alias("offset"))
                                    for k, offset in enumerate(offsets)]))
    chosen = staged(trials.select(F.col("_source").alias("_of"), nearest["offset"].alias("_offset")), "mix-offsets")
    plan = staged(plan.join(chosen, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"), "mix-plan")
    return (
        docs.join(plan, match)
        .withColumn("_rank", rank)
        .withColumn("copies", copies(F.col("_offset")).cast("int"))
        .drop("_source", "_band", "_slot", "_before", "_rank", "_offset")
    )


def take_mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    docs = docs.drop("size", "source_size", "target", "copies", "copy")
    mixed = mix_sources(docs, text, source, doc_id).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
