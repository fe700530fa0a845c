"""Drop lines that many documents repeat."""

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.common import WHITE_SPACE, ascii_lower, join_groups, staged

SEGMENT = 1 << 16
MAX_FILTER_BITS = 1 << 29


def filter_places(hashes, mask):
    """Two bit positions for each 64-bit hash."""
    h = hashes.astype(np.uint64)
    return (h & mask).astype(np.int64), ((h >> np.uint64(29)) * np.uint64(0x9E3779B1) & mask).astype(np.int64)


def in_filter(filter_bytes, places):
    found = True
    for at in places:
        found = found & ((filter_bytes[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
    return found


def _add(filter_bytes, places):
    for at in places:
        np.bitwise_or.at(filter_bytes, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def seen_twice_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A Bloom filter that holds every hash found in two rows or more (and few others).

    Each task fills a once-seen and a twice-seen filter.  Two tasks' filters merge without
    their hashes: what is in both once-seen filters has been seen twice.
    """
    mask = np.uint64(bits - 1)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            rows = [r for r in batch.iloc[:, 0] if r is not None and len(r)]
            if not rows:
                continue
            found, count = np.unique(np.concatenate(rows), return_counts=True)
            places = filter_places(found, mask)
            again = (count > 1) | in_filter(once, places)
            _add(twice, [p[again] for p in places])
            _add(once, places)
        for k in range(0, len(once), SEGMENT):
            if once[k:k + SEGMENT].any():
                yield pd.DataFrame({"segment": [k // SEGMENT], "once": [once[k:k + SEGMENT].tobytes()],
                                    "twice": [twice[k:k + SEGMENT].tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once = twice = None
        for batch in batches:
            for segment, a, b in batch.itertuples(index=False):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                once, twice = (a, b) if once is None else (once | a, twice | b | (once & a))
        yield pd.DataFrame({"segment": [segment], "twice": [twice.tobytes()]})

    parts = hashes.select(column).mapInPandas(fill, "segment int, once binary, twice binary")
    merged = parts.groupBy("segment").applyInPandas(merge, "segment int, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for segment, part in merged.toLocalIterator():
        out[segment * SEGMENT:segment * SEGMENT + len(part)] = np.frombuffer(part, np.uint8)
    return out


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 40,
                        min_documents: int = 5) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, except from one of them.

    Lines are compared without white space at their ends and with A-Z lower-cased; shorter
    keys than ``min_length`` characters never count.  The document with the largest id keeps
    its lines.  Two Bloom filters find the lines seen at least twice; only these suspects
    are shuffled, grouped by their full text and counted.  The filter grows with the number
    of lines up to 64 MB; a fuller one only lets more suspects through.

    Returns the columns of ``docs`` with the shortened text, and ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line, and stays null or empty.  Each
    row counts as a document; rows that share an id keep or lose a line together.
    """
    docs, columns = docs.drop("n_lines", "n_dropped"), [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The caller's columns travel in one struct, where no name can clash.
    docs = docs.select(F.struct(*columns).alias("row"), F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    body = F.coalesce("text", F.lit(""))
    keys = F.array_distinct(F.filter(
        F.transform(F.split(body, "\n"), lambda x: ascii_lower(F.trim(x, F.lit(WHITE_SPACE)))),
        lambda k: F.char_length(k) >= min_length))
    hashed = staged(docs.select(F.transform(keys, lambda k: F.xxhash64(k)).alias("hashes")), "line-hashes")
    n_keys = hashed.agg(F.sum(F.size("hashes"))).first()[0] or 0
    bits = 1 << 20
    while bits < min(MAX_FILTER_BITS, 16 * n_keys):
        bits *= 2
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice_filter(hashed, "hashes", bits))
    mask = np.uint64(bits - 1)

    @F.pandas_udf("array<boolean>")
    def suspected(hashes: pd.Series) -> pd.Series:
        ends = np.cumsum([len(h) for h in hashes])
        if not len(ends) or not ends[-1]:
            return pd.Series([[]] * len(hashes), dtype=object)
        found = in_filter(twice.value, filter_places(np.concatenate([h for h in hashes if len(h)]), mask))
        return pd.Series(np.split(found, ends[:-1]), dtype=object)

    listed = docs.select("doc", keys.alias("keys")).where(F.size("keys") > 0)
    flagged = listed.withColumn("flags", suspected(F.transform("keys", lambda k: F.xxhash64(k))))
    suspects = flagged.select("doc", F.explode(F.filter(
        F.arrays_zip("keys", "flags"), lambda x: x["flags"])).alias("k")).select("doc", F.col("k.keys").alias("key"))
    suspects = staged(suspects, "suspected-lines")
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc").alias("keeper")).where(
        F.col("n") >= min_documents).drop("n")
    drops = staged(join_groups(suspects, repeated, ["key"], "inner").where(~F.col("doc").eqNullSafe(F.col("keeper")))
                   .groupBy("doc").agg(F.collect_set("key").alias("drops")), "repeated-lines")

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for body, keys_ in zip(texts, dropped):
            if body is None:
                kept.append(None)
                counts.append(0)
                continue
            gone = {k.encode() for k in keys_}
            all_lines = body.split("\n")
            lines = [x for x in all_lines if x.strip(WHITE_SPACE).encode().lower() not in gone]
            kept.append("\n".join(lines))
            counts.append(len(all_lines) - len(lines))
        return pd.DataFrame({"text": kept, "n_dropped": counts})

    # Only documents that may lose a line are joined with what they lose; the others stay where they are.
    of_document = F.xxhash64("doc")
    bits = 1 << 20
    while bits < min(MAX_FILTER_BITS, 16 * drops.count()):
        bits *= 2
    # A hash that stands twice in a row counts as seen twice.
    losing = docs.sparkSession.sparkContext.broadcast(
        seen_twice_filter(drops.select(F.array(of_document, of_document).alias("hashes")), "hashes", bits))
    document_mask = np.uint64(bits - 1)

    @F.pandas_udf("boolean")
    def may_lose(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_filter(losing.value, filter_places(hashes.to_numpy(), document_mask)))

    marked = docs.withColumn("loses", may_lose(of_document))
    joined = join_groups(marked.where("loses"), drops, ["doc"]).withColumn(
        "cut", without(F.when(F.col("drops").isNotNull(), F.col("text")), F.col("drops")))
    shortened = F.when(F.col("drops").isNotNull() & F.col("text").isNotNull(), F.col("cut.text")).otherwise(F.col("text"))
    n_lines = F.size(F.split(body, "\n")).cast("long").alias("n_lines")
    result = lambda rows, new_text, n_dropped: rows.select(
        *[(new_text if c == text else F.col("row")[c]).alias(c) for c in columns], n_lines, n_dropped.alias("n_dropped"))
    return result(marked.where("not loses"), F.col("text"), F.lit(0).cast("long")).unionByName(
        result(joined, shortened, F.col("cut.n_dropped")))
