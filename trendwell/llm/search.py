"""Rank documents for query texts through bit-sliced Bloom signatures."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendwell.llm.common import staged

# Signatures tell whether a document holds a term at least so many times.
LEVELS = (1, 2, 3, 4, 5, 7, 10, 15, 25)
# A query of 40 terms meets a false one in about every 200th document.
HASHES = 8
BITS_PER_KEY = 16  # at least; at most twice as many
MAX_SLICES = 1 << 24
BLOCK_BITS, BLOCK_DOCUMENTS = 1 << 25, 4096
QUERIES_PER_PASS = 2000
PROBES = 4  # times the wanted number of documents, as some bounds are far too high
BROADCAST_ROWS = 500_000

# ASCII letters and digits and all other characters' bytes stay; A-Z become lower case.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in UTF-8, with A-Z lower-cased."""
    return (text or "").encode().translate(FOLD).split()


def term_gain(times, length_factor):
    """What a term adds to a document's score per unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 20 * length_factor)


def length_factor(length, documents: int, tokens: int):
    """100 for a document of average length, 50 for an empty one."""
    return 50 + (50 * length * documents) // tokens


def _slices(keys: np.ndarray, count: int) -> np.ndarray:
    """The slices that hold each key's bits: (HASHES, keys).  ``count`` is a power of two."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(mixed + np.uint64(k) * step) & np.uint64(count - 1) for k in range(HASHES)]).astype(np.int64)


def _at_level(hashes: np.ndarray, level: int) -> np.ndarray:
    return hashes + np.uint64(level << 32)


def sign(documents_keys: list[np.ndarray], count: int) -> bytes:
    """Bit slices of documents' signatures: slice after slice, one bit per document."""
    bits = np.zeros((count, -(-len(documents_keys) // 8) * 8), bool)
    owner = np.repeat(np.arange(len(documents_keys)), [len(k) for k in documents_keys])
    for places in _slices(np.concatenate(documents_keys), count):
        bits[places, owner] = True
    return np.packbits(bits, axis=1).tobytes()


def upper_bounds(slices: bytes, count: int, lengths: np.ndarray, queries: list, hashes: np.ndarray,
                 documents: int, tokens: int) -> np.ndarray:
    """No document of the block scores higher than this: (queries, documents).

    ``queries`` are pairs of positions in ``hashes`` and weights.  For each level, the weights
    of the terms whose bits are all set are summed, and each sum adds what the level can add.
    """
    grid = np.frombuffer(slices, np.uint8).reshape(count, -1)
    factor = length_factor(lengths, documents, tokens)
    out, before = np.zeros((len(queries), len(lengths))), 0
    held, left = np.full((1, grid.shape[1]), 255, np.uint8), np.arange(len(hashes))
    for k, most in enumerate([*(n - 1 for n in LEVELS[1:]), lengths]):
        present = held
        for r in _slices(_at_level(hashes[left], k), count):
            present = present & grid[r]
        some = present.any(1)
        held, left = present[some], left[some]
        if not len(left):
            break
        place = np.full(len(hashes), -1)
        place[left] = np.arange(len(left))
        gain = term_gain(np.maximum(most, LEVELS[k]), factor)
        for q, (numbers, weights) in enumerate(queries):
            used = place[numbers] >= 0
            if used.any():
                bits = np.unpackbits(held[place[numbers[used]]], axis=1, count=len(lengths))
                out[q] += (weights[used] @ bits.astype(float)) * (gain - before)
        before = gain
    return out


def _signatures(docs: DataFrame, watched: list[bytes]) -> DataFrame:
    """Signature blocks of (id, text) rows, and per task one row of statistics.

    A block holds documents of similar size, so that long texts don't fill their signatures.
    The statistics are the number of documents with a term, of all terms, and of documents
    that hold each watched term.
    """
    shared = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(watched)})
    kind = docs.schema["id"].dataType

    def index(batches):
        numbers = shared.value
        names = ["ids", "lengths", "count", "slices", "documents", "tokens", "holders"]
        types = [pa.list_(to_arrow_type(kind)), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.int64(), pa.int64(),
                 pa.list_(pa.int64())]
        row = lambda *values: pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)
        block = lambda ids, lengths, keys, count: row(ids, lengths, count, sign(keys, count), None, None, None)
        waiting = defaultdict(lambda: ([], [], []))
        documents = tokens = 0
        holders = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for i, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = terms(text)
                if not found:
                    continue
                documents, tokens = documents + 1, tokens + len(found)
                times = Counter(found)
                holders[[numbers[t] for t in times if t in numbers]] += 1
                hashes = np.fromiter(map(crc32, times), np.uint64, len(times))
                often = np.fromiter(times.values(), np.int64, len(times))
                keys = np.concatenate([_at_level(hashes[often >= n], k) for k, n in enumerate(LEVELS)])
                count = min(MAX_SLICES, 1 << (BITS_PER_KEY * len(keys) - 1).bit_length())
                ids, lengths, signatures = held = waiting[count]
                ids.append(i), lengths.append(len(found)), signatures.append(keys)
                if len(ids) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // count)):
                    yield block(*held, waiting.pop(count) and count)
        for count, held in waiting.items():
            yield block(*held, count)
        yield row(None, None, None, None, documents, tokens, holders)

    return docs.mapInArrow(index, f"ids array<{kind.simpleString()}>, lengths array<long>, count int, slices binary, "
                                  "documents long, tokens long, holders array<long>")


def _bounded(blocks: DataFrame, shared, kind, keep: int | None) -> DataFrame:
    """Documents by upper bound: (query, bound, id).

    With ``keep``, the highest ``keep`` per query and task; else all that reach their query's floor.
    """
    def search(batches):
        queries, hashes, documents, tokens, floors = shared.value
        seen, offset = [], 0
        best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)

        def rows(found, ids):
            sizes = [len(b) for b, _ in found]
            return pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(found)), sizes), pa.int32()),
                pa.array(np.concatenate([b for b, _ in found]).astype(np.int64)),
                ids.take(pa.array(np.concatenate([p for _, p in found])))], ["query", "bound", "id"])

        for batch in batches:
            for k in range(len(batch)):
                ids, lengths, count, slices = (c[k] for c in batch.columns)
                bounds = upper_bounds(slices.as_buffer(), count.as_py(), lengths.values.to_numpy(), queries, hashes,
                                      documents, tokens)
                if keep is None:
                    places = [np.flatnonzero((b > 0) & (b >= floor)) for b, floor in zip(bounds, floors)]
                    yield rows([(b[p], p) for b, p in zip(bounds, places)], ids.values)
                    continue
                for q, b in enumerate(bounds):
                    places = np.flatnonzero(b > (best[q][0].min() if len(best[q][0]) == keep else 0))
                    if len(places):
                        b, places = np.append(best[q][0], b[places]), np.append(best[q][1], places + offset)
                        top = np.argsort(-b, kind="stable")[:keep]
                        best[q] = b[top], places[top]
                seen.append(ids.values)
                offset += len(ids.values)
        if seen:
            yield rows(best, pa.concat_arrays(seen))

    return blocks.select("ids", "lengths", "count", "slices").mapInArrow(
        search, f"query int, bound long, id {kind.simpleString()}")


def _scored(docs: DataFrame, wanted: DataFrame, shared, kind) -> DataFrame:
    """Exact scores of the (query, id) pairs in ``wanted``: (query, score, id)."""
    def score(batches):
        queries, documents, tokens = shared.value
        for batch in batches:
            out = []
            for place, (text, numbers) in enumerate(zip(batch["text"].to_pylist(), batch["queries"].to_pylist())):
                times = Counter(found := terms(text))
                factor = length_factor(len(found), documents, tokens)
                out += [(q, sum(w * term_gain(times[t], factor) for t, w in queries[q] if t in times), place)
                        for q in numbers]
            query, total, place = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(total, pa.int64()),
                                              batch["id"].take(pa.array(place, pa.int64()))], ["query", "score", "id"])

    per_document = staged(wanted.groupBy("id").agg(F.collect_set("query").alias("queries")), "candidates")
    if per_document.count() <= BROADCAST_ROWS:
        per_document = F.broadcast(per_document)
    chosen = docs.alias("d").join(per_document.alias("w"), F.col("d.id").eqNullSafe(F.col("w.id"))).select(
        "d.id", "d.text", "w.queries")
    return chosen.mapInArrow(score, f"query int, score long, id {kind.simpleString()}").where("score > 0")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, text: str = "text", doc_id: str = "doc_id",
                   query_text: str = "text", query_id: str = "item_id") -> DataFrame:
    """The ``top`` documents of each query by BM25, in whole numbers: query_id, rank, doc_id, score.

    Terms are compared as ``terms`` gives them; a query's term counts once.  A term that df of
    N documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))), and documents without terms
    don't count.  Equal scores are ordered by id, nulls first.  Only scores above 0 are listed.
    Queries that repeat an id, or have none, are each answered by themselves; null or empty
    texts find nothing.  Documents that repeat an id each have a rank.

    One pass over the texts writes Bloom signatures as bit slices.  They tell too often, never
    too rarely, that a document holds a term, so the summed weights of the terms found bound
    its score.  The documents with the highest bounds are scored exactly; the last of their
    first ``top`` scores is a floor, and every document whose bound reaches it is scored, too.
    Each pass answers ``QUERIES_PER_PASS`` queries.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind, query_kind = texts.schema["id"].dataType, queries.schema[query_id].dataType.simpleString()
    result = spark.createDataFrame([], f"{query_id} {query_kind}, rank int, {doc_id} {kind.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    rows = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).toLocalIterator()
    while part := [(i, sorted(set(terms(t)))) for i, t in islice(rows, QUERIES_PER_PASS)]:
        watched = sorted({t for _, found in part for t in found})
        blocks = staged(_signatures(texts, watched), "signatures")
        counts = blocks.where("documents is not null")
        documents, tokens = counts.agg(F.sum("documents"), F.sum("tokens")).first()
        if not documents or not watched:
            continue
        holders = dict(counts.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col")).collect())
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[k] + 1)))
                  for k, t in enumerate(watched)}
        number = {t: k for k, t in enumerate(watched)}
        hashes = np.array([crc32(t) for t in watched], np.uint64)
        by_place = [(np.array([number[t] for t in found], np.int64), np.array([weight[t] for t in found], float))
                    for _, found in part]
        by_term = spark.sparkContext.broadcast(([[(t, weight[t]) for t in found] for _, found in part], documents, tokens))
        send = lambda floors: spark.sparkContext.broadcast((by_place, hashes, documents, tokens, floors))

        blocks = blocks.where("documents is null")
        highest = Window.partitionBy("query").orderBy(F.desc("bound"))
        probes = _bounded(blocks, send(None), kind, PROBES * top).withColumn("place", F.row_number().over(highest)).where(
            F.col("place") <= PROBES * top)
        last = _scored(texts, probes, by_term, kind).withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") == top).select("query", "score").collect()
        floors = [0] * len(part)
        for q, score in last:
            floors[q] = score
        scored = _scored(texts, _bounded(blocks, send(floors), kind, None), by_term, kind)
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(part)], f"query int, {query_id} {query_kind}")
        result = result.unionByName(
            scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(doc_id), "score"))
    return result
