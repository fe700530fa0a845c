"""Mine hard negatives: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendwell.llm.common import staged

CODES = 8  # per half of a vector, so CODES ** 2 cells
FIT_ROWS = 10_000
ANCHORS_PER_PASS = 8192
ROWS_PER_LIST = 1 << 17


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        nearest = nearest_code(points, centres)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(0)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of codes by falling sum of their two half bounds, found with a heap of sequences."""
    a, b = np.argsort(-first).tolist(), np.argsort(-second).tolist()
    first, second = first.tolist(), second.tolist()
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


class InvertedLists:
    """Rows listed by cell: a cell is the pair of codes that its rows' two halves are nearest to."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, order: np.ndarray, anchor_of: np.ndarray,
                 codebooks: list[np.ndarray]):
        self.codebooks, self.half = codebooks, codebooks[0].shape[1]
        codes = [nearest_code(h, c) for h, c in zip(self._halves(points), codebooks)]
        self.radii = [np.full(len(c), -np.inf) for c in codebooks]
        for radius, half, code, centres in zip(self.radii, self._halves(points), codes, codebooks):
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        ends = np.cumsum(np.bincount(cell, minlength=len(codebooks[0]) * len(codebooks[1]))).tolist()
        self.spans = list(zip([0, *ends], ends))
        self.points, self.labels = points[self.rows], labels[self.rows]
        self.order, self.anchor_of = order[self.rows], anchor_of[self.rows]

    def _halves(self, points):
        return points[..., :self.half], points[..., self.half:]

    def search(self, number: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]],
               want: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and rows of the first ``want`` rows in each score window, ties in ``order``.

        Only rows of the anchor's label count if ``same``, else only others; the anchor itself
        never does.  No row of a cell scores above the sum of its codes' bounds: the score of
        the code plus the anchor's length times the code's radius.  The search ends when that
        sum can't change a window.
        """
        bounds = [np.where(r < 0, -np.inf, c @ h + np.linalg.norm(h) * np.maximum(r, 0) * (1 + 1e-9) + 1e-3)
                  for c, h, r in zip(self.codebooks, self._halves(anchor), self.radii)]
        windows = [(low if low <= high else np.inf, high) for low, high in windows]
        top, needed = max(high for _, high in windows), min(low for low, _ in windows)
        scores, places = np.empty(0), np.empty(0, np.int64)
        for bound, i, j in cells_by_bound(*bounds):
            if bound < needed or bound == -np.inf:
                break
            start, end = self.spans[i * len(self.codebooks[1]) + j]
            if start == end:
                continue
            found = self.points[start:end] @ anchor
            fits = np.flatnonzero((found >= needed) & (found <= top) & ((self.labels[start:end] == label) == same)
                                  & (self.anchor_of[start:end] != number))
            if not len(fits):
                continue
            scores, places = np.concatenate([scores, found[fits]]), np.concatenate([places, fits + start])
            ranked = np.lexsort((self.order[places], -scores))
            scores, places = scores[ranked], places[ranked]
            picks = self._picks(scores, windows, want)
            needed = min(scores[p.stop - 1] if p.stop - p.start == want else low for p, (low, _) in zip(picks, windows))
            if len(scores) > 4 * want * len(windows):
                used = np.unique(np.concatenate([np.arange(p.start, p.stop) for p in picks]))
                scores, places = scores[used], places[used]
        return [(scores[p], self.rows[places[p]]) for p in self._picks(scores, windows, want)]

    @staticmethod
    def _picks(scores, windows, want):
        """Where in the falling ``scores`` each window's first rows lie."""
        starts = np.searchsorted(-scores, [-high for _, high in windows], "left").tolist()
        ends = np.searchsorted(-scores, [-low for low, _ in windows], "right").tolist()
        return [slice(s, max(s, min(e, s + want))) for s, e in zip(starts, ends)]


def _first_in_windows(index: DataFrame, codebooks, width: int, anchors: list, windows: list, same: bool, want: int):
    """For each anchor and window the first ``want`` rows of ``index``: anchor, window, score, id, rank."""
    probes = [(k, np.pad(np.array(a["vector"], float), (0, width - len(a["vector"]))), a["label"], w)
              for k, (a, w) in enumerate(zip(anchors, windows)) if w]
    kind = index.schema["id"].dataType
    anchor_ids = pa.array([a["id"] for a in anchors], to_arrow_type(kind))
    shared = index.sparkSession.sparkContext.broadcast((codebooks, probes, anchor_ids))

    def large(batches):
        """Batches joined until they hold enough rows."""
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_PER_LIST:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches):
        codebooks, probes, anchor_ids = shared.value
        for table in large(b for b in batches if len(b)):
            ids = table["id"].chunk(0)
            order = np.empty(len(ids), np.int64)
            order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            anchor_of = pc.index_in(ids, value_set=anchor_ids).fill_null(-1).to_numpy()
            points = _matrix(table["vector"].chunk(0), width)
            lists = InvertedLists(points, table["label"].to_numpy(), order, anchor_of, codebooks)
            found = [(k, w, scores, rows) for k, vector, label, spans in probes for w, (scores, rows) in enumerate(
                lists.search(k, vector, label, same, spans, want))]
            sizes = [len(rows) for *_, rows in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([k for k, *_ in found], sizes), pa.int32()),
                    pa.array(np.repeat([w for _, w, *_ in found], sizes), pa.int32()),
                    pa.array(np.concatenate([s for _, _, s, _ in found]).astype(np.int64)),
                    ids.take(pa.array(np.concatenate([r for *_, r in found])))], ["anchor", "window", "score", "id"])

    found = index.select("id", "label", "vector").mapInArrow(
        search, f"anchor int, window int, score long, id {kind.simpleString()}")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)


def mine_negatives(rows: DataFrame, is_anchor: Column, low: int = 30, high: int = 90, positives: int = 5,
                   negatives: int = 10, scale: int = 256, vec_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """Find each anchor's hard negatives by inner product with its positives' scores.

    ``rows`` hold an id, a whole-number label and a vector; ``is_anchor`` tells which rows are
    anchors.  Components count in whole steps of 1 / ``scale``, rounded down, so scores are
    whole numbers and the result doesn't depend on the order of additions.  An anchor's
    positives are the ``positives`` highest-scoring other rows of its label.  A positive's
    negatives are the first ``negatives`` rows of other labels that score between ``low`` and
    ``high`` percent of the positive.  Equal scores are ordered by id.  All rows are searched,
    and the result is exact while scores stay below 2 ** 53.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Vectors of unequal length are compared as if the shorter ended in zeros.  Ids should be
    unique: of anchors that share an id one is taken; other repeated rows each count.

    The index is an inverted multi-index.  Two codebooks, fitted to the halves of about
    ``FIT_ROWS`` vectors, assign every row to a cell, and each task lists its rows by cell.
    Anchors are searched ``ANCHORS_PER_PASS`` at a time, each pass reading the index twice:
    for the positives, then for the negatives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    index = staged(whole, "vectors")
    size = index.agg(F.count("*"), F.max(F.size("vector"))).first()
    kind = whole.schema["id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, "
                                      "positive_score long, negative_score long")
    if not size[0] or not size[1]:
        return empty
    width = size[1]
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, FIT_ROWS / size[0]))
    sample = [r[0] for r in index.where(share).select("vector").limit(2 * FIT_ROWS).collect()]
    points = np.array([v + [0] * (width - len(v)) for v in sample or [[0]]], float)
    codebooks = [fit_codebook(points[:, :width // 2]), fit_codebook(points[:, width // 2:])]

    result = empty
    queue = index.where("is_anchor").dropDuplicates(["id"]).toLocalIterator()
    while anchors := list(islice(queue, ANCHORS_PER_PASS)):
        everything = [[(-np.inf, np.inf)]] * len(anchors)
        near = [[] for _ in anchors]
        for r in _first_in_windows(index, codebooks, width, anchors, everything, True, positives).collect():
            near[r["anchor"]].append((r["rank"], r["id"], r["score"]))
        near = [sorted(n) for n in near]
        windows = [[(-(-low * score // 100), high * score // 100) for _, _, score in n] for n in near]
        pairs = spark.createDataFrame(
            [(k, w, a["id"], i, score) for k, (a, n) in enumerate(zip(anchors, near)) for w, (_, i, score) in enumerate(n)],
            f"anchor int, window int, anchor_id {kind}, positive_id {kind}, positive_score long")
        found = _first_in_windows(index, codebooks, width, anchors, windows, False, negatives)
        result = result.unionByName(found.join(F.broadcast(pairs), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return result
