"""Find passages of benchmark items in documents, with small changes."""

import re

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.common import join_groups

WORD = re.compile(r"\w+")
SAMPLED, STRETCH = 4, 12
ITEMS_AT_ONCE = 20_000
CACHED_WORDS = 1_000_000
# Samples lie in the first words of a window: behind them, walks around many edits rarely agree.
FIRST_WORDS = 48
# Edited items to measure on, per band of lengths.
TRIALS = 2000


class WordIds(dict):
    """Ids of the items' words, in any case; 0 for all other words."""

    def __init__(self, known):
        self.known = known

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = self.known.get(word.lower(), 0)
        return value


def walk_keys(ids, starts, length: int, run: int) -> np.ndarray:
    """Sampled positions of the random-walk embedding of ``length`` words from each start.

    The walk writes the word it stands on, then moves on or stays, by a coin that depends on
    the step and that word.  After an edit two walks soon fall in step again, so that few
    edits change few positions.  Each run has its own coins, and samples ``SAMPLED`` positions
    from a stretch of the walk: neighbours mostly agree or differ together.
    """
    rng = np.random.default_rng([run, length])
    first = rng.integers(max(1, min(length - STRETCH, FIRST_WORDS)))
    steps = first + np.sort(rng.choice(STRETCH, SAMPLED, replace=False))
    coins = rng.integers(1, 2 ** 62, first + STRETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    at, key = np.zeros(len(starts), np.int64), np.full(len(starts), run, np.uint64)
    for step in range(steps[-1] + 1):
        word = ids[np.minimum(starts + at, len(ids) - 1)].astype(np.uint64) * (at < length) + np.uint64(1)
        if step in steps:
            key = (key ^ (key >> np.uint64(29)) ^ word) * np.uint64(0x9E3779B97F4A7C15)
        at += (word * np.uint64(0xD6E8FEB86659FD93) * coins[step] >> np.uint64(63)).astype(np.int64)
    return key


def edits(item, segment, anchored: bool = False) -> np.ndarray:
    """Edit distance of ``item`` to the best piece of ``segment`` that ends at each position.

    With ``anchored``, pieces start where the segment starts.
    """
    places = np.arange(len(segment) + 1)
    row = places.copy() if anchored else np.zeros_like(places)
    for k, word in enumerate(item, 1):
        step = np.concatenate([[k], np.minimum(row[:-1] + (segment != word), row[1:] + 1)])
        row = np.minimum.accumulate(step - places) + places
    return row


def pieces(item, segment, allowed: int) -> Iterator[tuple]:
    """(start, end, edits) of pieces of ``segment`` within the allowed edits of ``item``.

    The best come first, none overlap, and no further piece would fit between them.
    """
    distance, free = edits(item, segment), np.zeros(len(segment) + 1, np.int64)
    reach = len(item) + allowed
    for changed in range(min(allowed, len(item) - 1) + 1):
        for end in np.flatnonzero(distance == changed):
            if distance[end] != changed:
                continue
            first = max(free[end], end - reach)
            start = end - int(edits(item[::-1], segment[first:end][::-1], True).argmin())
            yield int(start), int(end), changed
            # Later pieces begin after this one; those that end further on than they reach do so anyway.
            after = slice(end, end + reach + 1)
            distance[after] = np.maximum(distance[after], edits(item, segment[end:end + reach]))
            free[after] = np.maximum(free[after], end)
            distance[start + 1:end + 1] = len(item) + 1


def runs_needed(items: list, max_edits: float, recall: float, limit: int = 400) -> dict:
    """Runs per item length after which the wanted share of edited items is found from some start.

    Long items take more edits, hence more runs, than short ones.  Lengths within a quarter of
    each other are measured together, on ``TRIALS`` items with as many random edits as allowed.
    Raises an error where even ``limit`` runs find too few.
    """
    rng, needed, left = np.random.default_rng(3), {}, sorted(items, key=len)
    while left:
        band = [item for item in left if len(item) <= 1.25 * len(left[0])]
        left, trials = left[len(band):], {}
        for item in [band[k] for k in rng.integers(0, len(band), TRIALS)]:
            changed, allowed = list(item), int(max_edits * len(item))
            for _ in range(allowed):
                k, kind = rng.integers(len(changed)), rng.integers(3)
                changed[k:k + 1] = [[], [0], [changed[k], 0]][kind]
            text = [0] * allowed + changed + [0] * 2 * len(item)
            trials.setdefault(len(item), []).append((item, text[:3 * len(item)]))
        trials = {n: ([np.concatenate([p[k] for p in pairs]).reshape(len(pairs), -1) for k in (0, 1)])
                  for n, pairs in trials.items()}
        for run in range(limit):
            for n, (originals, edited) in trials.items():
                starts = 3 * n * np.arange(len(edited))[:, None] + np.arange(2 * int(max_edits * n) + 1)
                found = walk_keys(edited.ravel(), starts.ravel(), n, run).reshape(starts.shape)
                same = walk_keys(originals.ravel(), n * np.arange(len(originals)), n, run)[:, None]
                missed = (found != same).all(1)
                trials[n] = originals[missed], edited[missed]
            trials = {n: pair for n, pair in trials.items() if len(pair[0])}
            if sum(len(pair[0]) for pair in trials.values()) <= (1 - recall) * TRIALS:
                break
        else:
            raise ValueError(f"{limit} runs find less than {recall:.0%} of items of {len(band[0])} words or more")
        needed |= {len(item): run + 1 for item in band}
    return needed


def pair_codes(ids, size: int) -> np.ndarray:
    """A slot below ``size`` for each two neighbouring words; -1 where one of them is unknown."""
    a, b = ids[:-1].astype(np.uint64), ids[1:].astype(np.uint64)
    code = ((a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64)
    return np.where((ids[:-1] > 0) & (ids[1:] > 0), code % size, -1)


def _search(docs: DataFrame, items: list, max_edits: float, recall: float) -> DataFrame:
    """Passages of the (item id, word list) pairs in documents (doc_id, text)."""
    known = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
    coded = [(i, np.array([known[w] for w in words])) for i, words in items]
    runs = runs_needed([list(c) for _, c in coded], max_edits, recall)
    tables = {}
    for length in sorted({len(c) for _, c in coded}):
        own = [k for k, (_, c) in enumerate(coded) if len(c) == length]
        flat = np.concatenate([coded[k][1] for k in own])
        for run in range(runs[length]):
            keys = walk_keys(flat, np.arange(len(own)) * length, length, run)
            order = np.argsort(keys, kind="stable")
            tables.setdefault(length, []).append((keys[order], np.array(own)[order]))
    size = 64 * sum(len(c) for _, c in coded)
    pairs = np.zeros(size + 1, bool)  # the last slot, for -1, stays false
    for _, c in coded:
        pairs[pair_codes(c, size)] = len(c) > 1
    pairs[-1] = False
    shared = docs.sparkSession.sparkContext.broadcast((known, coded, tables, pairs))
    gap = 3 * int(max_edits * max(tables)) + 1  # no window that may match reaches over it

    def passages(ids, begins, ends):
        """(text, item, start, end, edits) in words, for texts that lie between the given places."""
        _, items_, lookup, pairs_ = shared.value
        familiar = np.concatenate([[0], np.cumsum(pairs_[pair_codes(ids, len(pairs_) - 1)])])
        for length, by_run in lookup.items():
            allowed = int(max_edits * length)
            # An edit breaks two pairs of neighbours at most, and a window may begin as many words
            # off the passage as edits are allowed: with more unknown pairs it can't match.
            starts = np.flatnonzero(
                (familiar[length - 1:] - familiar[:len(familiar) - length + 1] >= length - 1 - 3 * allowed)
                & (ids[:len(familiar) - length + 1] > -1)) if len(familiar) >= length else []
            hits = []
            for run, (keys, own) in enumerate(by_run if len(starts) else []):
                found = walk_keys(ids, starts, length, run)
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                hits += [(own[k], starts[s]) for s in np.flatnonzero(high > low) for k in range(low[s], high[s])]
            # Hits of an item in a text are looked at together where their surroundings overlap.
            region = None
            for item, start in [*sorted(set(hits)), (None, None)]:
                text = None if item is None else max(0, int(np.searchsorted(begins, start + length - 1, "right")) - 1)
                if region and ((item, text) != region[:2] or start - region[3] > length + 3 * allowed):
                    own, d, low, high = region
                    first = max(begins[d], low - allowed)
                    segment = ids[first:max(first, min(ends[d], high + length + 2 * allowed))]
                    for a, b, changed in pieces(items_[own][1], segment, allowed):
                        yield d, items_[own][0], first + a, first + b, changed
                    region = None
                if item is not None:
                    region = (item, text, region[2] if region else start, start)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids = WordIds(shared.value[0])
        for batch in batches:
            texts = list(batch["text"])
            coded_texts = [np.fromiter(map(word_ids.__getitem__, WORD.findall(t)), np.int64) for t in texts]
            if not texts:
                continue
            between = np.zeros(gap, np.int64)
            padded = np.concatenate([between, *[x for c in coded_texts for x in (c, between)]])
            ends = np.cumsum([len(c) + gap for c in coded_texts])
            begins = ends - [len(c) for c in coded_texts]
            out, places = [], {}
            for d, item, start, end, changed in passages(padded, begins, ends):
                if d not in places:
                    places[d] = [m.span() for m in WORD.finditer(texts[d])]
                spans = places[d][start - begins[d]:end - begins[d]]
                out.append((batch["doc_id"].iat[d], item, spans[0][0], spans[-1][1], changed))
            if out:
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "start", "end", "edits"])

    return docs.mapInPandas(search, "doc_id long, item_id long, start long, end long, edits long")


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id", max_edits: float = 0.1,
               recall: float = 0.998) -> DataFrame:
    """Passages that differ from a benchmark item in at most ``max_edits`` of its words.

    Words are compared in lower case, without punctuation.  Windows as long as an item are
    embedded by random walks that turn few edits into few changed positions; windows that
    agree with an item on some sampled positions are candidates.  The runs are as many as
    ``recall`` takes, measured on edited items of each length.  The exact edit distance decides.  Of pieces of
    a document that overlap, the closest to the item counts; an item that stands there several
    times is found each time.

    The items are taken ``ITEMS_AT_ONCE`` at a time, each time against all documents.  Returns
    one row per passage: ``doc_id``, ``item_id``, ``start``, ``end`` (characters), ``edits``.
    Null or empty texts and items without words have no passages; equal items are all found.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    out, block = [], []
    rows = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull())
    for item, body in rows.toLocalIterator():
        if words := [w.lower() for w in WORD.findall(body)]:
            block.append((item, words))
        if len(block) == ITEMS_AT_ONCE:
            out.append(_search(docs, block, max_edits, recall))
            block = []
    if block:
        out.append(_search(docs, block, max_edits, recall))
    if not out:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits long")
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    **options) -> DataFrame:
    """The documents that hold no passage of a benchmark item, whether or not ids are set and unique."""
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, text))
    hit = find_items(keyed, benchmark, text, "_key", **options).select(F.col("doc_id").alias("_key")).distinct()
    return join_groups(keyed, hit, ["_key"], "leftanti").select(*docs.columns)
