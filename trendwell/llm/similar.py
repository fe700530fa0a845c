"""Near-duplicate documents by a chosen-path join over word n-grams."""

import hashlib

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm.common import join_groups, staged

RUNS = 10
DEPTH = 3
SMALL_BUCKET = 50
BLOCK = 1000
SKETCH = 64
CORE_VOTERS = 25
MATRIX_CELLS = 4_000_000
CACHED_WORDS = 200_000
TOKENS_AT_ONCE = 20_000


class WordHashes(dict):
    """A 64-bit hash of each word, the same in every process."""

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


def mix(x):
    """Spread the bits of 64-bit numbers, in place."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def shingle_set(text, hashes, words: int):
    """Sorted 64-bit hashes of all runs of ``words`` lower-cased words; of all words if there are fewer."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    n = max(1, len(h) - words + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(words, len(h))):
        total = mix(total + h[k:k + n])
    return np.unique(total)


def chosen_paths(tokens, threshold: float, runs: int = RUNS, depth: int = DEPTH) -> list:
    """Random paths of tokens that two similar sets are likely to share.

    At each step a set follows those of its tokens whose random number, drawn for this token
    and path, is below 1 / (threshold x set size).  Two sets as similar as the threshold
    share at least one such token on average.  Returns lists of one to ``depth`` path hashes.
    """
    limit = np.uint64(min(2.0 ** 64 - 2048, 2.0 ** 64 / (threshold * len(tokens))))
    paths = [([], np.uint64(r + 1)) for r in range(runs)]
    for _ in range(depth):
        ends = mix(np.array([end for _, end in paths], np.uint64))
        longer, followed = [], set()
        for at in range(0, len(tokens), TOKENS_AT_ONCE):
            part = tokens[at:at + TOKENS_AT_ONCE].astype(np.uint64)
            drawn = mix(part[None, :] + ends[:, None])
            for p, t in zip(*np.nonzero(drawn < limit)):
                longer.append((paths[p][0] + [drawn[p, t] ^ ends[p]], drawn[p, t] ^ ends[p]))
                followed.add(p)
        done = [path for k, (path, _) in enumerate(paths) if k not in followed and path]
        yield from done
        paths = longer
        if not paths:
            return
    yield from (path for path, _ in paths)


def _shared(lists, split=None):
    """How many values each two of the sorted lists share, as a matrix.

    With ``split``, only the first ``split`` lists (rows) are held against the others (columns).
    """
    n = len(lists)
    left, right = slice(split), slice(split, None)
    total = np.zeros((n, n) if split is None else (split, n - split), np.float32)
    if n == 2:
        total[:] = len(np.intersect1d(lists[0], lists[1], assume_unique=True))
        return total
    owner = np.repeat(np.arange(n), [len(x) for x in lists])
    values, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    column = np.full(len(values), -1)
    column[common] = np.arange(len(common))
    column = column[place]
    width = max(1, MATRIX_CELLS // n)
    for at in range(0, len(common), width):
        here = (column >= at) & (column < at + width)
        matrix = np.zeros((n, min(width, len(common) - at)), np.float32)
        matrix[owner[here], column[here] - at] = 1
        total += matrix[left] @ matrix[right].T
    return total


def _links(rows, copies, sets, blocks, similar):
    """Of one group's members: how many documents each is similar to, and a common root.

    Where ``blocks`` are given, only pairs across the two blocks count.
    """
    split = None
    if blocks is not None:
        order = np.argsort(blocks, kind="stable")
        rows, copies, sets = rows[order], copies[order], [sets[k] for k in order]
        split = np.count_nonzero(blocks == blocks.min())
        if split == len(rows):
            return None
    size = np.array([len(s) for s in sets], np.float32)
    linked = similar(_shared(sets, split), size[:split, None], size[None, split:])
    if split is None:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    a, b = np.nonzero(linked)
    b += split or 0
    root, before = rows.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    links = linked @ copies[split:]
    if split is not None:
        links = np.concatenate([links, linked.T @ copies[:split]])
    found = links > 0
    return pd.DataFrame({"row": rows[found], "root": root[found], "links": links[found]})


def only(table: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``row`` number ``chosen`` has too.

    Each task gets one bit per number, so the rest of a wide table is left out where it
    lies and never shuffled.
    """
    bits = chosen.groupBy(F.bitmap_bucket_number("row").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("_bits"))
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return table.join(F.broadcast(bits), F.bitmap_bucket_number("row") == F.col("_part")).where(
        F.getbit(byte, (place % 8).cast("int")) == 1).select(*table.columns)


def centres(large: DataFrame, sets: DataFrame) -> DataFrame:
    """(bucket, centre): the values that most of each group's members hold.

    ``CORE_VOTERS`` or so members of a group vote.  Who votes only changes how many
    comparisons can be spared, never a result.
    """
    def majority(group: pd.DataFrame) -> pd.DataFrame:
        values, votes = np.unique(np.concatenate(list(group["shingles"])), return_counts=True)
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "centre": [values[2 * votes > len(group)]]})

    voters = staged(large.where(F.pmod(F.xxhash64("row", "bucket"), "count") < CORE_VOTERS).select("bucket", "row"), "voters")
    return staged(voters.join(sets, "row").select("bucket", "shingles").groupBy("bucket").applyInPandas(
        majority, "bucket long, centre array<int>"), "centres")


def compare(places: DataFrame, sets: DataFrame, similar, central) -> DataFrame:
    """Compare the members of each group; (row, root, links), once or more per similar member.

    ``places`` has bucket, count (of the bucket's members), row, copies; ``sets`` has row and
    shingles.  ``similar(shared, size, other_size)`` judges pairs by matrices.  A group of more
    than ``BLOCK`` members gets a centre, the values most of them hold.  Members for which
    ``central(shared, size, centre_size)`` holds are all taken as similar to each other, and
    so need no comparison among themselves: a template's million pages cost one look each.
    All other pairs are compared by pairs of blocks, so no task holds more than two blocks.
    """
    places = staged(places.select("bucket", "count", "row", "copies"), "places")
    sets = only(sets, places)
    large = staged(places.where(F.col("count") > BLOCK), "large-groups")
    core = central(F.size(F.array_intersect("shingles", "centre")), F.size("shingles"), F.size("centre"))
    measured = staged(join_groups(large.join(sets, "row"), centres(large, sets), ["bucket"]).select(
        *places.columns, F.coalesce(core, F.lit(False)).alias("core")), "measured")
    cores = measured.where("core").groupBy("bucket").agg(
        F.count("*").alias("n_core"), F.sum("copies").alias("core_copies"), F.min("row").alias("root"))
    measured = join_groups(measured, cores, ["bucket"])
    within = measured.where("core and n_core > 1").select(
        "row", "root", (F.col("core_copies") - F.col("copies")).cast("double").alias("links"))

    small = places.where(F.col("count") <= BLOCK).select("*", F.lit(False).alias("core"), F.lit(0).alias("n_core"))
    placed = small.unionByName(measured.select(*places.columns, "core", F.coalesce("n_core", F.lit(0)).alias("n_core")))
    core_blocks = F.ceil(F.col("n_core") / BLOCK).cast("int")
    other_blocks = F.ceil((F.col("count") - F.col("n_core")) / BLOCK).cast("int")
    own = F.when(F.col("core"), F.pmod(F.hash("row"), core_blocks)).otherwise(
        core_blocks + F.pmod(F.hash("row"), other_blocks))
    first = F.when(F.col("core"), core_blocks).otherwise(0)
    pair = F.explode(F.transform(F.sequence(first, core_blocks + other_blocks - 1), lambda k: F.struct(
        F.least(k, own).alias("low"), F.greatest(k, own).alias("high"))))
    compared = placed.where(~F.col("core") | (other_blocks > 0)).join(sets, "row")
    spread = compared.select("*", own.alias("block"), pair.alias("pair")).select(
        "bucket", "pair.low", "pair.high", "block", "row", "copies", "shingles")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(g):
            if len(g) < 2:
                return None
            blocks = g["block"].to_numpy() if g["low"].iat[0] != g["high"].iat[0] else None
            return _links(g["row"].to_numpy(), g["copies"].to_numpy().astype(np.float64),
                          list(g["shingles"]), blocks, similar)

        rest = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["bucket", "low", "high"]].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1])
            out = [links(batch.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:]) if b - a > 1]
            if out := [x for x in out if x is not None]:
                yield pd.concat(out)
            rest = batch.iloc[starts[-1]:]
        if rest is not None and (last := links(rest)) is not None:
            yield last

    keys = ["bucket", "low", "high"]
    between = spread.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "row long, root long, links double")
    return staged(between.unionByName(within), "links")


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of (row, root) edges: (row, root) with each component's smallest root.

    Each round, every row points to its smallest neighbour; its other neighbours are tied to
    that one, and pointers skip a step.  Roots themselves have no row in the result.
    """
    edges = staged(edges.where("row <> root").select(
        F.greatest("row", "root").alias("row"), F.least("row", "root").alias("root")).distinct(), "edges")
    while True:
        parent = staged(edges.groupBy("row").agg(F.min("root").alias("parent")), "parents")
        ties = join_groups(edges, parent, ["row"], "inner").where("root <> parent").select(
            F.greatest("root", "parent").alias("row"), F.least("root", "parent").alias("root"))
        onward = parent.select(F.col("row").alias("parent"), F.col("parent").alias("next"))
        jumps = join_groups(parent, onward, ["parent"], "left").select(
            "row", F.coalesce("next", "parent").alias("root"), F.col("next").isNotNull().alias("moved"))
        edges = staged(jumps.unionByName(ties.withColumn("moved", F.lit(True))).groupBy("row", "root").agg(
            F.max("moved").alias("moved")), "edges")
        if edges.where("moved").isEmpty():
            return edges.select("row", "root")
        edges = edges.drop("moved")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Documents with equal sets are copies; one of them stands for all.  The others are split,
    run by run, along randomly chosen tokens that they share; small buckets are compared at
    once, large ones split further.  Buckets compare short sketches only.  What they connect
    forms groups, in which pairs are compared by their whole sets, in blocks; sets close to
    their group's centre are similar to each other without a look.  A pair at the threshold
    is found by a run with a chance of at least 0.37, by all ten with 0.99; closer pairs are
    found more surely.

    Returns one row per input row: ``doc_id``, ``class_id`` (the largest id of the linked
    group), ``class_size``, ``n_links`` (documents similar to this one, copies included) and
    ``kept`` (true for one row of each group), ``text_hash``.  Texts are split at white space and
    lower-cased.  A text without words is similar to nothing.  Null ids rank last.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for row, doc, text_hash, body in batch.iloc[at:at + 500].itertuples(index=False):
                    full = shingle_set(body or "", hashes, words)
                    key = hashlib.blake2b(full.tobytes() if len(full) else b"%d" % row, digest_size=16).digest()
                    tokens = np.unique((full >> np.uint64(32)).astype(np.uint32))
                    # A set of one is at most half like any other set; its copies are known by the key.
                    paths = [np.array(p, np.uint64).view(np.int64) for p in chosen_paths(tokens, threshold)] \
                        if len(full) > 1 or len(full) and threshold <= 0.5 else []
                    out.append((row, doc, text_hash, key, tokens.view(np.int32), paths))
                yield pd.DataFrame(out, columns=["row", "doc_id", "text_hash", "set_key", "shingles", "paths"]).astype(
                    {"doc_id": batch.dtypes.iloc[1]})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                           F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sets = staged(numbered.mapInPandas(
        describe, "row long, doc_id long, text_hash long, set_key binary, shingles array<int>, paths array<array<long>>"), "shingles")
    copies = staged(sets.groupBy("set_key").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "copies")
    leaders = copies.select(F.col("first").alias("row"), "copies")

    buckets, walkers = [], only(sets.select("row", "paths"), leaders)
    for depth in range(DEPTH):
        steps = F.transform(F.filter("paths", lambda path: F.size(path) > depth), lambda path: F.struct(
            F.get(path, F.lit(depth - 1)).alias("parent"), F.get(path, F.lit(depth)).alias("node")))
        nodes = walkers.select("row", F.explode(F.array_distinct(steps)).alias("step")).select("row", "step.*")
        if depth:
            nodes = join_groups(nodes, large.select(F.col("node").alias("parent")).distinct(), ["parent"], "leftsemi")
        nodes = nodes.select("row", "node")
        shared = nodes.groupBy("node").count().where("count > 1")
        found = staged(join_groups(nodes, shared, ["node"], "inner"), "nodes")
        ready = found if depth == DEPTH - 1 else found.where(F.col("count") <= SMALL_BUCKET)
        buckets.append(ready.select("row", F.col("node").alias("bucket"), "count"))
        large = found.where(F.col("count") > SMALL_BUCKET)
        if depth < DEPTH - 1:
            walkers = only(sets.select("row", "paths"), large)
    places = buckets[0].unionByName(buckets[1]).unionByName(buckets[2]).join(leaders, "row")

    # In the buckets, the smallest hashes of each set show who may be similar.
    sketches = sets.select("row", F.slice("shingles", 1, SKETCH).alias("shingles"))
    likely = compare(places, sketches, lambda shared, a, b: shared >= 0.6 * np.minimum(a, b),
                     lambda shared, a, centre: shared >= 0.8 * F.greatest(a, centre))
    groups = connect(likely.select("row", "root"))
    groups = staged(groups.unionByName(groups.select(F.col("root").alias("row"), "root").distinct()), "likely-groups")
    sizes = groups.groupBy("root").count()
    members = join_groups(groups, sizes, ["root"], "inner").withColumnRenamed("root", "bucket").join(leaders, "row")
    links = compare(members, sets.select("row", "shingles"),
                    lambda shared, a, b: shared >= threshold * (a + b - shared) - 1e-3,
                    # Jaccard distance obeys the triangle inequality: two sets within half the allowed
                    # distance of the centre are within the allowed distance of each other.
                    lambda shared, a, centre: shared >= (1 + threshold) / 2 * (a + centre - shared))
    roots = connect(links.select("row", "root"))
    degree = links.groupBy("row").agg(F.sum("links").cast("long").alias("links"))

    groups = copies.join(degree, F.col("first") == degree["row"], "left").drop("row").join(
        roots, F.col("first") == roots["row"], "left").select(
        "set_key", F.coalesce("root", "first").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = staged(join_groups(sets.select("row", "doc_id", "text_hash", "set_key"), staged(groups, "groups"), ["set_key"], "inner"),
                     "members")
    classes = members.groupBy("class").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("class_size"))
    return join_groups(members, classes, ["class"], "inner").select(
        "doc_id", F.col("keep.doc_id").alias("class_id"), "class_size", "n_links",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One row of ``docs`` for each group that ``near_duplicates`` links; repeated rows count as copies."""
    names = docs.columns
    kept = near_duplicates(docs, text, doc_id, **options).where("kept").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count("*").alias("_kept"))
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    number = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_kept"))
    return docs.join(kept, same).withColumn("_number", number).where("_number <= _kept").select(*names)
