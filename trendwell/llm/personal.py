"""Find personal data in texts: by pattern, and by contexts that known data stand in."""

import re

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.common import join_groups, staged
from trendwell.llm.lines import MAX_FILTER_BITS, filter_places, in_filter, seen_twice_filter
from trendwell.llm.similar import WordHashes, mix

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind changes no match; it keeps long runs of digits from being tried at each digit.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ["email", "ip", "card", "phone", "learned"]
# Identifier-like tokens: at least one digit among five characters or more.
CANDIDATE = re.compile(r"(?<![\w@.+-])(?=[\w@.+-]*?\d)\w[\w@.+-]{3,}\w(?![\w@+-])")
DIGIT = re.compile(r"\d")
WORD_BEFORE = re.compile(r"(\w+)\W{0,3}\Z")
WORD = re.compile(r"\w+")
CONTEXT = 60


def luhn(digits: str) -> bool:
    """Whether the check digit fits: every second digit from the right counts double."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple]:
    """An address reaches left from its @ as far as it can, but not into the one before."""
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list:
    """(kind number, start, end) of the pattern matches, by kind and start."""
    n_digits = lambda s: sum(c.isdigit() for c in s)
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= n_digits(m[0]) <= 15]
    return found


def contexts(text: str, start: int) -> list:
    """The lexical patterns of a place: the word before it, and the two words before it."""
    before = text[max(0, start - CONTEXT):start]
    last = WORD_BEFORE.search(before)
    if not last:
        return []
    more = WORD_BEFORE.search(before[:last.start()])
    return [last[1].lower()] + ([f"{more[1].lower()} {last[1].lower()}"] if more else [])


def pair_hashes(first, last):
    """One hash for each two words that follow each other."""
    return mix(first * np.uint64(3) + last)


def count_uses(docs: DataFrame, text: str, patterns: DataFrame) -> DataFrame:
    """(pattern, uses): how often each pattern's words stand in the texts, whatever follows them.

    The texts are read once, however many patterns there are: a Bloom filter of bounded size
    leaves out nearly all other words before counting.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            parts = [p.rpartition(" ") for p in batch["pattern"]]
            last = np.array([hashes[p[2]] for p in parts], np.uint64)
            first = np.array([hashes[p[0]] for p in parts], np.uint64)
            key = np.where([bool(p[0]) for p in parts], pair_hashes(first, last), last)
            yield pd.DataFrame({"pattern": batch["pattern"], "key": key.view(np.int64)})

    keyed = staged(patterns.mapInPandas(keys, "pattern string, key long"), "pattern-keys")
    bits, n = 1 << 20, keyed.count()
    while bits < min(MAX_FILTER_BITS, 16 * n):
        bits *= 2
    # A hash that stands twice in a row counts as seen twice.
    wanted = docs.sparkSession.sparkContext.broadcast(
        seen_twice_filter(keyed.select(F.array("key", "key").alias("hashes")), "hashes", bits))
    mask = np.uint64(bits - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for body in batch.iloc[:, 0]:
                words = WORD.findall((body or "").lower())
                h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                for values in (h, pair_hashes(h[:-1], h[1:])):
                    found.append(values[in_filter(wanted.value, filter_places(values, mask))])
            values, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"key": values.view(np.int64), "uses": uses})

    uses = docs.select(text).mapInPandas(count, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))
    return staged(keyed.join(uses, "key").select("pattern", "uses"), "pattern-uses")


def identifying(places: DataFrame, patterns: DataFrame, uses: DataFrame) -> DataFrame:
    """Those of the patterns that stand before an identifier in at least half of all their uses.

    This tells "account number" from "of the".
    """
    named = join_groups(places, patterns, ["pattern"], "leftsemi").groupBy("pattern").agg(
        F.count_distinct("row", "start").alias("named"))
    return named.join(uses, "pattern").where(2 * F.col("named") >= F.col("uses")).select("pattern")


def confident_patterns(pairs: DataFrame, rounds: int, min_seeds: int, confidence: float) -> DataFrame:
    """Patterns that reach the confidence, of those with enough known instances and any that no form gives away.

    ``pairs`` has pattern, instance, ``known`` (1 or 0) and ``base`` (1 if found by its form).
    """
    seeded = pairs.groupBy("pattern").agg(F.sum("known").alias("seeds"), F.sum("base").alias("formed"), F.count("*").alias("n"))
    seeded = seeded.where((F.col("seeds") >= min_seeds) & (F.col("n") > F.col("formed"))).select("pattern")
    graph = staged(join_groups(pairs, seeded, ["pattern"], "leftsemi").withColumn("score", F.col("known")), "graph")
    for _ in range(rounds):
        patterns = graph.groupBy("pattern").agg(F.avg("score").alias("pattern_score"))
        graph = join_groups(graph.drop("pattern_score"), patterns, ["pattern"], "inner")
        doubt = F.sum(F.log(F.greatest(1 - F.col("pattern_score"), F.lit(1e-9))))
        instances = graph.groupBy("instance").agg((1 - F.exp(doubt)).alias("instance_score"))
        graph = staged(join_groups(graph, instances, ["instance"], "inner").withColumn(
            "score", F.greatest("known", "instance_score")).drop("instance_score"), "graph")
    return graph.where(F.col("pattern_score") >= confidence).select("pattern").distinct()


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rounds: int = 3,
                       min_seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """Personal data of each document as "kind:start:end", by kind, then start.

    E-mail and IP addresses, card numbers (by check digit) and phone numbers are found by
    pattern.  They are the seeds of a search for identifiers of unknown form: the words
    before seeds become lexical patterns; patterns and the identifier-like tokens after them
    form a graph.  In each round a pattern scores the mean of its instances, and an instance
    the chance that one of its patterns is right.  Patterns with ``min_seeds`` different
    seeds and the wanted confidence, and which seldom stand before ordinary words, mark the
    identifier-like tokens after them as ``learned``.  These are seeds too, and the search
    starts again with them until it finds no new pattern.

    Returns one row per input row: ``doc_id``, ``base`` and ``spans`` (base and learned).
    Offsets count characters, ends are exclusive.  A null or empty text has none.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, doc, body in batch.itertuples(index=False):
                body = body or ""
                base = base_spans(body)
                taken = sorted((a, b) for _, a, b in base)
                places = [(a, b, 1.0) for a, b in taken]
                for m in CANDIDATE.finditer(body):
                    if DIGIT.search(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
                        places.append((*m.span(), 0.0))
                seen = [(p, body[a:b].lower(), a, b, known) for a, b, known in places for p in contexts(body, a)]
                out.append((row, doc, [f"{KINDS[k]}:{a}:{b}" for k, a, b in base], [s[0] for s in seen],
                            [s[1] for s in seen], [s[2] for s in seen], [s[3] for s in seen], [s[4] for s in seen]))
            yield pd.DataFrame(out, columns=["row", "doc_id", "base", "pattern", "instance", "start", "end", "known"]
                               ).astype({"doc_id": batch.dtypes.iloc[1]})

    arrays = ["pattern", "instance", "start", "end", "known"]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), text)
    found = staged(numbered.mapInPandas(scan, (
        "row long, doc_id long, base array<string>, pattern array<string>, instance array<string>, "
        "start array<long>, end array<long>, known array<double>")), "personal")
    places = found.select("row", F.explode(F.arrays_zip(*arrays)).alias("p")).select(
        "row", *[F.col(f"p.{c}").alias(c) for c in arrays])

    pairs = staged(places.groupBy("pattern", "instance").agg(F.max("known").alias("known")).withColumn(
        "base", F.col("known")), "pairs")
    uses = None
    judged = trusted = docs.sparkSession.createDataFrame([], "pattern string")
    while True:
        good = join_groups(confident_patterns(pairs, rounds, min_seeds, confidence), judged, ["pattern"], "leftanti")
        good = staged(good, "patterns")
        if good.isEmpty():
            break
        judged = judged.unionByName(good)
        if uses is None:
            # Whatever becomes known later, only patterns with this many instances can ever be judged.
            uses = count_uses(docs, text, pairs.groupBy("pattern").count().where(F.col("count") >= min_seeds).select("pattern"))
        new = staged(identifying(places, good, uses), "patterns")
        if new.isEmpty():
            break
        trusted = trusted.unionByName(new)
        # What the new patterns mark is known from now on, wherever it stands.
        marked = join_groups(pairs.where("known = 0"), new, ["pattern"], "leftsemi").select("instance").distinct()
        pairs = staged(join_groups(pairs, marked.withColumn("marked", F.lit(1.0)), ["instance"]).withColumn(
            "known", F.greatest("known", "marked")).drop("marked"), "pairs")

    extra = join_groups(places.where("known = 0"), trusted, ["pattern"], "leftsemi").select("row", "start", "end").distinct()
    extra = extra.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("extra"))
    named = F.transform("extra", lambda x: F.concat_ws(":", F.lit(KINDS[-1]), x["start"], x["end"]))
    return found.select("row", "doc_id", "base").join(extra, "row", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce(named, F.array().cast("array<string>"))).alias("spans"))
