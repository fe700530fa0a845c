"""Near duplicates in large groups, and how surely pairs at the threshold are found."""

import random
from collections import defaultdict
from pathlib import Path

from trendwell.llm import similar


def texts_near(seed: int, n_words: int, changes) -> list:
    """Copies of one made-up text, each with the given number of words replaced."""
    rng = random.Random(seed)
    base = [f"w{seed}x{k}" for k in range(n_words)]
    out = []
    for k, n in enumerate(changes):
        copy = list(base)
        for place in rng.sample(range(n_words), n):
            copy[place] = f"new{seed}x{k}x{place}"
        out.append(" ".join(copy))
    return out


def grams(text: str) -> frozenset:
    parts = text.split()
    return frozenset(tuple(parts[k:k + 5]) for k in range(len(parts) - 4))


def brute_force(texts, threshold: float = 0.8):
    sets, links, root = [grams(t) for t in texts], defaultdict(int), list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared >= threshold * (len(sets[a]) + len(sets[b]) - shared) - 1e-9:
                links[a] += 1
                links[b] += 1
                root[find(b)] = find(a)
    return {k: (links[k], find(k)) for k in range(len(sets))}


def test_large_groups_equal_brute_force(spark, monkeypatch):
    """Groups of several blocks: some members near their centre, some far, some copies."""
    monkeypatch.setattr(similar, "BLOCK", 20)
    texts = texts_near(1, 200, [k % 7 for k in range(150)]) + texts_near(2, 150, [1] * 70) + texts_near(3, 150, [4] * 60)
    texts += texts[:5] + ["alone in the table with no other text like it"]
    expected = brute_force(texts)
    found = {r.doc_id: r for r in similar.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: links for k, (links, _) in expected.items()}
    classes = defaultdict(set)
    for k, (_, root) in expected.items():
        classes[root].add(k)
    assert all({found[k].class_id for k in ids} == {max(ids)} for ids in classes.values())


def test_group_of_20_000_near_copies(spark):
    texts = texts_near(4, 120, [1] * 20_000)
    found = similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8))
    assert [tuple(r) for r in found.groupBy("class_id", "class_size", "n_links").count().collect()] == [
        (19_999, 20_000, 19_999, 20_000)]


def test_recall_at_the_threshold(spark):
    """600 pairs that share 80% of their word runs, hardly any more."""
    texts = []
    for k in range(600):
        base = [f"p{k}x{j}" for j in range(94)]
        texts += [" ".join(base), " ".join(base[:76])]
    assert len(grams(texts[0]) & grams(texts[1])) == 0.8 * len(grams(texts[0]) | grams(texts[1]))
    found = similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert found.where("n_links = 1").count() >= 0.97 * len(texts)


def test_texts_like_no_other_stay_where_they_lie(spark):
    """What is shuffled for 1,500 different texts is less than their sets of word runs, also where no join is small."""
    texts = [" ".join(f"s{k}x{j}" for j in range(1000)) for k in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts + texts_near(5, 200, [0, 1, 2]))), "doc_id long, text string").repartition(4)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f: f.stat().st_size for d in folders for f in Path(d).glob("*/shuffle_*.data")}
    docs = similar.staged(docs, "texts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    before = shuffled()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert similar.near_duplicates(docs).where("n_links = 2").count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    written = sum(size for f, size in shuffled().items() if f not in before)
    assert 0 < written < 4 * 1000 * len(texts) / 2
