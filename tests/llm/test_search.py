"""Ranked search against plain BM25, and its bounds against exact scores."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from trendwell.llm import search
from trendwell.llm.search import rank_documents, terms

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, top):
    counts = [(i, Counter(split(t))) for i, t in docs if split(t)]
    total = sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            factor = 50 + (50 * sum(c.values()) * len(counts)) // total
            score = 0
            for t in set(split(text)) & set(c):
                holders = sum(t in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * factor))
            if score > 0:
                scores.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_terms():
    text = "Élan VITAL_x9\x00\x1fa-b naïve’s\t İ"
    assert [t.decode() for t in terms(text)] == split(text)
    assert terms(None) == terms("") == []


def test_ranking(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 5))) for _ in range(300)]
    draw = lambda n: " ".join(vocabulary[min(299, int(rng.expovariate(0.02)))] for _ in range(n))
    docs = [(k, draw(rng.choice([1, 5, 40, 200]))) for k in range(400)]
    docs += [(1000 + k, docs[3][1]) for k in range(60)]  # copies: equal scores
    docs += [(2000, None), (2001, ""), (2002, "!?"), (2003, draw(30_000)), (2004, docs[2][1].upper())]
    queries = [(k, draw(12)) for k in range(9)] + [(9, docs[3][1]), (10, None), (11, "zzzzzz"), (12, "ab " * 50)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 8)
    found = rank_documents(table.repartition(5), items, top=7)
    assert sorted(map(tuple, found.collect())) == expected(docs, queries, 7)
    assert rank_documents(table.limit(0), items).collect() == []
    assert rank_documents(table, items.limit(0)).collect() == []


def test_repeated_and_text_ids(spark):
    docs = spark.createDataFrame([("a", "red fox"), ("a", "red hen"), (None, "red"), ("b", "blue")], "doc_id string, text string")
    items = spark.createDataFrame([(None, "red fox"), (None, "blue")], "item_id string, text string")
    found = rank_documents(docs, items).collect()
    assert sorted((str(r.doc_id), r["rank"]) for r in found) == [("None", 2), ("a", 1), ("a", 3), ("b", 1)]
