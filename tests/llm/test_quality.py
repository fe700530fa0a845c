"""The rule ensemble: held-out accuracy, and its parts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trendwell.llm.quality import score_quality, tree_paths

PRINTED = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 3 <= 0.5)
   If (feature 1 > -1.0E-4)
    Predict: 0.0
   Else (feature 1 <= -1.0E-4)
    Predict: 1.0
  Else (feature 3 > 0.5)
   Predict: 1.0
"""


def test_tree_paths():
    low, high = (3, "<=", 0.5), (3, ">", 0.5)
    assert tree_paths(PRINTED) == [(low,), ((1, ">", -1e-4), low), ((1, "<=", -1e-4), low), (high,)]


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    return " ".join(words) + "." if good else rng.choice(["!! ", " | ", "### "]).join(words)


def test_scores_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(k, made_up(rng, k % 3 > 0), int(k % 3 > 0), 0.0) for k in range(900)]
    rows += [(900, None, None, 0.0), (901, "", None, 0.0), (902, "x" * 300_000, None, 0.0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, words double").repartition(4)
    found = {r.doc_id: r for r in score_quality(table, table.where("doc_id < 500")).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.predicted == (r.score >= 0.5) for r in found.values())
    assert found[900].score == found[901].score
    right = sum(found[k].predicted == rows[k][2] for k in range(500, 900))
    assert right >= 0.95 * 400


def test_without_two_labels(spark):
    table = spark.createDataFrame([(1, "a b", 1), (2, None, 1)], "doc_id long, text string, quality int")
    scores = lambda labels: [r.score for r in score_quality(table, labels).collect()]
    assert scores(table) == [1, 1]
    assert scores(table.withColumn("quality", F.lit(0))) == [0, 0]
    assert scores(table.withColumn("quality", F.lit(None).cast("int"))) == scores(table.limit(0)) == [0.5, 0.5]
