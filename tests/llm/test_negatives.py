"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendwell.llm.negatives import InvertedLists, cells_by_bound, fit_codebook, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, anchor int, vector string"


def expected(rows, anchors, low=30, high=90):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max(len(r[2]) for r in rows)
    points = np.array([[int(np.floor(x * 256)) for x in r[2]] + [0] * (width - len(r[2])) for r in rows])
    ids, labels, out = [r[0] for r in rows], [r[1] for r in rows], []
    for a, anchor in enumerate(ids):
        if anchor not in anchors:
            continue
        scores = (points @ points[a]).tolist()
        ranked = sorted((k for k in range(len(rows)) if k != a), key=lambda k: (-scores[k], ids[k]))
        for p in [k for k in ranked if labels[k] == labels[a]][:5]:
            fits = [k for k in ranked if labels[k] != labels[a]
                    and low * scores[p] <= 100 * scores[k] <= high * scores[p]]
            out += [(anchor, ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(fits[:10])]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=9)
    rows = [(k, int(rng.integers(3)), (centre + rng.normal(size=9)).tolist(), 0, 0, "x") for k in range(400)]
    # Copies of one vector under both labels: many equal scores.
    rows += [(1000 + k, k % 2, rows[10][2], 0, 0, "x") for k in range(300)]
    rows += [(2000, 1, None, 0, 0, "x"), (2001, None, rows[1][2], 0, 0, "x"), (2002, 1, [1.0, None], 0, 0, "x"),
             (2003, 1, [float("nan")] * 9, 0, 0, "x"), (2004, 2, [float("inf")] * 9, 0, 0, "x"), (None, 1, [1.0], 0, 0, "x"),
             (2005, 1, [3.0, 2.0], 0, 0, "x"), (2006, 1, [], 0, 0, "x"), (2007, 0, [0.0] * 9, 0, 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {0, 7, 10, 33, 1005, 2005, 2006, 2007}
    found = mine_negatives(table, F.col("vec_id").isin(*anchors))
    assert sorted(map(tuple, found.collect())) == expected(rows, anchors)
    assert mine_negatives(table.limit(0), F.lit(True)).collect() == []
    assert mine_negatives(table, F.lit(None).cast("boolean")).collect() == []


def test_text_ids_and_passes(spark, monkeypatch):
    monkeypatch.setattr("trendwell.llm.negatives.ANCHORS_PER_PASS", 2)
    rng = np.random.default_rng(5)
    rows = [(f"v{k:02}", k % 2, (1 + rng.random(4)).tolist()) for k in range(40)]
    table = spark.createDataFrame(rows, "vec_id string, label int, embedding array<float>")
    rows = [(i, label, [float(np.float32(x)) for x in v]) for i, label, v in rows]
    anchors = {"v03", "v10", "v11", "v39", "v20"}
    found = mine_negatives(table, F.col("vec_id").isin(*anchors), low=50, high=99)
    assert sorted(map(tuple, found.collect())) == expected(rows, anchors, 50, 99)


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, -1.0, 7.0]), np.array([2.0, 9.0])
    cells = list(cells_by_bound(first, second))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(3) for j in range(2)]
    assert [b for b, *_ in cells] == sorted((a + b for a in first for b in second), reverse=True)


@pytest.mark.parametrize("want", [1, 5])
def test_search_skips_cells_that_cannot_matter(want):
    """Two far clusters: a search near one reads none of the other's rows."""
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(50, 1, (100, 4)), rng.normal(-50, 1, (100, 4))]).round()
    codebooks = [fit_codebook(points[:, :2], 2), fit_codebook(points[:, 2:], 2)]
    lists = InvertedLists(points, np.zeros(200, int), np.arange(200), np.full(200, -1), codebooks)
    lists.points[lists.points[:, 0] < 0] = np.nan  # reading them would show in the scores
    (scores, rows), = lists.search(0, points[0], 0, True, [(-np.inf, np.inf)], want)
    assert scores.tolist() == np.sort(points[:100] @ points[0])[::-1][:want].tolist()
