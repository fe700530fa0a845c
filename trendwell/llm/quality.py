"""Score the quality of texts with a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.common import staged

# A split as Spark prints it for a decision tree.
SPLIT = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text: sizes, and shares of characters, words and lines."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    signs = F.regexp_replace(text, r"[\p{L}\s]++", "")
    digits = F.char_length(F.regexp_replace(signs, "[^0-9]++", ""))
    return {
        "words": F.size(words).cast("double"),
        "word_length": chars / n_words,
        "signs": F.char_length(signs) / chars,
        "digits": digits / chars,
        "signs_per_word": (F.char_length(signs) - digits) / n_words,
        "capitals": F.char_length(F.regexp_replace(text, r"[^\p{Lu}]++", "")) / chars,
        "distinct_words": F.size(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))) / n_words,
        "distinct_lines": F.size(F.array_distinct(F.transform(lines, lambda w: F.xxhash64(w)))) / F.size(lines),
        "words_per_line": n_words / F.size(lines),
    }


def tree_paths(printed: str) -> list[tuple]:
    """Every path from the root of a printed tree to a node below it.

    A path is a sorted tuple of conditions (feature, "<=" or ">", threshold).
    """
    paths, path = [], []
    for line in printed.splitlines():
        if found := SPLIT.match(line):
            depth, feature, sign, threshold = found.groups()
            path = [(d, c) for d, c in path if d < len(depth)]
            path.append((len(depth), (int(feature), sign, float(threshold))))
            paths.append(tuple(sorted({c for _, c in path})))
    return paths


def rule_column(rule: tuple, statistics: list[str]) -> Column:
    """1 where all conditions of the rule hold, else 0."""
    holds = [F.col(statistics[k]) <= t if sign == "<=" else F.col(statistics[k]) > t for k, sign, t in rule]
    return reduce(Column.__and__, holds).cast("double")


def fit_rules(labelled: DataFrame, statistics: list[str], label: str, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, rows: int = 50_000, seed: int = 7) -> dict:
    """Learn weighted rules that tell label 1 from 0.

    Trees are grown on the statistics of about ``rows`` of the labelled rows, drawn by hash.
    Each path in a tree is a rule, and a logistic regression with an L1 penalty weighs the
    rules on the same rows; most weights become 0 and their rules go.  Labels other than 0 and
    1 don't count.  If only one label occurs, or none, no rule is learned and every score is
    the share of label 1, or 0.5.
    """
    usable = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *statistics)
    counts = {int(r[0]): r[1] for r in usable.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return {"intercept": 0.0 if not counts else math.inf if 1 in counts else -math.inf, "rules": []}
    drawn = F.pmod(F.xxhash64(F.lit(seed), *statistics), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / total))
    sample = staged(VectorAssembler(inputCols=statistics, outputCol="features").transform(usable.where(drawn)), "labelled")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.5,
                                    featureSubsetStrategy="onethird").fit(sample)
    rules = sorted({path for tree in forest.trees for path in tree_paths(tree.toDebugString)})
    if not rules:
        share = counts[1] / total
        return {"intercept": float(math.log(share / (1 - share))), "rules": []}
    flags = [f"rule{k}" for k in range(len(rules))]
    ruled = VectorAssembler(inputCols=flags, outputCol="features").transform(
        sample.select("label", *[rule_column(r, statistics).alias(f) for r, f in zip(rules, flags)]))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(ruled.select("label", "features"))
    weighed = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return {"intercept": float(fitted.intercept), "rules": weighed}


def rule_score(rules: dict, statistics: list[str]) -> Column:
    """The probability of label 1, as a column expression over the statistics."""
    total = reduce(lambda a, b: a + b, [F.lit(w) * rule_column(r, statistics) for r, w in rules["rules"]],
                   F.lit(rules["intercept"]))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality") -> DataFrame:
    """Score every text by rules learned from ``labels``: id, score (0 to 1), predicted (0 or 1).

    ``labels`` hold an id and a 0/1 label for some of the documents; leave out those that the
    model must not see.  Only the text counts for a score.  A null text scores like an empty
    one, and equal texts score alike.  Rows that repeat an id are each scored.
    """
    statistics = text_statistics(F.col(text))
    measured = staged(docs.select(F.col(doc_id).alias("doc_id"), *[c.alias(n) for n, c in statistics.items()]), "statistics")
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    rules = fit_rules(measured.join(known, "doc_id"), list(statistics), "label")
    scored = measured.withColumn("score", rule_score(rules, list(statistics)))
    return scored.select(F.col("doc_id").alias(doc_id), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
