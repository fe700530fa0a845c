"""How often lexical patterns stand in texts, against a plain count."""

import re

from trendwell.llm import personal


def test_uses_equal_a_plain_count(spark):
    texts = ["Account number 12, account number 13; the account.", None, "", "number", "the ACCOUNT number\nthe the the",
             "Über uns: über uns"] * 30
    patterns = ["account", "number", "account number", "the", "the the", "über uns", "never seen"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = personal.count_uses(docs, "text", spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    expected = dict.fromkeys(patterns, 0)
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        for pattern in words + [" ".join(pair) for pair in zip(words, words[1:])]:
            if pattern in expected:
                expected[pattern] += 1
    assert {r.pattern: r.uses for r in found.collect()} == {p: n for p, n in expected.items() if n}
