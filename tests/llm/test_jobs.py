"""The ready-to-run corpus jobs over whole tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import corpus_pipeline
from tests.conftest import data_dir
from trendwell.llm import jobs
from trendwell.llm.common import documents
from trendwell.sources.tables import read_table

SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def expected_spans(text, kinds, by_start):
    found = [(k, m.start(), m.end()) for k, (pattern, right) in enumerate(kinds.values())
             for m in re.finditer(pattern, text or "", re.ASCII) if right(m)]
    found.sort(key=lambda s: (s[1], s[0]) if by_start else s)
    names = list(kinds)
    return [f"{names[k]}:{start}:{end}" for k, start, end in found]


def check_spans(spark, job, kinds, by_start):
    folder = data_dir("odd")
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    total = Counter()
    for doc, text in texts.items():
        spans = expected_spans(text, kinds, by_start)
        assert found[doc].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[doc].spans.split(",")) | {""}
        counts = Counter(s.split(":")[0] for s in spans)
        assert {k: found[doc][f"n_{k}"] for k in kinds} == {k: counts[k] for k in kinds}
        total += counts
    assert total


def test_secrets_by_brute_force(spark):
    check_spans(spark, jobs.secret_spans, SECRETS, by_start=True)


def test_personal_data_by_brute_force(spark):
    check_spans(spark, jobs.personal_spans, PERSONAL, by_start=False)


def test_pipeline(spark):
    folder = data_dir("odd")
    before = documents(spark, folder)
    mix = corpus_pipeline.run(spark, folder)
    assert set(before.columns) <= set(mix.columns)
    rows, originals = mix.collect(), {r.doc_id: r.text for r in before.collect()}
    items = {r.text for r in read_table(spark, folder, "benchmark").collect() if r.text and len(r.text.split()) >= 8}
    copies = Counter(r.doc_id for r in rows)
    assert rows and copies.keys() <= originals.keys() and max(copies.values()) <= 3
    texts = {r.doc_id: r.text for r in rows}
    assert all(re.search(r"[^\W\d_]", originals[doc] or "") for doc in texts)
    assert not any(item in text for text in texts.values() for item in items)
    # A document whose lines all stand elsewhere is left empty, and empty texts are no copies.
    left = [" ".join(t.lower().split()) for t in texts.values() if t.strip()]
    assert len(set(left)) == len(left)
    assert all(set(t.split("\n")) <= set(originals[doc].split("\n")) for doc, t in texts.items() if t)
