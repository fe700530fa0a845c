"""The corpus operators against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from trendwell.llm import benchmark, credentials, exact, jobs, language, lines, mixing, personal, similar, tokens, warc

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts):
    """Documents with odd rows: nulls everywhere, an empty text, repeated rows, clashing columns."""
    rows = [(k, t, "en", f"s{k % 3}", 0, "x", "y") for k, t in enumerate(texts)]
    rows += [(900, None, None, None, None, None, None), (901, "", "en", "s1", 0, "x", "y"), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), rows


def lower(text):
    return (text or "").encode().lower().decode()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark):
    long = words(1, 3000) + ". É" + words(2, 3000)
    docs, rows = table(spark, [long, long.upper(), long.upper().replace("É", "é"), "a", "A", "a "])
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    found = exact.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (r[0], max(groups[lower(r[1])]), len(groups[lower(r[1])]), sha(lower(r[1]))) for r in rows)
    assert sum(r.kept for r in found) == len(groups)


def test_repeated_lines(spark):
    common = "This line stands in many documents, word for word."
    texts = [f"{words(k, 9)}\n  {common if k % 2 else common.upper()}\t\nend" for k in range(7)] + ["short\n" * 9] * 6
    docs, rows = table(spark, texts)
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    for k, text in enumerate(texts):
        expected = text if k >= 6 else text.replace(text.split("\n")[1] + "\n", "")
        assert (found[k].text, found[k].n_dropped) == (expected, int(k < 6))
        assert found[k].n_lines == len(text.split("\n"))
    assert found[900].text is None and found[901].text == "" and found[900].n_lines == 1


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(k, words(k, rng.randint(0, 60)), "en", rng.choice(["a", "b", "b", "b", "b", None]), 0, "x", "y")
            for k in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).collect()
    by_source = defaultdict(lambda: [0, 0, 0])
    for r in found:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.copies <= 3
        entry = by_source[r.source]
        entry[0] += r["size"]
        entry[1] += r["size"] * r.copies
        entry[2] = r.target
    total = sum(s for s, _, _ in by_source.values())
    weights, free, left = {"a": 1, "b": 2, None: 3}, {"a", "b", None}, total
    expected = {}
    while free:  # give shares by weight; full sources drop out and their excess is shared again
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * by_source[s][0]}
        expected |= {s: 3 * by_source[s][0] for s in full} or {s: level * weights[s] for s in free}
        left -= sum(expected[s] for s in full)
        free = free - full if full else set()
    for source, (_, taken, target) in by_source.items():
        assert target == pytest.approx(expected[source]) and taken == pytest.approx(target, rel=0.05)
    assert Counter(mixing.mix_sources(docs).collect()) == Counter(found)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in found)


def test_mix_of_a_small_source(spark):
    rng = random.Random(6)
    rows = [(k, words(k, int(2 ** rng.uniform(2, 9))), "en", f"s{k % 9 if k < 270 else 9}", 0, "x", "y") for k in range(1500)]
    taken = defaultdict(int)
    targets = {}
    for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    assert all(taken[s] == pytest.approx(t, rel=0.1) for s, t in targets.items())


def test_token_counts(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    texts = [words(1, 50), "It's 2026, isn't it?", "a<|endoftext|>b <|startoftext|>", "x\x1cy　z\x85ΣΑΣ İ é ́",
             "日本語 текст", "!" * 300, "word " * 3000]
    docs, rows = table(spark, texts)
    expected = {r[0]: len(Tokenizer.from_file(file).encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    for r in tokens.count_tokens(docs, file).collect():
        assert (r.n_tokens, r.n_bytes) == (expected[r.doc_id], len((r.text or "").encode()))
        assert r.over_limit == (r.n_tokens > 2048)


def test_pages_by_brute_force(spark, tmp_path):
    """Every page against plain hashing; then the same archives without their index and in small pieces."""
    import base64
    import glob
    import gzip

    html = [None, "", "x", "é" * 5000, words(3, 9000), words(4, 60)]
    pages = [(k, f"http://a.example/{k}", html[k % 6] if k % 4 else words(k, 50)) for k in range(200)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    last = {}
    for k, _, text in pages:
        last[text or ""] = k
    sha1 = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    expected = {(k, len((t or "").encode()), sha1(t or ""), "response" if last[t or ""] == k else "revisit",
                 None if last[t or ""] == k else last[t or ""]) for k, _, t in pages}
    found = [tuple(r)[:5] for r in jobs.archive_pages(spark, str(tmp_path)).collect()]
    assert len(found) == len(pages) and set(found) == expected

    folder = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    every = sorted(map(repr, warc.read_warc(spark, folder).collect()))
    reader = warc.WarcReader(warc.StructType.fromDDL(warc.SCHEMA), {"path": folder})
    archives = glob.glob(f"{folder}/*.warc.gz")
    pieces = [list(reader.rows(warc.fs.LocalFileSystem(), f, at, min(at + 700, os.path.getsize(f)), True))
              for f in archives for at in range(0, os.path.getsize(f), 700)]
    assert sum(map(len, pieces)) == len(every) == 200
    plain = tmp_path / "plain"
    plain.mkdir()
    for k, f in enumerate(archives):
        data = open(f, "rb").read()
        (plain / (f"{k}.warc" if k else "0.warc.gz")).write_bytes(gzip.decompress(data) if k else data)
    assert sorted(map(repr, warc.read_warc(spark, str(plain)).collect())) == every
    (tmp_path / "archive" / "pages-lost.warc.gz").write_bytes(b"of a lost task")
    (tmp_path / "archive" / "pages-lost.warc.gz.offsets").write_bytes(b"")
    assert warc.read_warc(spark, folder, ["record_id"]).count() == 200


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\r\n", None),
                                   (4, "http://c.example/", "WARC/1.1\r\n\r\n" * 3)], "page_id long, url string, html string")
    folder = os.path.join(tempfile.mkdtemp(prefix="trendwell-"), "archive")
    warc.write_warc(pages, folder)
    records = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert {k: r.record_type for k, r in records.items()} == {
        "<urn:page:1>": "revisit", "<urn:page:2>": "response", "<urn:page:3>": "response", "<urn:page:4>": "response"}
    assert records["<urn:page:1>"].refers_to == "<urn:page:2>" and records["<urn:page:1>"].stored_length == 9
    assert bytes(records["<urn:page:2>"].payload).decode() == "<p>é</p>"
    assert bytes(records["<urn:page:4>"].payload).decode() == "WARC/1.1\r\n\r\n" * 3
    assert all(r.stored_digest == f"sha1:{r.payload_digest}" for r in records.values() if r.payload_digest)
    revisits = warc.read_warc(spark, folder, ["record_type", "target_uri"]).where("record_type = 'revisit'")
    assert [r.target_uri for r in revisits.collect()] == ["http://a.example/"]


def test_near_duplicates(spark):
    base = [words(k, 200) for k in range(6)]
    texts = base + [t + f" tail{k}" for k, t in enumerate(base[:3])] + [base[0].replace(" ", " x ", 60), base[4], "one two", "one two"]
    docs, rows = table(spark, texts)
    sets = {}
    for r in rows:
        w = (r[1] or "").lower().split()
        sets[r[0]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    found = {r.doc_id: r for r in similar.near_duplicates(docs).collect()}
    for a, s in sets.items():
        near = [r[0] for r in rows if s and len(s & sets[r[0]]) >= 0.8 * len(s | sets[r[0]])]
        assert found[a].n_links == max(0, len(near) - 1)
        assert found[a].class_id == max(near, default=a)
    assert similar.drop_near_duplicates(docs).count() == len({r.class_id for r in found.values()})


def test_benchmark_passages(spark):
    item = words(70, 30)
    parts = item.split()
    edited = " ".join(parts[:9] + ["other"] + parts[10:])
    texts = [f"{words(1, 40)}. {item.upper()}! {words(2, 9)}", edited, " ".join(parts[:15]), words(3, 400)]
    docs, _ = table(spark, texts)
    items = spark.createDataFrame([(7, item), (8, None), (9, "...")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark.find_items(docs, items).collect()}
    assert {k: (r.item_id, r.edits) for k, r in found.items()} == {0: (7, 0), 1: (7, 1)}
    assert texts[0][found[0].start:found[0].end] == item.upper()
    assert benchmark.clean_documents(docs, items).where("doc_id in (0, 1)").isEmpty()
    assert benchmark.find_items(docs, items.where("item_id > 7")).isEmpty()


def test_benchmark_item_repeated(spark):
    """Each copy of an item is a passage: back to back, and at the border of two documents."""
    item = words(71, 30)
    longer = f"{item} {words(72, 30)}"
    edited = item.split()
    edited[12] = "other"
    texts = [" ".join([item, item, " ".join(edited), item]), f"{words(4, 9)} {item}", item, item, longer, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, item), (8, longer)], "item_id long, text string")
    found = benchmark.find_items(docs, items).orderBy("doc_id", "item_id", "start").collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [
        (0, 7, 0), (0, 7, 0), (0, 7, 1), (0, 7, 0), (1, 7, 0), (2, 7, 0), (3, 7, 0), (4, 7, 0), (4, 8, 0), (5, 7, 0)]
    assert [texts[0][r.start:r.end] for r in found[:4]] == [item, item, " ".join(edited), item]
    assert benchmark.clean_documents(docs, items).isEmpty()


def test_benchmark_pieces():
    """Pieces against a search of all pieces: none overlap, and none that would fit is left out."""
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, segment, allowed = rng.integers(0, 2, 6), rng.integers(0, 2, 30), int(rng.integers(0, 3))
        found = sorted(benchmark.pieces(item, segment, allowed))
        cost = lambda a, b: benchmark.edits(item, segment[a:b], True)[-1]
        assert all(cost(a, b) == changed <= allowed for a, b, changed in found)
        borders = [0, *[x for a, b, _ in found for x in (a, b)], len(segment)]
        assert borders == sorted(borders)
        for low, high in zip(borders[::2], borders[1::2]):
            assert all(cost(a, b) > allowed for a in range(low, high) for b in range(a + 1, high + 1))


def test_benchmark_passages_at_the_edit_limit(spark):
    """Items of 50 words with five of them replaced, evenly spread: the hardest to find."""
    rng = random.Random(8)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    items = [some(50) for _ in range(1000)]
    edited = [["other" if k % 10 == 5 else w for k, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(k, " ".join(some(20) + e + some(20))) for k, e in enumerate(edited)], "doc_id long, text string")
    known = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert benchmark.find_items(docs, known).where("doc_id = item_id").count() >= 975


def test_language_gradients_and_accuracy(spark):
    rng = np.random.default_rng(1)
    p = language._init(rng, 3)
    data, labels, weight = rng.integers(0, 256, (5, 6)), np.array([0, 1, 2, 0, 1, 2]), np.ones((5, 6))
    grads = language._gradients(p, data, labels, weight)
    loss = lambda: -np.log(language.position_probabilities(p, data)[0][:, labels, np.arange(6)]).mean()
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[name][at] += 1e-5
        up = loss()
        p[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(g[at], rel=1e-3)
        p[name][at] += 1e-5

    folder = data_dir("sf0.001")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in jobs.languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.9
    docs, _ = table(spark, ["123 456"])
    assert {r.lang_pred for r in language.identify(docs, {"languages": []}).collect()} == {"und"}


def test_credentials(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(2)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"{words(k, 30)} password={key(18)} {words(k + 500, 30)}" for k in range(300)]
    unseen = f"{words(1, 30)} passphrase={key(18)} {words(2, 30)}"
    edge = f"token: short secret=token:abcdefgh AKIA{'A' * 15} AKIA{'B' * 16} {'f' * 24} {'f' * 23}g paſſword=abcdefgh"
    docs, _ = table(spark, texts + [unseen, edge, words(5, 80)])
    found = {r.doc_id: r for r in credentials.find_secrets(docs).collect()}
    start = edge.index("AKIAB")
    hexes = edge.index("f" * 24)
    assert found[301].base == [f"access:{start}:{start + 20}", f"hex:{hexes}:{hexes + 24}"]
    place = re.search("[0-9a-f]{18}", unseen)
    assert found[300].base == [] and found[300].spans == [f"learned:{place.start()}:{place.end()}"]
    assert found[302].spans == [] and found[900].spans == []


def test_credentials_search_is_exact():
    rng = np.random.default_rng(0)
    model = {"emit": rng.normal(0, 2, (credentials.GROUPS.sum(), 3)), "move": rng.normal(0, 1, (3, 3))}
    texts = [words(3, 200), "", "x", "a b", words(4, 50)]
    _, _, ids, firsts = credentials.features(texts)
    found = credentials.decode(model, ids, firsts)
    for k, text in enumerate(texts):
        _, _, alone, _ = credentials.features([text])
        here = slice(firsts[k], firsts[k + 1])
        assert (ids[here] == alone).all()
        if len(alone):
            assert (found[here] == credentials.viterbi(model["emit"][alone].sum(1), model["move"])).all()


def test_personal_data(spark):
    """All personal data here are made up for the test."""
    texts = [f"{words(k, 12)} member contact u{k}@mail.example.org {words(k + 99, 12)}" for k in range(40)]
    unseen = "the member contact jd-4417-x wrote"
    edge = "a@b.c@d.e 1.2.3.4.5 1.2.3.256 4111 1111 1111 1111 4111111111111112 +49 (30) 123-456 +1 2"
    docs, _ = table(spark, texts + [unseen, edge])
    found = {r.doc_id: r for r in personal.find_personal_data(docs).collect()}
    cut = lambda text, spans: [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in spans]
    assert cut(edge, found[41].base) == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 123-456")]
    assert cut(unseen, found[40].spans) == [("learned", "jd-4417-x")]
    assert found[900].spans == []


def test_short_texts_with_like_hashes(spark, monkeypatch):
    """Texts of one word run are copies only if they are equal, also where half of the hash agrees."""
    monkeypatch.setattr(similar, "shingle_set", lambda text, hashes, n: np.array([(5 << 32) + len(text)], np.uint64))
    docs = spark.createDataFrame([(1, "one two"), (2, "three"), (3, "three")], "doc_id long, text string")
    found = {r.doc_id: r.class_size for r in similar.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 2}


def test_clean_documents_with_odd_ids(spark):
    item = words(73, 30)
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = benchmark.clean_documents(docs, items).collect()
    assert sorted(map(str, left)) == sorted(map(str, docs.where("text is null or text = 'clean'").collect()))


def test_personal_data_found_through_learned(spark):
    """Identifiers lead to contexts in which no address ever stands.  All data here are made up for the test."""
    texts = [f"{words(k, 12)} member contact u{k}@mail.example.org {words(k + 99, 12)}" for k in range(40)]
    texts += [f"the member contact jd-44{k}-x wrote" for k in range(8)]
    texts += [f"see customer number jd-44{k}-x there" for k in range(8)]
    texts += ["see customer number kk-9120 there"]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(table(spark, texts)[0]).collect()}
    assert found[40] == ["learned:19:27"]
    assert found[48] == ["learned:20:28"] and found[56] == ["learned:20:27"]


def test_personal_data_of_any_length(spark):
    """All personal data here are made up for the test."""
    texts = [f"{words(k, 12)} member contact u{k}@mail.example.org {words(k + 99, 12)}" for k in range(40)]
    long_ids = ["0123456789abcdef" * 4, "x" * 70 + "7", "a1" * 500]
    texts += [f"the member contact {x} wrote" for x in long_ids]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(table(spark, texts)[0]).collect()}
    assert [found[40 + k] for k in range(3)] == [[f"learned:19:{19 + len(x)}"] for x in long_ids]


def test_credentials_learns_from_rare_matches(spark):
    """Few of many documents hold a secret, and the sample is small.  The passwords are made up for the test."""
    texts = [f"{words(k, 30)} {f'password=ab12cd34ef{k}' if k % 100 == 7 else ''} {words(k + 900, 30)}" for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(credentials.fit(docs, documents=n) for n in (12, 16, 20, 40))


@pytest.mark.parametrize("run", [
    exact.exact_copies, lines.drop_repeated_lines, mixing.mix_sources, similar.near_duplicates,
    similar.drop_near_duplicates, credentials.find_secrets, personal.find_personal_data])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_repeated_lines_with_clashing_columns(spark):
    common = "This line stands in many documents, word for word."
    rows = [(k, f"{k}\n{common}", k, "d", "x") for k in range(6)] + [(9, None, 9, None, "x")]
    docs = spark.createDataFrame(rows, "key long, body string, doc long, drops string, text string")
    found = lines.drop_repeated_lines(docs, "body", "key")
    assert found.columns == ["key", "body", "doc", "drops", "text", "n_lines", "n_dropped"]
    assert sorted((r.key, r.body, r.doc, r.n_dropped) for r in found.collect()) == [
        *[(k, str(k), k, 1) for k in range(5)], (5, rows[5][1], 5, 0), (9, None, 9, 0)]


def test_repeated_lines_by_plain_python(spark):
    """Every stored document, odd ones included, through the ready-to-run job."""
    folder = data_dir("odd")
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(list)
    for k, (_, text) in enumerate(texts):
        for line in {key(x) for x in text.split("\n")}:
            if len(line) >= 40:
                holders[line].append(k)
    keeper = {x: max(texts[k][0] for k in found) for x, found in holders.items() if len(found) >= 5}
    expected = Counter()
    for i, text in texts:
        kept = [x for x in text.split("\n") if keeper.get(key(x), i) == i]
        expected[i, text.count("\n") + 1, text.count("\n") + 1 - len(kept), sha("\n".join(kept))] += 1
    found = jobs.repeated_lines(spark, folder).collect()
    assert Counter(map(tuple, found)) == expected and any(r.n_dropped for r in found)


def test_long_items_are_found_among_short_ones(spark):
    """Most items are short; the edited long ones must be found all the same."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=5))
    items = [(k, [word() for _ in range(8)]) for k in range(980)] + [(k, [word() for _ in range(200)]) for k in range(980, 1040)]
    texts = []
    for k, item in items[980:]:
        edited = list(item)
        for at in rng.sample(range(200), 20):
            edited[at] = "changed"
        texts.append((k, " ".join([word() for _ in range(30)] + edited + [word() for _ in range(30)])))
    found = benchmark.find_items(spark.createDataFrame(texts, "doc_id long, text string"),
                                 spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"))
    assert len({r.doc_id for r in found.collect() if r.doc_id == r.item_id}) >= 0.95 * 60


def test_unreachable_recall_is_an_error():
    with pytest.raises(ValueError):
        benchmark.runs_needed([list(range(1, 40))], 0.1, 0.99, limit=1)
