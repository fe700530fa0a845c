"""Find secrets in texts: by pattern, and by a conditional random field that learns from them."""

import re

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
# Runs are taken whole, so asking for the length at once finds the same ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "learned"]

OUTSIDE, BEGIN, INSIDE = range(3)
WORDS = 1 << 12
# Sizes of the feature groups: length, shape, changes between letters and digits, hexadecimal,
# what stands before, previous word, word before that, next word, share of digits and signs of
# assignment in the file.
GROUPS = np.array([8, 8, 5, 2, 4, WORDS, WORDS, WORDS, 8])
OFFSETS = np.cumsum(GROUPS) - GROUPS
SPAN = 17
BLOCK = 50_000
WINDOWS_AT_ONCE = 2048
MIN_SEEN = 5

_codes = np.arange(128)
_DIGIT = (_codes >= 48) & (_codes <= 57)
_UPPER = (_codes >= 65) & (_codes <= 90)
_LOWER = (_codes >= 97) & (_codes <= 122)
_TOKEN = _DIGIT | _UPPER | _LOWER | np.isin(_codes, [ord(c) for c in "+/_-"])
_HEX = _DIGIT | ((_codes >= 97) & (_codes <= 102))
_TOKEN[127] = _LOWER[127] = True  # stands for all characters beyond ASCII
_BEFORE = np.zeros(128, np.int64)
_BEFORE[[ord(":"), ord("=")]], _BEFORE[[ord('"'), ord("'")]], _BEFORE[[10, 46]] = 1, 2, 3


def base_secrets(text: str) -> list:
    """(start, kind number, end) of the pattern matches, by start."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def features(texts: list):
    """Tokens of all texts, read side by side.

    Returns where the tokens start and end in their texts, the numbers of their features, one
    per group, and where each text's tokens begin.
    """
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    chars = np.minimum(codes, 127).astype(np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    origin = np.cumsum(sizes) - sizes
    inside = np.concatenate([[False], _TOKEN[chars], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    firsts = np.searchsorted(starts, np.append(origin, len(chars)))
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    if not len(starts):
        return starts, ends, np.zeros((0, len(GROUPS)), np.int32), firsts
    total = lambda mask: np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
    count = lambda sums: sums[ends] - sums[starts]
    size, digit = ends - starts, _DIGIT[chars]
    digits = total(digit)
    n_digit, n_upper, n_lower = count(digits), count(total(_UPPER[chars])), count(total(_LOWER[chars]))
    flips = total(np.concatenate([[False], digit[1:] != digit[:-1]]))
    changes = flips[ends] - flips[starts + 1]
    folded = np.concatenate([chars | np.uint8(32), np.zeros(8, np.uint8)])
    word = np.minimum(size, 40).astype(np.uint32)
    for k in range(8):
        word = word * np.uint32(0x01000193) + folded[starts + k] * (size > k)
    word = ((word ^ (word >> np.uint32(15))) % np.uint32(WORDS - 1) + 1).astype(np.int32)
    # Word 0 stands for the ends of a text.
    place, near = np.arange(len(word)), np.pad(word, (2, 1))
    first, last = firsts[owner], firsts[owner + 1] - 1
    signs = total((chars == 61) | (chars == 58))
    ends_of = origin + sizes
    share = np.minimum(3, 40 * (digits[ends_of] - digits[origin]) // np.maximum(sizes - 1, 1))
    out = np.empty((len(starts), len(GROUPS)), np.int32)
    out[:, 0] = np.minimum(np.log2(size + 1) * 1.5, 7)
    out[:, 1] = (n_digit > 0) + 2 * (n_upper > 1) + 4 * (n_lower > 0)
    out[:, 2] = np.minimum(changes, 4)
    out[:, 3] = count(total(_HEX[chars])) == size
    out[:, 4] = np.where(starts > origin[owner], _BEFORE[chars[starts - 1]], 0)
    out[:, 5] = np.where(place > first, near[1:-2], 0)
    out[:, 6] = np.where(place > first + 1, near[:-3], 0)
    out[:, 7] = np.where(place < last, near[3:], 0)
    out[:, 8] = (share + 4 * (signs[ends_of] > signs[origin]))[owner]
    return starts - origin[owner], ends - origin[owner], out + OFFSETS.astype(np.int32), firsts


def blocks(texts) -> Iterator[list]:
    """All texts in order, in lists of about ``BLOCK`` characters; a longer text comes whole."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def labels(starts, ends, spans) -> np.ndarray:
    """Begin, inside or outside for each token, from (start, kind, end) spans."""
    out, last = np.zeros(len(starts), np.int8), -1
    for start, _, end in sorted(spans):
        a, b = np.searchsorted(ends, max(start, last), "right"), np.searchsorted(starts, end)
        if a < b:
            out[a:b] = INSIDE
            if start >= last:
                out[a] = BEGIN
        last = max(last, end)
    return out


def _examples(text: str) -> Iterator[tuple]:
    """Windows of tokens around secrets, around tokens with digits, and elsewhere."""
    starts, ends, ids, _ = features([text])
    if len(starts) < SPAN:
        return
    values = [(m.start(1), 0, m.end(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    tags = labels(starts, ends, values + [s for s in base_secrets(text) if s[1]])
    numbers = np.flatnonzero((ids[:, 1] - OFFSETS[1]) & 1)
    centres = {*np.flatnonzero(tags == BEGIN)[:4], *numbers[:: max(1, len(numbers) // 3)][:3], len(starts) // 2}
    for c in centres:
        at = min(max(0, c - SPAN // 2), len(starts) - SPAN)
        yield ids[at:at + SPAN].ravel().tolist(), tags[at:at + SPAN].tolist()


def _teaches(text: str) -> bool:
    """Whether the examples of a text hold a secret."""
    return bool(base_secrets(text)) and any(BEGIN in tags for _, tags in _examples(text))


def train(all_ids, all_tags, common=1.0, rounds: int = 150, decay: float = 3e-3) -> dict:
    """Maximise the likelihood of the tag sequences, by forward-backward and Adam.

    ``all_ids`` is (sequences, tokens, feature groups), ``all_tags`` is (sequences, tokens).
    Each round takes the next ``WINDOWS_AT_ONCE`` sequences of a shuffled order.  Features
    whose entry in ``common`` is 0 keep weight 0.
    """
    order, steps = np.random.default_rng(2).permutation(len(all_tags)), all_tags.shape[1]
    n = min(len(order), WINDOWS_AT_ONCE)
    p = {"emit": np.zeros((GROUPS.sum(), 3)), "move": np.zeros((3, 3))}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for r in range(1, rounds + 1):
        pick = order[np.arange((r - 1) * n, r * n) % len(order)]
        ids, tags = all_ids[pick], all_tags[pick]
        scores = p["emit"][ids].sum(2)
        scores = np.exp(scores - scores.max(2, keepdims=True))
        move = np.exp(p["move"])
        forward, backward = np.empty_like(scores), np.ones_like(scores)
        for t in range(steps):
            forward[:, t] = scores[:, t] * (forward[:, t - 1] @ move if t else 1)
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            backward[:, t] = (scores[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        belief = forward * backward
        belief /= belief.sum(2, keepdims=True)
        pairs = forward[:, :-1, :, None] * move * (scores * backward)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        # What the true tags hold more of than the model expects.
        missing = np.eye(3)[tags] - belief
        moves = np.bincount((3 * tags[:, :-1] + tags[:, 1:]).ravel(), minlength=9).reshape(3, 3)
        more = {"move": moves - pairs.sum((0, 1)), "emit": np.stack([np.bincount(
            ids.ravel(), np.repeat(missing[:, :, tag].ravel(), ids.shape[2]), GROUPS.sum()) for tag in range(3)], 1)}
        for k in p:
            g = (more[k] / n - decay * p[k]) * (common if k == "emit" else 1)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            p[k] += 0.1 * (mean[k] / (1 - 0.9 ** r)) / (np.sqrt(square[k] / (1 - 0.99 ** r)) + 1e-8)
    return p


def viterbi(scores, move) -> np.ndarray:
    """The best tags of a sequence that has tokens outside on both sides."""
    best, back = scores[0] + move[OUTSIDE], []
    for s in scores[1:]:
        options = best[:, None] + move
        back.append(options.argmax(0))
        best = options.max(0) + s
    tags = [int((best + move[:, OUTSIDE]).argmax())]
    for b in reversed(back):
        tags.append(int(b[tags[-1]]))
    return np.array(tags[::-1])


def decode(p, ids, firsts) -> np.ndarray:
    """The best tags of all tokens; ``firsts`` has the places where texts begin.

    Where outside beats the other tags by more than any transitions can make up for, it is
    on the best path for sure; only the stretches between such tokens need the search.
    """
    scores, move = p["emit"][ids[:, 0]].copy(), p["move"]
    for k in range(1, ids.shape[1]):
        scores += p["emit"][ids[:, k]]
    gain = max((move[a, y] + move[y, b] - move[a, OUTSIDE] - move[OUTSIDE, b])
               for a in range(3) for b in range(3) for y in (BEGIN, INSIDE))
    open_ = np.flatnonzero(scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE]) <= gain)
    text = np.searchsorted(firsts, open_, "right")
    cuts = np.flatnonzero((np.diff(open_) > 1) | (np.diff(text) > 0)) + 1
    tags = np.zeros(len(ids), np.int8)
    for stretch in np.split(open_, cuts) if len(open_) else []:
        tags[stretch] = viterbi(scores[stretch], move)
    return tags


def learned_secrets(p, texts: list, bases: list) -> list:
    """Of each text, the spans that the field tags as secrets and that touch no pattern match."""
    starts, ends, ids, firsts = features(texts)
    tags = decode(p, ids, firsts) if len(ids) else np.zeros(0, np.int8)
    tagged, found = np.flatnonzero(tags), []
    for k, text in zip(tagged, np.searchsorted(firsts, tagged, "right") - 1):
        if found and tags[k] == INSIDE and k == found[-1][1] + 1 and text == found[-1][2]:
            found[-1][1] = k
        else:
            found.append([k, k, text])
    out = [[] for _ in texts]
    for a, b, text in found:
        start, end = int(starts[a]), int(ends[b])
        if not any(start < stop and begin < end for begin, _, stop in bases[text]):
            out[text].append((start, 3, end))
    return out


def fit(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", documents: int = 4000) -> dict | None:
    """Train on the pattern matches in about ``documents`` documents, drawn by a hash.

    At least half of them hold a match to learn from, or all that do, however rare they are.
    The field never sees the patterns, only shapes and neighbours, so it also tags secrets
    that they miss.  Returns None if there is no match to learn from.
    """
    usable = docs.where(F.char_length(text) > 0).select(doc_id, text)
    drawn = F.pmod(F.xxhash64(doc_id, text, F.lit("secrets")), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [0, 0]
        for batch in batches:
            for body in batch.iloc[:, 0]:
                seen[_teaches(body)] += 1
        yield pd.DataFrame([seen], columns=["without", "matched"])

    without, matched = (n or 0 for n in usable.select(text).mapInPandas(count, "without long, matched long").agg(
        F.sum("without"), F.sum("matched")).first())
    if not matched:
        return None
    take = min(matched, max(documents // 2, documents - without))
    shares = [(documents - take) / max(1, without), take / matched]

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [x for body, number in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                    if number < shares[_teaches(body)] for x in _examples(body)]
            if rows:
                yield pd.DataFrame(rows, columns=["ids", "tags"])

    rows = usable.select(text, drawn.alias("drawn")).where(F.col("drawn") < max(shares)).mapInPandas(
        examples, "ids array<int>, tags array<int>").collect()
    if not any(BEGIN in r.tags for r in rows):
        return None
    rows.sort(key=lambda r: r.ids)
    ids, tags = np.array([r.ids for r in rows]).reshape(len(rows), SPAN, -1), np.array([r.tags for r in rows])
    # A second copy with neighbours drawn at random: shape has to do where the words are new.
    strange = ids.copy()
    strange[..., 5:8] = OFFSETS[5:8] + np.random.default_rng(1).integers(1, WORDS, strange[..., 5:8].shape)
    # Words seen a few times only would be learned by heart, with secrets that no pattern matched.
    common = np.bincount(ids.ravel(), minlength=GROUPS.sum())[:, None] >= MIN_SEEN
    return train(np.concatenate([ids, strange]), np.concatenate([tags, tags]), common)


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", model: dict | None = None) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs``: secrets as "kind:start:end", by start, then kind.

    ``base`` has the pattern matches: ``assign`` (a named value of 6 characters or more),
    ``access`` (key ids) and ``hex`` (24 digits or more).  ``spans`` has these and the
    ``learned`` ones.  Offsets count characters, ends are exclusive.  A null or empty text
    has none.  Without a model, one is trained on ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit(docs, text, doc_id))

    @F.pandas_udf("base array<string>, spans array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        name = lambda spans: [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        for batch in batches:
            out = []
            for texts in blocks(batch):
                base = [base_secrets(body) for body in texts]
                extra = learned_secrets(shared.value, texts, base) if shared.value else [[] for _ in texts]
                out += [(name(b), name(sorted(b + e))) for b, e in zip(base, extra)]
            yield pd.DataFrame(out, columns=["base", "spans"])

    return docs.withColumn("_found", scan(F.coalesce(F.col(text), F.lit("")))).withColumns(
        {"base": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found")
