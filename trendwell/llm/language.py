"""Identify the language of texts with a recurrent network over their bytes."""

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"


def _init(rng, classes):
    """Weights of a gated recurrent unit per direction, and of the output layer.

    Rows of the gate matrices: update gate, reset gate, candidate (``HIDDEN`` rows each).
    """
    h = HIDDEN
    return {"x": rng.normal(0, 0.3, (2, 3 * h, 256)), "u": rng.normal(0, 0.3, (2, 3 * h, h)),
            "o": rng.normal(0, 0.3, (classes, 2 * h)), "b": np.zeros((classes, 1))}


def _squash(x):
    """x / (1 + |x|) in place: the shape of tanh at a fraction of its cost."""
    scale = np.abs(x)
    scale += 1
    x /= scale
    return x


def _run(p, bytes_, trace=None):
    """States (2, steps, HIDDEN, windows) of both directions over ``bytes_`` (steps, windows)."""
    steps, n = bytes_.shape
    kind, both = p["u"].dtype, 2 * HIDDEN
    states, h = np.empty((2, steps, HIDDEN, n), kind), np.zeros((2, HIDDEN, n), kind)
    inputs, recurrent = np.empty((2, 3 * HIDDEN, n), kind), np.empty((2, 3 * HIDDEN, n), kind)
    for t in range(steps):
        np.take(p["x"][0], bytes_[t], 1, out=inputs[0], mode="clip")
        np.take(p["x"][1], bytes_[steps - 1 - t], 1, out=inputs[1], mode="clip")
        np.matmul(p["u"], h, out=recurrent)
        gates, candidate = inputs[:, :both], inputs[:, both:]
        gates += recurrent[:, :both]
        _squash(gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate += reset * recurrent[:, both:]
        _squash(candidate)
        if trace is not None:
            trace.append([x.copy() for x in (h, update, reset, candidate, recurrent[:, both:])])
        h -= candidate
        h *= update
        h += candidate
        states[0, t], states[1, steps - 1 - t] = h
    return states


def position_probabilities(p, bytes_, trace=None):
    """Probability of each language at each byte: (steps, languages, windows)."""
    states = _run(p, bytes_, trace)
    logits = np.matmul(p["o"][:, :HIDDEN], states[0]) + np.matmul(p["o"][:, HIDDEN:], states[1]) + p["b"]
    logits = np.exp(logits - logits.max(1, keepdims=True))
    return logits / logits.sum(1, keepdims=True), states


def _gradients(p, bytes_, labels, weight):
    """Backpropagation through time of the mean cross-entropy over all real positions."""
    trace, steps = [], len(bytes_)
    probabilities, states = position_probabilities(p, bytes_, trace)
    error = probabilities
    error[:, labels, np.arange(len(labels))] -= 1
    error *= weight[:, None, :] / weight.sum()
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["b"] = error.sum((0, 2))[:, None]
    for d in (0, 1):
        g["o"][:, d * HIDDEN:(d + 1) * HIDDEN] = np.einsum("tcn,thn->ch", error, states[d])
    from_output = np.stack([np.matmul(p["o"][:, d * HIDDEN:(d + 1) * HIDDEN].T, error) for d in (0, 1)])
    carried = np.zeros_like(trace[0][0])
    for t in range(steps - 1, -1, -1):
        before, update, reset, candidate, recurrent = trace[t]
        at = (t, steps - 1 - t)
        dh = carried + np.stack([from_output[0, at[0]], from_output[1, at[1]]])
        d_candidate = dh * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = dh * (before - candidate) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        d_reset = d_candidate * recurrent * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        d_inputs = np.concatenate([d_update, d_reset, d_candidate], 1)
        d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
        g["u"] += np.matmul(d_recurrent, before.transpose(0, 2, 1))
        for d in (0, 1):
            one_hot = np.zeros((bytes_.shape[1], 256), p["u"].dtype)
            one_hot[np.arange(len(one_hot)), bytes_[at[d]]] = 1
            g["x"][d] += d_inputs[d] @ one_hot
        carried = dh * update + np.matmul(p["u"].transpose(0, 2, 1), d_recurrent)
    return g


def train(windows: list, labels: list, classes: int, steps: int = 300, batch: int = 128, seed: int = 5) -> dict:
    """Fit the network to byte strings of up to ``WINDOW`` bytes with Adam."""
    rng, labels = np.random.default_rng(seed), np.asarray(labels)
    data = np.zeros((len(windows), WINDOW), np.uint8)
    for row, w in zip(data, windows):
        row[:len(w)] = np.frombuffer(w, np.uint8)
    real = np.arange(WINDOW) < np.array([len(w) for w in windows])[:, None]
    groups = [np.flatnonzero(labels == c) for c in range(classes)]
    p = {k: v.astype(np.float32) for k, v in _init(rng, classes).items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(g, -(-batch // classes)) for g in groups])
        grads = _gradients(p, data[pick].T.astype(np.intp), labels[pick], real[pick].T.astype(np.float32))
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
        rate = 0.02 * min(1.0, 1.5 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            g = g / max(1.0, norm)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9 ** step))
                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return p


def document_probabilities(p, texts, block: int = 2048) -> np.ndarray:
    """Mean over all bytes of each text of the languages' probabilities: (texts, languages).

    Texts are cut into windows that cover every byte; windows of all texts run side by side.
    """
    encoded = [t.encode() for t in texts]
    counts = np.array([-(-len(e) // WINDOW) for e in encoded])
    owner = np.repeat(np.arange(len(encoded)), counts)
    data = np.frombuffer(b"".join(e.ljust(c * WINDOW, b"\0") for e, c in zip(encoded, counts)), np.uint8)
    data = data.reshape(-1, WINDOW)
    sizes = np.array([len(e) for e in encoded])
    first = np.cumsum(counts) - counts
    real = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, WINDOW)
    pooled = np.zeros((len(encoded), len(p["b"])))
    for k in range(0, len(data), block):
        probabilities, _ = position_probabilities(p, np.ascontiguousarray(data[k:k + block].T, np.intp))
        probabilities *= (np.arange(WINDOW)[:, None] < real[k:k + block])[:, None, :]
        np.add.at(pooled, owner[k:k + block], probabilities.sum(0).T)
    return pooled / np.maximum(sizes, 1)[:, None]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        documents_per_language: int = 400, windows_per_document: int = 4) -> dict:
    """Train on a bounded sample: at most about ``documents_per_language`` documents of each
    language, and from each some windows at places spread over its whole text.

    Rows without text, letters or language are left out.  Returns the weights and the list
    of languages; no languages if there is nothing to learn from.
    """
    usable = labelled.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    languages = sorted(counts)
    if not languages:
        return {"languages": []}
    # A share of all ids, by hash, that yields the wanted number of documents.
    shares = F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1.0, documents_per_language / counts[name]))])
    drawn = F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    start = lambda k: F.pmod(F.xxhash64(F.col(doc_id), k), F.greatest(F.char_length(text) - WINDOW, F.lit(1))) + 1
    rows = usable.where(drawn < shares[F.col(lang)]).select(lang, F.transform(
        F.sequence(F.lit(1), F.lit(windows_per_document)),
        lambda k: F.substring(F.col(text), start(k).cast("int"), F.lit(WINDOW))).alias("windows"))
    pairs = sorted((name, w) for name, windows in rows.collect() for w in windows if w)
    found = [name for name in languages if any(n == name for n, _ in pairs)]
    if not found:
        return {"languages": []}
    known = [(found.index(name), w.encode()[:WINDOW]) for name, w in pairs]
    return {"languages": found, "weights": train([w for _, w in known], [c for c, _ in known], len(found))}


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's mean probability over all bytes).

    Only the text counts.  A text that is null or has no letter gets ``und`` and score 0, as
    does every text if the model knows no language.  Columns of these names are replaced.
    """
    if not model["languages"]:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, weights = np.array(shared.value["languages"], object), shared.value["weights"]
        for batch in batches:
            out = np.zeros((len(batch), len(names)))
            texts = batch.tolist()
            at = 0
            while at < len(texts):  # about 4 MB of text at a time
                end, size = at, 0
                while end < len(texts) and size < 4 << 20:
                    size += len(texts[end])
                    end += 1
                out[at:end] = document_probabilities(weights, texts[at:end])
                at = end
            yield pd.DataFrame({"lang": names[out.argmax(1)], "score": np.clip(out.max(1), 0, 1)})

    known = has_letter(F.col(text))
    guess = docs.withColumn("_guess", predict(F.coalesce(F.when(known, F.col(text)), F.lit(""))))
    return guess.withColumns({
        "lang_pred": F.when(known, F.col("_guess.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("_guess.score")).otherwise(0.0)}).drop("_guess")
