"""Count the tokens of texts without encoding most of their words."""

import re

import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
# Python also splits at these four control characters; the tokenizer does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SLICE = 1_000_000
CACHED_WORDS = 500_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset:
    """The vocabulary's word-final strings that the merges turn into one token.

    Being in the vocabulary is not enough: merges may settle on other pieces.  Each string
    is put through the merges alone to prove it.
    """
    strings = [s[:-len(WORD_END)] for s in tokenizer.get_vocab(False) if s.endswith(WORD_END) and s != WORD_END]
    return frozenset(s for s in strings if len(tokenizer.model.tokenize(s)) == 1)


class WordCounts(dict):
    """Tokens of each word between white space, worked out when first asked for."""

    def __init__(self, tokenizer, whole, special):
        self.tokenizer, self.whole, self.special = tokenizer, whole, special

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        if any(s in word for s in self.special):
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            n = 0
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word)):
                n += 1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece))
        self[word] = n
        return n


def slices(text: str) -> Iterator[str]:
    """The text in parts that end before white space, so that its words can be listed."""
    at = 0
    while len(text) - at > SLICE:
        space = SPACE.search(text, at + SLICE)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (n_tokens > limit) to ``docs``.

    For tokenizers whose pieces never cross white space and end in ``</w>``.  Counts equal
    the tokenizer's own, without added begin or end tokens; special strings within a text
    count as it treats them.  Strings proved to be one token count at once, the merges run
    for the rest only, once per word and task.  A null text counts as an empty one.
    Columns of the same names are replaced.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.model.end_of_word_suffix != WORD_END:
        raise ValueError(f"{tokenizer_file}: the shortcut needs a vocabulary with word ends")
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer), special))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, whole, marks = shared.value
        counts = WordCounts(Tokenizer.from_str(model), whole, marks)
        for batch in batches:
            yield pd.Series([
                sum(sum(map(counts.__getitem__, SPACE.split(part) if NOT_SPACE.search(part) else part.split()))
                    for part in slices(body)) for body in batch], dtype="int64")

    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(body).cast("long"), "n_tokens": tokens(body)}).withColumn(
        "over_limit", F.col("n_tokens") > limit)
