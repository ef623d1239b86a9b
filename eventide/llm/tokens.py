"""Token counts of whole texts under a sentencepiece model, without shuffling words.

No piece of the vocabulary continues past a space, so a text's count is the sum
of the counts of its words, each taken with the spaces before it. The counts of
the corpus's most frequent words are broadcast in a table of fixed size; each
Python worker encodes any other word once and remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

FREQUENT = 10_000        # words in the broadcast table
TRACKED = 100_000        # words each task keeps an eye on to find them
LONGEST = 64             # characters of a word worth remembering
REMEMBERED = 500_000     # words a worker remembers before it starts afresh

SPACED = re.compile(" *[^ ]+| +")


class TokenCounter:
    """Counts tokens word by word; ``known`` holds the counts of words met before."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.frequent = frequent or {}
        self.known = dict(self.frequent)

    def of_word(self, word: str) -> int:
        """Tokens of a word with its leading spaces, counted behind a letter that is one token."""
        count = self.known.get(word)
        if count is None:
            count = len(self.processor.encode("a" + word)) - 1
            if len(word) <= LONGEST:
                if len(self.known) >= REMEMBERED:
                    self.known = dict(self.frequent)
                self.known[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        # The model writes a space as U+2581, so the two are the same to it.
        return sum(map(self.of_word, SPACED.findall(" " + text.replace("▁", " "))))


def frequent_words(docs: DataFrame, size: int = FREQUENT, tracked: int = TRACKED) -> list[str]:
    """About the ``size`` most frequent words of all documents, from mergeable summaries."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(
        (F.col("word") != "") & (F.char_length("word") < LONGEST))
    found = words.agg(F.expr(f"approx_top_k(word, {size}, {tracked})").alias("top")).first()["top"]
    return [row["item"] for row in found or []]


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens. The model file is read on
    the driver and sent to the workers.
    """
    model = Path(model_path).read_bytes()
    counter = TokenCounter(model)
    frequent = {f" {word}": counter.of_word(f" {word}") for word in frequent_words(docs)}
    shipped = docs.sparkSession.sparkContext.broadcast((model, frequent))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = TokenCounter(*shipped.value)
        for texts in batches:
            yield pd.Series([own.of_text(t) for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
