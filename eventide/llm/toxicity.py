"""Toxic text, found by two word models that compete for each document.

One Kneser-Ney model is estimated from labelled toxic documents and one from
ordinary ones. A word's weight in a model is the number of different words that
precede it, so a passage copied many times counts once. Both models back off from
the word to its first letters, which covers inflected forms, and end in counts
that they share and that come from all documents, so an expression rare in both
speaks for neither. The length-normalised difference of the two log-likelihoods,
over the whole text and over its most telling words, gives one probability.

Counts are kept per word and per opening. Those shared by both models are needed only
for what occurs in labelled text: for all else they divide out of the comparison,
so the models are as large as the labelled vocabulary, whatever the corpus holds.

The labelled vocabulary is numbered first, so that a pair of neighbouring words is shuffled as one number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.tables import labelled, stored

OPENINGS = (None, 7, 4)   # the word and its first letters, from specific to general
LEVELS = range(len(OPENINGS))
DISCOUNT = 1.5
TELLING = (1, 3)          # the most telling words that are looked at by themselves
REJECT_FROM = 0.3
REMEMBERED = 200_000      # words that a task keeps at hand; each takes some 150 bytes
KIND_BITS, OTHER_BITS = 2, 31

#: ASCII punctuation separates words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


def hashes(word: bytes) -> tuple[int, ...]:
    """64-bit hashes of a word and of its openings."""
    letters = word.decode("utf-8", "replace")
    return tuple(xxh64_intdigest(letters[:n].encode()) for n in OPENINGS)


def hash_table(found: list[bytes]) -> np.ndarray:
    """The hashes of many words, one row per level."""
    flat = np.fromiter(chain.from_iterable(map(hashes, found)), np.uint64, len(found) * len(OPENINGS))
    return flat.view(np.int64).reshape(-1, len(OPENINGS)).T


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the wanted hashes stand in the sorted keys. Those that are missing get the place after
    the last."""
    at = np.searchsorted(keys, wanted)
    there = at < len(keys)
    there[there] = keys[at[there]] == wanted[there]
    return np.where(there, at, len(keys))


@dataclass
class ToxicityModel:
    """Per level: the sorted hashes of what occurs in labelled text, and how much likelier each is in
    toxic text, as a logarithm. One more entry tells what is added to the gain of the next level
    where a word is missing."""

    keys: list[np.ndarray]
    gains: list[np.ndarray]
    weights: np.ndarray
    known: dict[bytes, float] = field(default_factory=dict)

    def gains_of(self, found: list[bytes]) -> np.ndarray:
        """How much likelier each word is in toxic text, from the most specific level that has it."""
        table, gain = hash_table(found), np.zeros(len(found))
        for level in reversed(LEVELS):
            at = places(self.keys[level], table[level])
            gain = self.gains[level][at] + np.where(at == len(self.keys[level]), gain, 0)
        return gain

    def remember(self, found: set[bytes]) -> None:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = [word for word in found if word not in self.known]
        self.known.update(zip(new, self.gains_of(new).tolist()))

    def features(self, text: str | None) -> list[float]:
        """The average gain over the text and over its most telling words; zeros without words."""
        found = words(text)
        if not found:
            return [1.0] + [0.0] * (1 + len(TELLING))
        self.remember(set(found))
        gains = np.fromiter(map(self.known.__getitem__, found), float, len(found))
        most = max(TELLING)
        top = np.sort(gains if len(gains) <= most else np.partition(gains, -most)[-most:])
        return [1.0, float(gains.mean())] + [float(top[-n:].sum() / n) for n in TELLING]

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.features(text), -30, 30))))


def word_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is to be known of each ``word``, as hashes: by ``kind`` 0 and 1, the ``other`` words that precede it
    in ordinary and in toxic text, and by the kinds after these, its openings where they are shorter."""
    numbers: dict[bytes, int] = {}
    for batch in batches:
        if not numbers or len(numbers) > REMEMBERED:
            numbers = defaultdict(count(1).__next__)
            table = np.zeros((len(OPENINGS), 1), np.int64)  # zero stands before a text's first word
        for label, texts in batch.groupby("label")["text"]:
            pairs = []
            for text in texts:
                at = np.array([numbers[word] for word in words(text)], np.int64)
                pairs.append(np.append(0, at)[:-1] << 32 | at)
            pairs = np.unique(np.concatenate(pairs))
            new = hash_table(list(islice(numbers, table.shape[1] - 1, None)))
            table = np.concatenate([table, new], axis=1)
            rows = [(table[0][pairs & 0xFFFFFFFF], table[0][pairs >> 32], label)]
            for level in LEVELS[1:]:
                shorter = new[level] != new[0]
                rows.append((new[0][shorter], new[level][shorter], 1 + level))
            yield pd.concat([pd.DataFrame({"word": word, "other": other, "kind": kind}) for word, other, kind in rows])


def names_of(labelled_texts: DataFrame) -> np.ndarray:
    """The sorted hashes of all words and openings of the texts. A hash's place is its number."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            new = set().union(*map(words, batch["text"])) - seen
            yield pd.DataFrame({"name": np.unique(hash_table(list(new)))})
            seen = new if len(seen) > REMEMBERED else seen | new

    names = labelled_texts.select("text").mapInPandas(found, "name long").distinct().toArrow()
    return np.sort(names["name"].to_numpy())


def numbered_pairs(known: DataFrame, names: Broadcast) -> DataFrame:
    """What ``word_pairs`` finds, each row as one number made of the numbers of its two hashes and its kind."""
    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in word_pairs(batches):
            word, other = (places(names.value, table[c].to_numpy()) for c in ("word", "other"))
            yield pd.DataFrame({"pair": (word << OTHER_BITS | other) << KIND_BITS | table["kind"].to_numpy()})

    return known.select("label", "text").mapInPandas(numbered, "pair long")


def counted_words(known: DataFrame) -> pd.DataFrame:
    """A row per word of the labelled texts: its hashes, and how many different words precede it in
    ``toxic`` and in ``ordinary`` text."""
    names = names_of(known)
    shipped = known.sparkSession.sparkContext.broadcast(names)
    pair = F.col("pair")
    pairs = numbered_pairs(known, shipped).distinct().select(
        F.shiftright(pair, OTHER_BITS + KIND_BITS).cast("int").alias("word"),
        F.shiftright(pair, KIND_BITS).bitwiseAND(F.lit((1 << OTHER_BITS) - 1)).cast("int").alias("other"),
        pair.bitwiseAND(F.lit((1 << KIND_BITS) - 1)).alias("kind"))
    kind, word = F.col("kind"), F.col("word")
    openings = [F.coalesce(F.max(F.when(kind == 1 + level, F.col("other"))), word).alias(level_name(level))
                for level in LEVELS[1:]]
    vocabulary = pairs.groupBy("word").agg(
        F.count_if(kind == 1).alias("toxic"), F.count_if(kind == 0).alias("ordinary"), *openings
    ).withColumnRenamed("word", level_name(0)).toArrow().to_pandas()
    shipped.destroy()
    return vocabulary.assign(**{level_name(i): names[vocabulary[level_name(i)].to_numpy(np.int64)] for i in LEVELS})


def level_name(level: int) -> str:
    return f"level_{level}"


def shared_counts(docs: DataFrame, keys: list[np.ndarray]) -> list[np.ndarray]:
    """Per level, how many words of all documents have each key, and how many have none of them."""
    shipped = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = [np.zeros(len(k) + 1, np.int64) for k in shipped.value], {}

        def settle() -> None:
            n = np.fromiter(counts.values(), np.int64, len(counts))
            for total, own, wanted in zip(totals, shipped.value, hash_table(list(counts))):
                np.add.at(total, places(own, wanted), n)
            counts.clear()

        for batch in batches:
            for text in batch["text"]:
                for word in words(text):
                    counts[word] = counts.get(word, 0) + 1
            if len(counts) > REMEMBERED:
                settle()
        settle()
        for level, total in enumerate(totals):
            at = np.flatnonzero(total)
            yield pd.DataFrame({"level": level, "place": at, "n": total[at]})

    rows = (docs.select("text").mapInPandas(count, "level int, place long, n long")
            .groupBy("level", "place").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    shipped.destroy()
    out = [np.zeros(len(k) + 1) for k in keys]
    for level, own in rows.groupby("level"):
        out[level][own["place"]] = own["n"]
    return out


def estimated(docs: DataFrame, vocabulary: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys and gains of a model. ``vocabulary`` has a row per labelled word: its hashes, and how
    many different words precede it in ``toxic`` and in ``ordinary`` text.

    A word's probability in a class is interpolated from the most general level up.
    """
    keys, members = zip(*[np.unique(vocabulary[level_name(i)].to_numpy(np.int64), return_inverse=True) for i in LEVELS])
    shared = shared_counts(docs, list(keys))
    gains, general = [], {"toxic": 1.0, "ordinary": 1.0}
    for level in reversed(LEVELS):
        within = shared[level].sum()
        if level < LEVELS[-1]:
            above = np.zeros(len(keys[level]), np.int64)
            above[members[level]] = members[level + 1]
            within = shared[level + 1][above]
            general = {kind: values[above] for kind, values in general.items()}
        spare = {}
        for kind in general:
            n = np.bincount(members[level], vocabulary[kind], len(keys[level]))
            total = n.sum() or 1.0
            spare[kind] = (np.minimum(n, DISCOUNT).sum() or 1.0) / total
            general[kind] = np.maximum(n - DISCOUNT, 0) / total + spare[kind] * shared[level][:-1] / within * general[kind]
        gains.insert(0, np.log(np.append(general["toxic"] / general["ordinary"], spare["toxic"] / spare["ordinary"])))
    return list(keys), gains


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Estimate the models from every document labelled in ``labels.toxic`` (0 or 1), and
    the shared word counts from all documents.

    A fifth of the labelled documents is kept aside to weigh the features. Only
    the counts of labelled words reach the driver.
    """
    known = labelled(docs, labels, "toxic")
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(5)) == 0
    keys, gains = estimated(docs, counted_words(known.where(~aside)))
    return calibrated(ToxicityModel(keys, gains, np.array([-4.0, 0.0, 0.0, 1.0])), known.where(aside))


def calibrated(model: ToxicityModel, held: DataFrame) -> ToxicityModel:
    """Weigh the features by logistic regression on documents whose words were not counted."""
    shipped = held.sparkSession.sparkContext.broadcast(model)
    names = [f"x{i}" for i in range(len(model.weights))]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([shipped.value.features(t) for t in batch["text"]]).reshape(-1, len(names))
            yield pd.DataFrame(rows, columns=names).assign(label=batch["label"].to_numpy())

    rows = stored(held.select("label", "text").mapInPandas(
        measure, ", ".join(f"{n} double" for n in names) + ", label int"), "toxicity-features")
    shipped.destroy()
    if rows.select("label").distinct().limit(2).count() < 2:
        return model
    weights = np.zeros(len(names))
    for _ in range(25):  # Newton's method, held back a little by a ridge
        slope, curve = slopes(rows, names, weights)
        step = np.linalg.solve(curve + 0.1 * np.eye(len(weights)), slope - 0.1 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return replace(model, weights=weights, known={})


def slopes(rows: DataFrame, names: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the log-likelihood of ``rows``, summed by Spark."""
    fit = sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(0.0))
    p, x = F.col("p"), [F.col(n) for n in names]
    fitted = rows.withColumn("p", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), fit)))))
    sums = np.array(fitted.agg(*[F.sum(a * (F.col("label") - p)) for a in x],
                               *[F.sum(a * b * p * (1 - p)) for a in x for b in x]).first(), float)
    return sums[:len(x)], sums[len(x):].reshape(len(x), len(x))


def scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function giving each whole text's probability (0 to 1) of being toxic. Null and
    wordless texts get the probability of a text that favours neither model."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shipped.value.probability(t) for t in texts], dtype="float64")

    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_FROM) -> DataFrame:
    """The documents scored below ``threshold``, with all their columns."""
    return docs.where(scorer(docs, model)(F.col("text")) < threshold)
