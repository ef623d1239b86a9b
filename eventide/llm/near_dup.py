"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word runs. For each document the
smallest value under each of ``SIGNED`` hash functions is found; bands of ``ROWS``
minima propose candidates, and the low two bits of the minima, packed
into a few longs, estimate each candidate's similarity by counting equal
groups of bits. A second row of bits tells which of ``SLOTS`` slots hold an odd
number of the document's runs. Slots in which two documents differ each
hide at least one run that only one of them has, which rules pairs out with
certainty. Only pairs that pass both are compared on their full sets.

Large groups of copies stay cheap: equal sets are represented by one document,
a document is first compared only with the most similar of the documents that
lead its buckets, and later comparisons leave out pairs that are already
connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.components import components
from eventide.llm.tables import broadcast_if_few, stored
from eventide.llm.words import mixed, shingles

WIDTH = 5
SIMILARITY = (75, 100)  # intersection : union of linked documents, at least
BANDS, ROWS = 40, 5     # a pair at 0.75 shares no band once in 50,000 cases
KEPT_BITS = 2
SIGNED = 512            # minima in the signature: 16 longs of 32 groups of 2 bits
MARGIN = 0.105          # four and a half standard errors of the estimate at 0.75
SLOTS = 1024            # slots whose odd counts are kept: 16 longs

REMEMBERED = 4_000_000  # five-word runs that a worker keeps while it compares pairs

_draw = np.random.default_rng(20_011)
FACTORS = (_draw.integers(0, 1 << 31, SIGNED, np.uint32) << np.uint32(1) | np.uint32(1))[:, None]
SHIFTS = _draw.integers(0, 1 << 32, SIGNED, np.uint32)[:, None]
SKETCH = "doc_id long, n_shingles long, set_key long, signature array<long>, odd array<long>, bands array<long>"


def minima(runs: np.ndarray) -> np.ndarray:
    """The smallest value of the runs under each hash function."""
    low = np.full(SIGNED, 0xFFFFFFFF, np.uint32)
    short = runs.astype(np.uint32)
    for start in range(0, len(short), 512):
        low = np.minimum(low, (short[start:start + 512] * FACTORS + SHIFTS).min(1))
    return low


def signature(low: np.ndarray) -> np.ndarray:
    """The low two bits of each minimum, 32 to a long."""
    bits = mixed(low.astype(np.uint64)) & np.uint64((1 << KEPT_BITS) - 1)
    places = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(bits.reshape(-1, len(places)) << places, axis=1).view(np.int64)


def odd_slots(runs: np.ndarray) -> np.ndarray:
    """One bit for each slot: whether it holds an odd number of the runs."""
    counts = np.bincount((runs % np.uint64(SLOTS)).astype(np.intp), minlength=SLOTS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in low[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ row)
    return keys.view(np.int64)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            runs = shingles(text, WIDTH)
            if len(runs):
                low = minima(runs)
                key = np.uint64(xxh3_64_intdigest(runs.tobytes())).astype(np.int64)
                rows.append((doc_id, len(runs), key, signature(low), odd_slots(runs), band_keys(low)))
            else:
                rows.append((doc_id, 0, None, None, None, None))
        columns = ["doc_id", "n_shingles", "set_key", "signature", "odd", "bands"]
        yield pd.DataFrame(rows, columns=columns).astype({"set_key": "Int64"})


def estimate(left: Column, right: Column) -> Column:
    """Similarity estimated from two signatures: the share of equal two-bit groups, less the one in
    four that agree by chance."""
    def differing(pair: Column) -> Column:
        folded = pair.bitwiseOR(F.shiftrightunsigned(pair, 1))
        return F.bit_count(folded.bitwiseAND(F.lit(0x5555555555555555)))

    unequal = sum((differing(left[i].bitwiseXOR(right[i])) for i in range(SIGNED * KEPT_BITS // 64)), F.lit(0))
    chance = 2.0 ** -KEPT_BITS
    return ((1 - unequal / SIGNED) - chance) / (1 - chance)


def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose full sets are similar enough. Sets are kept for pairs to come, up to
    ``REMEMBERED`` runs in all."""
    enough, whole = SIMILARITY
    known: dict[int, np.ndarray] = {}
    held = 0

    def runs_of(doc_id: int, text: str) -> np.ndarray:
        nonlocal held
        if doc_id not in known:
            if held > REMEMBERED:
                known.clear()
                held = 0
            known[doc_id] = shingles(text, WIDTH)
            held += len(known[doc_id])
        return known[doc_id]

    for batch in batches:
        keep = []
        for a, b, left, right in zip(batch["a"], batch["b"], batch["a_text"], batch["b_text"]):
            one, other = runs_of(a, left), runs_of(b, right)
            common = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(whole * common >= enough * (len(one) + len(other) - common))
        yield batch.loc[keep, ["a", "b"]]


def confirmed(pairs: DataFrame, docs: DataFrame, job: str) -> DataFrame:
    """Those of the candidate pairs ``(a, b)`` that are linked by their full texts."""
    pairs = stored(pairs, f"{job}-candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(broadcast_if_few(involved), "doc_id", "left_semi"), f"{job}-texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_text", "b_text")
    return stored(both.sortWithinPartitions("a").mapInPandas(linked, "a long, b long"), f"{job}-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents linked by near-equal text.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``n_shingles`` (distinct five-word runs), ``component_id`` (the smallest id
    it is connected to, itself included) and ``kept`` (it has that id). Null and
    wordless texts are linked with nothing. Rows without an id are left out;
    rows that repeat an id count as one document with the texts of all of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketches = stored(docs.mapInPandas(sketch, SKETCH), "near-dup-sketches")
    worded = sketches.where("set_key IS NOT NULL")
    classes = stored(worded.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id")), "near-dup-classes")
    first = classes.select(F.col("first_id").alias("doc_id")).distinct()
    heads = worded.join(broadcast_if_few(first), "doc_id", "left_semi")

    members = heads.select("doc_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(buckets, "band"), "near-dup-buckets")
    signatures = stored(heads.select("doc_id", "n_shingles", "signature", "odd").join(
        broadcast_if_few(shared.select("doc_id").distinct()), "doc_id", "left_semi"), "near-dup-signatures")

    led = led_by_most_similar(shared, signatures)
    first_links = confirmed(led, docs, "near-dup-led")
    rest = unconnected_pairs(shared, signatures, components(first_links))
    links = first_links.unionByName(confirmed(rest, docs, "near-dup-rest"))
    same_id = worded.join(classes, ["set_key", "n_shingles"]).where("doc_id != first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    roots = components(links.unionByName(same_id))
    counted = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    root = F.coalesce("root", "doc_id")
    return counted.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", root.alias("component_id"), (root == F.col("doc_id")).alias("kept"))


def fewest_unshared() -> Column:
    """The least number of runs that only one document of a pair can have, by sizes and odd slots."""
    differing = sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(SLOTS // 64)),
                    F.lit(0))
    return F.greatest(F.abs(F.col("n_shingles") - F.col("other_n_shingles")), differing)


def close_enough() -> Column:
    """Whether a pair may be linked, by what its sets can share at most and by its signatures. The
    columns of the second document begin with ``other_``."""
    enough, whole = SIMILARITY
    both, unshared = F.col("n_shingles") + F.col("other_n_shingles"), fewest_unshared()
    return ((both - unshared) * whole >= (both + unshared) * enough) & (
        estimate(F.col("signature"), F.col("other_signature")) >= enough / whole - MARGIN)


def as_other(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns])


def led_by_most_similar(shared: DataFrame, signatures: DataFrame) -> DataFrame:
    """Each document with the most similar of the leaders of its buckets.

    A bucket is led by the member that meets the most documents over all bands. Among
    many copies of one text that is the one nearest to the original, which most
    of them resemble more than they resemble each other.
    """
    reach = shared.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    first = F.max(F.struct("reach", -F.col("doc_id"))).alias("first")
    leaders = shared.join(reach, "doc_id").groupBy("band").agg(first).select(
        "band", (-F.col("first.col2")).alias("leader"))
    pairs = shared.join(leaders, "band").where("doc_id != leader").select("doc_id", "leader").distinct()
    both = pairs.join(signatures, "doc_id").join(
        as_other(signatures), F.col("leader") == F.col("other_doc_id")).where(close_enough())
    similar = estimate(F.col("signature"), F.col("other_signature"))
    best = F.max(F.struct(similar, -F.col("leader"))).alias("best")
    return both.groupBy("doc_id").agg(best).select(
        (-F.col("best.col2")).alias("a"), F.col("doc_id").alias("b"))


def unconnected_pairs(shared: DataFrame, signatures: DataFrame, roots: DataFrame) -> DataFrame:
    """The similar pairs within a bucket that the first links leave in different components.

    In each bucket the members outside its largest component are compared with
    all members of other components; no pair lies wholly inside that largest one.
    """
    placed = shared.select("band", "doc_id").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    parts = placed.groupBy("band", "root").count().groupBy("band").agg(
        F.max(F.struct("count", "root")).alias("largest"), F.count("*").alias("parts"))
    open_buckets = stored(placed.join(parts.where("parts > 1").select("band", F.col("largest.root").alias("main")),
                                      "band"), "near-dup-open")
    split = stored(open_buckets.join(signatures, "doc_id"), "near-dup-split")
    apart = (F.col("root") != F.col("other_root")) & (
        (F.col("other_root") == F.col("main")) | (F.col("doc_id") < F.col("other_doc_id")))
    pairs = split.where("root != main").join(
        as_other(split), F.col("band") == F.col("other_band")).where(apart & close_enough())
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"),
                        F.greatest("doc_id", "other_doc_id").alias("b")).distinct()
