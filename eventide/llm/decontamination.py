"""Find benchmark passages in training documents by winnowing.

A passage is a window of ``WINDOW`` words of a benchmark item. From the hashes of
its shorter runs of ``RUN`` words only the smallest is kept, so neighbouring windows mostly
share one fingerprint. A document window equals a benchmark window only if their
smallest hashes are equal too, so looking up the few smallest hashes of a document
misses no shared passage. Where one is found, the windows around it are
hashed whole and joined with those of the benchmark.

The benchmark reaches the workers as a bitmap of fixed size, which lets a document
window through that may be in the benchmark. The join then settles which are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.tables import broadcast_if_few, stored
from eventide.llm.words import mixed

WINDOW = 10
RUN = 5              # words of a fingerprinted run; shared spans of WINDOW words hold WINDOW - RUN + 1 of them
SLOTS = 1 << 26      # bits of the bitmap: 8 MB
BITMAP_BITS = 32_768  # bits that one row of Spark's bitmap functions holds
FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Letters, digits and everything beyond ASCII belong to words, A to Z in lower case.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def word_hashes(text: str | None) -> np.ndarray:
    found = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def runs_at(words: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at ``starts``."""
    total = np.full(1, length, np.uint64)
    for i in range(length):
        total = total * FACTOR + words[i:len(words) - length + 1 + i][starts]
    return mixed(total)


def smallest(words: np.ndarray) -> np.ndarray:
    """For each window of the text, the smallest hash of its runs. There is at least one window."""
    runs = runs_at(words, slice(None), RUN)
    windows = len(words) - WINDOW + 1
    least = runs[:windows]
    for i in range(1, WINDOW - RUN + 1):
        least = np.minimum(least, runs[i:i + windows])
    return least


def item_windows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The distinct windows of an item and their fingerprints. An item shorter than a window is one
    window and its own fingerprint; one without words has none."""
    for texts in batches:
        rows = []
        for text in texts:
            words = word_hashes(text)
            if len(words) >= WINDOW:
                windows, prints = np.unique(runs_at(words, slice(None), WINDOW)), np.unique(smallest(words))
            else:
                windows = prints = runs_at(words, slice(None), len(words)) if len(words) else words
            rows.append((len(words), windows.view(np.int64), prints.view(np.int64)))
        yield pd.DataFrame(rows, columns=["n_words", "windows", "prints"])


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The slots that the column ``hash`` occupies, one bit each. At most ``SLOTS`` bits reach the driver."""
    slot = F.pmod("hash", F.lit(SLOTS)) + 1
    parts = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    out = np.zeros(SLOTS // 8, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * BITMAP_BITS // 8
        out[start:start + BITMAP_BITS // 8] = np.frombuffer(part["bits"], np.uint8)
    return out


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    # pmod of the signed value by a power of two is its low bits.
    slot = hashes & np.uint64(SLOTS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def candidates(words: np.ndarray, bits: np.ndarray, short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the document windows that may be in the benchmark. ``short`` lists the
    lengths of items that are shorter than a window."""
    found = []
    for length in short:
        if len(words) >= length:
            hashes = runs_at(words, slice(None), length)
            at = np.flatnonzero(in_bitmap(bits, hashes))
            found.append((at, at + length, hashes[at]))
    if len(words) >= WINDOW:
        least = smallest(words)
        begins = np.flatnonzero(np.append(True, least[1:] != least[:-1]))  # windows in a row share a fingerprint
        known = in_bitmap(bits, least[begins])
        at = np.flatnonzero(np.repeat(known, np.diff(np.append(begins, len(least)))))
        hashes = runs_at(words, at, WINDOW)
        sure = in_bitmap(bits, hashes)
        found.append((at[sure], at[sure] + WINDOW, hashes[sure]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends, hashes = map(np.concatenate, zip(*found))
    return starts, ends, hashes.view(np.int64)


def looked_up(docs: DataFrame, bits: np.ndarray, short: list[int]) -> Callable[[str], Column]:
    """A column function giving a text's number of words and its windows that may be in the benchmark."""
    shipped = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, windows array<long>")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = map(word_hashes, texts)
            yield pd.DataFrame([(len(w), *candidates(w, shipped.value, short)) for w in words],
                               columns=["n_words", "starts", "ends", "windows"])

    return look


def merged_spans(hits: DataFrame) -> DataFrame:
    """``row, spans``: the overlapping and touching spans of each row of ``hits`` (row, start, end) as one."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    parts = hits.withColumn("begins", begins).withColumn("part", F.sum("begins").over(in_order))
    spans = parts.groupBy("row", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def items_of(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """``row, items``: the ids of the items whose windows occur in each row of ``hits`` (row, window).

    Rows with the same windows have the same items, which are gathered once for all of them. So
    a passage of many items in many documents doesn't meet itself document by document.
    """
    held = stored(hits.groupBy("row").agg(F.sort_array(F.collect_set("window")).alias("held"))
                  .withColumn("key", F.xxhash64("held")), "benchmark-held")
    sets = held.groupBy("key").agg(F.first("held").alias("held"))
    items = (sets.select("key", F.explode("held").alias("window")).join(windows, "window")
             .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return held.select("row", "key").join(items, "key").select("row", "items")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where each document repeats passages of the benchmark.

    Reads ``doc_id, text`` and ``item_id, text``. Returns for each row of ``docs``
    its ``doc_id``, ``n_words``, ``spans`` (``start`` and ``end`` of the repeated words,
    counted from 0, end not included) and ``items`` (ids of the repeated items as
    sorted strings). Both lists are empty for clean documents.

    A repeated passage is any run of ``WINDOW`` words of an item, or a whole shorter item.
    Null and wordless texts hold nothing and are found nowhere. Repeated documents
    are judged row by row; repeated items count once. An item without id marks the words it
    shares, but is not listed.
    """
    split = F.pandas_udf(item_windows, "n_words int, windows array<long>, prints array<long>")
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), split("text").alias("found"))
                   .select("item_id", "found.*"), "benchmark-items")
    windows = stored(items.select("item_id", F.explode("windows").alias("window")).distinct(), "benchmark-windows")
    bits = bitmap_of(items.select(F.explode(F.concat("windows", "prints")).alias("hash")))
    short = [r[0] for r in items.where(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect()]

    look = looked_up(docs, bits, short)
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", look("text").alias("found"))
                   .select("row", "doc_id", "found.*"), "benchmark-candidates")
    matched = found.select("row", F.explode(F.arrays_zip("starts", "ends", "windows")).alias("w")).select(
        "row", F.col("w.starts").alias("start"), F.col("w.ends").alias("end"), F.col("w.windows").alias("window"))
    hits = stored(matched.join(broadcast_if_few(windows.select("window").distinct()), "window"), "benchmark-hits")
    result = found.select("row", "doc_id", "n_words").join(merged_spans(hits), "row", "left").join(
        items_of(hits, windows), "row", "left")
    none = F.array()
    return result.select("doc_id", "n_words", F.coalesce("spans", none.cast("array<struct<start:int,end:int>>")).alias("spans"),
                         F.coalesce("items", none.cast("array<string>")).alias("items"))
