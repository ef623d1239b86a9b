"""Hard negatives for contrastive training: other-label vectors that score just below a positive.

Candidates are stored in blocks along a Hilbert curve, so that a block holds vectors
that lie close together, and each block is described by the range of its values in
every dimension. Interval arithmetic on these ranges bounds the scores that an anchor can
reach in a block. Only blocks whose bounds meet one of the score windows asked for are
read; all others are skipped as whole folders.

Anchors are taken along the same curve in batches of bounded size. There are at most
``MOST_BLOCKS`` blocks, so their ranges always fit on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.session import new_work_dir

BLOCK_ROWS = 1024      # vectors in a block, more where that would take over MOST_BLOCKS blocks
MOST_BLOCKS = 4096
ANCHOR_ROWS = 2048     # anchors searched for at once, about
SCORED_AT_ONCE = 512   # vectors scored together in a task
CURVE_BITS = 4         # cells of the curve per dimension, as a power of two
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on a Hilbert curve, as bit strings that sort along it.

    ``cells`` has a row per point with its coordinates, each of ``bits`` bits. The curve
    enters every half-size cube turned or mirrored, so coordinates are turned back
    from the largest cubes to the smallest before their Gray code is undone.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    places = np.stack([axis >> bit & 1 for bit in range(bits - 1, -1, -1) for axis in x], axis=1)
    return np.packbits(places.astype(np.uint8), axis=1)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, as long as each fits a 64-bit integer."""
    a, b = left.astype(float), right.astype(float)
    rough = a @ b.T
    if np.sqrt((a ** 2).sum(1).max(initial=0)) * np.sqrt((b ** 2).sum(1).max(initial=0)) < 2.0 ** 53:
        return rough.astype(np.int64)
    if np.abs(rough).max(initial=0) >= 2.0 ** 63:
        raise OverflowError("an inner product exceeds 64 bits")
    return left @ right.T  # sums may wrap around on the way, but not in the end


@dataclass
class Boxes:
    """The ranges of values that a number of boxes have in each dimension, a row per box."""

    low: np.ndarray
    high: np.ndarray

    def score_bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product each vector can have with a point in each box."""
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        rounding = 1e-12 * (np.abs(vectors).astype(float) @ np.maximum(np.abs(self.low), np.abs(self.high)).T.astype(float))
        return up @ self.low.T + down @ self.high.T - rounding, up @ self.high.T + down @ self.low.T + rounding


@dataclass
class Windows:
    """Score windows of anchors: per window the anchor's place in ``vectors``, ``ids`` and ``labels``,
    the lowest and highest score, and whether the label has to be the anchor's or any other."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def meeting(self, boxes: Boxes) -> np.ndarray:
        """Which windows (rows) can be met in which boxes (columns)."""
        least, most = boxes.score_bounds(self.vectors)
        return (most[self.anchor] >= self.low[:, None]) & (least[self.anchor] <= self.high[:, None])


def dimension_ranges(vectors: DataFrame, *by: str) -> pd.DataFrame:
    """Lowest and highest value per dimension ``d``, in all or per value of ``by``."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(list(by) or np.zeros(len(batch))):
                values = matrix(rows["vector"], max(map(len, rows["vector"])))
                found = pd.DataFrame({"d": np.arange(values.shape[1]), "low": values.min(0), "high": values.max(0)})
                yield found.assign(**dict(zip(by, key if by else ())))

    schema = "d int, low long, high long" + "".join(f", {c} long" for c in by)
    return (vectors.select("vector", *by).mapInPandas(ranges, schema).groupBy("d", *by)
            .agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow().to_pandas())


def along_curve(vectors: DataFrame, ranges: pd.DataFrame) -> DataFrame:
    """Add ``place``, where each vector lies on the curve."""
    ranges = ranges.sort_values("d")
    low, high = ranges["low"].to_numpy(float), ranges["high"].to_numpy(float)
    span = np.maximum(high - low, 1)

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            share = (matrix(batch, len(low)) - low) / span
            cells = np.clip(share * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            yield pd.Series([key.tobytes() for key in curve_keys(cells)], dtype=object)

    return vectors.withColumn("place", F.pandas_udf(place, "binary")("vector"))


def in_blocks(vectors: DataFrame, rows: int, most: int, name: str) -> DataFrame:
    """Store the vectors in folders of about ``rows`` neighbours on the curve, ``most`` folders at most.
    Equal vectors are told apart by id, so that many copies don't meet in one block."""
    blocks = min(max(-(-vectors.count() // rows), 1), most)
    path = new_work_dir(vectors.sparkSession, name)
    dealt = vectors.repartitionByRange(blocks, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    numbered = dealt.withColumn("folder", F.spark_partition_id().cast("long"))
    numbered.write.partitionBy("folder").parquet(path)
    return vectors.sparkSession.read.schema(numbered.schema).parquet(path)


def best_in_windows(candidates: DataFrame, windows: Windows, k: int) -> pd.DataFrame:
    """The ``k`` highest scores in each window: ``window, vec_id, score, rank``; ties go to smaller ids."""
    shipped = candidates.sparkSession.sparkContext.broadcast(windows)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shipped.value
        kept = pd.DataFrame({"window": [], "vec_id": [], "score": []}, dtype="int64")
        for batch in batches:
            for start in range(0, len(batch), SCORED_AT_ONCE):
                part = batch.iloc[start:start + SCORED_AT_ONCE]
                found = scored(part, asked, k)
                kept = pd.concat([kept, found]).sort_values(["score", "vec_id"], ascending=[False, True])
                kept = kept.groupby("window").head(k)
        yield kept

    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "vec_id")
    return (candidates.select("vec_id", "label", "vector").mapInPandas(best, "window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toArrow().to_pandas())


def scored(part: pd.DataFrame, asked: Windows, k: int) -> pd.DataFrame:
    """The candidates of a small part that may be among the best ``k`` of a window."""
    values, vec_ids = matrix(part["vector"], asked.vectors.shape[1]), part["vec_id"].to_numpy()
    window = np.flatnonzero(asked.meeting(Boxes(values.min(0)[None], values.max(0)[None]))[:, 0])
    anchors, own = np.unique(asked.anchor[window], return_inverse=True)
    fits = (asked.labels[anchors][:, None] == part["label"].to_numpy()) == asked.same_label
    fits &= asked.ids[anchors][:, None] != vec_ids
    scores = inner_products(asked.vectors[anchors], values)[own]
    fits = fits[own] & (scores >= asked.low[window][:, None]) & (scores <= asked.high[window][:, None])
    if len(part) > k:  # what is below the part's own k-th score can't be among the best
        worst = np.iinfo(np.int64).min
        fits &= scores >= np.partition(np.where(fits, scores, worst), -k, axis=1)[:, -k:].min(1)[:, None]
    row, column = np.nonzero(fits)
    return pd.DataFrame({"window": window[row], "vec_id": vec_ids[column], "score": scores[row, column]})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score between
    ``lowest`` and ``highest`` percent of the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers); rows with a null in any
    take no part. Scores are inner products with the anchor, and ties go to smaller ids.
    Positives are other vectors of the anchor's label, negatives those of any other. Where
    fewer exist, all are returned; a positive with a negative score has no negatives.
    A score beyond 64 bits raises an error.
    """
    spark = vectors.sparkSession
    sound = stored(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        "vec_id", F.xxhash64("label").alias("label"), "vector", is_anchor.alias("is_anchor")), "vectors")
    path = new_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    ranges = dimension_ranges(sound)
    if len(ranges):
        placed = along_curve(sound, ranges)
        candidates = in_blocks(placed, BLOCK_ROWS, MOST_BLOCKS, "candidate-blocks").withColumnRenamed("folder", "block")
        anchors = in_blocks(candidates.where("is_anchor"), ANCHOR_ROWS, 1 << 30, "anchor-batches")
        zones = zone_maps(candidates, len(ranges))
        for batch in batches_of(anchors.groupBy("folder").count().orderBy("folder").collect(), ANCHOR_ROWS):
            own = anchors.where(F.col("folder").isin(batch)).toArrow().to_pandas()
            found = negatives_of(own, candidates, zones, positives, negatives, lowest, highest)
            spark.createDataFrame(found, RESULT).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def batches_of(sizes: list[tuple[int, int]], rows: int) -> list[list[int]]:
    """Neighbouring folders put together up to ``rows`` rows."""
    batches, held = [], rows
    for folder, count in sizes:
        if held + count > rows:
            batches.append([])
            held = 0
        batches[-1].append(folder)
        held += count
    return batches


def zone_maps(candidates: DataFrame, width: int) -> tuple[np.ndarray, Boxes]:
    """The numbers of all blocks and their ranges."""
    ranges = dimension_ranges(candidates, "block")
    blocks, row = np.unique(ranges["block"], return_inverse=True)
    low, high = np.zeros((len(blocks), width), np.int64), np.zeros((len(blocks), width), np.int64)
    low[row, ranges["d"]], high[row, ranges["d"]] = ranges["low"], ranges["high"]
    return blocks, Boxes(low, high)


def negatives_of(own: pd.DataFrame, candidates: DataFrame, zones: tuple[np.ndarray, Boxes], positives: int,
                 negatives: int, lowest: int, highest: int) -> pd.DataFrame:
    """The hard negatives of one batch of anchors."""
    blocks, boxes = zones
    vectors, ids, labels = matrix(own["vector"], boxes.low.shape[1]), own["vec_id"].to_numpy(), own["label"].to_numpy()
    within = lambda chosen: candidates.where(F.col("block").isin([int(b) for b in chosen]))
    ends = np.iinfo(np.int64)

    def search(chosen: np.ndarray | None, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        windows = Windows(vectors, ids, labels, anchor, low, high, same)
        return best_in_windows(within(blocks[windows.meeting(boxes).any(0)] if chosen is None else chosen), windows, k)

    # The anchors' own blocks tell how well a positive has to score at least.
    every, top = np.arange(len(own)), np.full(len(own), ends.max)
    near = search(own["block"].unique(), every, np.full(len(own), ends.min), top, True, positives)
    least = np.full(len(own), ends.min)
    last = near[near["rank"] == positives]
    least[last["window"]] = last["score"]
    best = search(None, every, least, top, True, positives)

    anchor, score = best["window"].to_numpy(), best["score"].to_numpy()
    found = search(None, anchor, *score_limits(score, lowest, highest), False, negatives)
    at = found["window"].to_numpy()
    return pd.DataFrame({"anchor_id": ids[anchor[at]], "positive_id": best["vec_id"].to_numpy()[at],
                         "rank": found["rank"], "negative_id": found["vec_id"], "positive_score": score[at],
                         "negative_score": found["score"]})


def score_limits(scores: np.ndarray, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole scores between two percentages of each score, both included."""
    low = [-(-lowest * int(s) // 100) for s in scores]
    high = [highest * int(s) // 100 for s in scores]
    return np.array(low, np.int64), np.array(high, np.int64)
