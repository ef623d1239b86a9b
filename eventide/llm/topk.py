"""Exact top-k search by inner product over integer vectors.

For a block of queries, every vector is scored in each of a few passes. A pass
only counts how many scores fall into each of ``BINS`` ranges per query; the range
that holds the k-th highest score is divided again in the next pass, until it is a
single score. A last pass returns the vectors at or above it, and ties at that
score go to the smaller ids. No pass moves more than a histogram or k rows per
query and task. Scores are exact over the whole range of 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.hard_negatives import inner_products, matrix
from eventide.llm.tables import stored
from eventide.session import new_work_dir

BIN_BITS = 8
BINS = 1 << BIN_BITS
QUERY_BLOCK = 4096    # queries per block, about
SCORED_AT_ONCE = 512  # vectors scored together in a task
RESULT = "query_id long, rank int, vec_id long, score long"


def quantised(vector: Column, scale: float = 64.0) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def scored(batches: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray):
    """Scores of all queries for a few vectors at a time, and which of them are with another vector."""
    for batch in batches:
        for start in range(0, len(batch), SCORED_AT_ONCE):
            part = batch.iloc[start:start + SCORED_AT_ONCE]
            vec_ids = part["vec_id"].to_numpy()
            yield vec_ids, inner_products(queries, matrix(part["vector"], queries.shape[1])), ids[:, None] != vec_ids


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (integers); rows with a null in
    either take no part. ``is_query`` selects the queries. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; with fewer than ``k`` other vectors,
    all of them. Rows that repeat an id are vectors of their own, but never partners of
    their own id. A score beyond 64 bits raises an ``OverflowError`` in its task. Queries
    are taken in blocks of bounded size.
    """
    vectors = stored(vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    queries = vectors.where(is_query)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = vectors.agg(F.max(F.size("vector")), F.max(norm), F.sum(is_query.cast("long"))).first()
    width, longest, count = (value or 0 for value in facts)
    path = new_work_dir(vectors.sparkSession, "top-k")
    blocks = max(1, -(-count // QUERY_BLOCK))
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_pandas()
        found = search_block(vectors, own["vec_id"].to_numpy(np.int64), matrix(own["vector"], width), longest, k)
        found.write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(RESULT).parquet(path)


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    lowest = kth_scores(vectors, ids, queries, longest, k)
    shipped = vectors.sparkSession.sparkContext.broadcast((ids, queries, lowest))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, lowest = shipped.value
        kept = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        for vec_ids, scores, others in scored(batches, ids, queries):
            query, place = np.nonzero((scores >= lowest[:, None]) & others)
            kept = pd.concat([kept, pd.DataFrame({"query_id": ids[query], "vec_id": vec_ids[place],
                                                  "score": scores[query, place]})])
            kept = kept.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)
        yield kept

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (vectors.mapInPandas(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> np.ndarray:
    """The k-th highest score of each query, or a bound below all scores if there are fewer.

    ``longest`` is the highest squared length of a vector.
    """
    bounds = np.sqrt((queries.astype(float) ** 2).sum(1) * longest) * (1 + 1e-9) + 1
    low = np.array([-min(int(bound), 1 << 63) for bound in bounds], np.int64)
    width = 1 - 2 * int(low.min(initial=0))
    shift = max(0, width.bit_length() - BIN_BITS)
    wanted = np.full(len(ids), k)
    while len(ids):
        counts = histograms(vectors, ids, queries, low, width, shift, k)
        above = np.cumsum(counts[:, ::-1], axis=1)
        reached = above >= wanted[:, None]
        back = np.where(reached.any(1), reached.argmax(1), BINS - 1)
        wanted = wanted - np.where(back > 0, above[np.arange(len(ids)), back - 1], 0)
        low = low + ((BINS - 1 - back).astype(np.uint64) << np.uint64(shift)).view(np.int64)
        if shift == 0:
            break
        width, shift = 1 << shift, max(0, shift - BIN_BITS)
    return low


def histograms(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, width: int,
               shift: int, k: int) -> np.ndarray:
    """Scores per query in each range of ``2**shift``, from ``low`` to below ``low + width``, complete down
    to the k-th highest."""
    shipped = vectors.sparkSession.sparkContext.broadcast((ids, queries, low))
    last = np.uint64(min(width, 1 << 64) - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, low = shipped.value
        total = np.zeros((len(ids), BINS), np.int64)
        for _, scores, others in scored(batches, ids, queries):
            # Unsigned distances are right over the whole range, and vast for scores below `low`.
            distance = (scores - low[:, None]).view(np.uint64)
            query, column = np.nonzero((distance <= last) & others)
            flat = query * BINS + (distance[query, column] >> np.uint64(shift)).astype(np.int64)
            total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        # The overall k-th highest score is no lower than this task's own.
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (above < k))
        yield pd.DataFrame({"query": query, "bin": place, "n": total[query, place]})

    sums = (vectors.mapInPandas(count, "query long, bin long, n long")
            .groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    out = np.zeros((len(ids), BINS), np.int64)
    out[sums["query"], sums["bin"]] = sums["n"]
    return out
