"""Ranking of items by clicks inside each event-time window.

The counts are a partially aggregated ``groupBy(window, item)``; the ranking
partitions only the per-window counts, one row per distinct item, so no raw
click crosses the second shuffle. With a cut ``n``, Spark inserts a
``WindowGroupLimit`` before and after that shuffle, keeping at most ``n``
rows per window and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import window_counts
from eventide.session import new_work_dir


def rank_counts(counts: DataFrame, group: Sequence[str], item: str, value: str = "clicks",
                n: int | None = None, nulls_last: bool = False) -> DataFrame:
    """Add ``rank`` (1, 2, ... without ties) by ``value`` descending, then ``item``
    ascending by code point, within each ``group``; keep ranks ``<= n`` if given."""
    item_order = F.asc_nulls_last(item) if nulls_last else F.asc(item)
    order = Window.partitionBy(*group).orderBy(F.desc(value), item_order)
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= n) if n is not None else ranked


def rank_in_window(df: DataFrame, item: str, size: int | str, slide: int | str | None = None,
                   n: int | None = None) -> DataFrame:
    """Items ranked by clicks per window: ``window_start, window_end, rank, item, clicks``.

    ``n=None`` gives the whole ranking; ``n=3`` the top three.
    """
    counts = window_counts(df, [item], size, slide)
    ranked = rank_counts(counts, ["window_start"], item, n=n)
    return ranked.select("window_start", "window_end", "rank", item, "clicks")


def numbered(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ...) of each row by ``order`` within its ``group``, however large that is.

    ``weight`` also adds ``before``, the sum of that column over the positions before. Rows are dealt
    out by ranges of the whole order, so a group may span many tasks; each task numbers its own
    rows and adds what lies in the ranges before. Only one row per task and group is gathered for that.
    The dealt rows are stored, because drawing the ranges anew could cut them differently.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*[F.col(c) for c in group], *order).withColumn("_part", F.spark_partition_id())
    path = new_work_dir(spark, "numbered")
    dealt.write.parquet(path)
    parts = spark.read.schema(dealt.schema).parquet(path)
    amount = F.sum(weight) if weight else F.lit(0)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_rows"), amount.alias("_amount")).select(
        "_part", *group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_before"))
    inside = Window.partitionBy("_part", *group).orderBy(*order)
    own = parts.withColumn("_place", F.row_number().over(inside))
    if weight:
        own = own.withColumn("_own", F.coalesce(
            F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = own.join(offsets, ["_part", *group]).withColumn("position", F.col("_rows_before") + F.col("_place"))
    if weight:
        placed = placed.withColumn("before", F.col("_amount_before") + F.col("_own"))
    return placed.drop("_part", "_place", "_own", "_rows_before", "_amount_before")
