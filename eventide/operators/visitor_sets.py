"""Exact visitor sets per hour, stored as bitmaps, and unique visitors of any span of hours from them.

Every visitor gets a number once, and a set is a bitmap over these numbers, cut into
blocks of 4 KB. Sets of longer spans are unions of the stored ones, so their unique
visitors are exact and need neither the clicks nor the names again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_DAY, MS_PER_HOUR, floor_ms, ms_to_ts, ts_to_ms

#: 1970-01-01 was a Thursday, three days after the Monday that began its week.
WEEK_SHIFT = 3 * MS_PER_DAY


def store_visitor_sets(clicks: DataFrame, path: str) -> DataFrame:
    """Write the visitors of each hour of ``clicks`` (``name, ts``) below ``path`` and return the table.

    ``{path}/visitors`` numbers the names; null is a visitor of its own. ``{path}/hours`` has rows
    ``hour`` (epoch ms), ``block``, ``visitors`` (a bitmap) and ``pv``. A visitor's clicks are counted per
    hour before they meet the numbers, so a busy one brings a row per hour.
    """
    spark = clicks.sparkSession
    hours = clicks.groupBy(floor_ms(ts_to_ms("ts"), MS_PER_HOUR).alias("hour"), "name").agg(F.count(F.lit(1)).alias("pv"))
    hours.write.parquet(f"{path}/counts")
    counts = spark.read.schema(hours.schema).parquet(f"{path}/counts")
    # Numbers are dense within a task and far apart between tasks, so each task's visitors share blocks.
    numbers = counts.select(F.col("name").alias("visitor")).distinct().withColumn(
        "number", F.monotonically_increasing_id() + 1)
    numbers.write.parquet(f"{path}/visitors")
    numbers = spark.read.schema(numbers.schema).parquet(f"{path}/visitors")
    sets = (counts.join(numbers, F.col("name").eqNullSafe(F.col("visitor")))
            .groupBy("hour", F.bitmap_bucket_number("number").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"), F.sum("pv").alias("pv")))
    sets.write.parquet(f"{path}/hours")
    return spark.read.schema(sets.schema).parquet(f"{path}/hours")


def visitors_by(sets: DataFrame, period: Column) -> DataFrame:
    """``period, pv, uv``: views and unique visitors of stored hours put together by ``period``, an
    expression of ``hour``. Hours for which it is null are left out."""
    blocks = sets.withColumn("period", period).where("period IS NOT NULL").groupBy("period", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("visitors")).alias("uv"), F.sum("pv").alias("pv"))
    return blocks.groupBy("period").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))


def visitors_between(sets: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Views and unique visitors from ``start_ms`` to before ``end_ms``, both whole hours; no row if none."""
    if start_ms % MS_PER_HOUR or end_ms % MS_PER_HOUR:
        raise ValueError("visitor sets are stored per hour")
    inside = (F.col("hour") >= start_ms) & (F.col("hour") < end_ms)
    return visitors_by(sets, F.when(inside, ms_to_ts(F.lit(start_ms))))


def calendar_rollup(sets: DataFrame) -> DataFrame:
    """Views and unique visitors per UTC hour, day and week (from Monday)."""
    starts = {"hour": F.col("hour"), "day": floor_ms("hour", MS_PER_DAY),
              "week": floor_ms(F.col("hour") + WEEK_SHIFT, 7 * MS_PER_DAY) - WEEK_SHIFT}
    spans = [visitors_by(sets, start).select(F.lit(name).alias("period"), ms_to_ts("period").alias("period_start"),
                                             "pv", "uv") for name, start in starts.items()]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])
