"""Seeded, layout-independent randomness: Bernoulli samples, dense indexes and draws.

A row's random number is a hash of the seed and the row's own key, so the
same input and seed give the same result on any cluster layout, after any
retry, and all copies of a key agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import shared_dir

_TWO_53 = 1 << 53


def uniform(seed: int, *keys: str | Column, salt: str = "") -> Column:
    """A number in [0, 1) determined by ``seed``, ``salt`` and ``keys`` only."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(_TWO_53)) / F.lit(float(_TWO_53))


def draw_index(seed: int, key: str | Column, size: int | Column, salt: str = "") -> Column:
    """A uniform index in ``[0, size)`` determined by ``seed``, ``salt`` and ``key``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key) if isinstance(key, str) else key)
    return F.pmod(h, F.lit(size) if isinstance(size, int) else size)


def bernoulli(df: DataFrame, fraction: float, seed: int, key: str = "seq") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by ``seed`` and ``key``."""
    return df.where(uniform(seed, key) < F.lit(fraction))


def dense_index(spark: SparkSession, values: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """Number the distinct non-null values of ``col`` 0, 1, ... in sorted order.

    Values are range-partitioned and the layout is checkpointed to the shared
    folder, so partition sizes and positions are computed from one fixed
    layout; the offset table has one row per partition and is broadcast.
    """
    shared_dir(spark)
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(col).sortWithinPartitions(col)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_off") + F.col("_pos")).alias(out))
