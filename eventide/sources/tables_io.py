"""Persistent parquet tables the jobs maintain: insert-only merges and versioned upserts.

Both kinds are idempotent, so a rerun after a failure, or a batch applied
twice, leaves the table unchanged:

* ``merge_new_keys`` appends only rows whose key is not in the table yet. The
  table is partitioned by a block of the key, so the anti join reads only the
  blocks the batch touches (dynamic partition pruning), and each append is
  one committed Spark write.
* ``upsert_versions`` keeps a table as numbered copy-on-write versions and
  replaces the rows of the keys a batch touches. A reader sees the newest
  complete version; a failed write leaves an incomplete folder that is
  never read, because a version counts only with its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BITS = 20


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def merge_new_keys(spark: SparkSession, batch: DataFrame, table: str, key: str = "seq",
                   block_bits: int = BLOCK_BITS) -> None:
    """Insert the rows of ``batch`` whose ``key`` the table lacks.

    Rows repeating a key within the batch insert once (they are copies). The
    table's files are listed when the merge is planned, so the append never
    reads its own output, and it becomes visible only when the job commits. Only
    the blocks of keys that the batch spans are read, and the rows of a block are
    brought together before they are written, so a merge adds few files.
    """
    block = F.shiftright(F.col(key), block_bits).alias("key_block")
    fresh = batch.distinct().withColumn("key_block", block)
    if exists(spark, table):
        low, high = batch.agg(F.min(block), F.max(block)).first()
        present = (spark.read.schema(fresh.schema).parquet(table)
                   .where(F.col("key_block").between(F.lit(low), F.lit(high))).select("key_block", key))
        fresh = fresh.join(present, ["key_block", key], "left_anti")
    fresh.hint("rebalance", "key_block").write.mode("append").partitionBy("key_block").parquet(table)


def read_merged(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """A merged table's rows. With its ``schema`` it can be read before it holds any."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table).drop("key_block")


def replace_partitions(rows: DataFrame, table: str, partition_by: list[str]) -> None:
    """Write ``rows`` over the partitions that they belong to; the table's other partitions stay."""
    (rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table))


def latest_version(spark: SparkSession, table: str) -> int | None:
    done = [int(d.split("=", 1)[1]) for d in _list_dirs(spark, table)
            if d.startswith("version=") and exists(spark, f"{table}/{d}/_SUCCESS")]
    return max(done) if done else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table}/version={v}")


def upsert_versions(spark: SparkSession, table: str, key: str, touched: DataFrame,
                    fresh_rows: DataFrame) -> DataFrame:
    """Replace the rows of the ``touched`` keys by ``fresh_rows`` in a new version.

    ``touched`` has one column ``key``; ``fresh_rows`` holds the new rows of
    exactly those keys. Returns the new version.
    """
    current = read_latest(spark, table)
    v = latest_version(spark, table)
    if current is None:
        merged = fresh_rows
    else:
        merged = current.join(touched, key, "left_anti").unionByName(fresh_rows)
    path = f"{table}/version={0 if v is None else v + 1}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
