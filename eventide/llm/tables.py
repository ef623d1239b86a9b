"""Shared steps of the text operators: stored intermediate tables and labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The stored table cuts the lineage, so a lost executor costs only the tasks
    it ran, and later plans start from known sizes.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame, rows: int = 500, size: str = "2m") -> DataFrame:
    """Read at most ``rows`` documents at once from now on, and send as many, of about ``size`` bytes together,
    to Python workers. Batches are held several times over, on both sides, so long texts would otherwise take
    much of an executor's memory."""
    docs.sparkSession.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return docs


def broadcast_if_few(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``rows`` rows, which should hold a few
    numbers each. A larger one is left to a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def labels_of(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)``, one row per document that has a label."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, label)`` of every document that has a text and a label."""
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(broadcast_if_few(labels_of(labels, label)), "doc_id"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``size`` labelled documents, the same ones in every run.

    Documents without text or label are left out.
    """
    ids = labels_of(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    # At most `size` pairs of numbers are broadcast.
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(ids), "doc_id"))
