"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. All but the last
return documents with the columns they came with. ``run`` writes each stage's
result to the shared work folder and starts the next one from there, so a lost
executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import mixing, near_dup, packing, quality, queries, toxicity
from eventide.llm.tables import broadcast_if_few, in_small_batches, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = in_small_batches(docs)
    labels = queries.read(spark, data_dir, "labels").where(~queries.quality_held_out())
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity models reject."""
    docs = in_small_batches(docs)
    labels = queries.read(spark, data_dir, "labels").where(~queries.toxicity_held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Every row is a document of its own, also if
    it repeats an id or has none."""
    rows = stored(in_small_batches(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_dup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_row")), "dropped")
    return rows.join(broadcast_if_few(dropped), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source reaches its share of the mix."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, ids included, in training sequences."""
    return packing.pack(docs, queries.tokenizer_file(queries.PACKING_TOKENIZER), queries.END_OF_DOCUMENT,
                        with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
