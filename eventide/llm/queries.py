"""The text jobs over a folder of tables, each a function ``(spark, data_dir) -> DataFrame``.

Tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, mixing, near_dup, packing, quality, tokens, topk, toxicity
from eventide.llm.tables import in_small_batches

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document; one fold of the labels is held out to measure a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_held_out() -> Column:
    return fold(5) == 0


def toxicity_held_out() -> Column:
    return fold(4) == 2


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the group of near-equal documents it belongs to and whether it is kept."""
    return near_dup.near_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4,096 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most similar to each twentieth one, by inner product of rounded components."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is worth keeping, learned without the held-out fold."""
    docs = read(spark, data_dir, "documents")
    net = quality.train(docs, read(spark, data_dir, "labels").where(~quality_held_out()))
    scored = docs.select("doc_id", quality_held_out().alias("held_out"), quality.scorer(net)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned without the held-out fold."""
    docs = in_small_batches(read(spark, data_dir, "documents"))
    model = toxicity.train(docs, read(spark, data_dir, "labels").where(~toxicity_held_out()))
    score = toxicity.scorer(docs, model)("text")
    scored = docs.select("doc_id", toxicity_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return tokens.token_counts(read(spark, data_dir, "documents"), tokenizer_file(COUNTING_MODEL))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", taken)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of the benchmark, and of which items."""
    found = decontamination.benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
