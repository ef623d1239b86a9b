"""Ingestion jobs: clean tables, quarantines, merges, the raw archive and the status upsert.

Every job reads its input with the declared schema and writes parquet
tables that a rerun leaves unchanged: overwrites replace earlier output,
merges insert only keys not yet present, and upserts replace the rows of
the keys a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import ms_to_ts, utc_date
from eventide.plans.common import sql_ts
from eventide.session import new_work_dir, use_utc
from eventide.sources import tables_io
from eventide.sources.tables import read_clicks, read_orders, read_payments
from eventide.streaming.replay import cut_in_slices

# 2026-03-05 00:00 UTC, where the log is split into two delivery batches.
SPLIT_MS = 1_772_668_800_000


def _write_clean(spark: SparkSession, clean: DataFrame, quarantine: DataFrame, job: str,
                 out: str | None) -> DataFrame:
    root = out or new_work_dir(spark, job)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/clean")


def clean_clicks(raw: DataFrame) -> DataFrame:
    """One row per delivered click with an event time, ``ts`` as a timestamp."""
    return (raw.where(F.col("ts").isNotNull()).distinct()
            .select("seq", "name", "url", ms_to_ts("ts").alias("ts"), "received_at"))


def ingest_clicks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean click table (one row per ``seq`` with event time) and quarantine of the rest."""
    use_utc(spark)
    raw = read_clicks(spark, data_dir)
    quarantine = (raw.where(F.col("ts").isNull()).distinct()
                  .withColumn("reason", F.lit("missing event time")))
    return _write_clean(spark, clean_clicks(raw), quarantine, "ingest_clicks", out)


def ingest_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean order table (one row per ``seq`` with order time) and quarantine of the rest."""
    use_utc(spark)
    raw = read_orders(spark, data_dir)
    clean = (raw.where(F.col("ts").isNotNull()).distinct()
             .select("order_id", "source", ms_to_ts("ts").alias("ts"), "seq"))
    quarantine = raw.where(F.col("ts").isNull()).distinct().withColumn("reason", F.lit("missing order time"))
    return _write_clean(spark, clean, quarantine, "ingest_orders", out)


def ingest_payments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean payment table (order id and time present, one row per ``seq``) and quarantine."""
    use_utc(spark)
    raw = read_payments(spark, data_dir)
    ok = F.col("order_id").isNotNull() & F.col("ts").isNotNull()
    clean = (raw.where(ok).distinct()
             .select("order_id", "source", "status", ms_to_ts("ts").alias("ts"), "seq"))
    reason = F.concat_ws(", ", F.when(F.col("order_id").isNull(), F.lit("missing order id")),
                         F.when(F.col("ts").isNull(), F.lit("missing payment time")))
    quarantine = raw.where(~ok).distinct().withColumn("reason", reason)
    return _write_clean(spark, clean, quarantine, "ingest_payments", out)


def merge_click_batches(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the log's two arrival batches, then the first again, into a clean table keyed by ``seq``.

    The merges insert only new ``seq`` values, so the rerun of the first
    batch changes nothing and the result equals a single ingest.
    """
    use_utc(spark)
    table = out or new_work_dir(spark, "merge_click_batches")
    raw = read_clicks(spark, data_dir)
    split = F.col("received_at") < ms_to_ts(F.lit(SPLIT_MS))
    first, second = clean_clicks(raw.where(split)), clean_clicks(raw.where(~split))
    for batch in (first, second, first):
        tables_io.merge_new_keys(spark, batch, table, "seq")
    return tables_io.read_merged(spark, table)


def archive_click_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive every raw click row by arrival day; report rows, deliveries and rows without time per day.

    Days are overwritten as a whole (dynamic partition overwrite), so a rerun
    replaces each day it writes instead of appending to it.
    """
    use_utc(spark)
    archive = out or new_work_dir(spark, "archive_click_log")
    raw = read_clicks(spark, data_dir)
    (raw.withColumn("day", utc_date("received_at"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(archive))
    stored = spark.read.parquet(archive)
    per_seq = stored.groupBy("day", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.count(F.when(F.col("ts").isNull(), 1)).alias("no_ts"))
    return per_seq.groupBy("day").agg(
        F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("seqs"), F.sum("no_ts").alias("missing_ts"))


def order_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current payment status per order id from all deliveries so far.

    ``orders`` and ``payments`` hold one row per ``seq`` with ``ts`` as epoch
    milliseconds. Only order ids that have an order are reported.
    """
    o = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("sends"), F.min("ts").alias("first_ms"))
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "seq", "status")))
    p = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("notices"), latest.alias("last"),
        F.max(F.col("status") == "success").alias("paid"))
    return o.join(p, "order_id", "left").select(
        "order_id", "sends", ms_to_ts("first_ms").alias("first_order_ts"),
        F.coalesce("notices", F.lit(0)).alias("notices"),
        F.col("last.status").alias("last_status"), ms_to_ts(F.col("last.ts")).alias("last_payment_ts"),
        F.coalesce("paid", F.lit(False)).alias("paid"))


def upsert_order_status(spark: SparkSession, root: str, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply one batch of order and payment deliveries to the status table under ``root``.

    Deliveries are merged by ``seq`` (new ones only), then the status rows of all
    order ids in the batch are recomputed and replaced in a new version of the
    table. So a batch can be applied again, also after a failure between the steps.
    """
    o_table, p_table, status = f"{root}/orders", f"{root}/payments", f"{root}/status"
    touched_path = new_work_dir(spark, "touched")
    (orders.select("order_id").unionByName(payments.select("order_id")).distinct()
     .write.mode("overwrite").parquet(touched_path))
    tables_io.merge_new_keys(spark, orders, o_table, "seq")
    tables_io.merge_new_keys(spark, payments, p_table, "seq")
    touched = spark.read.parquet(touched_path)
    all_o = tables_io.read_merged(spark, o_table, orders.schema).join(touched, "order_id", "left_semi")
    all_p = tables_io.read_merged(spark, p_table, payments.schema).join(touched, "order_id", "left_semi")
    fresh = order_status(all_o, all_p)
    if tables_io.latest_version(spark, status) is not None and touched.limit(1).count() == 0:
        return tables_io.read_latest(spark, status)
    return tables_io.upsert_versions(spark, status, "order_id", touched, fresh)


def order_payment_status_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Status per order id, upserted from two time-split batches of both inputs, the first applied twice."""
    use_utc(spark)
    root = out or new_work_dir(spark, "order_payment_status")
    orders = read_orders(spark, data_dir).where(F.col("order_id").isNotNull())
    payments = read_payments(spark, data_dir).where(F.col("order_id").isNotNull())
    early_o = F.col("ts") < F.lit(SPLIT_MS)
    batches = [(orders.where(early_o), payments.where(early_o)),
               (orders.where(~early_o | F.col("ts").isNull()), payments.where(~early_o | F.col("ts").isNull()))]
    result = None
    for o, p in (batches[0], batches[1], batches[0]):
        result = upsert_order_status(spark, root, o.select("order_id", "ts", "seq"),
                                     p.select("order_id", "status", "ts", "seq"))
    return result


def replay_click_log(spark: SparkSession, data_dir: str, path: str | None = None, slices: int = 24) -> DataFrame:
    """The click log in equal slices by arrival, one folder each, to replay real traffic as a stream."""
    use_utc(spark)
    order = [F.col("received_at"), F.col("seq")]
    cut = cut_in_slices(read_clicks(spark, data_dir), order, slices, path or new_work_dir(spark, "click_slices"))
    return cut.select("slice", "seq", "name", "url", "ts", "received_at")


# ---------------------------------------------------------------- reference SQL

INGEST_CLICKS_SQL = f"""
SELECT DISTINCT seq, name, url, {sql_ts('ts')} AS ts, received_at AT TIME ZONE 'UTC' AS received_at
FROM click_log WHERE ts IS NOT NULL
"""

MERGE_CLICK_BATCHES_SQL = INGEST_CLICKS_SQL

INGEST_ORDERS_SQL = f"""
SELECT DISTINCT order_id, source, {sql_ts('ts')} AS ts, seq FROM app_orders WHERE ts IS NOT NULL
"""

INGEST_PAYMENTS_SQL = f"""
SELECT DISTINCT order_id, source, status, {sql_ts('ts')} AS ts, seq FROM payment_notices
WHERE ts IS NOT NULL AND order_id IS NOT NULL
"""

ARCHIVE_CLICK_LOG_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS raw_rows, count(DISTINCT seq) AS seqs,
       count(*) FILTER (WHERE ts IS NULL) AS missing_ts
FROM click_log GROUP BY 1
"""

ORDER_PAYMENT_STATUS_UPSERT_SQL = f"""
WITH o AS (SELECT order_id, count(*) AS sends, min(ts) AS first_ms
           FROM (SELECT DISTINCT order_id, ts, seq FROM app_orders WHERE order_id IS NOT NULL) GROUP BY order_id),
p AS (SELECT order_id, count(*) AS notices, arg_max_null(status, (ts, seq)) FILTER (WHERE ts IS NOT NULL) AS last_status,
             max(ts) AS last_ms, coalesce(bool_or(status = 'success'), false) AS paid
      FROM (SELECT DISTINCT order_id, status, ts, seq FROM payment_notices WHERE order_id IS NOT NULL)
      GROUP BY order_id)
SELECT o.order_id, sends, {sql_ts('first_ms')} AS first_order_ts, coalesce(notices, 0) AS notices,
       last_status, {sql_ts('last_ms')} AS last_payment_ts, coalesce(paid, false) AS paid
FROM o LEFT JOIN p USING (order_id)
"""

REPLAY_CLICK_LOG_SQL = """
SELECT 24 * (row_number() OVER (ORDER BY received_at, seq) - 1) // count(*) OVER () AS slice,
       seq, name, url, ts, received_at FROM click_log
"""
