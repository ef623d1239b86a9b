"""Streams of orders and payments, matched without per-row code.

Pairs come from Spark's own join of two streams within a time range, which drops rows
from its state once no partner can follow. The reconciliation of busy order ids gathers
each id's rows in time buckets, so that the tasks share an id that carries much of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_ms, interval_text, ms_to_ts
from eventide.operators.reconcile import APP, PAYMENT, bucket_outcomes, in_buckets


def valid_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())


def order_payment_pairs(orders: DataFrame, payments: DataFrame, wait: str, delay: str) -> DataFrame:
    """Each order of one stream with each payment of the other that follows within ``wait``.

    Rows without a partner come out alone, once none can arrive any more. No row may
    be more than ``delay`` late. Copies of a delivery count once.
    """
    def side(raw: DataFrame, name: str) -> DataFrame:
        rows = valid_rows(raw).select(F.col("order_id").alias(f"{name}_id"), F.col("seq").alias(f"{name}_seq"),
                                      ms_to_ts("ts").alias(f"{name}_ts"))
        return rows.withWatermark(f"{name}_ts", delay).dropDuplicates([f"{name}_seq", f"{name}_ts"])

    longest = F.expr(f"INTERVAL {duration_ms(wait)} MILLISECONDS")
    app_ts, pay_ts = F.col("app_ts"), F.col("pay_ts")
    follows = (F.col("app_id") == F.col("pay_id")) & (pay_ts >= app_ts) & (pay_ts <= app_ts + longest)
    both = side(orders, "app").join(side(payments, "pay"), follows, "full_outer")
    outcome = F.when(pay_ts.isNull(), "missing_payment").when(app_ts.isNull(), "missing_app").otherwise("matched")
    return both.select(F.coalesce("app_id", "pay_id").alias("order_id"), outcome.alias("outcome"), "app_ts", "pay_ts",
                       "app_seq", "pay_seq", F.coalesce(pay_ts, app_ts + longest).alias("decided_at"))


def closed_buckets(orders: DataFrame, payments: DataFrame, wait: str, delay: str, bucket: str,
                   status: str | None = None) -> DataFrame:
    """The rows of each order id per time bucket, with the rows around it that can decide its outcomes, once
    all of them have arrived.

    A bucket needs rows up to one wait after its end, and rows are also placed up to two
    waits ahead of their own time, so its watermark stays three waits further behind.
    With ``status`` only payments of that status count, but all of them move the watermark on.
    """
    wait_ms, bucket_ms = duration_ms(wait), max(duration_ms(bucket), duration_ms(wait))

    def side(raw: DataFrame, name: str, counts: Column) -> DataFrame:
        rows = valid_rows(raw).select("order_id", F.lit(name).alias("side"), F.col("ts").alias("ms"), "seq",
                                      counts.alias("counts"))
        placed = in_buckets(rows, wait_ms, bucket_ms).withColumn("placed_at", ms_to_ts(F.col("bucket") * bucket_ms))
        return placed.withWatermark("placed_at", interval_text(duration_ms(delay) + 3 * wait_ms))

    wanted = F.lit(True) if status is None else F.col("status") == status
    both = side(orders, APP, F.lit(True)).unionByName(side(payments, PAYMENT, wanted))
    return both.groupBy(F.window("placed_at", interval_text(bucket_ms)), "order_id").agg(
        F.collect_set(F.when(F.col("counts"), F.struct("side", "ms", "seq", "own", "bucket"))).alias("rows"))


def decided_in_buckets(closed: DataFrame, wait: str) -> DataFrame:
    """The outcomes of a table of closed buckets."""
    rows = closed.select("order_id", F.inline("rows")).withColumn("ts", ms_to_ts("ms"))
    return bucket_outcomes(rows, "order_id", duration_ms(wait))
