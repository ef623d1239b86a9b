"""The raw inputs, read with declared schemas, and their valid rows.

Raw rows carry event times as epoch milliseconds. Rows that share a ``seq``
are copies of one delivery (the inputs promise it), so keeping one row per
``seq`` is a plain ``distinct`` over the projected columns: a hash aggregate
that collapses copies map-side before the shuffle, however many copies a
single delivery has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timecols import ms_to_ts

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

APP_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

PAYMENT_NOTICES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SCHEMAS = {
    "click_log": CLICK_LOG_SCHEMA,
    "app_orders": APP_ORDERS_SCHEMA,
    "payment_notices": PAYMENT_NOTICES_SCHEMA,
    "topup_orders": APP_ORDERS_SCHEMA,
    "topup_payments": PAYMENT_NOTICES_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_orders")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_notices")


def one_per_seq(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per delivery: the listed columns (``seq`` included), copies removed.

    ``ts`` is converted from epoch milliseconds to a timestamp.
    """
    return _selected(raw, columns).distinct()


def _selected(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    return raw.select(*[ms_to_ts("ts").alias("ts") if c == "ts" else F.col(c) for c in columns])


def timed_clicks(raw: DataFrame, columns: Sequence[str] = ("name", "url")) -> DataFrame:
    """The rows of :func:`valid_clicks` with their copies, for steps that count each ``seq`` once themselves."""
    return _selected(raw.where(F.col("ts").isNotNull()), ["seq", *columns, "ts"])


def valid_clicks(raw: DataFrame, columns: Sequence[str] = ("name", "url")) -> DataFrame:
    """Clicks with an event time, one per ``seq``: ``seq``, the given columns, ``ts``.

    Double submits (same visitor, page and time under a new ``seq``) stay, as
    they are separate clicks. Select only the columns a job needs: the
    deduplication shuffle carries them.
    """
    keep = ["seq", *[c for c in columns if c not in ("seq", "ts")], "ts"]
    return one_per_seq(raw.where(F.col("ts").isNotNull()), keep)


def valid_orders(raw: DataFrame, columns: Sequence[str] = ("source",)) -> DataFrame:
    """Orders with an order id and a time, one per ``seq``."""
    keep = ["order_id", *[c for c in columns if c not in ("order_id", "seq", "ts")], "ts", "seq"]
    kept = raw.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    return one_per_seq(kept, keep)


def valid_payments(raw: DataFrame, columns: Sequence[str] = ("source", "status")) -> DataFrame:
    """Payment notices with an order id and a time, one per ``seq``."""
    keep = ["order_id", *[c for c in columns if c not in ("order_id", "seq", "ts")], "ts", "seq"]
    kept = raw.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    return one_per_seq(kept, keep)
