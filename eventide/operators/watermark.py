"""Event-time watermarks in arrival order, late data and timers, in batch.

The watermark of a stream with zero out-of-order tolerance is the greatest
event time seen so far minus 1 ms. Over a table in arrival order (``seq``)
that is a running maximum, which a plain ``Window.orderBy`` would compute in
a single task. Here it is a scan in three levels instead: a running maximum
inside fixed-width ``seq`` buckets (one window partition per bucket), an
exclusive prefix maximum over the bucket maxima inside groups of buckets,
and one over the group maxima, a table of one row per 2^27 ``seq`` values.

A timer at time ``t`` fires at the first watermark ``>= t``. The watermark
rises only at "record" rows, whose time exceeds all earlier times, and the
first watermark reaching ``t`` is one below the earliest record time
``>= t + 1``. That forward as-of lookup runs per ten-second bucket of time:
a bucket holds at most 10,000 distinct record times, and a bucket with no
answer takes the earliest record of the next non-empty bucket, from a table
with one row per non-empty bucket (about 60,000 for a week, whatever the
number of clicks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_ms, floor_ms, ms_to_ts, ts_to_ms
from eventide.session import shared_dir

SEQ_BUCKET = 1 << 17
BUCKET_GROUP = 1024
TIME_BUCKET_MS = 10_000


def prior_max(df: DataFrame, value: str, order: str = "seq", out: str = "prior_max",
              bucket_width: int = SEQ_BUCKET, group_width: int = BUCKET_GROUP) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order`` (null for the first).

    ``order`` must be unique. Rows are scanned per bucket of ``bucket_width``
    ``order`` values; the per-bucket maxima are scanned per group of
    ``group_width`` buckets, and only the per-group maxima (one row per
    ``bucket_width * group_width`` values) meet in one ordered window.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("_b", bucket)
    before = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_in", F.max(value).over(before))
    per_bucket = (rows.groupBy("_b").agg(F.max(value).alias("_m"))
                  .withColumn("_g", F.floor(F.col("_b") / F.lit(group_width)).cast("long")))
    in_group = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_group = per_bucket.groupBy("_g").agg(F.max("_m").alias("_gm"))
    earlier_groups = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    group_prefix = per_group.select("_g", F.max("_gm").over(earlier_groups).alias("_gpre"))
    prefix = (per_bucket.withColumn("_bpre", F.max("_m").over(in_group))
              .join(group_prefix, "_g", "left")
              .select("_b", F.greatest("_bpre", "_gpre").alias("_pre")))
    joined = inside.join(prefix, "_b", "left")
    return joined.withColumn(out, F.greatest("_in", "_pre")).drop("_b", "_in", "_pre")


def with_watermark_trace(clicks: DataFrame, delay: int | str = 0, order: str = "seq",
                         bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``ms``, ``prior_max`` (ms) and ``watermark``: the watermark on each row's arrival.

    The watermark is the greatest earlier event time minus ``delay`` minus
    1 ms, or null for the first row.
    """
    lag = duration_ms(delay) + 1
    rows = prior_max(clicks.withColumn("ms", ts_to_ms("ts")), "ms", order, "prior_max", bucket_width)
    return rows.withColumn("watermark", ms_to_ts(F.col("prior_max") - F.lit(lag)))


def late_flags(traced: DataFrame, size: int | str = "10 seconds") -> DataFrame:
    """Add ``behind`` (``ts <= watermark``), ``window_start`` and ``dropped``.

    A row is dropped by a tumbling window job when its window had closed on
    its arrival: the window's last millisecond is at or below the watermark.
    """
    size_ms = duration_ms(size)
    start = floor_ms("ms", size_ms)
    wm = ts_to_ms("watermark")
    return (traced
            .withColumn("behind", F.coalesce(F.col("ms") <= wm, F.lit(False)))
            .withColumn("window_start", ms_to_ts(start))
            .withColumn("dropped", F.coalesce(start + F.lit(size_ms - 1) <= wm, F.lit(False))))


def first_reaching(records: DataFrame, queries: DataFrame, time_bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """For each query ``x`` (column ``x``, plus any id columns) the smallest record time ``>= x``.

    ``records`` has one column ``r`` of distinct times. Returns the query
    rows with ``hit``, null when no record is that late.
    """
    ids = [c for c in queries.columns if c != "x"]
    rec = records.select(F.col("r").alias("v"), F.lit(1).alias("_kind"))
    qry = queries.select(F.col("x").alias("v"), F.lit(0).alias("_kind"), *ids)
    both = rec.unionByName(qry, allowMissingColumns=True).withColumn(
        "_tb", F.floor(F.col("v") / F.lit(time_bucket_ms)).cast("long"))
    # Suffix minima written as prefix minima in descending order: Spark
    # evaluates frames that start unbounded incrementally, while frames that
    # end unbounded are recomputed for every row.
    ahead = (Window.partitionBy("_tb").orderBy(F.desc("v"), F.desc("_kind"))
             .rowsBetween(Window.unboundedPreceding, 0))
    local = (both.withColumn("_hit", F.min(F.when(F.col("_kind") == 1, F.col("v"))).over(ahead))
             .where(F.col("_kind") == 0))
    firsts = rec.groupBy(F.floor(F.col("v") / F.lit(time_bucket_ms)).cast("long").alias("_tb")).agg(
        F.min("v").alias("_first"))
    asked = local.where(F.col("_hit").isNull()).select("_tb").distinct()
    later = Window.orderBy(F.desc("_tb")).rowsBetween(Window.unboundedPreceding, -1)
    nxt = (firsts.unionByName(asked, allowMissingColumns=True)
           .groupBy("_tb").agg(F.min("_first").alias("_first"))
           .select("_tb", F.min("_first").over(later).alias("_next")))
    resolved = local.join(nxt, "_tb", "left")
    return resolved.select(F.col("v").alias("x"), *ids, F.coalesce("_hit", "_next").alias("hit"))


def event_time_timers(clicks: DataFrame, keys: Sequence[str], delay: int | str = "10 seconds",
                      order: str = "seq", bucket_width: int = SEQ_BUCKET,
                      time_bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Arrivals and event-time timer firings of a keyed process function.

    Each row of ``clicks`` (``*keys, ts, seq``) is an arrival reported with
    the watermark before it, and sets a timer at ``ts + delay`` for its key.
    Timers with equal key and time fire once, at the first watermark, from
    the setting row on, that reaches them; those never reached fire at the
    end of input with a null watermark. Late rows are kept and set timers.

    Returns ``*keys, kind, at, watermark, seq``; a timer's ``seq`` is the
    smallest of the rows that set it.
    """
    delay_ms = duration_ms(delay)
    shared_dir(clicks.sparkSession)
    # Arrivals, timers and record times all read the traced rows: write them
    # once to the shared checkpoint folder instead of recomputing the scan,
    # the deduplicating shuffle and the scan windows for every branch.
    traced = (with_watermark_trace(clicks, 0, order, bucket_width)
              .select(*keys, order, "ts", "ms", "prior_max", "watermark").checkpoint())
    arrivals = traced.select(*keys, F.lit("arrival").alias("kind"), F.col("ts").alias("at"),
                             "watermark", order)
    incl = F.greatest("prior_max", "ms")
    timers = (traced.withColumn("_at", F.col("ms") + F.lit(delay_ms))
              .groupBy(*keys, "_at").agg(F.min(F.struct(F.col(order).alias("s"), incl.alias("m"))).alias("_first")))
    timers = timers.select(*keys, "_at", F.col("_first.s").alias(order), F.col("_first.m").alias("_m"))
    records = traced.where(F.col("prior_max").isNull() | (F.col("ms") > F.col("prior_max"))).select(
        F.col("ms").alias("r"))
    pending = timers.where(F.col("_m") < F.col("_at") + 1)
    asked = pending.select((F.col("_at") + 1).alias("x")).distinct()
    reach = first_reaching(records, asked, time_bucket_ms).select(
        (F.col("x") - 1).alias("_at"), (F.col("hit") - 1).alias("_fire"))
    fired = timers.join(reach, "_at", "left")
    fire_ms = F.when(F.col("_m") >= F.col("_at") + 1, F.col("_m") - 1).otherwise(F.col("_fire"))
    timer_rows = fired.select(*keys, F.lit("timer").alias("kind"), ms_to_ts("_at").alias("at"),
                              ms_to_ts(fire_ms).alias("watermark"), order)
    return arrivals.unionByName(timer_rows)


def processing_time_timers(arrivals: DataFrame, at: str = "received_at", delay: int | str = "10 seconds",
                           order: str = "seq") -> DataFrame:
    """Arrivals and processing-time timers under one global key.

    Each row reports its arrival time ``at`` and sets a timer ``delay``
    later; timers at equal times fire once. Returns ``kind, at, seq`` with a
    timer's ``seq`` the smallest of the rows that set it.
    """
    delay_ms = duration_ms(delay)
    arrived = arrivals.select(F.lit("arrival").alias("kind"), F.col(at).alias("at"), order)
    timer_at = F.col(at) + F.expr(f"INTERVAL {delay_ms} MILLISECONDS")
    timers = arrivals.groupBy(timer_at.alias("at")).agg(F.min(order).alias(order))
    return arrived.unionByName(timers.select(F.lit("timer").alias("kind"), "at", order))
