"""Estimates, samples, a seeded click generator and a click volume forecast.

Estimates use Spark's mergeable sketches: HyperLogLog for distinct visitors
(``approx_count_distinct`` and the persisted ``hll_sketch_agg`` summaries)
and the quantile summary of ``percentile_approx``. Partial sketches are
built per task and merged, so the result does not depend on partitioning
beyond the sketch's error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_HOUR, bucket_start, ms_to_ts, ts_to_ms, utc_date
from eventide.operators.sampling import bernoulli, dense_index, draw_index
from eventide.plans.common import VALID_CLICKS_SQL, sql_floor, sql_ts
from eventide.session import new_work_dir, use_utc
from eventide.sources.tables import read_clicks, valid_clicks

HLL_LG_K = 14
UV_RSD = 0.01


def _clicks(spark: SparkSession, data_dir: str, columns=("name", "url")) -> DataFrame:
    use_utc(spark)
    return valid_clicks(read_clicks(spark, data_dir), columns)


def approx_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = UV_RSD) -> DataFrame:
    """Exact clicks and estimated distinct visitors per hour (HyperLogLog, relative error ``rsd``).

    The null name counts as one visitor on top of the estimate.
    """
    return visitor_estimates(_clicks(spark, data_dir, ["name"]), rsd)


def visitor_estimates(clicks: DataFrame, rsd: float = UV_RSD) -> DataFrame:
    """Clicks and estimated visitors per hour. An estimate is never below one or above the clicks."""
    hourly = clicks.groupBy(bucket_start("ts", MS_PER_HOUR).alias("window_start"))
    estimate = F.approx_count_distinct("name", rsd) + F.max(F.col("name").isNull()).cast("int")
    count = F.count(F.lit(1))
    return hourly.agg(count.alias("clicks"),
                      F.greatest(F.lit(1), F.least(estimate, count)).cast("double").alias("uv_estimate"))


def daily_visitor_sketches(clicks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: clicks, a HyperLogLog sketch of the non-null names and whether a null name occurred."""
    return clicks.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.hll_sketch_agg("name", lg_k).alias("sketch"),
        F.max(F.col("name").isNull()).alias("has_null"))


def approx_daily_visitors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Estimated distinct visitors per UTC day and for the whole log, from stored per-day sketches.

    The per-day summaries are written as a table; the whole-log row is the
    union of those sketches, so later rollups never reread the clicks.
    """
    path = out or new_work_dir(spark, "daily_visitor_sketches")
    daily_visitor_sketches(_clicks(spark, data_dir, ["name"])).write.mode("overwrite").parquet(path)
    sketches = spark.read.parquet(path)
    per_day = sketches.select(
        "day", "clicks",
        (F.hll_sketch_estimate("sketch") + F.col("has_null").cast("int")).cast("double").alias("uv_estimate"))
    whole = sketches.agg(
        F.sum("clicks").cast("long").alias("clicks"),
        (F.hll_sketch_estimate(F.hll_union_agg("sketch")) + F.max("has_null").cast("int"))
        .cast("double").alias("uv_estimate"))
    return per_day.unionByName(whole.select(F.lit(None).cast("date").alias("day"), "clicks", "uv_estimate"))


def approx_top_urls(spark: SparkSession, data_dir: str, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """URLs with at least about ``share`` of an hour's clicks, with estimated click counts.

    Each hour keeps a mergeable summary of at most ``tracked`` URLs, so memory doesn't
    grow with the number of URLs. An estimate is off by at most about 4 / ``tracked`` of
    the hour's clicks. An hour has at most ``1 / share`` rows.
    """
    clicks = _clicks(spark, data_dir, ["url"]).withColumn("window_start", bucket_start("ts", MS_PER_HOUR))
    hours = clicks.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(url, {math.ceil(1 / share)}, {tracked})").alias("top"))
    return (hours.select("window_start", "n", F.explode("top").alias("top"))
            .select("window_start", F.col("top.item").alias("url"), F.col("top.count").alias("clicks_estimate"), "n")
            .where(F.col("clicks_estimate") >= F.col("n") * F.lit(share)).drop("n"))


def sample_clicks(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of valid clicks, decided by ``seed`` and ``seq``.

    The sample is drawn before copies are removed, so only sampled rows
    reach the deduplicating shuffle.
    """
    use_utc(spark)
    raw = read_clicks(spark, data_dir).where(F.col("ts").isNotNull())
    return valid_clicks(bernoulli(raw, fraction, seed, "seq"), ["name", "url"]).select("seq", "name", "url", "ts")


def generate_clicks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded stand-in click table shaped like a random click source.

    One click per second from the log's earliest event time, for as many
    clicks as the log has deliveries; visitor and page are drawn uniformly
    and independently from the log's distinct values, as a function of
    ``seed`` and ``seq`` only.
    """
    use_utc(spark)
    raw = read_clicks(spark, data_dir)
    stats = raw.agg(F.count_distinct("seq").alias("n"), F.min("ts").alias("start")).first()
    n, start = int(stats["n"]), stats["start"]
    names = dense_index(spark, raw, "name", "ni")
    urls = dense_index(spark, raw, "url", "ui")
    k = names.count()
    m = urls.count()
    rows = (spark.range(n).withColumnRenamed("id", "seq")
            .select("seq", ms_to_ts(F.lit(start) + F.col("seq") * 1000).alias("ts"),
                    draw_index(seed, "seq", k, "name").alias("ni"),
                    draw_index(seed, "seq", m, "url").alias("ui")))
    return (rows.join(names, "ni").join(urls, "ui").select("seq", "name", "url", "ts"))


def hourly_url_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per URL and UTC hour, with the hour's day and hour of day."""
    hours = clicks.select("url", F.floor(ts_to_ms("ts") / F.lit(MS_PER_HOUR)).cast("long").alias("hour"))
    return (hours.groupBy("url", "hour").agg(F.count(F.lit(1)).alias("clicks"))
            .withColumn("day", F.floor(F.col("hour") / 24).cast("long"))
            .withColumn("hour_of_day", F.pmod(F.col("hour"), F.lit(24))))


def seasonal_forecast(hourly: DataFrame, train_days: list[int], target_day: int) -> DataFrame:
    """Forecast each URL's clicks per hour of ``target_day`` from the training days.

    The forecast is the mean count at that hour of day over the training
    days (missing hours count as zero), scaled by the URL's trend: its
    clicks on the last training day over its mean daily clicks.
    """
    d, last = len(train_days), max(train_days)
    train = hourly.where(F.col("day").isin(train_days))
    seasonal = (train.groupBy("url", "hour_of_day").agg(F.sum("clicks").alias("s"))
                .withColumn("mean", F.col("s") / F.lit(d)))
    per_day = train.groupBy("url", "day").agg(F.sum("clicks").alias("c"))
    trend = per_day.groupBy("url").agg(
        (F.sum(F.when(F.col("day") == F.lit(last), F.col("c")).otherwise(0))
         / (F.sum("c") / F.lit(d))).alias("trend"))
    return (seasonal.join(trend, "url")
            .select("url", ms_to_ts((F.lit(target_day) * 24 + F.col("hour_of_day")) * MS_PER_HOUR).alias("window_start"),
                    "hour_of_day", (F.col("mean") * F.coalesce("trend", F.lit(1.0))).alias("forecast_clicks")))


def whole_days(hourly: DataFrame) -> list[int]:
    """The days the log covers from their first to their last hour; hours between may be quiet."""
    spans = hourly.groupBy("day").agg(F.min("hour_of_day").alias("first"), F.max("hour_of_day").alias("last"))
    rows = spans.orderBy("day").collect()
    if rows and rows[-1]["last"] < 23:
        rows.pop()
    if rows and rows[0]["first"] > 0:
        rows.pop(0)
    return [int(r["day"]) for r in rows]


def click_volume_forecast(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Hourly click forecast for the day after the last complete day, for the ``top`` URLs.

    All days form the history, except the first and the last if the log begins or
    ends within them. The top URLs are those with most clicks over the history
    (ties by URL).
    """
    hourly = hourly_url_clicks(_clicks(spark, data_dir, ["url"]))
    days = whole_days(hourly)
    if not days:
        raise ValueError("no complete day of clicks to learn from")
    history = hourly.where(F.col("day").isin(days))
    top_urls = [r["url"] for r in history.groupBy("url").agg(F.sum("clicks").alias("total"))
                .orderBy(F.desc("total"), "url").limit(top).collect()]
    return seasonal_forecast(hourly.where(F.col("url").isin(top_urls)), days, days[-1] + 1)


# ---------------------------------------------------------------- reference SQL

SAMPLE_CLICKS_COUNT_SQL = f"SELECT count(*) AS n FROM ({VALID_CLICKS_SQL})"

HOURLY_CLICK_TOTALS_SQL = f"""
SELECT {sql_ts(sql_floor('ts', 3600000))} AS window_start, count(*) AS clicks,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv
FROM ({VALID_CLICKS_SQL}) GROUP BY 1
"""

DAILY_VISITORS_SQL = f"""
SELECT CAST({sql_ts('ts')} AS DATE) AS day, count(*) AS clicks,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv
FROM ({VALID_CLICKS_SQL}) GROUP BY 1
"""

ALL_VISITORS_SQL = f"""
SELECT count(*) AS clicks, count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv
FROM ({VALID_CLICKS_SQL})
"""

HOURLY_URL_COUNTS_SQL = f"""
SELECT {sql_ts(sql_floor('ts', 3600000))} AS window_start, url, count(*) AS clicks,
       sum(count(*)) OVER (PARTITION BY {sql_floor('ts', 3600000)}) AS n
FROM ({VALID_CLICKS_SQL}) GROUP BY {sql_floor('ts', 3600000)}, url
"""
