"""Batch jobs over visits: sessions, abandoned carts, page transitions, returning visitors, and a kept hourly traffic table.

Visitors' clicks are ordered by time, then ``seq``. Neighbouring clicks are found in
time buckets, each with the clicks of one gap beside it, so no task orders the whole
history of a busy visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_DAY, MS_PER_HOUR, ms_to_ts, ts_to_ms, utc_date
from eventide.operators.windows import spread
from eventide.plans.common import VALID_CLICKS_SQL, sql_floor, sql_ts
from eventide.session import new_work_dir, use_utc
from eventide.sources.tables import read_clicks, timed_clicks, valid_clicks
from eventide.sources.tables_io import replace_partitions

GAP_MS = 30 * 60 * 1000
BUCKET_MS = 2 * MS_PER_HOUR
SESSION_BUCKET_MS = 12 * MS_PER_HOUR
CART, PAY = "./cart", "./cart?step=pay"


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return valid_clicks(read_clicks(spark, data_dir)).select("name", "url", "seq", ts_to_ms("ts").alias("ms"))


def sessions(clicks: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = SESSION_BUCKET_MS,
             closes: Column | None = None) -> DataFrame:
    """One row per session of ``clicks`` (``name, url, seq, ms``): clicks at most ``gap_ms`` apart.
    A click for which ``closes`` holds is the last one of its session. Copies of a click count once.

    Sessions are first built per time bucket, and most end there. Where one goes on from an earlier
    bucket, its start is looked up in a table with one row per visitor and bucket.
    """
    bucket_ms = max(bucket_ms, gap_ms)
    own = F.floor(F.col("ms") / F.lit(bucket_ms))
    placed = clicks.withColumn("own", own).withColumn(
        "bucket", F.explode(F.sequence(own, F.floor((F.col("ms") + F.lit(gap_ms)) / F.lit(bucket_ms)))))
    placed = spread(placed, "name", "bucket").distinct()
    ordered = Window.partitionBy("name", "bucket").orderBy("ms", "seq")
    before = F.lag("ms").over(ordered)
    opens = before.isNull() | (F.col("ms") - before > gap_ms)
    if closes is not None:
        opens = opens | F.lag(closes).over(ordered)
    marked = (placed.withColumn("opened", F.when(opens, F.struct("ms", "seq"))).where(F.col("own") == F.col("bucket"))
              .withColumn("start", F.last("opened", ignorenulls=True).over(ordered)))
    pages = marked.groupBy("name", "bucket", "start", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ms", "seq")).alias("first"),
        F.max(F.struct("ms", "seq")).alias("last"))
    end = F.max("last.ms").over(Window.partitionBy("name", "bucket", "start"))
    pages = pages.withColumn("ended", F.col("start").isNotNull() & (end + gap_ms < (F.col("bucket") + 1) * bucket_ms))
    ended = _session_totals(pages.where("ended").withColumnRenamed("start", "session"), "bucket")
    pages = pages.where("NOT ended")
    earlier = Window.partitionBy("visitor").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    going_on = (pages.groupBy(F.col("name").alias("visitor"), F.col("bucket").alias("at"))
                .agg(F.max("start").alias("latest"))
                .select("visitor", "at", F.last("latest", ignorenulls=True).over(earlier).alias("carried")))
    same = F.col("name").eqNullSafe(F.col("visitor")) & (F.col("bucket") == F.col("at"))
    whole = (pages.join(going_on, same).withColumn("session", F.coalesce("start", "carried"))
             .groupBy("name", "session", "url")
             .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    return ended.unionByName(_session_totals(whole))


def _session_totals(pages: DataFrame, *within: str) -> DataFrame:
    """One row per session from its pages. All pages of a session share the columns ``within``."""
    totals = pages.groupBy("name", *within, "session").agg(
        F.max("last.ms").alias("end"), F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("urls"),
        F.min_by("url", "first").alias("entry_url"), F.max_by("url", "last").alias("exit_url"))
    return totals.select("name", F.col("session.ms").alias("session"), F.col("session.seq").alias("first_seq"),
                         "end", "clicks", "urls", "entry_url", "exit_url")


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions, split where more than 30 minutes pass without a click."""
    use_utc(spark)
    clicks = timed_clicks(read_clicks(spark, data_dir)).select("name", "url", "seq", ts_to_ms("ts").alias("ms"))
    return sessions(clicks).select(
        "name", ms_to_ts("session").alias("session_start"), ms_to_ts("end").alias("session_end"),
        (F.col("end") - F.col("session")).alias("duration_ms"), "clicks", "urls", "entry_url", "exit_url")


def abandoned(clicks: DataFrame, wait_ms: int = GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row for each time that a visitor of ``clicks`` opened the cart and did not go on to pay.

    Opening the cart starts a wait, or starts it again. Only going to pay before it runs
    out ends it, so a wait is a session of these two pages that paying closes.
    """
    steps = clicks.where(F.col("url").isin(CART, PAY))
    waits = sessions(steps, wait_ms, bucket_ms, closes=F.col("url") == PAY).where(F.col("exit_url") == CART)
    return waits.select("name", ms_to_ts("session").alias("first_cart_ts"), ms_to_ts("end").alias("last_cart_ts"),
                        F.col("clicks").alias("cart_clicks"), ms_to_ts(F.col("end") + wait_ms).alias("abandoned_at"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who opened the cart but did not go on to pay within 30 minutes."""
    return abandoned(_clicks(spark, data_dir))


def transitions(clicks: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """How often each url leads to each next one within ``gap_ms``; a null ``to_url`` is an exit."""
    own = F.floor(F.col("ms") / F.lit(bucket_ms))
    placed = clicks.withColumn("own", own).withColumn(
        "bucket", F.explode(F.sequence(F.floor((F.col("ms") - F.lit(gap_ms)) / F.lit(bucket_ms)), own)))
    after = F.lead(F.struct("ms", "url")).over(Window.partitionBy("name", "bucket").orderBy("ms", "seq"))
    steps = placed.withColumn("after", after).where(F.col("own") == F.col("bucket"))
    followed = F.when(F.col("after.ms") - F.col("ms") <= gap_ms, F.col("after.url"))
    return steps.groupBy(F.col("url").alias("from_url"), followed.alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between pages and exits, with their share of all that leaves a page."""
    counts = transitions(_clicks(spark, data_dir))
    leaving = counts.groupBy("from_url").agg(F.sum("transitions").alias("leaving"))
    return counts.join(leaving, "from_url").select(
        "from_url", "to_url", "transitions", (F.col("transitions") / F.col("leaving")).alias("share"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors grouped by the day of their first click, and how many return on each later day."""
    use_utc(spark)
    clicks = read_clicks(spark, data_dir).where(F.col("ts").isNotNull())
    days = clicks.select("name", utc_date(ms_to_ts("ts")).alias("day")).distinct()
    dated = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("name")))
    counts = dated.groupBy("cohort_day", F.date_diff("day", "cohort_day").cast("long").alias("days_since")).agg(
        F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_day", "days_since", "cohort_size", "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def apply_delivery(spark: SparkSession, batch: DataFrame, day: int, table: str) -> None:
    """Bring one day's delivery of raw clicks into the hourly traffic table under ``table``.

    ``{table}/visits`` keeps each delivery's clicks per hour and visitor, in a partition
    for the click's day and the delivery. ``{table}/hours`` keeps the result, a partition
    per hour. A delivery replaces its own visits and then the hours that it touches, so
    it can be applied again, also after a failure between the two steps.
    """
    hour = F.floor(F.col("ts") / F.lit(MS_PER_HOUR))
    clicks = batch.where(F.col("ts").isNotNull()).select("seq", "name", hour.alias("hour")).distinct()
    visits = clicks.groupBy("hour", "name").agg(F.count(F.lit(1)).alias("clicks")).select(
        "hour", "name", "clicks", F.floor(F.col("hour") / 24).alias("day"), F.lit(day).cast("long").alias("delivery"))
    replace_partitions(visits, f"{table}/visits", ["day", "delivery"])
    kept = spark.read.schema(visits.schema).parquet(f"{table}/visits")
    touched = kept.where(F.col("delivery") == day).select("day", "hour").distinct()
    late = F.when(F.col("delivery") > F.col("day"), F.col("clicks")).otherwise(0)
    hours = kept.join(touched, ["day", "hour"], "left_semi").groupBy("hour").agg(
        F.sum("clicks").alias("clicks"), F.count_distinct(F.struct("name")).alias("visitors"),
        F.sum(late).alias("late_clicks"), F.count_distinct("delivery").alias("updates"))
    replace_partitions(hours, f"{table}/hours", ["hour"])


def hourly_traffic_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """An hourly traffic table kept right while daily deliveries bring late clicks for earlier hours."""
    use_utc(spark)
    table = table or new_work_dir(spark, "hourly_traffic")
    log = read_clicks(spark, data_dir)
    received = F.floor(F.unix_millis("received_at") / F.lit(MS_PER_DAY))
    for day in sorted(r[0] for r in log.select(received).distinct().collect()):
        start, end = (F.timestamp_millis(F.lit(d * MS_PER_DAY)) for d in (day, day + 1))
        apply_delivery(spark, log.where((F.col("received_at") >= start) & (F.col("received_at") < end)), day, table)
    hours = spark.read.schema("clicks long, visitors long, late_clicks long, updates long, hour long").parquet(
        f"{table}/hours")
    return hours.select(ms_to_ts(F.col("hour") * MS_PER_HOUR).alias("hour"), "clicks", "visitors", "late_clicks",
                        "updates")


# ---------------------------------------------------------------- reference SQL

_STEPS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
steps AS (SELECT *, ts - lag(ts) OVER w AS since, lead(ts) OVER w - ts AS until, lead(url) OVER w AS next_url
          FROM v WINDOW w AS (PARTITION BY name ORDER BY ts, seq))
"""

CLICK_SESSIONS_SQL = _STEPS_SQL + f"""
, numbered AS (SELECT *, sum(CASE WHEN since <= {GAP_MS} THEN 0 ELSE 1 END)
               OVER (PARTITION BY name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM steps)
SELECT name, {sql_ts('min(ts)')} AS session_start, {sql_ts('max(ts)')} AS session_end,
       max(ts) - min(ts) AS duration_ms, count(*) AS clicks, count(DISTINCT url) AS urls,
       arg_min(url, (ts, seq)) AS entry_url, arg_max(url, (ts, seq)) AS exit_url
FROM numbered GROUP BY name, session
"""

ABANDONED_CARTS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
steps AS (SELECT *, lag(ts) OVER w AS before, lag(url) OVER w AS page_before
          FROM v WHERE url IN ('{CART}', '{PAY}') WINDOW w AS (PARTITION BY name ORDER BY ts, seq)),
waits AS (SELECT *, sum(CASE WHEN ts - before <= {GAP_MS} AND page_before = '{CART}' THEN 0 ELSE 1 END)
          OVER (PARTITION BY name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS wait FROM steps)
SELECT name, {sql_ts('min(ts)')} AS first_cart_ts, {sql_ts('max(ts)')} AS last_cart_ts,
       count(*) AS cart_clicks, {sql_ts(f'max(ts) + {GAP_MS}')} AS abandoned_at
FROM waits GROUP BY name, wait HAVING NOT bool_or(url = '{PAY}')
"""

PAGE_TRANSITIONS_SQL = _STEPS_SQL + f"""
SELECT url AS from_url, CASE WHEN until <= {GAP_MS} THEN next_url END AS to_url, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM steps GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT name, CAST({sql_ts('ts')} AS DATE) AS day FROM click_log WHERE ts IS NOT NULL),
dated AS (SELECT *, min(day) OVER (PARTITION BY name) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM dated WHERE day = cohort_day GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS BIGINT) AS days_since, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_day) GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_BACKFILL_SQL = f"""
WITH v AS (SELECT DISTINCT seq, name, ts, CAST(received_at AS DATE) AS delivery FROM click_log WHERE ts IS NOT NULL),
h AS (SELECT *, {sql_ts(sql_floor('ts', 3600000))} AS hour FROM v)
SELECT hour, count(*) AS clicks, count(DISTINCT coalesce('+' || name, '')) AS visitors,
       count(*) FILTER (delivery > CAST(hour AS DATE)) AS late_clicks, count(DISTINCT delivery) AS updates
FROM h GROUP BY hour
"""
