"""Batch jobs on arrival order: watermarks, late clicks and timers.

Arrival order is ascending ``seq``. With zero out-of-order tolerance, the
watermark on a click's arrival is the greatest event time among earlier
valid clicks minus 1 ms, as a stream reading the log in order would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.lines import event_timer_line, processing_timer_line
from eventide.functions.timecols import MS_PER_HOUR, bucket_start
from eventide.operators import watermark as wm
from eventide.operators.windows import window_counts
from eventide.plans.common import VALID_CLICKS_SQL, sql_floor, sql_time_text, sql_ts
from eventide.session import use_utc
from eventide.sources.tables import one_per_seq, read_clicks, valid_clicks

TIMER_DELAY = "10 seconds"
WINDOW = "10 seconds"


def _traced(spark: SparkSession, data_dir: str, columns=("name", "url")) -> DataFrame:
    use_utc(spark)
    return wm.with_watermark_trace(valid_clicks(read_clicks(spark, data_dir), columns))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid click with the watermark on its arrival and whether it is behind it."""
    flagged = wm.late_flags(_traced(spark, data_dir, ()), WINDOW)
    return flagged.select("seq", "ts", "watermark", "behind")


def late_click_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks a 10 s tumbling window job drops because their window had closed."""
    flagged = wm.late_flags(_traced(spark, data_dir), WINDOW)
    return flagged.where("dropped").select("seq", "name", "url", "ts", "watermark", "window_start")


def on_time_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor 10 s tumbling counts of the clicks a streaming job keeps."""
    flagged = wm.late_flags(_traced(spark, data_dir, ["name"]), WINDOW)
    return window_counts(flagged.where(~F.col("dropped")), ["name"], WINDOW)


def late_click_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: clicks, clicks behind the watermark and clicks dropped."""
    flagged = wm.late_flags(_traced(spark, data_dir, ()), WINDOW)
    hourly = flagged.groupBy(bucket_start("ts", MS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("behind"), 1)).alias("behind"),
        F.count(F.when(F.col("dropped"), 1)).alias("dropped"))
    return hourly.withColumn("dropped_share", F.col("dropped") / F.col("clicks"))


def event_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: each click's arrival with the watermark, and its timer 10 s later."""
    use_utc(spark)
    clicks = valid_clicks(read_clicks(spark, data_dir), ["name"])
    return wm.event_time_timers(clicks, ["name"], TIMER_DELAY).select("name", "kind", "at", "watermark", "seq")


def timer_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time timer job's arrivals and firings as report lines."""
    rows = event_time_timers(spark, data_dir)
    return rows.select("kind", "seq", "name", event_timer_line().alias("line"))


def processing_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's arrival time, and a timer 10 s later under one global key."""
    use_utc(spark)
    arrivals = one_per_seq(read_clicks(spark, data_dir), ["seq", "received_at"])
    return wm.processing_time_timers(arrivals, "received_at", TIMER_DELAY)


def processing_timer_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing-time timer job's arrivals and firings as report lines."""
    rows = processing_time_timers(spark, data_dir)
    return rows.select("kind", "seq", processing_timer_line().alias("line"))


# ---------------------------------------------------------------- reference SQL

_TRACE_SQL = f"""
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
FROM ({VALID_CLICKS_SQL})
"""

_FLAGS_SQL = f"""
SELECT *, coalesce(ts <= wm, false) AS behind, {sql_floor('ts', 10000)} AS ws,
       coalesce({sql_floor('ts', 10000)} + 9999 <= wm, false) AS dropped
FROM ({_TRACE_SQL})
"""

WATERMARK_TRACE_SQL = f"SELECT seq, {sql_ts('ts')} AS ts, {sql_ts('wm')} AS watermark, behind FROM ({_FLAGS_SQL})"

LATE_CLICK_DROPS_SQL = f"""
SELECT seq, name, url, {sql_ts('ts')} AS ts, {sql_ts('wm')} AS watermark, {sql_ts('ws')} AS window_start
FROM ({_FLAGS_SQL}) WHERE dropped
"""

ON_TIME_USER_CLICKS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, name, count(*) AS clicks
FROM ({_FLAGS_SQL}) WHERE NOT dropped GROUP BY ws, name
"""

LATE_CLICK_RATE_HOURLY_SQL = f"""
SELECT {sql_ts(sql_floor('ts', 3600000))} AS window_start, count(*) AS clicks,
       count(*) FILTER (WHERE behind) AS behind, count(*) FILTER (WHERE dropped) AS dropped,
       count(*) FILTER (WHERE dropped) / count(*) AS dropped_share
FROM ({_FLAGS_SQL}) GROUP BY 1
"""

EVENT_TIME_TIMERS_SQL = f"""
WITH v AS (SELECT *, greatest(coalesce(wm + 1, ts), ts) AS incl FROM ({_TRACE_SQL})),
t AS (SELECT name, ts + 10000 AS tat, arg_min(seq, seq) AS s, arg_min(incl, seq) AS incl
      FROM v GROUP BY name, ts + 10000),
rec AS (SELECT ts AS r FROM v WHERE wm IS NULL OR ts > wm + 1),
f AS (SELECT t.*, rec.r FROM t ASOF LEFT JOIN rec ON rec.r >= t.tat + 1)
SELECT name, 'arrival' AS kind, {sql_ts('ts')} AS "at", {sql_ts('wm')} AS watermark, seq FROM v
UNION ALL
SELECT name, 'timer', {sql_ts('tat')},
       {sql_ts('CASE WHEN incl >= tat + 1 THEN incl ELSE r END - 1')}, s FROM f
"""

EVENT_TIME_TIMERS_NO_WATERMARK_SQL = f'SELECT name, kind, "at", seq FROM ({EVENT_TIME_TIMERS_SQL})'

TIMER_REPORT_LINES_SQL = f"""
SELECT kind, seq, name,
       CASE WHEN kind = 'arrival' THEN '数据到达，当前时间为：' ELSE '定时器逻辑触发，当前处理时间为：' END
       || {sql_time_text('epoch_ms("at")')} || ', watermark为：'
       || coalesce({sql_time_text('epoch_ms(watermark)')}, 'null') AS line
FROM ({EVENT_TIME_TIMERS_SQL})
"""

PROCESSING_TIME_TIMERS_SQL = """
WITH d AS (SELECT DISTINCT seq, received_at AT TIME ZONE 'UTC' AS received_at FROM click_log)
SELECT 'arrival' AS kind, received_at AS "at", seq FROM d
UNION ALL
SELECT 'timer', received_at + INTERVAL 10 SECOND, min(seq) FROM d GROUP BY received_at + INTERVAL 10 SECOND
"""

PROCESSING_TIMER_REPORT_LINES_SQL = f"""
SELECT kind, seq,
       CASE WHEN kind = 'arrival' THEN '数据到达，当前时间为：' ELSE '定时器逻辑触发，当前处理时间为：' END
       || {sql_time_text('epoch_us("at") // 1000')} AS line
FROM ({PROCESSING_TIME_TIMERS_SQL})
"""
