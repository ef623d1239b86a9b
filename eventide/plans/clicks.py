"""Batch jobs over the click log: window counts, visitors and rankings.

Each job takes ``(spark, data_dir)``, reads ``click_log`` from ``data_dir``
and returns its result as a DataFrame. Valid clicks are rows with an event
time, one per ``seq``; double submits under a new ``seq`` count as clicks.
Names and URLs are compared exactly, and all null names form one visitor.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables,
for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.lines import click_line, uv_line
from eventide.functions.timecols import MS_PER_HOUR, bucket_start, ts_to_ms, utc_date
from eventide.operators import ranking, windows
from eventide.plans.common import VALID_CLICKS_SQL, sql_floor, sql_time_text, sql_ts, write_table
from eventide.session import use_utc
from eventide.sources.tables import read_clicks, timed_clicks, valid_clicks

TEN_SECONDS = "10 seconds"
FIVE_SECONDS = "5 seconds"


def _clicks(spark: SparkSession, data_dir: str, columns=("name", "url")) -> DataFrame:
    use_utc(spark)
    return valid_clicks(read_clicks(spark, data_dir), columns)


def _deliveries(spark: SparkSession, data_dir: str, columns=("name", "url")) -> DataFrame:
    use_utc(spark)
    return timed_clicks(read_clicks(spark, data_dir), columns)


def tumbling_user_clicks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clicks per visitor in 10 s tumbling windows, written as a table."""
    counts = windows.window_counts(_clicks(spark, data_dir, ["name"]), ["name"], TEN_SECONDS)
    return write_table(spark, counts, "tumbling_user_clicks", out)


def sliding_user_clicks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clicks per visitor in 10 s windows sliding by 5 s, written as a table."""
    counts = windows.window_counts(_deliveries(spark, data_dir, ["name"]), ["name"], TEN_SECONDS, FIVE_SECONDS, once="seq")
    return write_table(spark, counts, "sliding_user_clicks", out)


def pv_uv_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per exact unique visitor in 10 s tumbling windows."""
    return windows.pv_uv(_clicks(spark, data_dir, ["name"]), "name", TEN_SECONDS)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique visitors per 10 s tumbling window with its bounds."""
    return windows.unique_visitors(_clicks(spark, data_dir, ["name"]), "name", TEN_SECONDS)


def window_visitor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct visitors of each 10 s tumbling window."""
    return windows.visitor_sets(_clicks(spark, data_dir, ["name"]), "name", TEN_SECONDS)


def url_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL ranked by clicks in each 10 s window sliding by 5 s."""
    return ranking.rank_in_window(_clicks(spark, data_dir, ["url"]), "url", TEN_SECONDS, FIVE_SECONDS)


def top_urls(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked URLs of each 10 s window sliding by 5 s."""
    return ranking.rank_in_window(_clicks(spark, data_dir, ["url"]), "url", TEN_SECONDS, FIVE_SECONDS, n=n)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid click rendered as its record text."""
    clicks = _clicks(spark, data_dir)
    return clicks.select("seq", click_line().alias("line"))


def uv_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 10 s window's unique visitor count as a report line."""
    uv = unique_visitors(spark, data_dir)
    return uv.select("window_start", uv_line().alias("line"))


def window_latest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's latest click per 10 s tumbling window, by ts then seq."""
    return windows.latest_per_window(_clicks(spark, data_dir), ["name"], TEN_SECONDS)


def window_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and 10 s window sliding by 5 s: clicks, distinct URLs, first and last time."""
    return windows.window_summary(_deliveries(spark, data_dir), ["name"], "url", TEN_SECONDS, FIVE_SECONDS)


def window_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's ordered page path per one minute tumbling window."""
    return windows.window_paths(_clicks(spark, data_dir), ["name"], "url", "1 minute")


def url_pv_uv_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per URL, 1 h windows sliding by 15 min."""
    return windows.pv_uv(_deliveries(spark, data_dir), "name", "1 hour", "15 minutes", keys=["url"], once="seq")


def daily_user_url_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per UTC day, visitor and URL, with first and last click time."""
    clicks = _clicks(spark, data_dir).withColumn("day", utc_date("ts"))
    return clicks.groupBy("day", "name", "url").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def daily_visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and visitor: clicks, distinct pages, first/last click, span, home clicks."""
    clicks = _clicks(spark, data_dir).withColumn("day", utc_date("ts"))
    per_url = clicks.groupBy("day", "name", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    per_visitor = per_url.groupBy("day", "name").agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias("urls"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
        F.sum(F.when(F.col("url") == "./home", F.col("n")).otherwise(0)).alias("home_clicks"),
    )
    return per_visitor.select(
        "day", "name", "clicks", "urls", "first_ts", "last_ts",
        (ts_to_ms("last_ts") - ts_to_ms("first_ts")).alias("active_ms"),
        F.col("home_clicks").cast("long").alias("home_clicks"))


def hourly_click_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: clicks, exact visitors, views per visitor, top URL and the hot visitor's share."""
    clicks = _clicks(spark, data_dir).withColumn("window_start", bucket_start("ts", MS_PER_HOUR))
    return hourly_dashboard(clicks)


def hourly_dashboard(clicks: DataFrame) -> DataFrame:
    """The hourly summary from clicks carrying their hour in ``window_start``."""
    per_visitor = clicks.groupBy("window_start", "name").agg(F.count(F.lit(1)).alias("n"))
    visitors = per_visitor.groupBy("window_start").agg(
        F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("visitors"), F.max("n").alias("hot"))
    per_url = clicks.groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("n"))
    top = per_url.groupBy("window_start").agg(F.min(F.struct((-F.col("n")).alias("neg"), "url")).alias("top"))
    return visitors.join(top, "window_start").select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "clicks", "visitors",
        (F.col("clicks") / F.col("visitors")).alias("pv_per_uv"),
        F.col("top.url").alias("top_url"),
        (-F.col("top.neg")).alias("top_url_clicks"),
        (F.col("hot") / F.col("clicks")).alias("hot_share"),
    )


def hot_visitor_windows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most active visitors of each hour and their share of its clicks."""
    clicks = _clicks(spark, data_dir, ["name"]).withColumn("window_start", bucket_start("ts", MS_PER_HOUR))
    counts = clicks.groupBy("window_start", "name").agg(F.count(F.lit(1)).alias("clicks"))
    totals = counts.groupBy("window_start").agg(F.sum("clicks").alias("total"))
    ranked = ranking.rank_counts(counts, ["window_start"], "name", n=n, nulls_last=True)
    return ranked.join(totals, "window_start").select(
        "window_start", "rank", "name", "clicks", (F.col("clicks") / F.col("total")).alias("share"))


def visitor_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor the latest click (greatest ts, then seq) and the number of clicks.

    This is what keyed value state overwritten by every click holds, made
    independent of arrival order.
    """
    clicks = _clicks(spark, data_dir)
    last = clicks.groupBy("name").agg(
        F.max(F.struct("ts", "seq", "url")).alias("last"), F.count(F.lit(1)).alias("clicks"))
    return last.select("name", F.col("last.url").alias("last_url"), F.col("last.ts").alias("last_ts"),
                       F.col("last.seq").alias("last_seq"), "clicks")


def duplicate_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: raw rows, repeated deliveries, double submits and rows without time."""
    use_utc(spark)
    raw = read_clicks(spark, data_dir)
    deliveries = raw.groupBy("seq", "name", "url", "ts", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    per_combo = (deliveries.withColumn("day", utc_date("received_at"))
                 .groupBy("day", "name", "url", "ts")
                 .agg(F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("k")))
    has_ts = F.col("ts").isNotNull()
    per_day = per_combo.groupBy("day").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("k").alias("seqs"),
        F.sum(F.when(has_ts, F.col("k")).otherwise(0)).alias("valid"),
        F.count(F.when(has_ts, 1)).alias("combos"),
        F.sum(F.when(~has_ts, F.col("k")).otherwise(0)).alias("missing_ts"),
    )
    return per_day.select(
        "day", "raw_rows",
        (F.col("raw_rows") - F.col("seqs")).alias("redelivered"),
        (F.col("valid") - F.col("combos")).alias("double_submits"),
        F.col("missing_ts").cast("long").alias("missing_ts"))


# ---------------------------------------------------------------- reference SQL

def _window_rows(size: int, slide: int) -> str:
    """Valid clicks with one row per window they fall in, as ``ws`` (ms)."""
    copies = size // slide
    return (f"SELECT v.*, ({sql_floor('ts', slide)} - r.i * {slide}) AS ws "
            f"FROM ({VALID_CLICKS_SQL}) v CROSS JOIN range({copies}) r(i)")


TUMBLING_USER_CLICKS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, name, count(*) AS clicks
FROM ({_window_rows(10000, 10000)}) GROUP BY ws, name
"""

SLIDING_USER_CLICKS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, name, count(*) AS clicks
FROM ({_window_rows(10000, 5000)}) GROUP BY ws, name
"""

PV_UV_RATIO_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end,
       count(*) AS pv,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv,
       count(*) / (count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END)) AS pv_per_uv
FROM ({_window_rows(10000, 10000)}) GROUP BY ws
"""

UNIQUE_VISITORS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv
FROM ({_window_rows(10000, 10000)}) GROUP BY ws
"""

WINDOW_VISITOR_SETS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS visitors,
       bool_or(name IS NULL) AS has_null_name,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv
FROM ({_window_rows(10000, 10000)}) GROUP BY ws
"""

_URL_COUNTS_SQL = f"""
SELECT ws, url, count(*) AS clicks,
       row_number() OVER (PARTITION BY ws ORDER BY count(*) DESC, url) AS rank
FROM ({_window_rows(10000, 5000)}) GROUP BY ws, url
"""

URL_RANKING_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, rank, url, clicks
FROM ({_URL_COUNTS_SQL})
"""

TOP_URLS_SQL = URL_RANKING_SQL + " WHERE rank <= 3"

CLICK_LINES_SQL = f"""
SELECT seq, 'Event{{name=''' || coalesce(name, 'null') || ''', url=''' || url || ''', timeStamp='
       || {sql_time_text('ts')} || '}}' AS line
FROM ({VALID_CLICKS_SQL})
"""

UV_REPORT_LINES_SQL = f"""
SELECT window_start,
       '当前窗口时间信息：' || {sql_time_text('epoch_ms(window_start)')} || ' ~ '
       || {sql_time_text('epoch_ms(window_end)')} || ', UV数为： ' || CAST(uv AS VARCHAR) AS line
FROM ({UNIQUE_VISITORS_SQL})
"""

WINDOW_LATEST_CLICK_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, name,
       arg_max(url, (ts, seq)) AS url, {sql_ts('max(ts)')} AS ts, arg_max(seq, (ts, seq)) AS seq,
       count(*) AS clicks
FROM ({_window_rows(10000, 10000)}) GROUP BY ws, name
"""

WINDOW_CLICK_SUMMARY_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 10000')} AS window_end, name,
       count(*) AS clicks, count(DISTINCT url) AS urls,
       {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts
FROM ({_window_rows(10000, 5000)}) GROUP BY ws, name
"""

WINDOW_CLICK_PATHS_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 60000')} AS window_end, name, path,
       len(path) AS steps,
       (SELECT count(*) FROM range(2, len(path) + 1) t(i) WHERE path[i] IS DISTINCT FROM path[i - 1]) AS changes
FROM (SELECT ws, name, list(url ORDER BY ts, seq) AS path
      FROM ({_window_rows(60000, 60000)}) GROUP BY ws, name)
"""

URL_PV_UV_SLIDING_SQL = f"""
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 3600000')} AS window_end, url,
       count(*) AS pv,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS uv,
       count(*) / (count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END)) AS pv_per_uv
FROM ({_window_rows(3600000, 900000)}) GROUP BY ws, url
"""

DAILY_USER_URL_CLICKS_SQL = f"""
SELECT CAST({sql_ts('ts')} AS DATE) AS day, name, url, count(*) AS clicks,
       {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts
FROM ({VALID_CLICKS_SQL}) GROUP BY ALL
"""

DAILY_VISITOR_ACTIVITY_SQL = f"""
SELECT CAST({sql_ts('ts')} AS DATE) AS day, name, count(*) AS clicks, count(DISTINCT url) AS urls,
       {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts,
       max(ts) - min(ts) AS active_ms, count(*) FILTER (WHERE url = './home') AS home_clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY ALL
"""

HOURLY_CLICK_DASHBOARD_SQL = f"""
WITH h AS (SELECT *, {sql_floor('ts', 3600000)} AS hs FROM ({VALID_CLICKS_SQL})),
per_visitor AS (SELECT hs, name, count(*) AS n FROM h GROUP BY hs, name),
per_url AS (SELECT hs, url, count(*) AS n FROM h GROUP BY hs, url),
top AS (SELECT hs, arg_min(url, (-n, url)) AS top_url, max(n) AS top_url_clicks FROM per_url GROUP BY hs),
vis AS (SELECT hs, sum(n) AS clicks, count(*) AS visitors, max(n) AS hot FROM per_visitor GROUP BY hs)
SELECT {sql_ts('vis.hs')} AS window_start, {sql_ts('vis.hs + 3600000')} AS window_end,
       CAST(clicks AS BIGINT) AS clicks, visitors, clicks / visitors AS pv_per_uv,
       top_url, top_url_clicks, hot / clicks AS hot_share
FROM vis JOIN top USING (hs)
"""

HOT_VISITOR_WINDOWS_SQL = f"""
SELECT {sql_ts('hs')} AS window_start, rank, name, clicks, clicks / total AS share
FROM (SELECT hs, name, count(*) AS clicks, sum(count(*)) OVER (PARTITION BY hs) AS total,
             row_number() OVER (PARTITION BY hs ORDER BY count(*) DESC, name NULLS LAST) AS rank
      FROM (SELECT *, {sql_floor('ts', 3600000)} AS hs FROM ({VALID_CLICKS_SQL})) GROUP BY hs, name)
WHERE rank <= 5
"""

VISITOR_LAST_PAGE_SQL = f"""
SELECT name, arg_max(url, (ts, seq)) AS last_url, {sql_ts('max(ts)')} AS last_ts,
       arg_max(seq, (ts, seq)) AS last_seq, count(*) AS clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY name
"""

DUPLICATE_CLICK_REPORT_SQL = """
WITH raw AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM click_log),
d AS (SELECT DISTINCT seq, name, url, ts, day FROM raw)
SELECT r.day, r.raw_rows, r.raw_rows - s.seqs AS redelivered,
       s.valid - s.combos AS double_submits, s.missing_ts
FROM (SELECT day, count(*) AS raw_rows FROM raw GROUP BY day) r
JOIN (SELECT day, count(*) AS seqs,
             count(*) FILTER (WHERE ts IS NOT NULL) AS valid,
             count(*) FILTER (WHERE ts IS NULL) AS missing_ts,
             (SELECT count(*) FROM (SELECT DISTINCT name, url, ts FROM d d2
                                    WHERE d2.day = d.day AND d2.ts IS NOT NULL)) AS combos
      FROM d GROUP BY day) s USING (day)
"""
