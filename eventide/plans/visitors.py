"""Batch jobs over many visitors and pages: unique visitors from stored sets, busiest days, active
time, and the daily chart of all pages."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_MINUTE, ts_to_ms, utc_date
from eventide.operators.accumulate import accumulate
from eventide.operators.ranking import numbered
from eventide.operators.visitor_sets import calendar_rollup, store_visitor_sets
from eventide.operators.windows import busiest_windows
from eventide.plans.common import VALID_CLICKS_SQL, sql_ts
from eventide.session import new_work_dir, use_utc
from eventide.sources.tables import read_clicks, valid_clicks


def _clicks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return valid_clicks(read_clicks(spark, data_dir), columns)


def unique_visitors_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exact unique visitors and page views per hour, day and week, from visitor sets stored per hour."""
    sets = store_visitor_sets(_clicks(spark, data_dir, "name"), path or new_work_dir(spark, "visitor_sets"))
    return calendar_rollup(sets).withColumn("pv_per_uv", F.col("pv") / F.col("uv"))


def visitor_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's busiest 24 hours, starting at any minute, to set limits and to spot crawlers."""
    busiest = busiest_windows(_clicks(spark, data_dir, "name"), ["name"], "24 hours", "1 minute")
    return busiest.select("name", F.col("window_start").alias("peak_start"), F.col("window_end").alias("peak_end"),
                          F.col("most").alias("peak_clicks"), F.col("rows").alias("clicks"))


class ActiveTime:
    """The time covered by clicks, each of which makes a visitor active for ``span_ms``.

    Held are the number of clicks and the spells, as sorted starts and ends that neither
    overlap nor touch.
    """

    def __init__(self, span_ms: int = 5 * MS_PER_MINUTE):
        self.span_ms = span_ms

    def create(self) -> tuple[int, list[int], list[int]]:
        return 0, [], []

    def add(self, held: tuple, ms: int) -> tuple:
        return self.joined(held, 1, int(ms), int(ms) + self.span_ms)

    def merge(self, left: tuple, right: tuple) -> tuple:
        left, right = sorted((left, right), key=lambda held: -len(held[1]))
        total = (left[0] + right[0], left[1], left[2])
        for start, end in zip(right[1], right[2]):
            total = self.joined(total, 0, start, end)
        return total

    def joined(self, held: tuple, clicks: int, start: int, end: int) -> tuple:
        """``held`` with another spell, put together with those that it meets."""
        count, starts, ends = held
        first, last = bisect_left(ends, start), bisect_right(starts, end)
        if first < last:
            start, end = min(start, starts[first]), max(end, ends[last - 1])
        starts[first:last], ends[first:last] = [start], [end]
        return count + clicks, starts, ends

    def result(self, held: tuple) -> tuple[int, int, int, int]:
        lengths = [end - start for start, end in zip(held[1], held[2])]
        return held[0], len(lengths), sum(lengths), max(lengths)


def visitor_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each visitor was active per day: spells of clicks less than five minutes apart."""
    clicks = _clicks(spark, data_dir, "name").select(utc_date("ts").alias("day"), "name", ts_to_ms("ts").alias("ms"))
    return accumulate(clicks, ["day", "name"], "ms", ActiveTime(), "clicks long, spells long, active_ms long, longest_ms long")


def daily_url_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages of each day by clicks, with their rank of the day before and the running share of clicks."""
    clicks = _clicks(spark, data_dir, "url")
    counts = clicks.groupBy(utc_date("ts").alias("day"), "url").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = numbered(counts, [F.col("clicks").desc(), F.col("url")], ["day"], "clicks")
    totals = ranked.groupBy("day").agg(F.sum("clicks").alias("total"))  # one row per day
    earlier = ranked.select(F.date_add("day", 1).alias("day"), "url", F.col("position").alias("previous_rank"))
    return ranked.join(earlier, ["day", "url"], "left").join(totals, "day").select(
        "day", F.col("position").alias("rank"), "url", "clicks", "previous_rank",
        (F.col("clicks") / F.col("total")).alias("share"),
        ((F.col("before") + F.col("clicks")) / F.col("total")).alias("running_share"))


# ---------------------------------------------------------------- reference SQL

UNIQUE_VISITORS_ROLLUP_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
t AS (SELECT name, {sql_ts('ts')} AS clicked FROM v),
p AS (SELECT unnest(['hour', 'day', 'week']) AS period)
SELECT period, CAST(date_trunc(period, clicked) AS TIMESTAMP) AS period_start, count(*) AS pv,
       count(DISTINCT name) + CAST(bool_or(name IS NULL) AS INT) AS uv,
       count(*) / (count(DISTINCT name) + CAST(bool_or(name IS NULL) AS INT)) AS pv_per_uv
FROM t, p GROUP BY 1, 2
"""

VISITOR_PEAK_DAY_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
m AS (SELECT name, (ts - ts % 60000) // 60000 AS minute, count(*) AS n FROM v GROUP BY 1, 2),
w AS (SELECT a.name, a.minute, sum(b.n) AS n FROM m a JOIN m b
      ON a.name IS NOT DISTINCT FROM b.name AND b.minute BETWEEN a.minute - 1439 AND a.minute GROUP BY 1, 2),
best AS (SELECT name, minute, n, row_number() OVER (PARTITION BY name ORDER BY n DESC, minute) AS place FROM w),
total AS (SELECT name, sum(n) AS clicks FROM m GROUP BY 1)
SELECT best.name, {sql_ts('(minute - 1439) * 60000')} AS peak_start, {sql_ts('(minute + 1) * 60000')} AS peak_end,
       CAST(n AS BIGINT) AS peak_clicks, CAST(clicks AS BIGINT) AS clicks
FROM best JOIN total ON best.name IS NOT DISTINCT FROM total.name WHERE place = 1
"""

VISITOR_ACTIVE_TIME_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
d AS (SELECT CAST({sql_ts('ts')} AS DATE) AS day, name, ts FROM v),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > 300000, true) AS begins FROM d
      WINDOW w AS (PARTITION BY day, name ORDER BY ts)),
s AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY day, name ORDER BY ts) AS spell FROM g),
l AS (SELECT day, name, spell, count(*) AS n, max(ts) - min(ts) + 300000 AS ms FROM s GROUP BY 1, 2, 3)
SELECT day, name, CAST(sum(n) AS BIGINT) AS clicks, count(*) AS spells, CAST(sum(ms) AS BIGINT) AS active_ms,
       max(ms) AS longest_ms FROM l GROUP BY 1, 2
"""

DAILY_URL_CHART_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
c AS (SELECT CAST({sql_ts('ts')} AS DATE) AS day, url, count(*) AS clicks FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS rank, sum(clicks) OVER w AS running, sum(clicks) OVER (PARTITION BY day) AS total
      FROM c WINDOW w AS (PARTITION BY day ORDER BY clicks DESC, url))
SELECT r.day, r.rank, r.url, r.clicks, p.rank AS previous_rank, r.clicks / r.total AS share, r.running / r.total AS running_share
FROM r LEFT JOIN r p ON p.day + 1 = r.day AND p.url = r.url
"""
