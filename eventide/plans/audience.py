"""Batch jobs over who the visitors are: the way to a purchase, merged names and segments.

All three collapse clicks per visitor and time span before anything is shuffled twice, so a
visitor with much of the traffic costs no more than others after the first aggregation.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_HOUR, ms_to_ts, ts_to_ms, utc_date
from eventide.plans.common import VALID_CLICKS_SQL, sql_ts, write_table
from eventide.plans.visits import CART, PAY
from eventide.session import use_utc
from eventide.sources.tables import read_clicks, valid_clicks

PRODUCT_PREFIX = "./prod?id="
CRAWLER_HOURS = 16  # hours of one day in which people rarely all click

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def funnel(clicks: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Per day, how many visitors of ``clicks`` (``name, url, seq, ts``) take the ``steps`` in order.

    A step is a page's name and the condition on ``url`` that tells it. Visitors take a step
    with their first such click after the step before, so each step needs only one row per visitor and
    day of the last one. These rows are written once and joined to the clicks on the next page.
    """
    spark = clicks.sparkSession
    timed = clicks.where(F.col("ts").isNotNull()).withColumn("day", utc_date(ms_to_ts("ts")))
    reached = timed.select("day").distinct().withColumn("step", F.lit(0))
    before = None
    for step, (page, is_page) in enumerate(steps, 1):
        on_page = timed.where(is_page).select("day", "name", F.struct("ts", "seq").alias("at"))
        if before is not None:
            later = ((F.col("day") == F.col("last_day")) & F.col("name").eqNullSafe(F.col("last_name"))
                     & (F.col("at") > F.col("last_at")))
            on_page = on_page.join(before, later)
        first = write_table(spark, on_page.groupBy("day", "name").agg(F.min("at").alias("at")), f"funnel-{page}")
        reached = reached.unionByName(first.select("day", F.lit(step).alias("step")))
        before = first.toDF("last_day", "last_name", "last_at")
    counts = reached.groupBy("day").agg(*[F.count_if(F.col("step") == n).alias(page)
                                          for n, (page, _) in enumerate(steps, 1)])
    previous = [F.lit(None).cast("long"), *[F.col(page) for page, _ in steps]]
    rows = [F.struct(F.lit(n).cast("long").alias("step"), F.lit(page).alias("page"), F.col(page).alias("visitors"),
                     (F.col(page) / F.nullif(before, F.lit(0))).alias("share"))
            for n, ((page, _), before) in enumerate(zip(steps, previous), 1)]
    return counts.select("day", F.inline(F.array(*rows)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visitors go from a product page to the cart and on to payment."""
    use_utc(spark)
    url = F.col("url")
    return funnel(read_clicks(spark, data_dir), [
        ("product", url.startswith(PRODUCT_PREFIX)), ("cart", url == CART), ("payment", url == PAY)])


def caseless(name: str | None) -> str | None:
    """A form that is equal for names that match without regard to case, composition and outer white space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def merged_names(clicks: DataFrame) -> DataFrame:
    """Each name of ``clicks`` with the visitor it belongs to, named by the spelling with most clicks.

    Spark has no full case folding, so each distinct name passes through Python once.
    """
    @F.pandas_udf("string")
    def form(names: pd.Series) -> pd.Series:
        return names.map(caseless, na_action="ignore")

    names = clicks.groupBy("name").agg(F.count(F.lit(1)).alias("clicks")).withColumn("form", form("name"))
    same = Window.partitionBy("form")
    return names.select(
        "name", F.first("name").over(same.orderBy(F.col("clicks").desc(), "name")).alias("visitor"), "clicks",
        F.sum("clicks").over(same).alias("visitor_clicks"), F.count(F.lit(1)).over(same).alias("spellings"))


def visitor_identities(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The table from names as sent to visitors, written to ``out`` for other jobs to join with."""
    return write_table(spark, merged_names(valid_clicks(read_clicks(spark, data_dir))), "visitor_identities", out)


def segments(clicks: DataFrame, crawler_hours: int = CRAWLER_HOURS) -> DataFrame:
    """Each visitor of ``clicks`` (``name, url, ts``) with a segment and the figures that decide it.

    ``crawler``: clicks in at least ``crawler_hours`` different hours of one day. Of the others,
    ``buyer``: went to pay; ``undecided``: opened the cart only; ``reader``: neither.
    """
    hour = F.floor(ts_to_ms("ts") / F.lit(MS_PER_HOUR))
    hours = clicks.groupBy("name", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("url") == CART).alias("carts"),
        F.count_if(F.col("url") == PAY).alias("payments"))
    days = hours.groupBy("name", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), *[F.sum(c).alias(c) for c in ("clicks", "carts", "payments")])
    visitors = days.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"), F.max("hours").alias("most_hours"),
        *[F.sum(c).alias(c) for c in ("clicks", "carts", "payments")])
    segment = (F.when(F.col("most_hours") >= crawler_hours, "crawler").when(F.col("payments") > 0, "buyer")
               .when(F.col("carts") > 0, "undecided").otherwise("reader"))
    return visitors.select("name", segment.alias("segment"), "clicks", "days", "most_hours", "carts", "payments")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors told apart by how they browse: crawlers, buyers, undecided ones and readers."""
    use_utc(spark)
    return segments(valid_clicks(read_clicks(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

PURCHASE_FUNNEL_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
paths AS (SELECT CAST({sql_ts('ts')} AS DATE) AS day, name,
                 string_agg(CASE WHEN starts_with(url, '{PRODUCT_PREFIX}') THEN 'a' WHEN url = '{CART}' THEN 'b'
                                 WHEN url = '{PAY}' THEN 'c' ELSE '' END, '' ORDER BY ts, seq) AS path
          FROM v GROUP BY 1, 2),
days AS (SELECT day, count(*) FILTER (path LIKE '%a%') AS a, count(*) FILTER (path LIKE '%a%b%') AS b,
                count(*) FILTER (path LIKE '%a%b%c%') AS c FROM paths GROUP BY day)
SELECT day, 1 AS step, 'product' AS page, a AS visitors, CAST(NULL AS DOUBLE) AS share FROM days
UNION ALL SELECT day, 2, 'cart', b, b / nullif(a, 0) FROM days
UNION ALL SELECT day, 3, 'payment', c, c / nullif(b, 0) FROM days
"""

VISITOR_SEGMENTS_SQL = f"""
WITH v AS ({VALID_CLICKS_SQL}),
days AS (SELECT name, CAST({sql_ts('ts')} AS DATE) AS day, count(*) AS clicks,
                count(DISTINCT date_part('hour', {sql_ts('ts')})) AS hours, count(*) FILTER (url = '{CART}') AS carts,
                count(*) FILTER (url = '{PAY}') AS payments FROM v GROUP BY 1, 2),
visitors AS (SELECT name, sum(clicks) AS clicks, count(*) AS days, max(hours) AS most_hours, sum(carts) AS carts,
                    sum(payments) AS payments FROM days GROUP BY name)
SELECT *, CASE WHEN most_hours >= {CRAWLER_HOURS} THEN 'crawler' WHEN payments > 0 THEN 'buyer'
               WHEN carts > 0 THEN 'undecided' ELSE 'reader' END AS segment FROM visitors
"""
