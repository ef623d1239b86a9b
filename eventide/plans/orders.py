"""Batch jobs over app orders and payment notices: reconciliation and its reports.

Orders and payments are valid with an order id and a time, one row per
``seq``. Order ids match exactly as sent (case and spaces matter); payment
status and source are carried but never decide a match.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.lines import reconciliation_line, tuple_text
from eventide.functions.timecols import MS_PER_DAY, MS_PER_HOUR, bucket_start, ms_to_ts, ts_to_ms, utc_date
from eventide.operators import reconcile as rec
from eventide.plans.common import sql_floor, sql_ts, write_table
from eventide.session import new_work_dir, use_utc
from eventide.sources.tables import (one_per_seq, read_orders, read_payments, read_table,
                                     valid_orders, valid_payments)

ORDER_WAIT = "5 seconds"
RESULT_COLUMNS = ["order_id", "outcome", "app_ts", "pay_ts", "app_seq", "pay_seq", "decided_at"]


def _inputs(spark: SparkSession, data_dir: str, app_cols=(), pay_cols=()) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return (valid_orders(read_orders(spark, data_dir), app_cols),
            valid_payments(read_payments(spark, data_dir), pay_cols))


def reconcile_rows(spark: SparkSession, data_dir: str, order_wait: int | str = ORDER_WAIT,
                   success_only: bool = False, payload: bool = False) -> DataFrame:
    """Reconciliation outcomes of all orders and payments (see :mod:`eventide.operators.reconcile`)."""
    app, pay = _inputs(spark, data_dir, ["source"], ["source", "status"])
    if success_only:
        pay = pay.where(F.col("status") == "success")
    if payload:
        return rec.reconcile(app, pay, "order_id", order_wait, ["source"], ["source", "status"])
    return rec.reconcile(app.drop("source"), pay.drop("source", "status"), "order_id", order_wait)


def reconcile_payments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Orders reconciled with payments, 5 s order wait, written as a table."""
    return write_table(spark, reconcile_rows(spark, data_dir), "reconcile_payments", out)


def reconcile_payments_day_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation with a one day order wait, long enough for real payment delays."""
    return reconcile_rows(spark, data_dir, "1 day")


def reconcile_success_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation against payments whose status is exactly 'success'."""
    return reconcile_rows(spark, data_dir, success_only=True)


def hot_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ups of prepaid terminals reconciled with their payments; a terminal's order id recurs."""
    use_utc(spark)
    return rec.reconcile(valid_orders(read_table(spark, data_dir, "topup_orders"), ()),
                         valid_payments(read_table(spark, data_dir, "topup_payments"), ()), "order_id", ORDER_WAIT)


def reconcile_days(app: DataFrame, pay: DataFrame, path: str, order_wait: int | str = "1 day") -> None:
    """Reconcile ``app`` and ``pay`` one UTC day after the other, each from what the day before left open.

    Writes each day's outcomes to ``{path}/outcomes/day=...`` and the open orders to
    ``{path}/open/day=...``. A day reads its own rows and the orders open before it. Orders still open
    after the last day fail in ``{path}/outcomes/day=end``.
    """
    spark = app.sparkSession
    day_of = F.floor(F.col("ts") / F.lit(MS_PER_DAY)).alias("day")
    days = sorted(r.day for r in app.select(day_of).union(pay.select(day_of)).distinct().collect() if r.day is not None)
    carried = spark.createDataFrame([], rec.OPEN_ORDERS)
    for day, until in [*((d, (d + 1) * MS_PER_DAY) for d in days), (None, 1 << 62)]:
        start = day * MS_PER_DAY if day is not None else until
        today = (F.col("ts") >= start) & (F.col("ts") < until)
        rows = rec.connect(valid_orders(app.where(today), ()), valid_payments(pay.where(today), ()))
        decided, still_open = rec.reconcile_part(rows, carried, until, order_wait)
        name = f"day={date(1970, 1, 1) + timedelta(day)}" if day is not None else "day=end"
        decided.write.parquet(f"{path}/outcomes/{name}")
        if day is not None:
            still_open.write.parquet(f"{path}/open/{name}")
            carried = spark.read.schema(rec.OPEN_ORDERS).parquet(f"{path}/open/{name}")


def reconcile_day_by_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The orders that wait for a payment at the end of each day, while orders get a day to be paid."""
    use_utc(spark)
    path = path or new_work_dir(spark, "reconcile_days")
    reconcile_days(read_orders(spark, data_dir), read_payments(spark, data_dir), path)
    return spark.read.schema(f"{rec.OPEN_ORDERS}, day date").parquet(f"{path}/open").where("pending").select(
        "day", "order_id", ms_to_ts("ms").alias("app_ts"), F.col("seq").alias("app_seq"),
        ms_to_ts("deadline").alias("fails_at"))


def reconcile_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order id's first order and first payment, matched within 5 s."""
    app, pay = _inputs(spark, data_dir)
    return rec.reconcile_unique(app, pay, "order_id", ORDER_WAIT)


def reconciliation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciliation outcome as its success or failure line."""
    rows = reconcile_rows(spark, data_dir, payload=True)
    order = tuple_text("order_id", "app_source", ts_to_ms("app_ts"))
    payment = tuple_text("order_id", "pay_source", "pay_status", ts_to_ms("pay_ts"))
    return rows.select("outcome", "app_seq", "pay_seq", reconciliation_line("outcome", order, payment).alias("line"))


def reconciliation_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per hour of decision and the share of orders matched."""
    rows = reconcile_rows(spark, data_dir).withColumn("window_start", bucket_start("decided_at", MS_PER_HOUR))
    counts = rows.groupBy("window_start").agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in rec.OUTCOMES])
    decided_orders = F.col("matched") + F.col("missing_payment")
    return counts.withColumn(
        "match_rate", F.when(decided_orders > 0, F.col("matched") / decided_orders))


def order_payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both inputs as one ordered timeline per order id, the input of reconciliation."""
    app, pay = _inputs(spark, data_dir, (), ["status"])
    line = rec.connect(app, pay, "order_id", (), ["status"])
    return rec.positions(line, "order_id").select("order_id", "position", "side", "ts", "seq", "status")


def _delays(spark: SparkSession, data_dir: str, pay_carry=()) -> DataFrame:
    app, pay = _inputs(spark, data_dir, (), pay_carry)
    pairs = rec.first_pairs(app, pay, "order_id", pay_carry, how="inner")
    return pairs.withColumn("delay_ms", ts_to_ms("pay_ts") - ts_to_ms("app_ts"))


def payment_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: paid orders, delays within the wait, negative delays, and delay statistics.

    The lower median comes from a histogram of delays per day, so a day is
    never sorted row by row in one task: the cumulative count runs over
    distinct delay values only.
    """
    delays = _delays(spark, data_dir).withColumn("day", utc_date("app_ts"))
    stats = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.count(F.when((F.col("delay_ms") >= 0) & (F.col("delay_ms") <= 5000), 1)).alias("within_wait"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("negative"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
    )
    median = lower_quantile(delays, "day", "delay_ms", 0.5).withColumnRenamed("value", "median_delay_ms")
    return stats.join(median, "day")


def lower_quantile(df: DataFrame, group: str, value: str, q: float, coarse: int = 1000) -> DataFrame:
    """The ceil(q * n)-th smallest ``value`` per ``group``, exactly, as ``group, value``.

    Two histogram passes instead of a sort of each group: counts per coarse
    bucket of ``coarse`` units locate the bucket holding the wanted rank, then
    only that bucket's distinct values are counted. Each window sees at most
    one row per coarse bucket or per distinct value inside one bucket.
    """
    rows = df.select(group, value, F.floor(F.col(value) / F.lit(coarse)).cast("long").alias("_c"))
    per_bucket = rows.groupBy(group, "_c").agg(F.count(F.lit(1)).alias("k"))
    upto = Window.partitionBy(group).orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_bucket.withColumn("cum", F.sum("k").over(upto))
           .withColumn("n", F.sum("k").over(Window.partitionBy(group)))
           .withColumn("want", F.ceil(F.col("n") * F.lit(q))))
    chosen = (cum.where((F.col("cum") >= F.col("want")) & (F.col("cum") - F.col("k") < F.col("want")))
              .select(group, "_c", (F.col("want") - (F.col("cum") - F.col("k"))).alias("rank_in")))
    inside = rows.join(chosen, [group, "_c"]).groupBy(group, value, "rank_in").agg(F.count(F.lit(1)).alias("k"))
    inner = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("cum", F.sum("k").over(inner)).where(F.col("cum") >= F.col("rank_in"))
    return reached.groupBy(group).agg(F.min(value).alias("value"))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of payment delay per order day, by a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, with a rank error of at most ``1 / accuracy``.
    """
    delays = _delays(spark, data_dir).withColumn("day", utc_date("app_ts"))
    q = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("day", "paid_orders", *[F.col("q")[i].cast("long").alias(n)
                                            for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def late_payments(spark: SparkSession, data_dir: str, wait_ms: int = 5000) -> DataFrame:
    """Paid orders whose first payment came before the order or after the wait."""
    delays = _delays(spark, data_dir, ["status"])
    late = delays.where((F.col("delay_ms") > wait_ms) | (F.col("delay_ms") < 0))
    return late.select("order_id", "app_ts", "pay_ts", "delay_ms", "status")


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose id never occurs among payment notices."""
    use_utc(spark)
    orders = one_per_seq(read_orders(spark, data_dir).where(F.col("order_id").isNotNull()), ["order_id", "ts", "seq"])
    paid = read_payments(spark, data_dir).where(F.col("order_id").isNotNull()).select("order_id").distinct()
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("sends"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_order.join(paid, "order_id", "left_anti")


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment notices without an order id or with an id no order has."""
    use_utc(spark)
    notices = one_per_seq(read_payments(spark, data_dir), ["seq", "order_id", "status", "ts"])
    known = read_orders(spark, data_dir).select("order_id").distinct()
    unknown = notices.join(known, "order_id", "left_anti")
    reason = F.when(F.col("order_id").isNull(), F.lit("no order id")).otherwise(F.lit("unknown order"))
    return unknown.select("seq", "order_id", "status", "ts", reason.alias("reason"))


def payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with two or more payment notices, their successes and statuses in time order."""
    use_utc(spark)
    notices = one_per_seq(read_payments(spark, data_dir).where(F.col("order_id").isNotNull()),
                          ["order_id", "status", "ts", "seq"])
    ordered = F.sort_array(F.collect_list(F.struct(F.col("ts").isNull().alias("late"), "ts", "seq", "status")))
    per_order = notices.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count(F.when(F.col("status") == "success", 1)).alias("successes"),
        ordered.alias("entries"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_order.where(F.col("notices") >= 2).select(
        "order_id", "notices", "successes", F.transform("entries", lambda e: e["status"]).alias("statuses"),
        "first_ts", "last_ts")


def order_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids sent more than once, with the span between first and last send."""
    use_utc(spark)
    orders = one_per_seq(read_orders(spark, data_dir), ["order_id", "ts", "seq"])
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("sends"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_order.where(F.col("sends") >= 2).withColumn(
        "span_ms", ts_to_ms("last_ts") - ts_to_ms("first_ts"))


def payment_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per UTC day and status as sent, with distinct order ids."""
    use_utc(spark)
    notices = one_per_seq(read_payments(spark, data_dir).where(F.col("ts").isNotNull()),
                          ["seq", "order_id", "status", "ts"]).withColumn("day", utc_date("ts"))
    per_order = notices.groupBy("day", "status", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("day", "status").agg(F.sum("n").alias("notices"), F.count("order_id").alias("orders"))


# ---------------------------------------------------------------- reference SQL

_TIMELINE_SQL = """
WITH a AS (SELECT DISTINCT order_id, source, ts, seq FROM app_orders
           WHERE order_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT DISTINCT order_id, source, status, ts, seq FROM payment_notices
      WHERE order_id IS NOT NULL AND ts IS NOT NULL {pay_filter}),
t AS (SELECT order_id, 0 AS side, ts, seq, source, NULL AS status FROM a
      UNION ALL SELECT order_id, 1, ts, seq, source, status FROM p),
w AS (SELECT *, min(CASE WHEN side = 0 THEN ts END) OVER (PARTITION BY order_id ORDER BY ts
             RANGE BETWEEN {wait} PRECEDING AND CURRENT ROW) + {wait} AS deadline FROM t),
x AS (SELECT *, lead(side) OVER o AS n_side, lead(ts) OVER o AS n_ts, lead(seq) OVER o AS n_seq,
             lead(source) OVER o AS n_source, lead(status) OVER o AS n_status,
             lag(side) OVER o AS p_side, lag(deadline) OVER o AS p_deadline
      FROM w WINDOW o AS (PARTITION BY order_id ORDER BY ts, side, seq)),
r AS (
  SELECT order_id, 'matched' AS outcome, ts AS app_ts, n_ts AS pay_ts, seq AS app_seq, n_seq AS pay_seq,
         n_ts AS decided_at, source AS app_source, n_source AS pay_source, n_status AS pay_status
  FROM x WHERE side = 0 AND n_ts <= deadline AND n_side = 1
  UNION ALL
  SELECT order_id, 'missing_payment', ts, NULL, seq, NULL, deadline, source, NULL, NULL
  FROM x WHERE side = 0 AND (n_ts IS NULL OR n_ts > deadline)
  UNION ALL
  SELECT order_id, 'missing_app', NULL, ts, NULL, seq, ts, NULL, source, status
  FROM x WHERE side = 1 AND NOT coalesce(p_side = 0 AND ts <= p_deadline, false)
                        AND NOT coalesce(n_ts = ts, false))
"""


def _reconcile_sql(wait: int, pay_filter: str = "") -> str:
    return _TIMELINE_SQL.format(wait=wait, pay_filter=pay_filter) + f"""
SELECT order_id, outcome, {sql_ts('app_ts')} AS app_ts, {sql_ts('pay_ts')} AS pay_ts, app_seq, pay_seq,
       {sql_ts('decided_at')} AS decided_at FROM r"""


RECONCILE_PAYMENTS_SQL = _reconcile_sql(5000)
RECONCILE_PAYMENTS_DAY_WAIT_SQL = _reconcile_sql(86_400_000)
HOT_ORDER_RECONCILIATION_SQL = (RECONCILE_PAYMENTS_SQL.replace("app_orders", "topup_orders")
                                .replace("payment_notices", "topup_payments"))

RECONCILE_DAY_BY_DAY_SQL = f"""
WITH t AS (SELECT DISTINCT order_id, 0 AS side, ts, seq FROM app_orders WHERE order_id IS NOT NULL AND ts IS NOT NULL
           UNION ALL SELECT DISTINCT order_id, 1, ts, seq FROM payment_notices
           WHERE order_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT *, min(CASE WHEN side = 0 THEN ts END) OVER (PARTITION BY order_id ORDER BY ts
             RANGE BETWEEN 86400000 PRECEDING AND CURRENT ROW) + 86400000 AS deadline FROM t),
d AS (SELECT DISTINCT (ts // 86400000 + 1) * 86400000 AS midnight FROM t),
x AS (SELECT d.midnight, w.*, row_number() OVER (PARTITION BY midnight, order_id ORDER BY ts DESC, side DESC, seq DESC) AS back
      FROM d JOIN w ON w.ts < midnight)
SELECT CAST({sql_ts('midnight - 1')} AS DATE) AS day, order_id, {sql_ts('ts')} AS app_ts, seq AS app_seq,
       {sql_ts('deadline')} AS fails_at FROM x WHERE back = 1 AND side = 0 AND deadline >= midnight
"""
RECONCILE_SUCCESS_ONLY_SQL = _reconcile_sql(5000, "AND status = 'success'")

RECONCILIATION_REPORT_LINES_SQL = _TIMELINE_SQL.format(wait=5000, pay_filter="") + """
SELECT outcome, app_seq, pay_seq,
  CASE outcome
    WHEN 'matched' THEN '对账成功：(' || order_id || ',' || app_source || ',' || app_ts || ') ('
         || order_id || ',' || pay_source || ',' || coalesce(pay_status, 'null') || ',' || pay_ts || ')'
    WHEN 'missing_payment' THEN '对账失败：(' || order_id || ',' || app_source || ',' || app_ts
         || ') 第三方支付平台信息未到'
    ELSE '对账失败：(' || order_id || ',' || pay_source || ',' || coalesce(pay_status, 'null') || ','
         || pay_ts || ') app信息未到'
  END AS line
FROM r
"""

RECONCILIATION_RATE_HOURLY_SQL = _TIMELINE_SQL.format(wait=5000, pay_filter="") + f"""
SELECT {sql_ts(sql_floor('decided_at', 3600000))} AS window_start,
       count(*) FILTER (WHERE outcome = 'matched') AS matched,
       count(*) FILTER (WHERE outcome = 'missing_payment') AS missing_payment,
       count(*) FILTER (WHERE outcome = 'missing_app') AS missing_app,
       CASE WHEN count(*) FILTER (WHERE outcome <> 'missing_app') > 0
            THEN count(*) FILTER (WHERE outcome = 'matched')
                 / count(*) FILTER (WHERE outcome <> 'missing_app') END AS match_rate
FROM r GROUP BY 1
"""

_FIRSTS_SQL = """
WITH a AS (SELECT order_id, arg_min(ts, (ts, seq)) AS app_ts FROM
             (SELECT DISTINCT order_id, ts, seq FROM app_orders WHERE order_id IS NOT NULL AND ts IS NOT NULL)
           GROUP BY order_id),
p AS (SELECT order_id, arg_min(ts, (ts, seq)) AS pay_ts, arg_min_null(status, (ts, seq)) AS status FROM
        (SELECT DISTINCT order_id, status, ts, seq FROM payment_notices WHERE order_id IS NOT NULL AND ts IS NOT NULL)
      GROUP BY order_id)
"""

ORDER_PAYMENT_PAIRS_SQL = f"""
WITH a AS (SELECT DISTINCT order_id, ts, seq FROM app_orders WHERE order_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT DISTINCT order_id, ts, seq FROM payment_notices WHERE order_id IS NOT NULL AND ts IS NOT NULL)
SELECT coalesce(a.order_id, p.order_id) AS order_id,
       CASE WHEN p.ts IS NULL THEN 'missing_payment' WHEN a.ts IS NULL THEN 'missing_app' ELSE 'matched' END AS outcome,
       {sql_ts('a.ts')} AS app_ts, {sql_ts('p.ts')} AS pay_ts, a.seq AS app_seq, p.seq AS pay_seq,
       {sql_ts('coalesce(p.ts, a.ts + 5000)')} AS decided_at
FROM a FULL JOIN p ON a.order_id = p.order_id AND p.ts - a.ts BETWEEN 0 AND 5000
"""

RECONCILE_UNIQUE_SQL = _FIRSTS_SQL + f"""
, j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, app_ts, pay_ts,
               (pay_ts - app_ts BETWEEN 0 AND 5000) IS TRUE AS ok FROM a FULL JOIN p USING (order_id))
SELECT order_id, 'matched' AS outcome, {sql_ts('app_ts')} AS app_ts, {sql_ts('pay_ts')} AS pay_ts,
       {sql_ts('pay_ts')} AS decided_at FROM j WHERE ok
UNION ALL SELECT order_id, 'missing_payment', {sql_ts('app_ts')}, NULL, {sql_ts('app_ts + 5000')}
FROM j WHERE app_ts IS NOT NULL AND NOT ok
UNION ALL SELECT order_id, 'missing_app', NULL, {sql_ts('pay_ts')}, {sql_ts('pay_ts')}
FROM j WHERE pay_ts IS NOT NULL AND NOT ok
"""

PAYMENT_DELAY_DAILY_SQL = _FIRSTS_SQL + f"""
, d AS (SELECT CAST({sql_ts('app_ts')} AS DATE) AS day, pay_ts - app_ts AS delay FROM a JOIN p USING (order_id))
SELECT day, count(*) AS paid_orders, count(*) FILTER (WHERE delay BETWEEN 0 AND 5000) AS within_wait,
       count(*) FILTER (WHERE delay < 0) AS negative, min(delay) AS min_delay_ms, max(delay) AS max_delay_ms,
       avg(delay) AS avg_delay_ms, quantile_disc(delay, 0.5) AS median_delay_ms
FROM d GROUP BY day
"""

LATE_PAYMENTS_SQL = _FIRSTS_SQL + f"""
SELECT order_id, {sql_ts('app_ts')} AS app_ts, {sql_ts('pay_ts')} AS pay_ts, pay_ts - app_ts AS delay_ms, status
FROM a JOIN p USING (order_id) WHERE pay_ts - app_ts > 5000 OR pay_ts - app_ts < 0
"""

ORDER_PAYMENT_TIMELINE_SQL = f"""
WITH t AS (
  SELECT DISTINCT order_id, 'app' AS side, 0 AS s, ts, seq, NULL AS status FROM app_orders
  WHERE order_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT DISTINCT order_id, 'payment', 1, ts, seq, status FROM payment_notices
  WHERE order_id IS NOT NULL AND ts IS NOT NULL)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY ts, s, seq) AS position,
       side, {sql_ts('ts')} AS ts, seq, status FROM t
"""

UNPAID_ORDERS_SQL = f"""
SELECT order_id, count(*) AS sends, {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts
FROM (SELECT DISTINCT order_id, ts, seq FROM app_orders WHERE order_id IS NOT NULL) o
WHERE order_id NOT IN (SELECT order_id FROM payment_notices WHERE order_id IS NOT NULL)
GROUP BY order_id
"""

ORPHAN_PAYMENTS_SQL = f"""
SELECT seq, order_id, status, {sql_ts('ts')} AS ts,
       CASE WHEN order_id IS NULL THEN 'no order id' ELSE 'unknown order' END AS reason
FROM (SELECT DISTINCT seq, order_id, status, ts FROM payment_notices) n
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM app_orders WHERE order_id IS NOT NULL)
"""

PAYMENT_RETRIES_SQL = f"""
SELECT order_id, count(*) AS notices, count(*) FILTER (WHERE status = 'success') AS successes,
       list(status ORDER BY ts NULLS LAST, seq) AS statuses,
       {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts
FROM (SELECT DISTINCT order_id, status, ts, seq FROM payment_notices WHERE order_id IS NOT NULL)
GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_RESUBMISSIONS_SQL = f"""
SELECT order_id, count(*) AS sends, {sql_ts('min(ts)')} AS first_ts, {sql_ts('max(ts)')} AS last_ts,
       max(ts) - min(ts) AS span_ms
FROM (SELECT DISTINCT order_id, ts, seq FROM app_orders) GROUP BY order_id HAVING count(*) >= 2
"""

PAYMENT_STATUS_DAILY_SQL = f"""
SELECT CAST({sql_ts('ts')} AS DATE) AS day, status, count(*) AS notices, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT seq, order_id, status, ts FROM payment_notices WHERE ts IS NOT NULL) GROUP BY ALL
"""
