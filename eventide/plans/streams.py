"""Streaming jobs: the click log and the order inputs replayed as streams.

Each job lands its input in acceptance order as slices, runs its
streaming query incrementally after every slice (each run a restart from
the checkpoint), sends the end-of-input marker, and returns what the sink
received. Checkpoints and sinks live in the shared folder.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import pv_uv, unique_visitors, window_apply, window_counts
from eventide.plans.visits import CART, GAP_MS, PAY, abandoned
from eventide.session import new_work_dir, use_stateful_streaming
from eventide.sources import tables_io
from eventide.sources.tables import (APP_ORDERS_SCHEMA, CLICK_LOG_SCHEMA, PAYMENT_NOTICES_SCHEMA, read_clicks,
                                     read_table)
from eventide.streaming.clicks import (click_stream, dashboard_of_hours, delivered_clicks, fired_timers,
                                       gathered_hours, ranked_stream)
from eventide.streaming.keyed import connected_process, key_group, keyed_process
from eventide.streaming.orders import closed_buckets, decided_in_buckets, order_payment_pairs
from eventide.streaming.processors import (FIRST_PAIR_OUTPUT, IDLE_REPORT_OUTPUT,
                                           LATENCY_OUTPUT, PROCESSING_TIMER_OUTPUT,
                                           FirstPairMatcher, PaymentLatency,
                                           ProcessingTimeTimers, VisitorIdleReport)
from eventide.streaming.replay import (MultiStreamJob, Replayed, StreamJob, batch_folder_writer, before_end,
                                       end_marker, land_slice, progress_rows, read_sink, replay,
                                       replay_inputs, slices_in_order, state_partitions)

DELAY = "4 hours"
MARKER_SEQ = -1
ORDER_STREAMS = {"orders": APP_ORDERS_SCHEMA, "payments": PAYMENT_NOTICES_SCHEMA}


def arrival_order() -> Column:
    """The collector's acceptance time: the order clicks reach a live stream.

    A double submit gets a new ``seq`` at the end of the sequence although it
    is accepted seconds after the original, so ``seq`` order would deliver it
    days late; acceptance order keeps every click within the watermark delay.
    """
    return F.unix_micros("received_at")


TEN, FIVE = "10 seconds", "5 seconds"


def _keep_windows(batch: DataFrame) -> DataFrame:
    return batch.where(before_end("window_start"))


def run_click_job(spark: SparkSession, data_dir: str, name: str, build, slices: int = 4,
                  stops=None, keep=_keep_windows) -> DataFrame:
    """Replay the click log through one streaming query and return its sink."""
    use_stateful_streaming(spark, count_state=False)
    job = StreamJob(name, new_work_dir(spark, name), CLICK_LOG_SCHEMA, build, keep=keep)
    marker = end_marker(spark, CLICK_LOG_SCHEMA, seq=MARKER_SEQ, url="")
    replay(spark, read_clicks(spark, data_dir), [job], arrival_order(), slices, stops, marker)
    return read_sink(spark, job.sink)


def stream_tumbling_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor clicks in 10 s tumbling windows over the click stream."""
    return run_click_job(spark, data_dir, "stream_tumbling_user_clicks",
                         lambda s: window_counts(delivered_clicks(s, DELAY, ["name"]), ["name"], TEN, once="seq"))


def stream_sliding_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor clicks in 10 s windows sliding by 5 s over the click stream."""
    return run_click_job(spark, data_dir, "stream_sliding_user_clicks",
                         lambda s: window_counts(delivered_clicks(s, DELAY, ["name"]), ["name"], TEN, FIVE, once="seq"))


def stream_restart_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor 10 s tumbling counts, stopped and restarted twice from the checkpoint."""
    return run_click_job(spark, data_dir, "stream_restart_user_clicks",
                         lambda s: window_counts(delivered_clicks(s, DELAY, ["name"]), ["name"], TEN, once="seq"),
                         slices=3)


def stream_pv_uv_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per exact unique visitor in 10 s tumbling windows over the click stream."""
    return run_click_job(spark, data_dir, "stream_pv_uv_ratio",
                         lambda s: pv_uv(delivered_clicks(s, DELAY, ["name"]), "name", TEN, once="seq"))


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique visitors per 10 s tumbling window over the click stream."""
    return run_click_job(spark, data_dir, "stream_unique_visitors",
                         lambda s: unique_visitors(delivered_clicks(s, DELAY, ["name"]), "name", TEN))


def stream_url_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full URL ranking per 10 s window sliding by 5 s over the click stream."""
    return run_click_job(spark, data_dir, "stream_url_ranking",
                         lambda s: ranked_stream(delivered_clicks(s, DELAY, ["url"]), "url", TEN, FIVE))


def stream_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three URLs per 10 s window sliding by 5 s over the click stream."""
    return run_click_job(spark, data_dir, "stream_top_urls",
                         lambda s: ranked_stream(delivered_clicks(s, DELAY, ["url"]), "url", TEN, FIVE, n=3))


def stream_hourly_click_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly traffic summary over the click stream, each hour emitted once when it closes."""
    return run_click_job(spark, data_dir, "stream_hourly_click_dashboard",
                         lambda s: gathered_hours(s, DELAY),
                         keep=lambda b: _keep_windows(dashboard_of_hours(b)))


@contextmanager
def computed_once(batch: DataFrame):
    """Keep a micro-batch while its sink writes it in several steps."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who opened the cart but did not go on to pay within 30 minutes, over the click stream.

    State holds a visitor's visits to the two pages until none can follow within the wait. Then the
    rules of the batch job tell which waits ran out.
    """
    use_stateful_streaming(spark, count_state=False)
    work = new_work_dir(spark, "stream_abandoned_carts")

    def build(stream: DataFrame) -> DataFrame:
        # With the time in it, the condition stays behind the watermark, which clicks on any page move on.
        on_page = F.col("url").isin(CART, PAY) == before_end("ts")
        steps = delivered_clicks(stream, DELAY).where(on_page & before_end("ts"))
        step = F.struct("url", "seq", F.unix_millis("ts").alias("ms"))
        visit = F.session_window("ts", f"{GAP_MS + 1} milliseconds")
        return steps.groupBy("name", visit).agg(F.collect_set(step).alias("steps")).select("name", "steps")

    def report(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            batch_folder_writer(f"{work}/sink")(abandoned(batch.select("name", F.inline("steps"))), batch_id)

    job = _ForeachJob("stream_abandoned_carts", work, CLICK_LOG_SCHEMA, build, merge=report)
    replay(spark, read_clicks(spark, data_dir), [job], arrival_order(), marker=end_marker(
        spark, CLICK_LOG_SCHEMA, seq=MARKER_SEQ, url=""))
    return read_sink(spark, job.sink)


def tap_user_clicks(spark: SparkSession, clicks: DataFrame, work: str, slices: int = 4) -> tuple[DataFrame, DataFrame]:
    """One stream of ``clicks``, written unchanged to one sink and as 10 s counts per visitor to another.

    Both come from one query with one checkpoint; its rows hold either a click or a
    count. Returns the raw copy and the counts.
    """
    def build(stream: DataFrame) -> DataFrame:
        raw = stream.where(F.col("seq") != MARKER_SEQ).select(F.struct("*").alias("click"))
        counts = window_counts(delivered_clicks(stream, DELAY, ["name"]), ["name"], TEN, once="seq")
        return raw.unionByName(counts.select(F.struct("*").alias("count")), allowMissingColumns=True)

    def split(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            for part, keep in (("click", None), ("count", _keep_windows)):
                rows = batch.where(F.col(part).isNotNull()).select(f"{part}.*")
                batch_folder_writer(f"{work}/{part}", keep)(rows, batch_id)

    job = _ForeachJob("stream_tap_user_clicks", work, CLICK_LOG_SCHEMA, build, merge=split)
    replay(spark, clicks, [job], arrival_order(), slices, None,
           end_marker(spark, CLICK_LOG_SCHEMA, seq=MARKER_SEQ, url=""))
    return read_sink(spark, f"{work}/click"), read_sink(spark, f"{work}/count")


def stream_tap_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor 10 s counts from a stream that also fills a raw copy of its input."""
    use_stateful_streaming(spark, count_state=False)
    return tap_user_clicks(spark, read_clicks(spark, data_dir), new_work_dir(spark, "stream_tap_user_clicks"))[1]


def stream_click_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered click written once to a clean sink, surviving a stop and restart.

    Each micro-batch is merged into the clean table by ``seq`` (new values
    only), so repeats never add rows, before or after a restart, and a
    replayed batch changes nothing. Rows without event time are merged into
    a quarantine table the same way.
    """
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "stream_click_sink")
    clean, quarantine = f"{work}/clean", f"{work}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            tables_io.merge_new_keys(spark, batch.where(F.col("ts").isNotNull()).select(
                "seq", "name", "url", F.timestamp_millis("ts").alias("ts"), "received_at"), clean, "seq")
            tables_io.merge_new_keys(spark, batch.where(F.col("ts").isNull()), quarantine, "seq")

    job = _ForeachJob("stream_click_sink", work, CLICK_LOG_SCHEMA, lambda s: s, merge=merge)
    replay(spark, read_clicks(spark, data_dir), [job], arrival_order(), 2, None, None)
    return tables_io.read_merged(spark, clean)


class _ForeachJob(StreamJob):
    """A stream job whose sink is a custom per-batch function."""

    def __init__(self, name, work, schema, build, merge):
        super().__init__(name, work, schema, build)
        self.merge = merge

    def run(self, spark: SparkSession) -> None:
        with state_partitions(spark):
            query = (self.build(self.source(spark)).writeStream
                     .foreachBatch(self.merge)
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def stream_event_time_timers(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Per-visitor event-time timers 10 s after each click, all pending timers fired at end of input."""
    def build(stream: DataFrame) -> DataFrame:
        arrivals = click_stream(stream, DELAY, ["name"]).select("name", F.lit("arrival").alias("kind"),
                                                                F.col("ts").alias("at"), "seq")
        return arrivals.unionByName(fired_timers(stream, delay_ms, DELAY))

    return run_click_job(spark, data_dir, "stream_event_time_timers", build,
                         keep=lambda b: b.where(before_end("at")))


ORDER_DELAY = "10 minutes"


def side_stream(raw: DataFrame, side: int, payload=()) -> DataFrame:
    """Valid rows of an order or payment stream as ``key_group, order_id, side, ms, *payload, ts``.

    They are watermarked 10 minutes behind the input's latest time; the
    end-of-input marker advances the watermark and is then filtered out on its
    event time, which keeps the filter above the watermark. Copies of a delivery are still
    in it: they change neither which row is the first nor when it came.
    """
    valid = raw.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    rows = valid.select(key_group("order_id"), "order_id", F.lit(side).alias("side"), F.col("ts").alias("ms"), *payload,
                        F.timestamp_millis("ts").alias("ts"))
    return rows.withWatermark("ts", ORDER_DELAY).where(before_end("ts"))


def _order_inputs(spark: SparkSession, data_dir: str, orders: str = "app_orders",
                  payments: str = "payment_notices") -> list[Replayed]:
    order_marker = end_marker(spark, APP_ORDERS_SCHEMA, order_id="", source="", seq=MARKER_SEQ)
    pay_marker = end_marker(spark, PAYMENT_NOTICES_SCHEMA, order_id="", source="", seq=MARKER_SEQ)
    return [Replayed("orders", read_table(spark, data_dir, orders), "seq", 3, order_marker),
            Replayed("payments", read_table(spark, data_dir, payments), "seq", 5, pay_marker)]


def _quarantine_job(spark: SparkSession, work: str) -> StreamJob:
    """Rows without order id or time from both inputs, merged by ``seq`` into quarantine tables."""
    def build(streams: dict) -> DataFrame:
        bad = [s.where(F.col("order_id").isNull() | F.col("ts").isNull())
               .select(F.lit(name).alias("input"), "seq", "order_id", "ts") for name, s in streams.items()]
        return bad[0].unionByName(bad[1])

    def merge(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            for name in ("orders", "payments"):
                tables_io.merge_new_keys(spark, batch.where(F.col("input") == name).drop("input"),
                                         f"{work}/quarantine_{name}", "seq")

    job = _ForeachMulti("order_quarantine", work, APP_ORDERS_SCHEMA, build, sink_name="quarantine",
                        inputs={"orders": APP_ORDERS_SCHEMA, "payments": PAYMENT_NOTICES_SCHEMA})
    job.merge = merge
    return job


def _reconcile_stream(spark: SparkSession, data_dir: str, name: str, order_wait_ms: int,
                      status: str | None) -> DataFrame:
    use_stateful_streaming(spark, count_state=False)
    work, wait = new_work_dir(spark, name), f"{order_wait_ms} milliseconds"
    job = MultiStreamJob(
        name, work, APP_ORDERS_SCHEMA,
        lambda s: closed_buckets(s["orders"], s["payments"], wait, ORDER_DELAY, "10 minutes", status),
        keep=lambda b: decided_in_buckets(b, wait).where(before_end("decided_at")), inputs=ORDER_STREAMS)
    replay_inputs(spark, work, _order_inputs(spark, data_dir), [job, _quarantine_job(spark, work)])
    return read_sink(spark, job.sink)


def stream_reconcile_payments(spark: SparkSession, data_dir: str, order_wait_ms: int = 5000) -> DataFrame:
    """Reconcile the order stream against the payment stream, as a long-running keyed job.

    Each input is watermarked 10 minutes behind its own latest time. State holds
    each order id's rows until no row can come that changes what becomes of
    them; then the rules of the batch job decide. Rows without order id or time go
    to a quarantine sink.
    """
    return _reconcile_stream(spark, data_dir, "stream_reconcile_payments", order_wait_ms, None)


def stream_reconcile_success_only(spark: SparkSession, data_dir: str, order_wait_ms: int = 5000) -> DataFrame:
    """The streaming reconciliation against payments whose status is exactly 'success'."""
    return _reconcile_stream(spark, data_dir, "stream_reconcile_success_only", order_wait_ms, "success")


def first_pairs_job(spark: SparkSession, inputs: list[Replayed], order_wait_ms: int) -> MultiStreamJob:
    """Match each order id's first order and first payment of replayed ``orders`` and ``payments``."""
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "first_pairs")

    def build(streams: dict) -> DataFrame:
        both = side_stream(streams["orders"], 0).unionByName(side_stream(streams["payments"], 1))
        out = keyed_process(both, ["key_group"], FirstPairMatcher(order_wait_ms), FIRST_PAIR_OUTPUT)
        return out.select("order_id", "outcome", F.timestamp_millis("app_ms").alias("app_ts"),
                          F.timestamp_millis("pay_ms").alias("pay_ts"),
                          F.timestamp_millis("decided_ms").alias("decided_at"))

    job = MultiStreamJob("first_pairs", work, APP_ORDERS_SCHEMA, build,
                         keep=lambda b: b.where(before_end("decided_at")), inputs=ORDER_STREAMS)
    replay_inputs(spark, work, inputs, [job])
    return job


def stream_reconcile_unique(spark: SparkSession, data_dir: str, order_wait_ms: int = 5000) -> DataFrame:
    """Streaming match of each order id's first order and first payment within 5 s."""
    return read_sink(spark, first_pairs_job(spark, _order_inputs(spark, data_dir), order_wait_ms).sink)


def pairs_job(spark: SparkSession, inputs: list[Replayed], wait: str = FIVE) -> MultiStreamJob:
    """Run the join of the order and payment streams to its end and return the finished job."""
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "stream_order_payment_pairs")
    job = MultiStreamJob("stream_order_payment_pairs", work, APP_ORDERS_SCHEMA,
                         lambda s: order_payment_pairs(s["orders"], s["payments"], wait, ORDER_DELAY),
                         keep=lambda b: b.where(before_end("decided_at")), inputs=ORDER_STREAMS)
    replay_inputs(spark, work, inputs, [job])
    return job


def stream_order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with every payment notice that follows within 5 s, and the orders and payments without any."""
    return read_sink(spark, pairs_job(spark, _order_inputs(spark, data_dir)).sink)


def hot_reconciliation(spark: SparkSession, inputs: list[Replayed], wait: str = FIVE,
                       bucket: str = "10 minutes") -> DataFrame:
    """Reconcile two order streams in which one order id may carry much of all rows.

    The streams only gather time buckets of each order id until they are complete; each
    batch of complete buckets is then decided like a table.
    """
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "stream_hot_order_reconciliation")
    job = MultiStreamJob("stream_hot_order_reconciliation", work, APP_ORDERS_SCHEMA,
                         lambda s: closed_buckets(s["orders"], s["payments"], wait, ORDER_DELAY, bucket),
                         keep=lambda b: decided_in_buckets(b, wait).where(before_end("decided_at")), inputs=ORDER_STREAMS)
    replay_inputs(spark, work, inputs, [job])
    return read_sink(spark, job.sink)


def stream_hot_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ups reconciled with their payments as they stream in; one terminal's order id carries much of them."""
    return hot_reconciliation(spark, _order_inputs(spark, data_dir, "topup_orders", "topup_payments"))


def page_path(visit) -> list[tuple]:
    """One visitor's pages of one window in order, and how often the page changed."""
    path = list(visit.url)
    changes = sum(a != b for a, b in zip(path, path[1:]))
    return [(visit.window_start, visit.window_end, visit.name, path, len(path), changes)]


PATH_SCHEMA = ("window_start timestamp, window_end timestamp, name string, path array<string>, "
               "steps long, changes long")


def stream_window_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's page path per minute, by a function that is called once per closed window."""
    return run_click_job(spark, data_dir, "stream_window_click_paths", lambda s: window_apply(
        delivered_clicks(s, DELAY), ["name"], "1 minute", page_path, PATH_SCHEMA, order=["ts", "seq"]))


class _ForeachMulti(MultiStreamJob):
    """A multi-input stream job whose sink is a custom per-batch function."""

    merge = None

    def run(self, spark: SparkSession) -> None:
        with state_partitions(spark):
            query = (self.stream(spark).writeStream.foreachBatch(self.merge)
                     .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def keyed_process_custom(spark: SparkSession, data_dir: str, idle_ms: int = 30 * 60 * 1000) -> DataFrame:
    """A user-supplied keyed process function over the click stream: per-visitor activity reports.

    :class:`~eventide.streaming.processors.VisitorIdleReport` keeps each
    visitor's open activity in state, with an event-time timer; when a
    visitor has been quiet for ``idle_ms`` it reports the activity since the
    previous report.
    """
    def build(stream: DataFrame) -> DataFrame:
        clicks = (delivered_clicks(stream, DELAY).where(before_end("ts"))
                  .select(key_group("name"), "name", "url", "seq", "ts", F.unix_millis("ts").alias("ms")))
        out = keyed_process(clicks, ["key_group"], VisitorIdleReport(idle_ms), IDLE_REPORT_OUTPUT)
        return out.select("name", F.timestamp_millis("first_ms").alias("first_ts"),
                          F.timestamp_millis("last_ms").alias("last_ts"), "clicks", "last_url")

    return run_click_job(spark, data_dir, "keyed_process_custom", build, keep=None)


def latencies_job(spark: SparkSession, inputs: list[Replayed], timeout_ms: int) -> MultiStreamJob:
    """Run :class:`~eventide.streaming.processors.PaymentLatency` over replayed ``orders`` and ``payments``."""
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "payment_latencies")

    def build(streams: dict) -> DataFrame:
        orders = side_stream(streams["orders"], 0).drop("side")
        payments = side_stream(streams["payments"], 1, ["status"]).drop("side")
        out = connected_process(orders, payments, "key_group", PaymentLatency(timeout_ms), LATENCY_OUTPUT)
        return out.select("order_id", "outcome", F.timestamp_millis("order_ms").alias("order_ts"),
                          F.timestamp_millis("paid_ms").alias("paid_ts"), "latency_ms")

    job = MultiStreamJob("payment_latencies", work, APP_ORDERS_SCHEMA, build, inputs=ORDER_STREAMS)
    replay_inputs(spark, work, inputs, [job])
    return job


def two_input_process_custom(spark: SparkSession, data_dir: str, timeout_ms: int = 24 * 3600 * 1000) -> DataFrame:
    """A user-supplied two-input process function over connected orders and payments.

    Per order id, the first successful payment at or after the first order reports
    ``paid`` with its latency; a day without one reports ``unpaid``.
    """
    return read_sink(spark, latencies_job(spark, _order_inputs(spark, data_dir), timeout_ms).sink)


def late_drops(spark: SparkSession, clicks: DataFrame, slices: int = 12) -> DataFrame:
    """Clicks that a 10 s window stream without tolerance drops, per micro-batch of the replayed ``clicks``.

    The stream is watermarked 1 ms behind its latest event time, the smallest delay
    with which Spark keeps a row at the maximum. Its one stateful step groups by window,
    visitor and ``seq``: it counts repeats once and drops a click only if the
    click's window has closed.
    """
    use_stateful_streaming(spark, count_state=False)

    def build(stream: DataFrame) -> DataFrame:
        timed = stream.where(F.col("ts").isNotNull()).select("name", "seq", F.timestamp_millis("ts").alias("ts"))
        return window_counts(timed.withWatermark("ts", "1 millisecond"), ["name", "seq"], TEN)

    job = StreamJob("late_drops", new_work_dir(spark, "late_drops"), CLICK_LOG_SCHEMA, build, keep=_keep_windows)
    replay(spark, clicks, [job], arrival_order(), slices, None,
           end_marker(spark, CLICK_LOG_SCHEMA, seq=MARKER_SEQ, url=""))
    return spark.createDataFrame(progress_rows(job.progress),
                                 "batch_id long, input_rows long, dropped_rows long, watermark string")


def stream_late_click_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the log that a 10 s window stream without tolerance drops as late, per micro-batch."""
    return late_drops(spark, read_clicks(spark, data_dir))


def stream_processing_time_timers(spark: SparkSession, data_dir: str, delay_ms: int = 10_000,
                                  slices: int = 3) -> DataFrame:
    """Live processing-time timers: each click's arrival on the stream and a timer ``delay_ms`` later.

    Arrival is the micro-batch's processing time. Rows are spread over
    several keys a core rather than one global key, so no task takes the whole
    stream; timers of equal time from different buckets are merged into one
    at the sink, as a single global key fires them once. Deliveries count
    once per ``seq`` (copies share their ``received_at``). The slices land
    while the query runs on a one-second processing-time trigger, and each
    micro-batch takes all that has landed, in however many files; the query
    is stopped once every click has arrived and every timer has fired.
    """
    use_stateful_streaming(spark)
    work = new_work_dir(spark, "stream_processing_time_timers")
    arrivals, timers_table = f"{work}/arrivals", f"{work}/timers"
    buckets = 4 * spark.sparkContext.defaultParallelism

    def build(stream: DataFrame) -> DataFrame:
        keyed = (stream.select("seq", "received_at").withWatermark("received_at", "1 hour")
                 .dropDuplicates(["seq", "received_at"])
                 .select("seq", F.pmod(F.xxhash64("seq"), F.lit(buckets)).alias("bucket")))
        return keyed.groupBy("bucket").transformWithStateInPandas(
            ProcessingTimeTimers(delay_ms), PROCESSING_TIMER_OUTPUT, "Append", "ProcessingTime")

    def merge(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            tables_io.merge_new_keys(spark, batch.where(F.col("kind") == "arrival").select("seq", "at_ms"),
                                     arrivals, "seq")
            due = batch.where(F.col("kind") == "timer").groupBy("at_ms").agg(F.min("seq").alias("seq"))
            tables_io.merge_new_keys(spark, due, timers_table, "at_ms")

    table = read_clicks(spark, data_dir)
    landing = f"{work}/landing"
    first, *later = slices_in_order(table, arrival_order(), slices)
    land_slice(first, landing, 0)
    source = spark.readStream.schema(CLICK_LOG_SCHEMA).format("parquet").load(f"{landing}/*")
    with state_partitions(spark):
        query = (build(source).writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(processingTime="1 second").start())
    done = False
    try:
        for i, part in enumerate(later, 1):
            land_slice(part, landing, i)
        expected = table.select("seq").distinct().count()
        while query.isActive and not done:
            time.sleep(2)
            done = _timers_done(spark, arrivals, timers_table, expected)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if not done:
        raise RuntimeError("the stream stopped before every click arrived and every timer fired")
    arrived = _read_timer_table(spark, arrivals).select(F.lit("arrival").alias("kind"), "at_ms", "seq")
    due = _read_timer_table(spark, timers_table).select(F.lit("timer").alias("kind"), "at_ms", "seq")
    return arrived.unionByName(due).select("kind", F.timestamp_millis("at_ms").alias("at"), "seq")


def _read_timer_table(spark: SparkSession, path: str) -> DataFrame:
    """A merged arrival or timer table; it may hold no data file yet."""
    return spark.read.schema("seq long, at_ms long, key_block long").parquet(path)


def _timers_done(spark: SparkSession, arrivals: str, timers_table: str, expected: int) -> bool:
    if not (tables_io.exists(spark, arrivals) and tables_io.exists(spark, timers_table)):
        return False
    arrived = _read_timer_table(spark, arrivals)
    if arrived.count() < expected:
        return False
    return _read_timer_table(spark, timers_table).count() >= arrived.select("at_ms").distinct().count()


# ---------------------------------------------------------------- reference SQL

KEYED_PROCESS_CUSTOM_SQL = """
WITH v AS (SELECT DISTINCT seq, name, url, ts FROM click_log WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY name ORDER BY ts, url) > 1800000 THEN 1 ELSE 0 END AS brk
      FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY name ORDER BY ts, url ROWS UNBOUNDED PRECEDING) AS stretch FROM g)
SELECT name, make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       count(*) AS clicks, arg_max(url, (ts, url)) AS last_url
FROM s GROUP BY name, stretch
"""

TWO_INPUT_PROCESS_CUSTOM_SQL = """
WITH a AS (SELECT order_id, min(ts) AS ordered FROM app_orders WHERE ts IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, ts FROM payment_notices WHERE status = 'success'),
f AS (SELECT order_id, ordered, min(ts) AS paid FROM a LEFT JOIN p USING (order_id)
      WHERE ts IS NULL OR ts BETWEEN ordered AND ordered + 86400000 GROUP BY 1, 2),
r AS (SELECT a.order_id, a.ordered, f.paid FROM a LEFT JOIN f USING (order_id))
SELECT order_id, CASE WHEN paid IS NULL THEN 'unpaid' ELSE 'paid' END AS outcome,
       make_timestamp(ordered * 1000) AS order_ts, make_timestamp(paid * 1000) AS paid_ts, paid - ordered AS latency_ms
FROM r
"""
