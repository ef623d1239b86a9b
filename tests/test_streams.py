"""Streaming jobs equal their batch definitions, across restarts and the end-of-input flush."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.operators import reconcile as rec
from eventide.plans import clicks, ingest, orders, streams, timers, visits
from eventide.session import new_work_dir, use_stateful_streaming
from eventide.sources.tables import (APP_ORDERS_SCHEMA, CLICK_LOG_SCHEMA, PAYMENT_NOTICES_SCHEMA, read_clicks,
                                     )
from eventide.streaming.replay import Replayed, StreamJob, end_marker, progress_rows, read_sink
from tests.compare import assert_same, duck

STREAM_JOBS = [
    (streams.stream_tumbling_user_clicks, clicks.TUMBLING_USER_CLICKS_SQL),
    (streams.stream_url_ranking, clicks.URL_RANKING_SQL),
    (streams.stream_pv_uv_ratio, clicks.PV_UV_RATIO_SQL),
    (streams.stream_event_time_timers, timers.EVENT_TIME_TIMERS_NO_WATERMARK_SQL),
    (streams.stream_reconcile_payments, orders.RECONCILE_PAYMENTS_SQL),
    (streams.stream_reconcile_success_only, orders.RECONCILE_SUCCESS_ONLY_SQL),
    (streams.stream_reconcile_unique, orders.RECONCILE_UNIQUE_SQL),
    (streams.stream_order_payment_pairs, orders.ORDER_PAYMENT_PAIRS_SQL),
    (streams.stream_hot_order_reconciliation, orders.HOT_ORDER_RECONCILIATION_SQL),
    (streams.stream_window_click_paths, clicks.WINDOW_CLICK_PATHS_SQL),
    (streams.stream_abandoned_carts, visits.ABANDONED_CARTS_SQL),
    (streams.stream_click_sink, ingest.INGEST_CLICKS_SQL),
    (streams.keyed_process_custom, streams.KEYED_PROCESS_CUSTOM_SQL),
]


@pytest.mark.parametrize("job, sql", STREAM_JOBS, ids=[j.__name__ for j, _ in STREAM_JOBS])
def test_stream_equals_batch(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


def made_clicks(spark, rows):
    """Clicks made up for the test, from ``(seq, ts)`` in arrival order, one second apart."""
    return spark.createDataFrame([(seq, "visitor", "./home", ts, datetime(2026, 3, 2) + timedelta(seconds=i))
                                  for i, (seq, ts) in enumerate(rows)], CLICK_LOG_SCHEMA)


def test_disordered_clicks_of_an_open_window_are_not_dropped(spark):
    clicks = made_clicks(spark, [(i, 9000 - 300 * i) for i in range(24)])
    assert sum(r.dropped_rows for r in streams.late_drops(spark, clicks, 4).collect()) == 0


def test_clicks_of_a_closed_window_are_dropped_once_each(spark):
    rows = [(i, 25_000 + i) for i in range(10)] + [(i, 1000 * (i - 9)) for i in range(10, 13)]
    rows += [(i, 24_000 + i) for i in range(13, 20)]  # late, but their window is open
    assert sum(r.dropped_rows for r in streams.late_drops(spark, made_clicks(spark, rows), 2).collect()) == 3


@pytest.mark.parametrize("slices", [(1, 2), (4, 3)])
def test_payment_latencies_do_not_depend_on_batches(spark, small, slices):
    inputs = streams._order_inputs(spark, small)
    for item, n in zip(inputs, slices):
        item.slices = n
    got = streams.latencies_job(spark, inputs, 24 * 3600 * 1000)
    assert_same(read_sink(spark, got.sink), duck(small), streams.TWO_INPUT_PROCESS_CUSTOM_SQL)


def test_tap_keeps_every_input_row_beside_the_counts(spark, small):
    raw, counts = streams.tap_user_clicks(use_stateful_streaming(spark), read_clicks(spark, small),
                                          new_work_dir(spark, "tap"), 2)
    assert_same(raw, duck(small), "SELECT * FROM click_log")
    assert_same(counts, duck(small), clicks.TUMBLING_USER_CLICKS_SQL)


def test_processing_time_timers_fire_once_per_arrival_time(spark, small):
    rows = streams.stream_processing_time_timers(spark, small).collect()
    arrivals = [r for r in rows if r.kind == "arrival"]
    timers = [r for r in rows if r.kind == "timer"]
    distinct_seq = duck(small).sql("SELECT count(DISTINCT seq) FROM click_log").fetchall()[0][0]
    assert len(arrivals) == len({r.seq for r in arrivals}) == distinct_seq
    arrival_times = {r.at for r in arrivals}
    assert len(timers) == len({r.at for r in timers}) == len(arrival_times)
    assert all(any((t.at - a).total_seconds() == 10 for a in arrival_times) for t in timers)


def order_rows(spark, orders, payments):
    """Both order inputs, made up for the test from ``(order_id, ts)`` in arrival order."""
    a = spark.createDataFrame([(i, "app", ts, n) for n, (i, ts) in enumerate(orders)], APP_ORDERS_SCHEMA)
    p = spark.createDataFrame([(i, "bank", "ok", ts, n) for n, (i, ts) in enumerate(payments)], PAYMENT_NOTICES_SCHEMA)
    marks = [end_marker(spark, schema, order_id="", seq=-1) for schema in (APP_ORDERS_SCHEMA, PAYMENT_NOTICES_SCHEMA)]
    return [Replayed("orders", a, "seq", 3, marks[0]), Replayed("payments", p, "seq", 2, marks[1])]


def held_rows(job):
    """Rows in a job's state after each of its batches."""
    return [sum(op["numRowsTotal"] for op in json.loads(p.json)["stateOperators"]) for p in job.progress]


@pytest.mark.parametrize("run", [streams.first_pairs_job, streams.latencies_job])
def test_decided_orders_are_forgotten(spark, run):
    days = [(f"o{i}", 24 * 3600 * 1000 * i) for i in range(1, 301)]
    job = run(spark, order_rows(spark, days, [(i, ts + 1000) for i, ts in days]), 5000)
    rows = read_sink(spark, job.sink).where("order_id != ''").collect()
    assert len({r.order_id for r in rows}) == len(rows) == 300
    held = held_rows(job)
    assert max(held) > 30 and held[-1] <= 8  # what remains are the marks of the end


def test_every_batch_of_a_long_run_is_reported(spark):
    job = StreamJob("many_batches", new_work_dir(spark, "many_batches"), CLICK_LOG_SCHEMA, lambda stream: stream,
                    options={"maxFilesPerTrigger": 1})
    made_clicks(spark, [(i, i) for i in range(104)]).repartition(104, "seq").write.option(
        "maxRecordsPerFile", 1).parquet(f"{job.landing}/slice=0")
    job.run(spark)
    assert sum(rows for _, rows, _, _ in progress_rows(job.progress)) == 104


def test_orders_leave_the_state_once_no_payment_can_follow(spark):
    minutes = [(f"o{i}", 60_000 * i) for i in range(1, 301)]
    job = streams.pairs_job(spark, order_rows(spark, minutes, [(i, ts + 1000) for i, ts in minutes if ts % 120_000]))
    held = held_rows(job)
    assert max(held) > 100 and held[-1] <= 4  # what remains are the marks of the end
    counts = {r.outcome: r["count"] for r in read_sink(spark, job.sink).groupBy("outcome").count().collect()}
    assert counts == {"matched": 150, "missing_payment": 150}


def test_a_busy_order_id_is_decided_alike_in_any_buckets(spark):
    draw = random.Random(3)
    orders = [("busy", 500 * draw.randrange(400)) for _ in range(150)]
    inputs = order_rows(spark, orders, [("busy", ts + draw.choice([0, 500, 4500, 5000, 9000])) for _, ts in orders])
    tables = [i.table.withColumn("ts", F.timestamp_millis("ts")) for i in inputs]
    expected = sorted(map(str, rec.reconcile(*tables).collect()))
    assert sorted(map(str, streams.hot_reconciliation(spark, inputs, bucket="10 seconds").collect())) == expected
