"""Golden cases for windows, rankings, watermarks, timers, late data, reconciliation and text.

Inputs are small hand-built rows; times are epoch milliseconds.
"""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.functions.lines import click_line, ms_text, tuple_text
from eventide.functions.timecols import ts_to_ms
from eventide.operators import ranking, reconcile, watermark, windows

CLICKS = [
    (0, "Alice", "./home", 1000), (1, "Bob", "./cart", 2000), (2, "Alice", "./home", 4999),
    (3, "Cary", "./fav", 5000), (4, "Alice", "./cart", 9999), (5, "Bob", "./home", 10000),
    (6, "Bob", "./prod?id=100", 12000), (7, "Bob", "./prod?id=100", 12000), (8, "Mary", "./prod?id=200", 25000),
]


def clicks_df(spark, rows=CLICKS):
    df = spark.createDataFrame(rows, "seq long, name string, url string, ms long")
    return df.select("seq", "name", "url", F.timestamp_millis("ms").alias("ts"))


def as_ms(rows, *cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def ms_cols(df, *names):
    return df.select(*[ts_to_ms(c).alias(c) if c in ("window_start", "window_end", "at", "watermark",
                                                       "ts", "decided_at", "app_ts", "pay_ts") else c
                       for c in names])


def test_tumbling_counts(spark):
    out = ms_cols(windows.window_counts(clicks_df(spark), ["name"], "10 seconds"),
                  "window_start", "name", "clicks").collect()
    assert as_ms(out, "window_start", "name", "clicks") == [
        (0, "Alice", 3), (0, "Bob", 1), (0, "Cary", 1), (10000, "Bob", 3), (20000, "Mary", 1)]


def test_sliding_counts_cover_each_click_twice(spark):
    out = ms_cols(windows.window_counts(clicks_df(spark), ["name"], "10 seconds", "5 seconds"),
                  "window_start", "name", "clicks").collect()
    got = as_ms(out, "window_start", "name", "clicks")
    assert (-5000, "Alice", 2) in got and (5000, "Bob", 3) in got and (25000, "Mary", 1) in got
    assert all(w != 15000 for w, _, _ in got)
    assert sum(c for _, _, c in got) == 2 * len(CLICKS)


def test_pv_uv_and_visitor_sets(spark):
    pv = ms_cols(windows.pv_uv(clicks_df(spark), "name", "10 seconds"),
                 "window_start", "pv", "uv", "pv_per_uv").collect()
    assert as_ms(pv, "window_start", "pv", "uv") == [(0, 5, 3), (10000, 3, 1), (20000, 1, 1)]
    assert [r.pv_per_uv for r in sorted(pv, key=lambda r: r.window_start)][0] == pytest.approx(5 / 3)
    with_null = clicks_df(spark, CLICKS + [(9, None, "./home", 1500), (10, None, "./cart", 1600)])
    sets = windows.visitor_sets(with_null, "name", "10 seconds").orderBy("window_start").collect()
    assert sets[0].visitors == ["Alice", "Bob", "Cary"] and sets[0].has_null_name and sets[0].uv == 4
    uv = windows.unique_visitors(with_null, "name", "10 seconds").orderBy("window_start").collect()
    assert [r.uv for r in uv] == [r.uv for r in sets]


def test_url_ranking_and_top_three(spark):
    full = ms_cols(ranking.rank_in_window(clicks_df(spark), "url", "10 seconds", "5 seconds"),
                   "window_start", "rank", "url", "clicks").collect()
    in_5000 = [(r["rank"], r.url, r.clicks) for r in sorted(full, key=lambda r: r["rank"]) if r.window_start == 5000]
    assert in_5000 == [(1, "./prod?id=100", 2), (2, "./cart", 1), (3, "./fav", 1), (4, "./home", 1)]
    in_0 = [(r["rank"], r.url) for r in sorted(full, key=lambda r: r["rank"]) if r.window_start == 0]
    assert in_0 == [(1, "./cart"), (2, "./home"), (3, "./fav")]
    top = ranking.rank_in_window(clicks_df(spark), "url", "10 seconds", "5 seconds", n=3)
    assert top.count() == len([r for r in full if r["rank"] <= 3]) == len(full) - 1


def test_watermark_on_arrival(spark):
    traced = watermark.with_watermark_trace(clicks_df(spark), bucket_width=4)
    got = {r.seq: r.watermark for r in ms_cols(traced, "seq", "watermark").collect()}
    assert [got[i] for i in range(9)] == [None, 999, 1999, 4998, 4999, 9998, 9999, 11999, 11999]


@pytest.mark.parametrize("bucket_width, group_width", [(1, 1), (2, 2), (3, 2), (1, 3), (100, 1024)])
def test_running_max_is_layout_independent(spark, bucket_width, group_width):
    rnd = random.Random(bucket_width * 7 + group_width)
    rows = [(i, rnd.randrange(0, 1000)) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.prior_max for r in watermark.prior_max(df, "v", "seq", "prior_max", bucket_width,
                                                             group_width).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_event_time_timers(spark):
    rows = watermark.event_time_timers(clicks_df(spark), ["name"], "10 seconds", bucket_width=4, time_bucket_ms=3000)
    timers = as_ms(ms_cols(rows.where("kind = 'timer'"), "name", "at", "watermark", "seq").collect(),
                   "at", "name", "watermark", "seq")
    assert timers == [(11000, "Alice", 11999, 0), (12000, "Bob", 24999, 1), (14999, "Alice", 24999, 2),
                      (15000, "Cary", 24999, 3), (19999, "Alice", 24999, 4), (20000, "Bob", 24999, 5),
                      (22000, "Bob", 24999, 6), (35000, "Mary", None, 8)]
    assert rows.where("kind = 'arrival'").count() == 9


def test_late_data_dropped_only_when_window_closed(spark):
    late = CLICKS + [(9, "Mary", "./home", 3000), (10, "Cary", "./fav", 21000)]
    flags = watermark.late_flags(watermark.with_watermark_trace(clicks_df(spark, late), bucket_width=4))
    got = {r.seq: (r.behind, r.dropped) for r in flags.collect()}
    assert got[9] == (True, True) and got[10] == (True, False)
    assert sum(d for _, d in got.values()) == 1


def test_processing_time_timers_fire_once_per_time(spark):
    arrivals = clicks_df(spark).select("seq", F.col("ts").alias("received_at"))
    rows = watermark.processing_time_timers(arrivals, "received_at", "10 seconds")
    timers = as_ms(ms_cols(rows.where("kind = 'timer'"), "at", "seq").collect(), "at", "seq")
    assert len(timers) == 8 and (22000, 6) in timers


# ---------------------------------------------------------------- reconciliation

def step_model(rows, wait):
    """Process each key's rows one at a time with a pending slot per side and never-deleted timers."""
    out = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], 0 if r[1] == "app" else 1, r[3]))
        timers, pend = [], {"app": None, "payment": None}

        def fire(t):
            if pend["app"] is not None:
                a = pend["app"]
                out.append((key, "missing_payment", a[2], None, a[3], None, t))
            elif pend["payment"] is not None:
                p = pend["payment"]
                out.append((key, "missing_app", None, p[2], None, p[3], t))
            pend["app"] = pend["payment"] = None

        for r in rs:
            while timers and timers[0] < r[2]:
                fire(heapq.heappop(timers))
            other = "payment" if r[1] == "app" else "app"
            if pend[other] is not None:
                o = pend[other]
                a, p = (r, o) if r[1] == "app" else (o, r)
                out.append((key, "matched", a[2], p[2], a[3], p[3], r[2]))
                pend[other] = None
            else:
                pend[r[1]] = r
                heapq.heappush(timers, r[2] + (wait if r[1] == "app" else 0))
        while timers:
            fire(heapq.heappop(timers))
    return sorted(out, key=repr)


def run_reconcile(spark, rows, wait, **split):
    df = spark.createDataFrame(rows, "order_id string, side string, ms long, seq long")
    df = df.withColumn("ts", F.timestamp_millis("ms"))
    app = df.where("side = 'app'").select("order_id", "ts", "seq")
    pay = df.where("side = 'payment'").select("order_id", "ts", "seq")
    out = reconcile.reconcile(app, pay, "order_id", wait, **split)
    got = ms_cols(out, "order_id", "outcome", "app_ts", "pay_ts", "app_seq", "pay_seq", "decided_at").collect()
    return sorted((tuple(r) for r in got), key=repr)


EDGE_CASES = {
    "same instant": ([1000], [1000]),
    "at the deadline": ([1000], [6000]),
    "past the deadline": ([1000], [6001]),
    "payment first": ([1001], [1000]),
    "duplicate order": ([1000, 2000], [3000]),
    "duplicate payment": ([1000], [2000, 3000]),
    "stale timer": ([1000, 5000], [2000, 7000]),
}


@pytest.mark.parametrize("case", list(EDGE_CASES))
def test_reconcile_edge_cases(spark, case):
    orders, payments = EDGE_CASES[case]
    rows = [("k", "app", t, i) for i, t in enumerate(orders)] + \
           [("k", "payment", t, 100 + i) for i, t in enumerate(payments)]
    assert run_reconcile(spark, rows, 5000) == step_model(rows, 5000)


def test_reconcile_two_orders_two_payments(spark):
    rows = [("order-1", "app", 1000, 1), ("order-2", "app", 2000, 2),
            ("order-1", "payment", 3000, 1), ("order-3", "payment", 4000, 2)]
    got = run_reconcile(spark, rows, 5000)
    assert sorted((r[0], r[1], r[6]) for r in got) == [
        ("order-1", "matched", 3000), ("order-2", "missing_payment", 7000), ("order-3", "missing_app", 4000)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_matches_step_model_on_random_rows(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(12)}", rnd.choice(["app", "payment"]), rnd.randrange(0, 40) * 500, i)
            for i in range(400)]
    for wait in (5000, 0, 12000):
        assert run_reconcile(spark, rows, wait) == step_model(rows, wait)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("bucket_ms", [1000, 7000])
def test_reconcile_in_small_time_buckets_matches_step_model(spark, seed, bucket_ms):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(6)}", rnd.choice(["app", "payment"]), rnd.randrange(0, 60) * 500, i)
            for i in range(500)]
    for wait in (5000, 0, 12000):
        assert run_reconcile(spark, rows, wait, bucket_ms=bucket_ms) == step_model(rows, wait)


def test_timeline_positions_do_not_depend_on_buckets(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randrange(4)}", rnd.choice(["app", "payment"]), rnd.randrange(0, 40) * 500, i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "order_id string, side string, ms long, seq long") \
        .withColumn("ts", F.timestamp_millis("ms"))
    app = df.where("side = 'app'").select("order_id", "ts", "seq")
    pay = df.where("side = 'payment'").select("order_id", "ts", "seq")
    line = reconcile.connect(app, pay)
    split = {(r.order_id, r.seq, r.side): r.position
             for r in reconcile.positions(line, "order_id", bucket_ms=3000).collect()}
    whole = {(r.order_id, r.seq, r.side): r.position
             for r in reconcile.positions(line, "order_id", bucket_ms=10 ** 9).collect()}
    assert split == whole and len(whole) == 300


def test_reconcile_unique_is_reconcile_on_unique_keys(spark):
    rnd = random.Random(9)
    rows = []
    for k in range(60):
        if rnd.random() < 0.8:
            rows.append((f"k{k}", "app", rnd.randrange(0, 30) * 700, 2 * k))
        if rnd.random() < 0.8:
            rows.append((f"k{k}", "payment", rnd.randrange(0, 30) * 700, 2 * k + 1))
    df = spark.createDataFrame(rows, "order_id string, side string, ms long, seq long") \
        .withColumn("ts", F.timestamp_millis("ms"))
    app = df.where("side = 'app'").select("order_id", "ts", "seq")
    pay = df.where("side = 'payment'").select("order_id", "ts", "seq")
    uniq = ms_cols(reconcile.reconcile_unique(app, pay, "order_id", 5000),
                   "order_id", "outcome", "app_ts", "pay_ts", "decided_at").collect()
    full = run_reconcile(spark, rows, 5000)
    assert sorted(tuple(r) for r in uniq) == sorted((r[0], r[1], r[2], r[3], r[6]) for r in full)


# ---------------------------------------------------------------- text

def test_time_text_and_lines(spark):
    df = spark.createDataFrame([(1000,), (1050,), (1500,), (1123,), (0,)], "ms long")
    got = [r.t for r in df.select(ms_text("ms").alias("t")).collect()]
    assert got == ["1970-01-01 00:00:01.0", "1970-01-01 00:00:01.05", "1970-01-01 00:00:01.5",
                   "1970-01-01 00:00:01.123", "1970-01-01 00:00:00.0"]
    line = clicks_df(spark, [(0, None, "./home", 1500)]).select(click_line().alias("l")).first().l
    assert line == "Event{name='null', url='./home', timeStamp=1970-01-01 00:00:01.5}"
    tup = spark.createDataFrame([("order-1", "app", 1000)], "o string, s string, t long") \
        .select(tuple_text("o", "s", "t").alias("x")).first().x
    assert tup == "(order-1,app,1000)"


# ---------------------------------------------------------------- user hooks

def test_window_reduce_hook_is_split_and_merged(spark):
    out = windows.window_reduce(clicks_df(spark), ["name"], "10 seconds", F.col("seq"),
                                lambda a, b: F.greatest(a, b), parts=3)
    got = as_ms(ms_cols(out, "window_start", "name", "value", "rows").collect(), "window_start", "name", "value", "rows")
    assert got == [(0, "Alice", 4, 3), (0, "Bob", 1, 1), (0, "Cary", 3, 1), (10000, "Bob", 7, 3),
                   (20000, "Mary", 8, 1)]


def test_window_aggregate_hook_with_finisher(spark):
    out = windows.window_aggregate(
        clicks_df(spark), ["name"], "10 seconds", "5 seconds", [F.count(F.lit(1)).alias("n")],
        finish=lambda df: df.withColumn("span_ms", F.unix_millis("window_end") - F.unix_millis("window_start")))
    rows = out.collect()
    assert sum(r.n for r in rows) == 2 * len(CLICKS) and {r.span_ms for r in rows} == {10000}


def test_window_apply_hook_sees_whole_groups(spark):
    def distinct_pages(pdf):
        return pdf.groupby(["window_start", "name"]).agg(pages=("url", "nunique")).reset_index()

    out = windows.window_apply(clicks_df(spark), ["name"], "10 seconds", distinct_pages,
                               "window_start timestamp, name string, pages long")
    got = as_ms(ms_cols(out, "window_start", "name", "pages").collect(), "window_start", "name", "pages")
    assert (0, "Alice", 2) in got and (10000, "Bob", 2) in got


def test_lower_quantile_is_exact(spark):
    from eventide.plans.orders import lower_quantile
    rnd = random.Random(3)
    rows = [("d1", rnd.randrange(-3000, 90000)) for _ in range(501)] + [("d2", 5)] * 3 + [("d3", -7)] + \
           [("d4", v) for v in (999, 1000, 1000, 1999, 2000)]
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.5, 0.9, 0.01):
        got = {r.g: r.value for r in lower_quantile(df, "g", "v", q, coarse=1000).collect()}
        for g in {r[0] for r in rows}:
            values = sorted(v for k, v in rows if k == g)
            assert got[g] == values[math.ceil(q * len(values)) - 1]
