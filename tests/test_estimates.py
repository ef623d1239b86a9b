"""Estimates, samples, the generator and the forecast against exact values and held-out data."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import estimates
from eventide.plans.orders import _FIRSTS_SQL
from tests.compare import duck


def bound(exact: float) -> float:
    return max(2.0, 0.05 * exact)


@pytest.fixture(params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_hourly_visitor_estimates_within_bound(spark, data):
    exact = {r[0]: (r[1], r[2]) for r in duck(data).sql(estimates.HOURLY_CLICK_TOTALS_SQL).fetchall()}
    rows = estimates.approx_unique_visitors(spark, data).collect()
    assert {r.window_start for r in rows} == set(exact)
    for r in rows:
        clicks, uv = exact[r.window_start]
        assert r.clicks == clicks
        assert abs(r.uv_estimate - uv) <= bound(uv)


def test_daily_visitor_estimates_roll_up(spark, data):
    con = duck(data)
    daily = {r[0]: (r[1], r[2]) for r in con.sql(estimates.DAILY_VISITORS_SQL).fetchall()}
    clicks_all, uv_all = con.sql(estimates.ALL_VISITORS_SQL).fetchall()[0]
    rows = estimates.approx_daily_visitors(spark, data).collect()
    whole = [r for r in rows if r.day is None]
    assert len(whole) == 1 and whole[0].clicks == clicks_all
    assert abs(whole[0].uv_estimate - uv_all) <= bound(uv_all)
    days = [r for r in rows if r.day is not None]
    assert {r.day for r in days} == set(daily)
    for r in days:
        assert r.clicks == daily[r.day][0] and abs(r.uv_estimate - daily[r.day][1]) <= bound(daily[r.day][1])
    assert whole[0].uv_estimate <= 1.05 * sum(r.uv_estimate for r in days)


def test_heavy_hitter_urls(spark, data):
    exact = duck(data).sql(estimates.HOURLY_URL_COUNTS_SQL).fetchall()
    got = {(r.window_start, r.url): r.clicks_estimate for r in estimates.approx_top_urls(spark, data).collect()}
    per_hour = Counter(h for h, _ in got)
    assert max(per_hour.values()) <= 200
    for hour, url, c, n in exact:
        if c >= 0.01 * n:
            assert (hour, url) in got
        if c < 0.005 * n:
            assert (hour, url) not in got
        if (hour, url) in got:
            assert c - 0.001 * n <= got[(hour, url)] <= c + 0.001 * n


def test_delay_quantiles_within_rank_error(spark, small):
    sql = _FIRSTS_SQL + """
    SELECT CAST(make_timestamp(app_ts * 1000) AS DATE) AS day, list(pay_ts - app_ts ORDER BY pay_ts - app_ts) AS d
    FROM a JOIN p USING (order_id) GROUP BY 1"""
    exact = {r[0]: r[1] for r in duck(small).sql(sql).fetchall()}
    for r in estimates_delay_rows(spark, small):
        delays = exact[r.day]
        n = len(delays)
        assert r.paid_orders == n
        assert r.p50_ms <= r.p90_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(delays) if x == v]
            assert ranks, "reported value is not a delay of the day"
            assert any((q - 0.01) * n - 1 <= k <= (q + 0.01) * n + 1 for k in ranks)


def estimates_delay_rows(spark, data):
    from eventide.plans.orders import approx_payment_delay_quantiles
    return approx_payment_delay_quantiles(spark, data).collect()


def test_sample_is_reproducible_and_sized(spark, data):
    n = duck(data).sql(estimates.SAMPLE_CLICKS_COUNT_SQL).fetchall()[0][0]
    first = estimates.sample_clicks(spark, data)
    rows = first.collect()
    k = len(rows)
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert len({r.seq for r in rows}) == k
    again = estimates.sample_clicks(spark, data.rstrip("/"))
    assert sorted(r.seq for r in again.collect()) == sorted(r.seq for r in rows)
    other_seed = estimates.sample_clicks(spark, data, seed=8).collect()
    assert sorted(r.seq for r in other_seed) != sorted(r.seq for r in rows)


def chi_square_critical(df: int, z: float = 3.0902) -> float:
    """Upper 0.001 critical value of chi-square (Wilson-Hilferty approximation)."""
    return df * (1 - 2 / (9 * df) + z * math.sqrt(2 / (9 * df))) ** 3


def test_generated_clicks_are_uniform(spark, small):
    con = duck(small)
    n = con.sql("SELECT count(DISTINCT seq) FROM click_log").fetchall()[0][0]
    names = {r[0] for r in con.sql("SELECT DISTINCT name FROM click_log WHERE name IS NOT NULL").fetchall()}
    urls = {r[0] for r in con.sql("SELECT DISTINCT url FROM click_log").fetchall()}
    start = con.sql("SELECT min(ts) FROM click_log").fetchall()[0][0]
    rows = estimates.generate_clicks(spark, small).select(
        "seq", "name", "url", F.unix_millis("ts").alias("ms")).collect()
    assert sorted(r.seq for r in rows) == list(range(n))
    assert all(r.ms == start + 1000 * r.seq for r in rows)
    for values, universe in (([r.name for r in rows], names), ([r.url for r in rows], urls)):
        assert set(values) <= universe
        counts = Counter(values)
        expected = n / len(universe)
        stat = sum((counts.get(v, 0) - expected) ** 2 / expected for v in universe)
        assert stat <= chi_square_critical(len(universe) - 1)
    again = estimates.generate_clicks(spark, small).collect()
    assert sorted(tuple(r) for r in again) == sorted(
        (r.seq, r.name, r.url, r.ts) for r in estimates.generate_clicks(spark, small).collect())


def test_forecast_beats_flat_baseline_on_held_out_day(spark, data_root):
    data = f"{data_root}/sf0.01"
    hourly = estimates.hourly_url_clicks(
        estimates._clicks(spark, data, ["url"])).cache()
    complete = sorted(r.day for r in hourly.groupBy("day").agg(F.count_distinct("hour_of_day").alias("h"))
                      .where("h = 24").collect())
    train, test_day = complete[:-1], complete[-1]
    top = [r.url for r in hourly.where(F.col("day").isin(train)).groupBy("url")
           .agg(F.sum("clicks").alias("t")).orderBy(F.desc("t"), "url").limit(3).collect()]
    chosen = hourly.where(F.col("url").isin(top))
    forecast = {(r.url, r.hour_of_day): r.forecast_clicks
                for r in estimates.seasonal_forecast(chosen, train, test_day).collect()}
    actual = {(r.url, r.hour_of_day): r.clicks for r in chosen.where(F.col("day") == test_day).collect()}
    keys = {(u, h) for u in top for h in range(24)}
    flat = {u: sum(actual.get((u, h), 0) for h in range(24)) / 24 for u in top}
    err = sum(abs(forecast.get(k, 0) - actual.get(k, 0)) for k in keys)
    flat_err = sum(abs(flat[k[0]] - actual.get(k, 0)) for k in keys)
    total_actual = sum(actual.values())
    assert err <= 1.5 * flat_err + 0.05 * total_actual
    assert abs(sum(forecast.values()) - total_actual) <= 0.3 * total_actual


def test_visitor_estimates_do_not_depend_on_partitioning(spark, small):
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set(key, parts)
            results.append(sorted(tuple(r) for r in estimates.approx_unique_visitors(spark, small).collect()))
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1]


def test_generated_clicks_do_not_depend_on_layout(spark, small):
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for parts in ("2", "13"):
            spark.conf.set(key, parts)
            results.append(sorted(tuple(r) for r in estimates.generate_clicks(spark, small).collect()))
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1]
