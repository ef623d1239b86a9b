"""Physical plans: no Python in the batch jobs, pruned scans, pushed filters, bounded windows."""

from __future__ import annotations

import re

import pytest

from eventide.plans import clicks, orders, timers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "TransformWithStateInPandas")

BATCH_JOBS = [
    clicks.pv_uv_ratio, clicks.unique_visitors, clicks.window_visitor_sets, clicks.url_ranking,
    clicks.top_urls, clicks.click_lines, clicks.window_latest_click, clicks.window_click_summary,
    clicks.window_click_paths, clicks.url_pv_uv_sliding, clicks.hourly_click_dashboard,
    clicks.hot_visitor_windows, clicks.visitor_last_page, orders.reconcile_payments_day_wait,
    orders.reconcile_unique, orders.order_payment_timeline, orders.payment_delay_daily,
    timers.watermark_trace, timers.late_click_drops, timers.event_time_timers, timers.processing_time_timers,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_stay_in_the_jvm(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns_with_pushed_filters(spark, small):
    plan = plan_of(clicks.top_urls(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("name" not in s and "received_at" not in s for s in schemas)
    assert "IsNotNull(ts)" in plan


def test_ranking_is_limited_per_window_before_the_shuffle(spark, small):
    plan = plan_of(clicks.top_urls(spark, small))
    assert "WindowGroupLimit" in plan


def test_watermark_scan_has_no_single_partition_window_over_clicks(spark, small):
    plan = plan_of(timers.watermark_trace(spark, small))
    windows = re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan)
    assert any("_b" in w for w in windows)
