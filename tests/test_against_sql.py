"""Every job with a reference SQL statement returns exactly the rows of that SQL.

Runs on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from eventide.plans import clicks, ingest, orders, timers, visitors, visits
from tests.compare import assert_same, duck

JOBS = [
    (clicks.tumbling_user_clicks, clicks.TUMBLING_USER_CLICKS_SQL),
    (clicks.sliding_user_clicks, clicks.SLIDING_USER_CLICKS_SQL),
    (clicks.pv_uv_ratio, clicks.PV_UV_RATIO_SQL),
    (clicks.unique_visitors, clicks.UNIQUE_VISITORS_SQL),
    (clicks.window_visitor_sets, clicks.WINDOW_VISITOR_SETS_SQL),
    (clicks.url_ranking, clicks.URL_RANKING_SQL),
    (clicks.top_urls, clicks.TOP_URLS_SQL),
    (clicks.click_lines, clicks.CLICK_LINES_SQL),
    (clicks.uv_report_lines, clicks.UV_REPORT_LINES_SQL),
    (clicks.window_latest_click, clicks.WINDOW_LATEST_CLICK_SQL),
    (clicks.window_click_summary, clicks.WINDOW_CLICK_SUMMARY_SQL),
    (clicks.window_click_paths, clicks.WINDOW_CLICK_PATHS_SQL),
    (clicks.url_pv_uv_sliding, clicks.URL_PV_UV_SLIDING_SQL),
    (clicks.daily_user_url_clicks, clicks.DAILY_USER_URL_CLICKS_SQL),
    (clicks.daily_visitor_activity, clicks.DAILY_VISITOR_ACTIVITY_SQL),
    (clicks.hourly_click_dashboard, clicks.HOURLY_CLICK_DASHBOARD_SQL),
    (clicks.hot_visitor_windows, clicks.HOT_VISITOR_WINDOWS_SQL),
    (clicks.visitor_last_page, clicks.VISITOR_LAST_PAGE_SQL),
    (clicks.duplicate_click_report, clicks.DUPLICATE_CLICK_REPORT_SQL),
    (visitors.unique_visitors_rollup, visitors.UNIQUE_VISITORS_ROLLUP_SQL),
    (visitors.visitor_peak_day, visitors.VISITOR_PEAK_DAY_SQL),
    (visitors.visitor_active_time, visitors.VISITOR_ACTIVE_TIME_SQL),
    (visitors.daily_url_chart, visitors.DAILY_URL_CHART_SQL),
    (ingest.replay_click_log, ingest.REPLAY_CLICK_LOG_SQL),
    (orders.reconcile_day_by_day, orders.RECONCILE_DAY_BY_DAY_SQL),
    (orders.reconcile_payments, orders.RECONCILE_PAYMENTS_SQL),
    (orders.reconcile_payments_day_wait, orders.RECONCILE_PAYMENTS_DAY_WAIT_SQL),
    (orders.reconcile_success_only, orders.RECONCILE_SUCCESS_ONLY_SQL),
    (orders.hot_order_reconciliation, orders.HOT_ORDER_RECONCILIATION_SQL),
    (orders.reconcile_unique, orders.RECONCILE_UNIQUE_SQL),
    (orders.reconciliation_report_lines, orders.RECONCILIATION_REPORT_LINES_SQL),
    (orders.reconciliation_rate_hourly, orders.RECONCILIATION_RATE_HOURLY_SQL),
    (orders.order_payment_timeline, orders.ORDER_PAYMENT_TIMELINE_SQL),
    (orders.payment_delay_daily, orders.PAYMENT_DELAY_DAILY_SQL),
    (orders.late_payments, orders.LATE_PAYMENTS_SQL),
    (orders.unpaid_orders, orders.UNPAID_ORDERS_SQL),
    (orders.orphan_payments, orders.ORPHAN_PAYMENTS_SQL),
    (orders.payment_retries, orders.PAYMENT_RETRIES_SQL),
    (orders.order_resubmissions, orders.ORDER_RESUBMISSIONS_SQL),
    (orders.payment_status_daily, orders.PAYMENT_STATUS_DAILY_SQL),
    (timers.watermark_trace, timers.WATERMARK_TRACE_SQL),
    (timers.late_click_drops, timers.LATE_CLICK_DROPS_SQL),
    (timers.on_time_user_clicks, timers.ON_TIME_USER_CLICKS_SQL),
    (timers.late_click_rate_hourly, timers.LATE_CLICK_RATE_HOURLY_SQL),
    (timers.event_time_timers, timers.EVENT_TIME_TIMERS_SQL),
    (timers.timer_report_lines, timers.TIMER_REPORT_LINES_SQL),
    (timers.processing_time_timers, timers.PROCESSING_TIME_TIMERS_SQL),
    (timers.processing_timer_report_lines, timers.PROCESSING_TIMER_REPORT_LINES_SQL),
    (visits.click_sessions, visits.CLICK_SESSIONS_SQL),
    (visits.abandoned_carts, visits.ABANDONED_CARTS_SQL),
    (visits.page_transitions, visits.PAGE_TRANSITIONS_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (visits.hourly_traffic_backfill, visits.HOURLY_TRAFFIC_BACKFILL_SQL),
    (ingest.ingest_clicks, ingest.INGEST_CLICKS_SQL),
    (ingest.ingest_orders, ingest.INGEST_ORDERS_SQL),
    (ingest.ingest_payments, ingest.INGEST_PAYMENTS_SQL),
    (ingest.merge_click_batches, ingest.MERGE_CLICK_BATCHES_SQL),
    (ingest.archive_click_log, ingest.ARCHIVE_CLICK_LOG_SQL),
    (ingest.order_payment_status_upsert, ingest.ORDER_PAYMENT_STATUS_UPSERT_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_scale(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
