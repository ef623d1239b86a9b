"""Batch jobs over clicks shuffle them once, and copies of a click count once."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.windows import pv_uv, spread, window_counts, window_summary
from eventide.plans.visits import sessions

ROWS = [(1, "a", "x", 1000), (1, "a", "x", 1000), (2, "a", "y", 500), (3, None, "x", 2000), (4, "a", "x", 61_000)]


def clicks(spark):
    return spark.createDataFrame(ROWS, "seq long, name string, url string, ms long").select(
        "seq", "name", "url", F.timestamp_millis("ms").alias("ts"))


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_visitors_of_a_url_are_counted_after_one_shuffle(spark):
    views = pv_uv(clicks(spark), "name", "2 minutes", "1 minute", keys=["url"], once="seq")
    assert shuffles(views) == 1
    assert sorted((r.window_start.minute, r.url, r.pv, r.uv) for r in views.collect()) == [
        (0, "x", 3, 2), (0, "y", 1, 1), (1, "x", 1, 1), (59, "x", 2, 2), (59, "y", 1, 1)]


def test_a_window_summary_shuffles_clicks_once(spark):
    summary = window_summary(clicks(spark), ["name"], "url", "10 seconds", "5 seconds")
    assert shuffles(summary) == 1
    assert sorted((str(r.name), r.clicks, r.urls) for r in summary.collect()) == [
        ("None", 1, 1), ("None", 1, 1), ("a", 1, 1), ("a", 1, 1), ("a", 2, 2), ("a", 2, 2)]


def test_larger_tables_are_counted_in_more_tasks(spark):
    few, many = (spread(spark.range(n), "id").rdd.getNumPartitions() for n in (1000, 5_000_000))
    assert many == few + 10
    counts = window_counts(clicks(spark), ["name"], "10 seconds", "5 seconds", once="seq")
    assert shuffles(counts) == 1 and sum(r.clicks for r in counts.collect()) == 8


def test_sessions_count_copies_once_and_cross_time_buckets(spark):
    timed = clicks(spark).select("name", "url", "seq", F.unix_millis("ts").alias("ms"))
    for bucket_ms in (60_000, 3_600_000):
        found = sessions(timed, 60_000, bucket_ms).select("name", "session", "end", "clicks", "urls", "exit_url")
        assert sorted(map(tuple, found.collect()), key=str) == [("a", 500, 61_000, 3, 2, "x"), (None, 2000, 2000, 1, 1, "x")]
