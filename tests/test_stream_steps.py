"""The steps that click streams share, on small tables made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.windows import pv_uv, window_apply, window_counts
from eventide.plans.streams import stream_processing_time_timers
from eventide.session import new_work_dir
from eventide.sources.tables import CLICK_LOG_SCHEMA
from eventide.streaming.replay import slices_in_order


def clicks(spark, rows):
    return spark.createDataFrame(rows, "seq long, name string, url string, ms long").select(
        "seq", "name", "url", F.timestamp_millis("ms").alias("ts"))


ROWS = [(1, "a", "x", 1000), (1, "a", "x", 1000), (2, "a", "y", 500), (3, None, "x", 2000), (4, "a", "x", 61_000)]


def test_copies_count_as_one_click_of_their_window(spark):
    counts = window_counts(clicks(spark, ROWS), ["name"], "1 minute", once="seq").orderBy("window_start", "name")
    assert [(r.name, r.clicks) for r in counts.collect()] == [(None, 1), ("a", 2), ("a", 1)]
    views = pv_uv(clicks(spark, ROWS), "name", "1 minute", once="seq").orderBy("window_start")
    assert [(r.pv, r.uv) for r in views.collect()] == [(3, 2), (1, 1)]


def test_a_window_function_can_take_plain_records_in_order(spark):
    def pages(visit):
        return [(visit.name, page) for page in visit.url]

    got = window_apply(clicks(spark, ROWS), ["name"], "1 minute", pages, "name string, page string", order=["ts", "seq"])
    assert sorted(map(tuple, got.where("name = 'a'").collect())) == [("a", "x"), ("a", "x"), ("a", "y")]
    first = window_apply(clicks(spark, ROWS), ["name"], "1 minute", lambda v: [("/".join(v.url),)], "path string",
                         order=["ts", "seq"])
    assert sorted(r.path for r in first.collect()) == ["x", "x", "y/x"]


def test_slices_are_ranges_of_the_table(spark):
    table = spark.range(1000).select((F.col("id") % 250).alias("seq"))
    parts = [sorted(r.seq for r in part.collect()) for part in slices_in_order(table, "seq", 4)]
    assert sum(parts, []) == sorted(r.seq for r in table.collect())
    assert len(parts) == 4 and all(200 <= len(part) <= 300 for part in parts)
    assert len(slices_in_order(table.where("seq = 7"), "seq", 4)) == 1


def test_live_clicks_in_many_files_arrive_in_few_batches(spark):
    start = datetime(2026, 3, 2)
    rows = [(i, "visitor", "./home", 1000 * i, start + timedelta(seconds=i)) for i in range(400)]
    data = new_work_dir(spark, "many_files")
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).repartition(40, "seq").write.parquet(f"{data}/click_log.parquet")
    arrived = stream_processing_time_timers(spark, data).where("kind = 'arrival'")
    assert arrived.count() == 400
    assert arrived.select("at").distinct().count() <= 6
