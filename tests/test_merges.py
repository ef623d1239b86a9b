"""Merged tables and estimates where a batch fails, is empty, or holds only distinct visitors."""

from __future__ import annotations

import pytest

from eventide.plans import estimates, ingest
from eventide.sources import tables_io

ORDERS = "order_id string, ts long, seq long"
PAYMENTS = "order_id string, status string, ts long, seq long"


def test_retry_after_failure_between_merge_and_status(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    orders = spark.createDataFrame([("o1", 1000, 1)], ORDERS)
    none = spark.createDataFrame([], PAYMENTS)
    paid = spark.createDataFrame([("o1", "success", 2000, 7)], PAYMENTS)
    ingest.upsert_order_status(spark, root, orders, none)

    def fail(*args):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(tables_io, "upsert_versions", fail)
        with pytest.raises(OSError):
            ingest.upsert_order_status(spark, root, orders.limit(0), paid)
    status = ingest.upsert_order_status(spark, root, orders.limit(0), paid).collect()
    assert [(r["order_id"], r["paid"], r["notices"]) for r in status] == [("o1", True, 1)]


def test_first_batch_may_be_empty(spark, tmp_path):
    root = str(tmp_path)
    orders, payments = spark.createDataFrame([("o1", 1, 1)], ORDERS), spark.createDataFrame([], PAYMENTS)
    assert ingest.upsert_order_status(spark, root, orders.limit(0), payments).count() == 0
    assert ingest.upsert_order_status(spark, root, orders, payments).count() == 1


def test_estimate_stays_within_clicks(spark):
    clicks = spark.range(8000).selectExpr("cast(id as string) as name", "timestamp_millis(0) as ts")
    row = estimates.visitor_estimates(clicks).first()
    assert 1 <= row["uv_estimate"] <= row["clicks"] == 8000


def test_day_with_quiet_hours_belongs_to_the_history(spark):
    hours = [(1, 5), (1, 23), (2, 0), (2, 9), (3, 0), (3, 23), (4, 0), (4, 8)]
    assert estimates.whole_days(spark.createDataFrame(hours, "day long, hour_of_day long")) == [2, 3]
