"""Visitor sets, user accumulators, rankings in parts and day-by-day reconciliation, on small rows made for the test."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from eventide.functions.timecols import MS_PER_HOUR
from eventide.operators import visitor_sets
from eventide.operators.accumulate import accumulate
from eventide.operators.ranking import numbered
from eventide.plans import orders
from eventide.plans.visitors import ActiveTime
from eventide.session import new_work_dir
from eventide.sources.tables import read_orders, read_payments
from tests.compare import assert_same, duck


def test_any_span_of_hours_is_counted_from_stored_sets(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "A", "b ", "c", None]), draw.randrange(30 * MS_PER_HOUR)) for _ in range(60)]
    clicks = spark.createDataFrame(rows, "name string, ms long").select("name", F.timestamp_millis("ms").alias("ts"))
    sets = visitor_sets.store_visitor_sets(clicks, new_work_dir(spark, "sets"))
    for start, end in ((0, 30), (3, 11), (7, 8)):
        inside = [name for name, ms in rows if start * MS_PER_HOUR <= ms < end * MS_PER_HOUR]
        found = [(r.pv, r.uv) for r in visitor_sets.visitors_between(sets, start * MS_PER_HOUR, end * MS_PER_HOUR).collect()]
        assert found == ([(len(inside), len(set(inside)))] if inside else [])
    with pytest.raises(ValueError, match="per hour"):
        visitor_sets.visitors_between(sets, 1, MS_PER_HOUR)


def test_active_time_is_the_same_in_any_order_and_grouping():
    draw, time = random.Random(5), ActiveTime(10)
    for _ in range(200):
        clicks = [draw.randrange(120) for _ in range(draw.randint(1, 12))]
        covered = sorted({t for c in clicks for t in range(c, c + 10)})
        spells = 1 + sum(b - a > 1 for a, b in pairwise(covered))
        parts = [time.create() for _ in range(3)]
        for click in clicks:
            at = draw.randrange(3)
            parts[at] = time.add(parts[at], click)
        total = time.merge(parts[2], time.merge(parts[0], parts[1]))
        assert time.result(total)[:3] == (len(clicks), spells, len(covered))


def test_a_busy_key_is_merged_from_many_tasks(spark):
    class Longest:
        """Keeps the longest text, the smallest of equally long ones."""

        def create(self):
            return ""

        def add(self, held, value):
            return self.merge(held, value or "")

        def merge(self, left, right):
            return min(left, right, key=lambda text: (-len(text), text))

        def result(self, held):
            return [held]

    rows = [("busy" if i % 4 else None, f"t{i * 7919 % 5000}") for i in range(4000)] + [("quiet", None)]
    table = spark.createDataFrame(rows, "k string, v string").repartition(16)
    found = {r.k: r.text for r in accumulate(table, ["k"], "v", Longest(), "text string").collect()}
    longest = lambda key: min((v for k, v in rows if k == key and v), key=lambda v: (-len(v), v))
    assert found == {"busy": longest("busy"), None: longest(None), "quiet": ""}


def test_positions_and_sums_go_on_from_part_to_part(spark):
    draw = random.Random(9)
    rows = [(g, n, draw.randrange(5)) for g in "ab" for n in draw.sample(range(10_000), 700)]
    found = numbered(spark.createDataFrame(rows, "g string, n int, w int"), [F.col("n").desc()], ["g"], "w").collect()
    for group in "ab":
        own = sorted((r for r in found if r.g == group), key=lambda r: -r.n)
        assert [r.position for r in own] == list(range(1, 701))
        assert [r.before for r in own] == [sum(r.w for r in own[:i]) for i in range(700)]


def test_days_together_give_the_outcomes_of_all_rows_at_once(spark, small):
    path = new_work_dir(spark, "days")
    orders.reconcile_days(read_orders(spark, small), read_payments(spark, small), path)
    outcomes = spark.read.parquet(f"{path}/outcomes").drop("day")
    assert_same(outcomes, duck(small), orders.RECONCILE_PAYMENTS_DAY_WAIT_SQL)
