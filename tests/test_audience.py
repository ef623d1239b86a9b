"""The way to a purchase, merged visitor names and segments, against SQL and step-by-step models."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans import audience
from tests.compare import assert_same, duck

JOBS = [(audience.purchase_funnel, audience.PURCHASE_FUNNEL_SQL),
        (audience.visitor_segments, audience.VISITOR_SEGMENTS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_equal_their_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert_same(job(spark, folder), duck(folder), sql)


def test_funnel_steps_count_in_order_and_within_a_day(spark):
    day = 24 * 3600 * 1000
    paths = {"all": "pcy", "backwards": "ycp", "again": "cpyc", None: "pccy", "no cart": "py"}  # made up for the test
    urls = {"p": "./prod?id=7", "c": "./cart", "y": "./cart?step=pay"}
    rows = [(name, urls[page], i, 5) for name, path in paths.items() for i, page in enumerate(path)]
    rows += [("late", urls["p"], 1, day - 1), ("late", urls["c"], 2, day), ("none", "./home", 1, 3 * day)]
    clicks = spark.createDataFrame(rows, "name string, url string, seq long, ts long")
    steps = [(page, F.col("url") == url) for page, url in urls.items()]
    got = sorted((str(r.day), r.step, r.visitors, r.share) for r in audience.funnel(clicks, steps).collect())
    assert got == [("1970-01-01", 1, 6, None), ("1970-01-01", 2, 3, 0.5), ("1970-01-01", 3, 2, pytest.approx(2 / 3)),
                   ("1970-01-02", 1, 0, None), ("1970-01-02", 2, 0, None), ("1970-01-02", 3, 0, None),
                   ("1970-01-04", 1, 0, None), ("1970-01-04", 2, 0, None), ("1970-01-04", 3, 0, None)]


def test_names_merge_by_case_composition_and_outer_space(spark):
    sent = {"Zo\u00eb": 2, "Zoe\u0308": 3, "\u2003zo\u00eb\n": 1, "Zoe": 4, "STRASSE": 1, "stra\u00dfe": 1, "a b": 1, "ab": 1,
            "": 1, " \u3000": 2, None: 5, "\x1fab": 1}
    clicks = spark.createDataFrame([(name,) for name, n in sent.items() for _ in range(n)], "name string")
    got = {r.name: (r.visitor, r.clicks, r.visitor_clicks, r.spellings) for r in audience.merged_names(clicks).collect()}
    assert {name: clicks for name, (_, clicks, _, _) in got.items()} == sent
    assert got["Zo\u00eb"] == ("Zoe\u0308", 2, 6, 3) and got["\u2003zo\u00eb\n"][0] == "Zoe\u0308"
    assert got["Zoe"] == ("Zoe", 4, 4, 1)
    assert got["stra\u00dfe"] == ("STRASSE", 1, 2, 2)
    assert got[""] == (" \u3000", 1, 3, 2) and got[None] == (None, 5, 5, 1)
    assert all(got[name][3] == 1 for name in ("a b", "ab", "\x1fab"))


def test_stored_identities_cover_every_valid_click(spark, odd, tmp_path):
    out = str(tmp_path / "identities")
    rows = audience.visitor_identities(spark, odd, out).collect()
    expected = dict(duck(odd).sql("SELECT name, count(DISTINCT seq) FROM click_log WHERE ts IS NOT NULL GROUP BY name")
                    .fetchall())
    assert {r.name: r.clicks for r in rows} == expected
    members = defaultdict(list)
    for r in rows:
        members[audience.caseless(r.name)].append(r)
    for own in members.values():
        best = min(own, key=lambda r: (-r.clicks, (r.name or "").encode()))
        assert {(r.visitor, r.visitor_clicks, r.spellings) for r in own} == {
            (best.name, sum(r.clicks for r in own), len(own))}
    assert spark.read.parquet(out).count() == len(rows)
