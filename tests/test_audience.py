"""Audience measures against plain Python, on made-up rows with a hot key."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from audience_lake.operators import audience
from audience_lake.operators.percentiles import exact_percentile

START = dt.datetime(2025, 3, 1)


def test_peak_of_made_up_viewings(spark):
    random.seed(4)
    rows = []
    for i in range(400):
        begin = START + dt.timedelta(minutes=random.choice([0, 5, 5, 60 * 24, random.randrange(60 * 24 * 12)]))
        end = random.choice([None, begin, begin - dt.timedelta(1), begin + dt.timedelta(minutes=random.randrange(90)), begin.replace(hour=0, minute=0) + dt.timedelta(1)])
        rows.append((begin, end, random.choice([0, 30, 4000])))
    # One viewing runs through days on which nothing starts or ends.
    rows.append((START + dt.timedelta(days=20), START + dt.timedelta(days=24, microseconds=1), 0))
    found = audience.peak_concurrency(spark.createDataFrame(rows, "started_at timestamp, ended_at timestamp, watched_sec int"))
    spans = [(b, e if e else b + dt.timedelta(seconds=s)) for b, e, s in rows]
    spans = [(b, e) for b, e in spans if e > b]
    expected = []
    for day in range(40):
        midnight = START + dt.timedelta(days=day)
        instants = {midnight} | {t for span in spans for t in span if t.date() == midnight.date()}
        peak, first = max((sum(b <= t < e for b, e in spans), -t.timestamp()) for t in instants)
        if peak:
            expected.append((midnight.date(), peak, dt.datetime.fromtimestamp(-first)))
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert audience.peak_concurrency(spark.createDataFrame([], "started_at timestamp, ended_at timestamp, watched_sec int")).collect() == []


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentile_is_exact(spark, percent):
    random.seed(percent)
    rows = [(random.choice("aaaaaaab"), random.choice([random.randrange(-10**15, 10**15), random.randrange(50), 7])) for _ in range(3000)]
    found = exact_percentile(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", percent).collect()
    expected = {k: sorted(v for key, v in rows if key == k) for k in "ab"}
    assert {row.k: row.v for row in found} == {k: v[math.ceil(len(v) * percent / 100) - 1] for k, v in expected.items()}


def test_sessions_do_not_depend_on_arrival(spark, sf0001):
    hits = spark.read.parquet(f"{sf0001}/hits.parquet").withColumn("session_id", F.when(F.col("session_id") % 3 == 0, 1).otherwise(F.col("session_id")))
    found = {row.session_id: row for row in audience.sessions(hits).collect()}
    assert audience.sessions(hits.orderBy(F.rand(1)).repartition(13)).exceptAll(audience.sessions(hits)).isEmpty()
    own = sorted({(r.ts, r.event_id, r.eventName, r.pagePath, r.sessionSource, r.user_id) for r in hits.where("session_id = 1").collect()}, key=lambda r: r[:2])
    pages = [r[3] for r in own if r[2] == "page_view"]
    assert (found[1].events, found[1].page_views, found[1].landing_page, found[1].exit_page) == (len(own), len(pages), pages[0], pages[-1])
    assert found[1].source == own[0][4] and found[1].user_id == next(r[5] for r in own if r[5] is not None)


def test_no_viewing_is_lost(spark):
    # Content 1 is hot; 2 has no programme, 3's is unknown, 4 isn't in the catalogue.
    views = [(u, c, dt.datetime(2025, 1 + u % 2, 1), 36) for u in range(100) for c in (1, 1, 1, 2, 3, 4)]
    found = audience.monthly_program_audience(
        spark.createDataFrame(views, "user_id long, content_id long, started_at timestamp, watched_sec int"),
        spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, program_id long"), spark.createDataFrame([(10, "T"), (11, "U")], "id long, title string"))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (month, *row) for month in ("2025-01", "2025-02") for row in ((10, "T", 150, 50, 1.5, 1), (None, None, 150, 50, 1.5, 2))]
