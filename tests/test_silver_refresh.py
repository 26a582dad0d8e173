"""Incremental Silver: any grouping of days and any repeated or interrupted run gives the rebuild's rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from audience_lake.operators import refine
from audience_lake.plans import silver_refresh
from audience_lake.plans.silver import read_silver
from audience_lake.schemas import typed_bronze_ddl
from tests.frames import spark_rows

DAYS = [dt.date(2025, 9, d) for d in (1, 2, 3, 4)]


def landed(spark, seed: int = 1):
    """Made-up Bronze rows: revisions that land before what they revise, empty and missing types and dates."""
    random.seed(seed)
    rows = []
    for offset in range(300):
        day = random.choice(DAYS)
        sent = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=random.randrange(5000))
        rows.append((None, sent, offset % 3, offset, dt.datetime(day.year, day.month, day.day, 5, tzinfo=dt.timezone.utc),
                     random.choice(["events", " Events", "", "page_views", "t" * 300, None]), random.choice(["20250901", "20250902", "", None, "d" * 300]),
                     random.choice(["/", "/a", "(none)"]), None, offset, 1, offset, 0, 0.5, 30.0, random.choice(["FR", None]), None, "mobile", None, 3,
                     "s", "m", day.year, day.month, day.day))
    return spark.createDataFrame(rows, typed_bronze_ddl())


def refined(df):
    return spark_rows(df.drop("transformed_at"))


@pytest.mark.parametrize("stops", [[4], [1, 1, 2, 3, 4, 4], [2, 4]])
def test_grouping_of_days_does_not_matter(spark, scratch, stops):
    bronze = landed(spark)
    runs = [silver_refresh.refresh_silver(spark, bronze, scratch, DAYS[stop - 1]) for stop in stops]
    assert [day for run in runs for day in run.days] == DAYS
    silver = read_silver(spark, scratch)
    assert refined(silver) == refined(refine.silver(bronze))
    assert sum(run.rows_added for run in runs) == silver.count()
    assert (sum(run.rows_revised for run in runs) > 0) == (len(stops) > 1)
    # All that was staged is gone, and the types and dates that share a folder are told apart.
    assert os.listdir(os.path.join(scratch, "_staged")) == [] or not [n for n in os.listdir(os.path.join(scratch, "_staged")) if n[0] != "."]
    assert {(None, ""), ("", None), ("t" * 300, "d" * 300)} - {(r.report_type, r.date) for r in silver.collect()} == {(None, "")}


def test_untouched_partitions_keep_their_files(spark, scratch):
    bronze = landed(spark)
    old, new = F.col("date") == "20250901", F.col("date") == "20250902"
    silver_refresh.refresh_silver(spark, bronze.where(old & (F.col("day") == 1)), scratch)
    files = {r.f for r in spark.read.parquet(scratch).select(F.input_file_name().alias("f")).distinct().collect()}
    silver_refresh.refresh_silver(spark, bronze.where(new & (F.col("day") == 2)), scratch)
    assert files < {r.f for r in spark.read.parquet(scratch).select(F.input_file_name().alias("f")).distinct().collect()}


def test_an_interrupted_run_is_finished(spark, scratch, monkeypatch):
    bronze = landed(spark)
    silver_refresh.refresh_silver(spark, bronze, scratch, DAYS[1])
    with monkeypatch.context() as broken:
        def dies(*_):
            raise OSError("made up for the test")

        broken.setattr(silver_refresh, "overwrite_periods", dies)
        with pytest.raises(OSError):
            silver_refresh.refresh_silver(spark, bronze, scratch, DAYS[2])
    # The next run has no new day, but still completes what was staged.
    assert silver_refresh.refresh_silver(spark, bronze, scratch, DAYS[2]).days == []
    assert refined(read_silver(spark, scratch)) == refined(refine.silver(bronze.where("day <= 3")))
