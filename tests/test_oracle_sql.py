"""Each DuckDB query beside the jobs states a job's result; the Spark job must match it."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

from audience_lake.__main__ import PLAN_MODULES
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck, rows_of, spark_rows

PLANS = os.path.join(os.path.dirname(__file__), "..", "audience_lake", "plans")
# Columns that hold the processing time; they cannot be stated by SQL.
RUN_TIME_COLUMNS = {"ingested_at", "transformed_at", "year", "month", "day"}
# Rows that landed earlier keep the time of their landing.
LANDED_EARLIER = {"silver_incremental_refresh": {"transformed_at"}}


def job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"audience_lake.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


SQL_FILES = sorted(glob.glob(os.path.join(PLANS, "*.sql")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
def test_job_matches_sql(spark, path, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    name = os.path.basename(path)[:-4]
    with open(path) as f:
        sql = f.read()
    expected = duck(root).execute(sql).fetchdf()
    result = job(name)(spark, root)
    cols = [c for c in result.columns if c not in LANDED_EARLIER.get(name, RUN_TIME_COLUMNS)]
    assert sorted(expected.columns) == sorted(result.columns) or set(cols) <= set(expected.columns)
    assert_same_rows(spark_rows(result, cols), rows_of(expected, cols), name)


# Jobs whose results depend on calendar days; they must not depend on the session zone.
ZONE_SENSITIVE = ["report_daily_history", "late_arrivals_by_day", "table_log_summary",
                  "latest_snapshot_keyless", "recovery_month_summary", "recover_missing_months",
                  "ingest_previous_day", "backfill_history", "refresh_recent_reports",
                  "current_replica_users", "approx_daily_active_users"]


@pytest.mark.parametrize("name", [n for n in ZONE_SENSITIVE if os.path.exists(os.path.join(PLANS, f"{n}.sql"))])
def test_job_ignores_session_time_zone(spark, sf001, name):
    from pyspark.sql.types import TimestampType

    from audience_lake.functions.json import iso_timestamp
    with open(os.path.join(PLANS, f"{name}.sql")) as f:
        expected = duck(sf001).execute(f.read()).fetchdf()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = job(name)(spark, sf001)
        cols = [c for c in result.columns if c not in RUN_TIME_COLUMNS]
        as_text = result.select(*[iso_timestamp(result[c]).alias(c)
                                  if isinstance(result.schema[c].dataType, TimestampType)
                                  else result[c] for c in cols])
        got = spark_rows(as_text, cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, rows_of(expected, cols), name)
