"""One broken unit leaves the others landed and is reported; odd values do not stop a job."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from audience_lake.operators import responses as ops
from audience_lake.operators import summaries
from audience_lake.plans import extracts, reporting, responses, silver
from audience_lake.sources.tables import read_table

RESPONSE_DDL = ("response_id bigint, report_type string, fetched_at timestamp, start_date string, end_date string, "
                "dimension_headers array<string>, metric_headers array<string>, "
                "rows array<struct<dimension_values:array<string>,metric_values:array<string>>>")


def _response(spark, response_id, report_type, hour, dimensions, metrics, rows):
    """A made-up response of one report."""
    return spark.createDataFrame([(response_id, report_type, None, "2025-11-01", "2025-11-30", dimensions, metrics, rows)],
                                 RESPONSE_DDL).withColumn("fetched_at", F.lit(f"2025-12-01T{hour:02}:00:00Z").cast("timestamp"))


def test_broken_backfill_chunk_is_skipped_and_reported(spark, sf001, scratch):
    hits = read_table(spark, sf001, "hits")
    out = os.path.join(scratch, "history")
    whole = {r["chunk"]: r["rows"] for r in reporting.run_backfill(spark, hits, out, "2025-10-01", "2025-12-31").collect()}
    broken = hits.withColumn("country", F.when(
        F.to_date("ts") == "2025-11-05", F.raise_error(F.lit("broken day")).cast("string")).otherwise(F.col("country")))
    again = {r["chunk"]: r for r in
             reporting.run_backfill(spark, broken, out, "2025-10-01", "2025-12-31", attempts=1).collect()}
    failed = [chunk for chunk, r in again.items() if r["status"] == "failed"]
    assert failed == ["2025-10-31_2025-11-29"] and again[failed[0]]["rows"] == 0
    assert {c: r["rows"] for c, r in again.items() if c not in failed} == {c: n for c, n in whole.items() if c not in failed}
    assert {r["written_units"] for r in again.values()} == {3}


def test_unreadable_table_does_not_stop_the_daily_extract(spark, sf001, scratch):
    readers = {"absent": lambda: read_table(spark, os.path.join(scratch, "nowhere"), "users"),
               "watchings": lambda: read_table(spark, sf001, "watchings")}
    status = extracts.run_previous_day(spark, readers, os.path.join(scratch, "daily"), "2025-12-31")
    assert status == {"absent": "failed", "watchings": "ok"}


def test_summary_counts_only_the_rows_of_this_run(spark, scratch):
    out = os.path.join(scratch, "extract")
    full = _response(spark, 1, "daily_history", 1, ["date"], ["sessions"], [(["20251101"], ["5"])])
    none = _response(spark, 2, "daily_history", 2, ["date"], ["sessions"], [])
    first, = responses.land_history_extract(spark, full, out).collect()
    second, = responses.land_history_extract(spark, full.unionAll(none), out).collect()
    assert (first["rows"], first["status"]) == (1, "ok")
    assert (second["rows"], second["status"]) == (0, "empty")


def test_last_value_of_a_repeated_header_counts(spark):
    response = _response(spark, 1, "page_views", 1, ["country", "city", "country"], ["sessions", "city", "sessions"],
                         [(["FR", "Lyon", "MA"], ["1", "2", "3"]), (["FR"], ["1"])])
    first, second = (r["value"] for r in ops.report_messages(response, ["page_views"]).orderBy("row_index").collect())
    pairs = json.loads(first, object_pairs_hook=list)
    assert sorted(pairs[2:]) == [("city", 2), ("country", "MA"), ("sessions", 3)]
    assert sorted(json.loads(second).items())[:2] == [("city", None), ("country", None)]


def test_user_sums_take_any_double(spark):
    rows = spark.createDataFrame([("FR", 1e40), ("FR", 2.0), ("MA", 0.1), ("MA", 0.2), ("TN", None)],
                                 "country string, activeUsers double")
    sums = {r["country"]: r["active_users"] for r in summaries.users_by_country(rows).collect()}
    assert sums == {"FR": 1e40, "MA": 0.3, "TN": None}


def test_user_summaries_shuffle_only_what_they_use(spark, sf001):
    plan = silver.active_users(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "averageSessionDuration" not in "".join(line for line in plan.splitlines() if "max_by" in line)
    whole = silver.silver_table(spark, sf001).select("country", "device_category_fr", "activeUsers")
    slim = silver.active_users(spark, sf001)
    assert slim.exceptAll(whole).isEmpty() and whole.exceptAll(slim).isEmpty()
