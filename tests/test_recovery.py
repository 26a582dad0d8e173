"""Month recovery on a schedule: late rows, emptied months and months that fail."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_lake.plans import extracts, reporting
from audience_lake.sinks.periods import PeriodTable


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def source(spark, *times: str):
    return spark.createDataFrame([(i, at(t), f"é{i}") for i, t in enumerate(times)], "id long, created_at timestamp, title string")


def recovered(spark, out: str) -> list[int]:
    rows = extracts.recovery_table(out).read(spark, "id bigint, created_at string, title string, period string").collect()
    assert all(row.title == f"é{row.id}" and row.created_at.startswith(row.period) for row in rows)
    return sorted(row.id for row in rows)


def run(spark, rows, listing, out: str, as_of: str, **options) -> dict[str, tuple]:
    found = extracts.run_recovery(spark, rows.where(F.col("created_at") < F.lit(at(as_of))), listing, out, as_of, retry_wait_sec=0, **options)
    return {row.period: (row.rows, row.status) for row in found.collect()}


def test_a_late_row_of_an_open_month_is_recovered_by_the_next_run(spark, scratch):
    rows = source(spark, "2024-01-31T23:59:59.999999", "2024-02-01T00:00:00", "2024-03-31T10:00:00", "2024-03-31T20:00:00", "2024-04-02T00:00:00")
    listing = spark.createDataFrame([(extracts.RECOVERY_FOLDER + "stats_2024-02.json",)], "path string")
    assert run(spark, rows, listing, scratch, "2024-03-31T12:00:00") == {"2024-01": (1, "ok"), "2024-03": (1, "ok")}
    assert run(spark, rows, listing, scratch, "2024-03-31T12:00:00") == {"2024-03": (1, "ok")}
    assert run(spark, rows, listing, scratch, "2024-05-15T12:00:00") == {"2024-03": (2, "ok"), "2024-04": (1, "ok"), "2024-05": (0, "empty")}
    assert recovered(spark, scratch) == [0, 2, 3, 4]
    assert not os.path.exists(os.path.join(scratch, "data", "period=2024-05"))
    assert run(spark, rows, listing, scratch, "2024-05-15T12:00:00") == {"2024-05": (0, "empty")}


def test_a_month_that_lost_its_rows_is_empty(spark, scratch):
    listing = spark.createDataFrame([], "path string")
    run(spark, source(spark, "2024-01-03T00:00:00", "2024-01-04T00:00:00"), listing, scratch, "2024-01-31T12:00:00")
    assert recovered(spark, scratch) == [0, 1]
    assert run(spark, source(spark), listing, scratch, "2024-02-01T00:00:00")["2024-01"] == (0, "empty")
    assert recovered(spark, scratch) == []


def test_a_failing_month_does_not_stop_the_others(spark, scratch):
    rows = source(spark, "2024-01-03T00:00:00", "2024-02-04T00:00:00", "2024-03-04T00:00:00")
    broken = rows.withColumn("title", F.when(F.col("id") == 1, F.raise_error(F.lit("made up for the test")).cast("string")).otherwise(F.col("title")))
    listing = spark.createDataFrame([], "path string")
    assert run(spark, broken, listing, scratch, "2024-04-01T00:00:00", attempts=2) == {
        "2024-01": (1, "ok"), "2024-02": (None, "failed"), "2024-03": (1, "ok"), "2024-04": (0, "empty")}
    assert recovered(spark, scratch) == [0, 2]
    assert run(spark, rows, listing, scratch, "2024-04-01T00:00:00") == {"2024-02": (1, "ok"), "2024-04": (0, "empty")}
    assert recovered(spark, scratch) == [0, 1, 2]


def test_each_period_is_tried_again_alone(spark, scratch):
    table, tries = PeriodTable(f"{scratch}/data", f"{scratch}/_runs", "chunk"), []

    def rows(wanted):
        tries.append(list(wanted))
        if "b" in wanted and len(tries) < 4:
            raise OSError("made up for the test")
        return spark.createDataFrame([(w, 1) for w in wanted], "chunk string, n int")

    assert table.land(spark, ["a", "b"], rows, at("2024-01-01"), retry_wait_sec=0) == [("a", 1, "ok"), ("b", 1, "ok")]
    assert tries == [["a", "b"], ["a"], ["b"], ["b"]]


def test_a_backfill_chunk_that_lost_its_rows_is_empty(spark, sf0001, scratch):
    hits = spark.read.parquet(f"{sf0001}/hits.parquet").where("ts >= '2025-10-01' and ts < '2025-10-03'")
    reporting.run_backfill(spark, hits, scratch, "2025-10-01", "2025-10-02", days=1)
    summary = reporting.run_backfill(spark, hits.where("ts < '2025-10-02'"), scratch, "2025-10-01", "2025-10-02", days=1).collect()
    assert [(row.chunk[-2:], row.status) for row in summary] == [("01", "ok"), ("02", "empty")]
    left = reporting.backfill_table(scratch).read(spark, "date string, chunk string").select("date").distinct().collect()
    assert [row.date for row in left] == ["20251001"]
