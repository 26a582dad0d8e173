"""Landing jobs: reruns replace only their own periods, empty periods write nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_lake.plans import extracts, reporting, responses
from audience_lake.plans.bronze import typed_bronze_batch
from audience_lake.plans.replication import run_replication
from audience_lake.plans.silver import run_silver_pipeline
from audience_lake.schemas import TABLE_TOPICS
from audience_lake.sinks.messages import write_messages
from audience_lake.sinks.writers import append_partitioned
from audience_lake.sources.message_log import MessageLog, read_log
from audience_lake.sources.tables import read_table
from audience_lake.streaming.typed_bronze import land_typed_bronze, read_typed_bronze

UTC = dt.timezone.utc


def test_backfill_rerun_replaces_only_its_chunks(spark, sf001, scratch):
    hits = read_table(spark, sf001, "hits")
    out = os.path.join(scratch, "history")
    summary = {r["chunk"]: r for r in
               reporting.run_backfill(spark, hits, out, "2025-10-01", "2025-12-31").collect()}
    assert len(summary) == 4 and all(r["status"] == "ok" for r in summary.values())
    first = spark.read.parquet(out).groupBy("chunk").count().collect()
    # Rerun only the first chunk's range: the other chunks must stay as they were.
    reporting.run_backfill(spark, hits, out, "2025-10-01", "2025-10-30")
    again = spark.read.parquet(out).groupBy("chunk").count().collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    total = summary["2025-10-01_2025-10-30"]["total_rows"]
    assert total == spark.read.parquet(out).count()


def test_backfill_chunk_without_rows_writes_nothing(spark, sf001, scratch):
    hits = read_table(spark, sf001, "hits")
    out = os.path.join(scratch, "history")
    summary = {r["chunk"]: r for r in
               reporting.run_backfill(spark, hits, out, "2024-01-01", "2024-01-31").collect()}
    assert [r["status"] for r in summary.values()] == ["empty", "empty"]
    assert not os.path.exists(out) or not any(n.startswith("chunk=") for n in os.listdir(out))


def test_previous_day_keeps_all_columns_and_reruns_replace_the_day(spark, sf001, scratch):
    tables = {t: read_table(spark, sf001, t) for t in extracts.DAILY_TABLES}
    out = os.path.join(scratch, "daily")
    readers = {t: lambda df=df: df for t, df in tables.items()}
    for _ in range(2):
        assert set(extracts.run_previous_day(spark, readers, out, "2025-12-31").values()) == {"ok"}
    for table, df in tables.items():
        root = os.path.join(out, table)
        if not os.path.exists(root):
            continue
        landed = spark.read.schema(df.schema.add("day", "string")).parquet(root)
        if any(name.startswith("day=") for name in os.listdir(root)):
            assert set(df.columns) <= set(spark.read.parquet(root).columns)
        expected = df.filter((F.col("created_at") >= F.lit("2025-12-30T00:00:00Z").cast("timestamp"))
                             & (F.col("created_at") < F.lit("2025-12-31T00:00:00Z").cast("timestamp")))
        assert landed.count() == expected.count()


def test_recovery_writes_json_months_and_manifest(spark, sf001, scratch):
    out = os.path.join(scratch, "recovery")
    manifest = extracts.run_recovery(spark, read_table(spark, sf001, "watchings"),
                                     read_table(spark, sf001, "lake_listing"), out,
                                     "2025-12-31T12:00:00").collect()
    landed = spark.read.json(os.path.join(out, "data"))
    counts = {r["period"]: r["count"] for r in landed.groupBy("period").count().collect()}
    for row in manifest:
        assert counts.get(row["period"], 0) == row["rows"]
        assert row["status"] == ("ok" if row["rows"] else "empty")
    assert spark.read.parquet(os.path.join(out, "_manifest")).count() == len(manifest)


def test_history_extract_summary(spark, sf001, scratch):
    out = os.path.join(scratch, "extract")
    summary = responses.land_history_extract(
        spark, read_table(spark, sf001, "report_responses"), out).collect()
    landed = spark.read.parquet(out)
    assert sum(r["rows"] for r in summary) == landed.count()
    assert all(r["total_rows"] == landed.count() for r in summary)


def test_silver_pipeline_round_trip(spark, sf001, scratch):
    bronze = os.path.join(scratch, "bronze")
    append_partitioned(typed_bronze_batch(spark, sf001), bronze,
                       ["year", "month", "day", "report_type"])
    history = os.path.join(scratch, "history")
    read_table(spark, sf001, "daily_history").write.partitionBy("chunk").parquet(history)
    silver_root = os.path.join(scratch, "silver")
    run = run_silver_pipeline(spark, [bronze], [history], silver_root)
    assert run.rows_before - run.rows_after == run.rows_removed
    assert run.total_rows == sum(r["rows"] for r in run.by_report_type.collect())
    assert run.top_countries.count() <= 10
    written = spark.read.parquet(silver_root)
    assert dict(written.dtypes)["date"] in ("string", "int")


def test_publish_reports_counts_each_type(spark, sf001, scratch):
    from audience_lake.sources.message_log import MessageLog
    msgs = responses.publish_report_responses(spark, sf001)
    sink = MessageLog.parquet(os.path.join(scratch, "topic"))
    counts = {r["report_type"]: r["rows"]
              for r in responses.publish_reports(msgs, sink).collect()}
    expected = {r["report_type"]: r["count"] for r in msgs.groupBy("report_type").count().collect()}
    assert {k: v for k, v in counts.items() if v} == expected
    sent = spark.read.parquet(os.path.join(scratch, "topic"))
    assert sent.count() == sum(expected.values()) and sent.filter("key IS NOT NULL").count() == 0


def test_replication_run_reports_rows_per_table(spark, sf001, scratch):
    from audience_lake.plans import replication
    from audience_lake.sources.message_log import MessageLog
    tables = {t: read_table(spark, sf001, t) for t in ["programs", "contents"]}
    sink = MessageLog.parquet(os.path.join(scratch, "topics"))
    got = {r["table_name"]: (r["rows"], r["status"])
           for r in replication.run_replication(spark, tables, sink).collect()}
    assert got == {t: (df.count(), "ok") for t, df in tables.items()}
    sent = spark.read.parquet(os.path.join(scratch, "topics"))
    assert sorted(r["topic"] for r in sent.select("topic").distinct().collect()) == \
        ["ops.contents", "ops.programs"]


def test_landed_periods_from_a_real_folder(spark, scratch):
    from audience_lake.operators.periods import landed_periods
    from audience_lake.plans.extracts import missing_months
    from audience_lake.sources.tables import list_files
    folder = os.path.join(scratch, "stats")
    os.makedirs(os.path.join(folder, "old"))
    for name in ["stats_2024-01.json", "stats_2024-03.json", "stats_2024-04.json",
                 "stats_2024-02.json.tmp", "old/stats_2024-02.json"]:
        with open(os.path.join(folder, name), "w") as f:
            f.write("[]")
    listing = list_files(spark, folder)
    prefix = listing.first()["path"].split("/stats/")[0] + "/stats/"
    got = sorted(r["period"] for r in landed_periods(listing, prefix).collect())
    assert got == ["2024-01", "2024-03", "2024-04"]
    missing = missing_months(spark, listing, "2024-04-15", prefix, "2024-01-01")
    assert sorted(r["period"] for r in missing.collect()) == ["2024-02"]
    reopened = missing_months(spark, listing, "2024-04-15", prefix, "2024-01-01",
                              include_open_month=True)
    assert sorted(r["period"] for r in reopened.collect()) == ["2024-02", "2024-04"]


def test_current_state_merge_is_incremental_and_idempotent(spark, sf001, scratch):
    from audience_lake.operators.replicas import latest_rows
    from audience_lake.plans.replication import merge_current_state
    from tests.frames import spark_rows
    log = spark.read.parquet(os.path.join(sf001, "table_log.parquet"))
    cut = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    root = os.path.join(scratch, "state")
    merge_current_state(spark, log.filter(F.col("offset") < cut), root)
    after_all = merge_current_state(spark, log, root)
    rerun = merge_current_state(spark, log, root)
    expected = spark_rows(latest_rows(log))
    assert spark_rows(after_all) == expected
    assert spark_rows(rerun) == expected


def test_wide_silver_pipeline_round_trip(spark, sf001, scratch):
    from audience_lake.plans.silver import run_wide_silver_pipeline, silver_refine_wide
    bronze = os.path.join(scratch, "bronze")
    append_partitioned(typed_bronze_batch(spark, sf001, wide=True), bronze,
                       ["year", "month", "day", "report_type"])
    run = run_wide_silver_pipeline(spark, [bronze], os.path.join(scratch, "silver"))
    assert run.rows_after == silver_refine_wide(spark, sf001).count() == run.total_rows
    assert run.rows_before - run.rows_after == run.rows_removed


def test_typed_replicas_and_keyless_snapshots_are_written(spark, sf001, scratch):
    from audience_lake.plans import replication
    log = spark.read.parquet(os.path.join(sf001, "table_log.parquet"))
    state = os.path.join(scratch, "state")
    replication.merge_current_state(spark, log, state)
    typed = os.path.join(scratch, "typed")
    rows = replication.write_typed_replicas(spark, state, typed)
    assert rows["users"] == replication.current_replica_users(spark, sf001).count()
    assert spark.read.parquet(os.path.join(typed, "watchings")).count() == rows["watchings"]
    keyless = os.path.join(scratch, "keyless")
    replication.replace_keyless_snapshots(spark, log, keyless)
    replication.replace_keyless_snapshots(spark, log, keyless)
    assert spark.read.parquet(keyless).count() == \
        replication.latest_snapshot_keyless(spark, sf001).count()


def test_recovery_rerun_recovers_only_what_is_left(spark, sf001, scratch):
    out = os.path.join(scratch, "recovery")
    args = (read_table(spark, sf001, "watchings"), read_table(spark, sf001, "lake_listing"), out,
            "2025-12-31T12:00:00")
    first = extracts.run_recovery(spark, *args).collect()
    # Only the month that is still open may be left.
    assert first and {r["period"] for r in extracts.run_recovery(spark, *args).collect()} <= {"2025-12"}
    again = extracts.run_recovery(spark, *args, include_open_month=True).collect()
    assert [r["period"] for r in again] == ["2025-12"]
    landed = {r["period"]: r["count"] for r in
              spark.read.json(os.path.join(out, "data")).groupBy("period").count().collect()}
    assert landed == {r["period"]: r["rows"] for r in [*first, *again] if r["rows"]}


def test_parquet_log_keeps_the_order_of_writes(spark, scratch):
    log = MessageLog.parquet(os.path.join(scratch, "log"))
    for value in ("first", "second"):
        rows = spark.range(5).select(F.lit("web.reports").alias("topic"), F.lit(None).cast("string").alias("key"),
                                     F.concat(F.lit(value), F.col("id")).alias("value")).repartition(2)
        write_messages(rows, log)
    got = read_log(spark, log).select(F.col("value").cast("string"), "partition", "offset", "timestamp").collect()
    assert len({(r.partition, r.offset) for r in got}) == 10
    assert all(None not in r for r in got)
    offsets = {v: [r.offset for r in got if r.value.startswith(v)] for v in ("first", "second")}
    assert max(offsets["first"]) < min(offsets["second"])


def test_empty_report_type_survives_landing(spark, scratch):
    log = MessageLog.parquet(os.path.join(scratch, "log"))
    value = F.concat(F.lit('{"report_type": "'), F.col("kind"), F.lit('"}'))
    rows = spark.createDataFrame([("",), ("events",)], "kind string").select(
        F.lit("web.reports").alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"))
    write_messages(rows, log)
    bronze = os.path.join(scratch, "bronze")
    land_typed_bronze(spark, log, bronze, os.path.join(scratch, "checkpoint"))
    assert sorted(r.report_type for r in read_typed_bronze(spark, [bronze]).collect()) == ["", "events"]


def test_every_replicated_table_reaches_its_topic(spark, scratch):
    log = MessageLog.parquet(os.path.join(scratch, "log"))
    rows = spark.createDataFrame([(1, "x")], "id long, name string")
    run_replication(spark, {table: rows for table in TABLE_TOPICS.values()}, log)
    assert {r.topic for r in read_log(spark, log).collect()} == set(TABLE_TOPICS)
