"""Streams land every message exactly once across restarts and match the batch result."""

from __future__ import annotations

import os

from audience_lake.operators.messages import typed_bronze
from audience_lake.schemas import RAW_BRONZE_DDL, typed_bronze_ddl
from audience_lake.sources.message_log import MessageLog
from audience_lake.sources.tables import read_lake
from audience_lake.streaming.raw_bronze import land_raw_bronze
from audience_lake.streaming.typed_bronze import land_quarantine, land_typed_bronze
from tests.frames import spark_rows
from tests.logs import log_frame, message_rows, write_log

# Report messages made up for the test, including broken ones.
FIRST = [
    '{"report_type": "events", "eventName": "click", "eventCount": 12}',
    '{"report_type": "page_views", "pagePath": "/", "screenPageViews": 4, "activeUsers": 3}',
    '{bad', "", None, b"\xff\xfe{}",
]
SECOND = [
    '{"report_type": "events", "eventName": "click", "eventCount": 13}',
    ' {"report_type": "user_traffic", "sessionSource": "x", "bounceRate": 1} ',
]
KEY = ["kafka_partition", "kafka_offset"]
STABLE = ["kafka_key", "kafka_timestamp", "kafka_partition", "kafka_offset", "report_type",
          "eventName", "eventCount", "pagePath", "bounceRate"]


def test_typed_bronze_restart_adds_nothing_and_new_input_only_new_rows(spark, scratch):
    log_dir, bronze, ckpt = (os.path.join(scratch, d) for d in ("log", "bronze", "ckpt"))
    write_log(spark, message_rows(FIRST), log_dir)
    source = MessageLog.parquet(log_dir)
    land_typed_bronze(spark, source, bronze, ckpt)
    land_typed_bronze(spark, source, bronze, ckpt)  # restart over the same input
    assert read_lake(spark, [bronze], typed_bronze_ddl()).count() == len(FIRST)
    write_log(spark, message_rows(SECOND, first_offset=len(FIRST)), log_dir)
    land_typed_bronze(spark, source, bronze, ckpt)
    landed = read_lake(spark, [bronze], typed_bronze_ddl())
    assert landed.count() == len(FIRST) + len(SECOND)
    assert landed.select(*KEY).distinct().count() == len(FIRST) + len(SECOND)
    batch = typed_bronze(log_frame(spark, message_rows(FIRST) +
                                   message_rows(SECOND, first_offset=len(FIRST))))
    assert spark_rows(landed, STABLE) == spark_rows(batch, STABLE)


def test_typed_bronze_small_triggers_land_everything(spark, scratch):
    log_dir, bronze, ckpt = (os.path.join(scratch, d) for d in ("log", "bronze", "ckpt"))
    for i, v in enumerate(FIRST):
        write_log(spark, message_rows([v], first_offset=i), log_dir)
    land_typed_bronze(spark, MessageLog.parquet(log_dir), bronze, ckpt, max_files_per_trigger=1)
    assert read_lake(spark, [bronze], typed_bronze_ddl()).count() == len(FIRST)


def test_quarantine_lists_bad_messages_with_reason(spark, scratch):
    log_dir = os.path.join(scratch, "log")
    write_log(spark, message_rows(FIRST), log_dir)
    out = os.path.join(scratch, "quarantine")
    land_quarantine(spark, MessageLog.parquet(log_dir), out, os.path.join(scratch, "ckpt"))
    got = {r["kafka_offset"]: (r["reason"], r["raw_text"])
           for r in spark.read.parquet(out).collect()}
    assert got == {2: ("not_json", "{bad"), 3: ("empty", ""), 4: ("null", None),
                   5: ("not_utf8", None)}


def test_raw_bronze_two_cycles_over_same_messages_land_them_once(spark, scratch):
    # Replication messages made up for the test.
    rows = message_rows([f'{{"id": {i}}}' for i in range(10)], topic="ops.users",
                        keys=[str(i) for i in range(10)])
    log_dir, bronze, ckpt = (os.path.join(scratch, d) for d in ("log", "bronze", "ckpt"))
    write_log(spark, rows, log_dir)
    source = MessageLog.parquet(log_dir)
    land_raw_bronze(spark, source, bronze, ckpt)
    land_raw_bronze(spark, source, bronze, ckpt)
    landed = read_lake(spark, [bronze], RAW_BRONZE_DDL)
    assert landed.count() == 10
    assert {r["table_name"] for r in landed.collect()} == {"users"}


def test_raw_bronze_isolated_topics_keep_the_same_layout(spark, scratch):
    rows = (message_rows(['{"id": 1}'], topic="ops.users", keys=["1"])
            + message_rows(['{"id": 2}'], topic="ops.programs", keys=["2"]))
    log_dir, bronze, ckpt = (os.path.join(scratch, d) for d in ("log", "bronze", "ckpt"))
    write_log(spark, rows, log_dir)
    land_raw_bronze(spark, MessageLog.parquet(log_dir), bronze, ckpt, isolate_topics=True)
    landed = read_lake(spark, [bronze], RAW_BRONZE_DDL)
    assert sorted(r["table_name"] for r in landed.collect()) == ["programs", "users"]


def test_batch_read_honours_offset_ranges_per_partition(spark, scratch):
    from audience_lake.sources.message_log import _offsets_json, read_log
    log_dir = os.path.join(scratch, "log")
    rows = (message_rows(["{}"] * 10, partition=0) + message_rows(["{}"] * 10, partition=1))
    write_log(spark, rows, log_dir)
    got = read_log(spark, MessageLog.parquet(log_dir),
                   starting={("web.reports", 0): 3}, ending={("web.reports", 0): 6})
    offsets = sorted((r["partition"], r["offset"]) for r in got.collect())
    assert [o for p, o in offsets if p == 0] == [3, 4, 5]
    assert [o for p, o in offsets if p == 1] == list(range(10))
    assert _offsets_json({("t", 0): 5, ("t", 2): 7}) == '{"t": {"0": 5, "2": 7}}'


def test_landing_reports_messages_read(spark, scratch):
    from audience_lake.streaming.typed_bronze import landed_rows
    log_dir = os.path.join(scratch, "log")
    write_log(spark, message_rows(FIRST), log_dir)
    q = land_typed_bronze(spark, MessageLog.parquet(log_dir), os.path.join(scratch, "b"),
                          os.path.join(scratch, "c"))
    assert landed_rows(q) == len(FIRST)


def test_kafka_log_options():
    log = MessageLog.kafka("broker:9092", ["web.reports", "ops.users"], minPartitions="64")
    assert log.kind == "kafka"
    assert log.options == {"kafka.bootstrap.servers": "broker:9092",
                           "subscribe": "web.reports,ops.users", "minPartitions": "64"}


def test_single_file_logs_stream_through_a_glob():
    from audience_lake.sources.message_log import _glob_of
    assert _glob_of("/lake/report_log.parquet") == "/lake/report_log.parque[t]"
    assert _glob_of("/lake/logs/") == "/lake/log[s]"
    assert _glob_of("/lake/logs/*.parquet") == "/lake/logs/*.parquet"
