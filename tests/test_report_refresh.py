"""The report refresh loop publishes snapshots that decode back to the report rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from audience_lake.operators.reports import snapshot_of_live_reports
from audience_lake.plans.reporting import refresh_recent_reports
from audience_lake.sources.message_log import MessageLog
from audience_lake.sources.tables import read_table
from audience_lake.streaming.report_refresh import refresh_reports, snapshot_messages

AS_OF = dt.datetime(2025, 12, 31, 12, tzinfo=dt.timezone.utc)


def test_snapshot_messages_carry_each_report_fields(spark, sf001):
    snap = refresh_recent_reports(spark, sf001)
    msgs = snapshot_messages(snap).collect()
    assert len(msgs) == snap.count()
    for m in msgs:
        obj = json.loads(m["value"])
        assert obj["report_type"] == m["report_type"]
        assert obj["timestamp"] == "2025-12-31T12:00:00"
    events = [json.loads(m["value"]) for m in msgs if m["report_type"] == "events"]
    assert events and set(events[0]) == {"report_type", "timestamp", "eventName", "eventCount",
                                         "eventCountPerUser"}


def test_refresh_loop_publishes_a_snapshot(spark, sf001, scratch):
    sink = MessageLog.parquet(os.path.join(scratch, "reports"))
    query = refresh_reports(spark, lambda: read_table(spark, sf001, "hits"), sink,
                            os.path.join(scratch, "ckpt"), every="1 second", clock=lambda: AS_OF)
    try:
        deadline = time.time() + 120
        while time.time() < deadline and query.lastProgress is None:
            time.sleep(1)
        while time.time() < deadline and not os.path.exists(os.path.join(scratch, "reports")):
            time.sleep(1)
    finally:
        query.stop()
    sent = spark.read.parquet(os.path.join(scratch, "reports"))
    expected = snapshot_of_live_reports(read_table(spark, sf001, "hits"), AS_OF).count()
    assert sent.count() % expected == 0 and sent.count() >= expected
    assert sent.filter("key IS NOT NULL").count() == 0
