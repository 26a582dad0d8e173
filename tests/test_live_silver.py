"""Live report snapshots from hits to Silver: the later snapshot wins, and a repeated one changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_lake.functions.calendar import as_timestamp
from audience_lake.operators.reports import snapshot_of_live_reports
from audience_lake.plans.live_silver import SNAPSHOTS, carry_snapshots, read_live_reports
from audience_lake.sources.message_log import MessageLog, read_log
from audience_lake.sources.tables import read_table


def test_later_snapshot_wins_and_repeats_change_nothing(spark, sf0001, scratch):
    hits = read_table(spark, sf0001, "hits")
    runs = [carry_snapshots(spark, hits, [time], scratch) for time in (*SNAPSHOTS, SNAPSHOTS[1])]
    silver = read_live_reports(spark, scratch)
    assert runs[1].rows_after == runs[2].rows_after == silver.count() and runs[2].rows_removed > runs[1].rows_removed

    # Independent expectation: the cleaned rows of both snapshots, by grain.
    snapshots = {time: snapshot_of_live_reports(hits, as_timestamp(time)).collect() for time in SNAPSHOTS}
    assert runs[2].rows_before == len(snapshots[SNAPSHOTS[0]]) + 2 * len(snapshots[SNAPSHOTS[1]])
    allowed: dict[tuple, list] = {}
    for time, rows in snapshots.items():
        fresh: dict[tuple, list] = {}
        for r in rows:
            path = None if r.pagePath in ("(not set)", "", "(none)") else r.pagePath
            event = r.eventName and r.eventName.lower().strip(" ")
            grain = (r.report_type, path, r.pageTitle, r.sessionSource and r.sessionSource.lower().strip(" "), r.sessionMedium,
                     r.deviceCategory and r.deviceCategory.lower().strip(" "), r.operatingSystem, r.browser, None if event in ("(not set)", "") else event)
            fresh.setdefault(grain, []).append((time, *(round(float(r[m] or 0), 6) for m in ("activeUsers", "sessions", "eventCount", "scrolledUsers"))))
        allowed |= fresh
    found = {tuple(r[:9]): (r.timestamp, *(round(r[m], 6) for m in ("activeUsers", "sessions", "eventCount", "scrolledUsers"))) for r in silver.collect()}
    assert found.keys() == allowed.keys()
    assert all(row in allowed[grain] for grain, row in found.items())
    assert {row[0] for row in found.values()} == set(SNAPSHOTS)


def test_offsets_grow_and_smaller_metrics_win(spark, scratch):
    def hits(users: int):
        rows = [(i, dt.datetime(2025, 12, 31, 1), dt.datetime(2025, 12, 31, 1), i, i, "page_view", "/", "T", "s", "m", "mobile", "os", "b", 1000, True)
                for i in range(users)]
        return spark.createDataFrame(rows, "event_id long, ts timestamp, received_at timestamp, user_id long, session_id long, eventName string, "
                                           "pagePath string, pageTitle string, sessionSource string, sessionMedium string, deviceCategory string, "
                                           "operatingSystem string, browser string, engagement_msec long, session_engaged boolean")

    for users in (5, 2):
        carry_snapshots(spark, hits(users), ["2025-12-31T12:00:00"], scratch)
    assert {(r.report_type, r.activeUsers) for r in read_live_reports(spark, scratch).filter("activeUsers > 0").collect()} == {("page_views", 2.0), ("device_info", 2.0)}
    log = read_log(spark, MessageLog.parquet(os.path.join(scratch, "log")))
    assert log.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).isEmpty()
