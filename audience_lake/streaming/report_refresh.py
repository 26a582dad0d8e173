"""Periodic refresh of the live reports, published as tagged snapshots.

A rate source is the clock: each micro-batch recomputes the five live reports for
the current day and the day before from the hit table and sends every row as one
unkeyed JSON message to the report topic. Later snapshots revise earlier ones;
Silver keeps the newest message per grain.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_lake.functions.json import iso_timestamp
from audience_lake.operators.reports import snapshot_of_live_reports
from audience_lake.plans.responses import publish_reports
from audience_lake.schemas import LIVE_REPORTS, REPORT_TOPIC
from audience_lake.sources.message_log import MessageLog

log = logging.getLogger(__name__)


def snapshot_value(report_type: Column | None = None) -> Column:
    """JSON message of a snapshot row: ``report_type``, ``timestamp`` (fetch time as
    zone-less UTC ISO text) and that report's own dimensions and metrics."""
    report_type = report_type if report_type is not None else F.col("report_type")
    value = None
    for name, (dims, mets) in LIVE_REPORTS.items():
        obj = F.to_json(F.struct(F.col("report_type"),
                                 iso_timestamp(F.col("fetched_at")).alias("timestamp"),
                                 *[F.col(c) for c in dims + mets]),
                        {"ignoreNullFields": "false"})
        matches = report_type == name
        value = F.when(matches, obj) if value is None else value.when(matches, obj)
    return value


def snapshot_messages(snapshot: DataFrame, topic: str = REPORT_TOPIC) -> DataFrame:
    """Snapshot rows as unkeyed report messages (``topic``, ``key``, ``value``, ``report_type``)."""
    return snapshot.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                           snapshot_value().alias("value"), "report_type")


def publish_snapshot(hits: DataFrame, as_of: dt.datetime, sink: MessageLog) -> DataFrame:
    """Compute and send one snapshot; returns rows sent per report type."""
    return publish_reports(snapshot_messages(snapshot_of_live_reports(hits, as_of)), sink)


def refresh_reports(spark: SparkSession, read_hits: Callable[[], DataFrame], sink: MessageLog,
                    checkpoint: str, every: str = "300 seconds",
                    clock: Callable[[], dt.datetime] | None = None) -> StreamingQuery:
    """Start the refresh loop: one snapshot per trigger interval.

    ``read_hits`` returns the current hit table; ``clock`` gives the ``as_of`` of each
    snapshot (the wall clock in UTC by default).
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def publish(_batch: DataFrame, batch_id: int) -> None:
        as_of = now()
        counts = {r["report_type"]: r["rows"] for r in
                  publish_snapshot(read_hits(), as_of, sink).collect()}
        log.info("snapshot %s as of %s: %s", batch_id, as_of.isoformat(), counts)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return (ticks.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start())
