"""Live report snapshots carried from web hits through the message log and Bronze to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.functions.calendar import as_timestamp
from audience_lake.plans.silver import SilverRun, read_wide_silver, run_wide_silver_pipeline
from audience_lake.schemas import LIVE_REPORTS
from audience_lake.session import run_folder
from audience_lake.sources.message_log import MessageLog
from audience_lake.sources.tables import read_table
from audience_lake.streaming.report_refresh import publish_snapshot
from audience_lake.streaming.typed_bronze import land_typed_bronze

# Times of the two snapshots (UTC).
SNAPSHOTS = ("2025-12-30T12:00:00", "2025-12-31T12:00:00")


def carry_snapshots(spark: SparkSession, hits: DataFrame, times: list[str] | tuple[str, ...], lake_root: str) -> SilverRun:
    """Publish the live reports as of each of ``times``, land the messages and rebuild Silver.

    The log, Bronze and Silver lie under ``lake_root``, and each call goes on where the last one
    stopped: messages get growing offsets, and Bronze lands each of them once. In Silver the message
    sent last wins, so publishing a snapshot again changes nothing but the messages it refers to.
    """
    log = MessageLog.parquet(f"{lake_root}/log")
    for time in times:
        publish_snapshot(hits, as_timestamp(time), log)
    land_typed_bronze(spark, log, f"{lake_root}/bronze", f"{lake_root}/checkpoint", wide=True)
    return run_wide_silver_pipeline(spark, [f"{lake_root}/bronze"], f"{lake_root}/silver")


def read_live_reports(spark: SparkSession, lake_root: str) -> DataFrame:
    """The live reports in Silver: one row per grain with all metrics; those that a report lacks are 0."""
    metrics = dict.fromkeys(m for _, metrics in LIVE_REPORTS.values() for m in metrics)
    return read_wide_silver(spark, f"{lake_root}/silver").filter(F.col("report_type").isin(*LIVE_REPORTS)).select(
        "report_type", "pagePath", "pageTitle", "source", "medium", "deviceCategory", "operatingSystem", "browser", "eventName",
        "timestamp", *metrics)


def live_reports_to_silver(spark: SparkSession, root: str, times: tuple[str, ...] = SNAPSHOTS) -> DataFrame:
    """Two snapshots of the live reports carried to Silver, where the later one revises the earlier."""
    lake = run_folder(spark, "live_silver")
    carry_snapshots(spark, read_table(spark, root, "hits"), times, lake)
    return read_live_reports(spark, lake)
