"""Report jobs over the hit table: live reports, history, backfill, arrival quality."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.functions.calendar import as_timestamp, chunk_of, day_chunks, yyyymmdd
from audience_lake.operators import reports
from audience_lake.operators.periods import chunk_coverage
from audience_lake.operators.summaries import landed_summary, load_summary
from audience_lake.schemas import HISTORY_DIMENSIONS
from audience_lake.session import run_folder
from audience_lake.sinks.periods import PeriodTable
from audience_lake.sources.tables import read_table

log = logging.getLogger(__name__)

# Reporting date of the jobs when no other time is given (UTC).
DEFAULT_AS_OF = "2025-12-31T12:00:00"
# Backfill of the daily report over the hit table: range and chunk length.
BACKFILL_START, BACKFILL_END, CHUNK_DAYS = "2025-10-01", "2025-12-31", 30
# Planned chunks of the landed historical report.
HISTORY_START, HISTORY_END = "2024-05-01", "2025-09-30"


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hits")


def report_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Views, active users and engagement per session for each page path and title."""
    return reports.live_report(_hits(spark, root), "page_views")


def report_user_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, new users and bounce rate per session source and medium."""
    return reports.live_report(_hits(spark, root), "user_traffic")


def report_device_info(spark: SparkSession, root: str) -> DataFrame:
    """Active users and sessions per device category, operating system and browser."""
    return reports.live_report(_hits(spark, root), "device_info")


def report_events(spark: SparkSession, root: str) -> DataFrame:
    """Event count and events per active user for each event name."""
    return reports.live_report(_hits(spark, root), "events")


def report_content_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement time, engaged sessions and scrolling users per page path."""
    return reports.live_report(_hits(spark, root), "content_engagement")


def report_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily report per page, device, country and traffic origin."""
    return reports.daily_history_report(_hits(spark, root))


def custom_report(spark: SparkSession, root: str, dimensions: list[str] | None = None,
                  metrics: list[str] | None = None, start: str | None = "2025-11-01",
                  end: str | None = "2025-11-30") -> DataFrame:
    """A caller-defined report: chosen dimensions, chosen standard metrics, inclusive dates.

    The defaults give a month of daily traffic per country and device.
    """
    dims = dimensions or ["date", "country", "deviceCategory"]
    mets = metrics or ["activeUsers", "sessions", "engagedSessions", "bounceRate",
                       "screenPageViews", "eventCount", "averageSessionDuration"]
    return reports.report(_hits(spark, root), dims, mets, start, end)


def refresh_recent_reports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The five live reports for ``as_of``'s UTC day and the day before, as one snapshot."""
    return reports.snapshot_of_live_reports(_hits(spark, root), as_timestamp(as_of))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: late and early arrivals and the longest delay."""
    return reports.late_arrivals(_hits(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact hits and estimated distinct active users."""
    return reports.approx_daily_users(_hits(spark, root))


def history_chunk_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which planned 30-day chunks of the historical report landed, with row counts."""
    chunks = day_chunks(spark, HISTORY_START, HISTORY_END, CHUNK_DAYS)
    rows = read_table(spark, root, "daily_history").select("chunk", "date")
    return chunk_coverage(rows, chunks)


def backfill_rows(hits: DataFrame, start: str, end: str, days: int = CHUNK_DAYS) -> DataFrame:
    """The daily report over ``[start, end]``, each row tagged with its chunk label."""
    rep = reports.daily_history_report(hits, start, end)
    day = F.to_date(F.col("date"), "yyyyMMdd")
    return rep.select(chunk_of(day, start, end, days).alias("chunk"), *rep.columns)


def run_backfill(spark: SparkSession, hits: DataFrame, out_root: str, start: str, end: str,
                 days: int = CHUNK_DAYS, attempts: int = 3) -> DataFrame:
    """Compute the daily report in chunks and land one dataset per chunk.

    All chunks are computed by one aggregation and written by one partitioned write. If that fails,
    each chunk is computed from its own days and written alone, in up to ``attempts`` tries; one that
    still fails is logged and skipped. A rerun replaces its chunks and leaves the others alone; a chunk
    without rows writes nothing, and rows that it had before are hidden from ``backfill_table(...).read``.
    Returns the load summary per planned chunk (rows, status, totals).
    """
    chunks = {row.chunk: row for row in day_chunks(spark, start, end, days).collect()}  # a row per planned chunk

    def rows(wanted: list[str]) -> DataFrame:
        first, last = chunks[wanted[0]].chunk_start, chunks[wanted[-1]].chunk_end
        return backfill_rows(hits, str(first), str(last), days)

    landed = backfill_table(out_root).land(spark, sorted(chunks), rows, dt.datetime.now(dt.timezone.utc), attempts, retry_wait_sec=0)
    for chunk, n, status in landed:
        log.info("backfill chunk %s: %s rows (%s)", chunk, n, status)
    return landed_summary(spark, landed)


def backfill_table(out_root: str) -> PeriodTable:
    """The backfilled daily report, one partition per chunk."""
    return PeriodTable(out_root, f"{out_root}/_manifest", "chunk")


def _backfill_ddl() -> str:
    dims = ", ".join(f"`{d}` string" for d in HISTORY_DIMENSIONS)
    return (f"{dims}, sessions bigint, activeUsers bigint, newUsers bigint, "
            "screenPageViews bigint, bounceRate double, averageSessionDuration double, "
            "eventCount bigint, chunk string")


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Land the daily report for the backfill range in 30-day chunks; read it back."""
    out = run_folder(spark, "backfill_history")
    run_backfill(spark, _hits(spark, root), out, BACKFILL_START, BACKFILL_END)
    landed = backfill_table(out).read(spark, _backfill_ddl())
    return landed.select("chunk", *[c for c in landed.columns if c != "chunk"])


def backfill_groups(hits: DataFrame, start: str, end: str, days: int = CHUNK_DAYS) -> DataFrame:
    """One row per row the backfill writes, tagged with its chunk: the distinct
    (date, dimensions) groups of hits in the range. Copies of a hit fall into the same
    group, so no event-level de-duplication is needed to count them."""
    dims = [d for d in HISTORY_DIMENSIONS if d != "date"]
    groups = (reports.hits_in_days(hits, start, end)
              .select(yyyymmdd(F.col("ts")).alias("date"), *dims).distinct())
    return groups.select(chunk_of(F.to_date(F.col("date"), "yyyyMMdd"), start, end, days)
                         .alias("chunk"))


def backfill_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per planned backfill chunk: rows, status, and run totals."""
    rows = backfill_groups(_hits(spark, root), BACKFILL_START, BACKFILL_END)
    planned = day_chunks(spark, BACKFILL_START, BACKFILL_END, CHUNK_DAYS)
    return load_summary(planned, rows, "chunk").withColumnRenamed("written_units", "written_chunks")
