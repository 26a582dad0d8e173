"""Silver jobs: refinement of live and historical report rows, and Silver summaries.

``run_silver_pipeline`` is the full batch job (read Bronze with its declared schema,
clean, deduplicate, enrich, overwrite Silver partitioned by report type and date,
re-read and summarise). The other jobs compute the same Silver rows straight from
the landed inputs, without writing, and summarise them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audience_lake.operators import refine, summaries
from audience_lake.plans.bronze import typed_bronze_batch
from audience_lake.schemas import (
    MESSAGE_ORDER, SILVER_COLUMNS, SILVER_DEDUP_KEYS, SILVER_HISTORY_KEYS, SILVER_WIDE_DEDUP_KEYS, silver_ddl,
    silver_wide_ddl,
)
from audience_lake.session import run_folder
from audience_lake.sinks.partitions import exact_ddl, with_exact_values, with_folder_values
from audience_lake.sinks.writers import observed, overwrite_periods, overwrite_table
from audience_lake.sources.tables import read_lake, read_table
from audience_lake.streaming.typed_bronze import read_typed_bronze

log = logging.getLogger(__name__)

SILVER_PARTITIONS = ["report_type", "date"]


def silver_refine(spark: SparkSession, root: str) -> DataFrame:
    """Live report rows refined into Silver: clean, newest per grain, enrich."""
    return refine.silver(typed_bronze_batch(spark, root))


def silver_refine_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide Silver: every emitted dimension and metric, newest snapshot per full grain."""
    return refine.silver_wide(typed_bronze_batch(spark, root, wide=True), SILVER_WIDE_DEDUP_KEYS)


def silver_history_refine(spark: SparkSession, root: str) -> DataFrame:
    """The landed historical report brought into Silver as report type ``daily_history``."""
    return refine.silver_history(read_table(spark, root, "daily_history"))


def land_wide_history(history: DataFrame, silver_root: str) -> None:
    """Write the historical report into wide Silver, beside the live rows; only its own partitions are replaced."""
    overwrite_periods(with_folder_values(refine.silver_history_wide(history), SILVER_PARTITIONS), silver_root, SILVER_PARTITIONS)


def silver_history_wide(spark: SparkSession, root: str) -> DataFrame:
    """The landed historical report in wide Silver, in the columns of the live rows; read back."""
    out = run_folder(spark, "wide_history")
    land_wide_history(read_table(spark, root, "daily_history"), out)
    return read_wide_silver(spark, out)


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the Silver deduplication, and how many it removed."""
    return refine.dedup_counts(refine.clean(typed_bronze_batch(spark, root)), SILVER_DEDUP_KEYS)


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the union of refined live rows and refined historical rows."""
    now = F.current_timestamp()
    live = refine.silver(typed_bronze_batch(spark, root), transformed_at=now)
    history = refine.silver_history(read_table(spark, root, "daily_history"), transformed_at=now)
    return live.unionByName(history)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Silver's rows with country, device label and active users only.

    The other columns are dropped before the newest rows are chosen, so they are neither
    parsed nor shuffled.
    """
    live = refine.clean(typed_bronze_batch(spark, root)).select(*SILVER_DEDUP_KEYS, *MESSAGE_ORDER, "activeUsers")
    history = refine.clean(refine.history_bronze(read_table(spark, root, "daily_history"))).select(
        *SILVER_HISTORY_KEYS, "_raw", "activeUsers")
    columns = ["country", refine.device_label(F.col("deviceCategory")).alias("device_category_fr"), "activeUsers"]
    return refine.keep_newest(live, SILVER_DEDUP_KEYS).select(*columns).unionAll(
        refine.keep_newest(history, SILVER_HISTORY_KEYS, order=["_raw"]).select(*columns))


def silver_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per Silver partition (report type and date)."""
    return summaries.partition_counts(silver_table(spark, root))


def rows_by_report_type(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per report type, largest first."""
    return summaries.rows_by_report_type(silver_table(spark, root))


def users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sum of active users per country over Silver, largest first."""
    return summaries.users_by_country(active_users(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the most active users in Silver."""
    return summaries.top_countries(active_users(spark, root), 10)


def users_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Sum of active users per device label over Silver, largest first."""
    return summaries.users_by_device(active_users(spark, root))


@dataclass
class SilverRun:
    """What one Silver rebuild did: dedup counts and the re-read summaries."""

    rows_before: int
    rows_after: int
    rows_removed: int
    total_rows: int
    by_report_type: DataFrame
    top_countries: DataFrame
    by_device: DataFrame


def run_silver_pipeline(spark: SparkSession, live_bronze_roots: list[str],
                        history_bronze_roots: list[str], silver_root: str) -> SilverRun:
    """Rebuild Silver from typed Bronze (live) and historical Bronze, then summarise it.

    Bronze is read with its declared schema. History lands in its own Bronze root(s)
    (``daily_history`` extract layout) and is read together with live Bronze. The
    dedup counts are observed during the single write; Silver is then re-read with
    its declared schema for the summaries.
    """
    live = read_typed_bronze(spark, live_bronze_roots)
    history_schema = ("chunk string, date string, pagePath string, deviceCategory string, "
                      "country string, sessionSource string, sessionMedium string, "
                      "sessions string, activeUsers string, newUsers string, "
                      "screenPageViews string, bounceRate string, "
                      "averageSessionDuration string, eventCount string")
    history = read_lake(spark, history_bronze_roots, history_schema)
    # Dedup counts are observed while Silver is written: no extra pass over Bronze.
    before, after = Observation("silver_before_dedup"), Observation("silver_after_dedup")
    now = F.current_timestamp()
    cleaned = refine.clean(live).observe(before, F.count(F.lit(1)).alias("rows"))
    kept = refine.keep_newest(cleaned, SILVER_DEDUP_KEYS).observe(
        after, F.count(F.lit(1)).alias("rows"))
    live_rows = refine.enrich(kept, now).select(*SILVER_COLUMNS)
    rows = live_rows.unionByName(refine.silver_history(history, transformed_at=now))
    overwrite_table(with_folder_values(rows.select(*SILVER_COLUMNS), SILVER_PARTITIONS), silver_root, SILVER_PARTITIONS)
    counts = tuple(observed(seen, "rows")["rows"] for seen in (before, after))
    log.info("silver dedup: before=%s after=%s removed=%s", counts[0], counts[1],
             counts[0] - counts[1])
    written = read_silver(spark, silver_root)
    total = written.count()
    log.info("silver rows: %s", total)
    return SilverRun(counts[0], counts[1], counts[0] - counts[1], total,
                     summaries.rows_by_report_type(written), summaries.top_countries(written),
                     summaries.users_by_device(written))


def run_wide_silver_pipeline(spark: SparkSession, wide_bronze_roots: list[str],
                             silver_root: str) -> SilverRun:
    """Rebuild the wide Silver table from wide typed Bronze and summarise it.

    Every emitted dimension and metric is kept and the newest snapshot per full grain
    wins. Dedup counts are observed during the single write; the table is overwritten
    partitioned by report type and date and re-read for the summaries.
    """
    bronze = read_typed_bronze(spark, wide_bronze_roots, wide=True)
    before, after = Observation("wide_before_dedup"), Observation("wide_after_dedup")
    extra = ["engagedSessions", "scrolledUsers", "eventCountPerUser", "userEngagementDuration"]
    cleaned = refine.clean(bronze, extra).observe(before, F.count(F.lit(1)).alias("rows"))
    kept = refine.keep_newest(cleaned, SILVER_WIDE_DEDUP_KEYS).observe(
        after, F.count(F.lit(1)).alias("rows"))
    rows = refine.enrich(kept).drop("year", "month", "day")
    overwrite_table(with_folder_values(rows, SILVER_PARTITIONS), silver_root, SILVER_PARTITIONS)
    counts = tuple(observed(seen, "rows")["rows"] for seen in (before, after))
    log.info("wide silver dedup: before=%s after=%s removed=%s", counts[0], counts[1],
             counts[0] - counts[1])
    written = read_wide_silver(spark, silver_root)
    return SilverRun(counts[0], counts[1], counts[0] - counts[1], written.count(),
                     summaries.rows_by_report_type(written), summaries.top_countries(written),
                     summaries.users_by_device(written))


def silver_folders(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver as it lies in its folders: ``report_type`` and ``date`` are the folders' names, on which
    filters prune partitions; ``with_exact_values`` turns them into the rows' own values."""
    return read_lake(spark, [silver_root], f"{silver_ddl()}, {exact_ddl(SILVER_PARTITIONS)}")


def read_silver(spark: SparkSession, silver_root: str, first_date: str | None = None,
                last_date: str | None = None) -> DataFrame:
    """The written Silver table, optionally only the ``yyyyMMdd`` dates in
    ``[first_date, last_date]``. Dates are a partition column, so the range prunes
    partitions: folders outside it are never listed or read."""
    silver = silver_folders(spark, silver_root)
    if first_date is not None:
        silver = silver.filter(F.col("date") >= F.lit(first_date))
    if last_date is not None:
        silver = silver.filter(F.col("date") <= F.lit(last_date))
    return with_exact_values(silver, SILVER_PARTITIONS).select(*SILVER_COLUMNS)


def read_wide_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The written wide Silver table."""
    ddl = f"{silver_wide_ddl()}, {exact_ddl(SILVER_PARTITIONS)}"
    return with_exact_values(read_lake(spark, [silver_root], ddl), SILVER_PARTITIONS)
