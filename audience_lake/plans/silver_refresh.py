"""Silver kept current from landed Bronze, one group of ingest days at a time.

A refresh reads only ingest days that no earlier one applied, merges their rows into the Silver
partitions they fall into and leaves all others as they are. The merged partitions are staged before
they replace anything, and a log beside the table records both steps. If a run dies while it replaces
partitions, the next one first replaces them again from the staged copy, so no row can be lost.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audience_lake.operators import refine
from audience_lake.plans.silver import SILVER_PARTITIONS, read_silver, silver_folders
from audience_lake.schemas import CALENDAR_COLUMNS, MESSAGE_ORDER, SILVER_COLUMNS, SILVER_DEDUP_KEYS
from audience_lake.session import run_folder
from audience_lake.sinks.partitions import folder_value, with_exact_values, with_folder_values
from audience_lake.sinks.writers import delete_own_folder, observed, overwrite_periods
from audience_lake.sources.tables import read_lake, read_table

log = logging.getLogger(__name__)

PROGRESS_DDL = "folder string, step string, at timestamp, ingest_day date, rows_added bigint, rows_revised bigint"


@dataclass
class Refresh:
    """What one refresh did: the ingest days it applied and the rows it added to Silver or revised there."""

    days: list[dt.date]
    rows_added: int = 0
    rows_revised: int = 0


def progress(spark: SparkSession, silver_root: str) -> DataFrame:
    """The log of a Silver table's refreshes: one row per step (``staged``, ``applied``) and ingest day."""
    return read_lake(spark, [f"{silver_root}/_progress"], PROGRESS_DDL)


def _record(spark: SparkSession, silver_root: str, folder: str, step: str, done: Refresh) -> None:
    row = spark.range(0, 1, 1, 1).select(
        F.lit(folder).alias("folder"), F.lit(step).alias("step"), F.current_timestamp().alias("at"),
        F.explode(F.array(*[F.lit(day) for day in done.days])).alias("ingest_day"),
        F.lit(done.rows_added).cast("long").alias("rows_added"), F.lit(done.rows_revised).cast("long").alias("rows_revised"))
    row.write.mode("append").parquet(f"{silver_root}/_progress")


def _apply(spark: SparkSession, silver_root: str, folder: str, done: Refresh) -> None:
    """Replace the partitions that ``folder`` holds, then record it."""
    staged = spark.read.schema(silver_folders(spark, silver_root).schema).parquet(folder)
    overwrite_periods(staged, silver_root, SILVER_PARTITIONS)
    _record(spark, silver_root, folder, "applied", done)


def _applied_days(spark: SparkSession, silver_root: str) -> set[dt.date]:
    """Ingest days applied so far, after finishing what an earlier run staged but didn't record as applied."""
    steps = progress(spark, silver_root).collect()  # two rows per ingest day
    applied, runs = {row.folder for row in steps if row.step == "applied"}, {}
    for row in steps:
        if row.folder not in applied:
            runs.setdefault(row.folder, Refresh([], row.rows_added, row.rows_revised)).days.append(row.ingest_day)
    for folder, done in runs.items():
        log.warning("finishing an interrupted refresh of %s", done.days)
        _apply(spark, silver_root, folder, done)
    return {row.ingest_day for row in steps}


def merge_newest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and fresh Silver rows as one row per grain, that of the newest message.

    ``change`` tells whether the grain is ``added``, ``revised`` or neither (NULL). A message that is
    already stored changes nothing.
    """
    rows = stored.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    rest = [c for c in rows.columns if c not in SILVER_DEDUP_KEYS]
    newest = F.max_by(F.struct(*rest), F.struct(*MESSAGE_ORDER, ~F.col("_fresh")))
    return (rows.groupBy(*SILVER_DEDUP_KEYS).agg(newest.alias("_row"), F.bool_and("_fresh").alias("_new"))
            .select(*SILVER_DEDUP_KEYS, *[F.col("_row")[c].alias(c) for c in rest if c != "_fresh"],
                    F.when(F.col("_new"), "added").when(F.col("_row._fresh"), "revised").alias("change")))


def refresh_silver(spark: SparkSession, bronze: DataFrame, silver_root: str, through: dt.date | None = None) -> Refresh:
    """Apply the ingest days of typed ``bronze`` that no earlier refresh of ``silver_root`` applied.

    ``through`` is the last ingest day taken; leave out a day that still receives rows, since a day
    is read once. However the days are grouped into refreshes, and however often one is repeated,
    Silver is what a rebuild from all applied days gives. Live rows only: historical rows have a
    wider grain and stay in report types of their own.
    """
    done = _applied_days(spark, silver_root)
    # Days and touched partitions are lists that Spark's driver holds for any such table anyway.
    days = sorted({row.d for row in bronze.select(F.make_date(*CALENDAR_COLUMNS).alias("d")).distinct().collect()} - done)
    days = [day for day in days if through is None or day <= through]
    if not days:
        return Refresh([])
    # On a partitioned Bronze table this reads only the folders of these days.
    new = F.lit(False)
    for day in days:
        new = new | ((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
    fresh = refine.enrich(refine.keep_newest(refine.clean(bronze.filter(new)), SILVER_DEDUP_KEYS)).select(*SILVER_COLUMNS)
    touched = refine.require_report_type(refine.normalize_text(bronze.filter(new))).select(
        folder_value(F.col("report_type")).alias("t"), folder_value(F.col("date")).alias("d")).distinct().collect()
    dates = {row.d for row in touched}
    folders = silver_folders(spark, silver_root).filter(
        F.col("date").isin([d for d in dates if d]) | (F.col("date").isNull() & F.lit(bool(dates & {None, ""}))))
    # Empty text and NULL share a folder.
    pairs = F.broadcast(spark.createDataFrame({(row.t or None, row.d or None) for row in touched}, "t string, d string"))
    stored = folders.join(pairs, folders.report_type.eqNullSafe(pairs.t) & folders.date.eqNullSafe(pairs.d), "left_semi")

    counts = Observation("silver_refresh")
    merged = merge_newest(with_exact_values(stored, SILVER_PARTITIONS).select(*SILVER_COLUMNS), fresh).observe(
        counts, F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "revised").alias("revised"))
    folder = f"{silver_root}/_staged/{uuid.uuid4().hex}"
    with_folder_values(merged.select(*SILVER_COLUMNS), SILVER_PARTITIONS).write.parquet(folder)
    run = Refresh(days, *observed(counts, "added", "revised").values())
    _record(spark, silver_root, folder, "staged", run)
    _apply(spark, silver_root, folder, run)
    delete_own_folder(spark, folder)
    log.info("Silver refreshed from %s to %s: %s rows added, %s revised", days[0], days[-1], run.rows_added, run.rows_revised)
    return run


def silver_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver kept current from landed Bronze, refreshed after each ingest day."""
    bronze = read_table(spark, root, "landed_bronze")
    out = run_folder(spark, "silver_refresh")
    for row in bronze.select(F.make_date(*CALENDAR_COLUMNS).alias("day")).distinct().orderBy("day").collect():
        refresh_silver(spark, bronze, out, row.day)
    return read_silver(spark, out)
