"""Period extracts of operational tables: previous day, and months missing from the lake."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.functions.calendar import as_date, as_timestamp, month_calendar, utc_wall
from audience_lake.functions.json import iso_utc_to_timestamp, with_iso_timestamps
from audience_lake.operators import periods
from audience_lake.operators.periods import status_of
from audience_lake.session import run_folder
from audience_lake.sinks.periods import PeriodTable
from audience_lake.sinks.writers import overwrite_periods
from audience_lake.sources.tables import read_lake, read_table

log = logging.getLogger(__name__)

# Reporting date of the jobs when no other time is given (UTC).
DEFAULT_AS_OF = "2025-12-31T12:00:00"
DEFAULT_DAY_AS_OF = "2025-12-31"
# Tables extracted every day, and the table recovered month by month.
DAILY_TABLES = ["watchings", "contents", "users"]
RECOVERED_TABLE = "watchings"
# Folder of the monthly recovery files in the lake, and the first month recovered.
RECOVERY_FOLDER = "s3a://audience-lake/recovery/stats/"
FIRST_MONTH = "2024-01-01"
# Run times of the scheduled recovery.
RECOVERY_SCHEDULE = ("2025-11-30T12:00:00", "2025-12-31T12:00:00", "2026-01-31T12:00:00")


def _previous_day(as_of) -> dt.date:
    return as_date(str(as_of)[:10]) - dt.timedelta(days=1)


def previous_day_rows(df: DataFrame, as_of, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` lies in ``[yesterday 00:00, today 00:00)`` UTC, tagged ``day``."""
    day = _previous_day(as_of)
    return periods.in_range(df, day, day + dt.timedelta(days=1), column).withColumn(
        "day", F.lit(day.isoformat()))


def run_previous_day(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], out_root: str,
                     as_of) -> dict[str, str]:
    """Land yesterday's new rows of each table under ``<out_root>/<table>``, by day.

    All source columns and types are kept. Dynamic overwrite replaces that day only;
    a day without rows writes nothing. ``tables`` holds a function that reads each table,
    so that one that cannot be read or written does not stop the others. Returns the
    status of each table.
    """
    status = {}
    for table, read in tables.items():
        try:
            overwrite_periods(previous_day_rows(read(), as_of), f"{out_root}/{table}", ["day"])
            status[table] = "ok"
        except Exception as err:
            log.error("previous-day extract of %s failed: %s", table, err)
            status[table] = "failed"
    return status


def ingest_previous_day(spark: SparkSession, root: str, as_of: str = DEFAULT_DAY_AS_OF) -> DataFrame:
    """Land yesterday's rows of watchings, contents and users; list what landed.

    When a table fails, the others are landed first, then an error names it.
    """
    out = run_folder(spark, "previous_day")
    status = run_previous_day(spark, {t: partial(read_table, spark, root, t) for t in DAILY_TABLES}, out, as_of)
    failed = [table for table, result in status.items() if result == "failed"]
    if failed:
        raise RuntimeError(f"previous-day extract failed for {', '.join(failed)}; other tables landed in {out}")
    landed = None
    for table in DAILY_TABLES:
        got = read_lake(spark, [f"{out}/{table}"], "id bigint, created_at timestamp, day string").select(
            F.lit(table).alias("table_name"), "id", "created_at")
        landed = got if landed is None else landed.unionByName(got)
    return landed


def landed_periods(spark: SparkSession, root: str, folder: str = RECOVERY_FOLDER) -> DataFrame:
    """Monthly recovery periods that already have a file in the lake folder."""
    return periods.landed_periods(read_table(spark, root, "lake_listing"), folder)


def missing_months(spark: SparkSession, listing: DataFrame, as_of, folder: str = RECOVERY_FOLDER,
                   first_month: str = FIRST_MONTH, include_open_month: bool = False) -> DataFrame:
    """Calendar months from ``first_month`` through ``as_of``'s month not yet landed.

    ``listing`` holds file paths (a lake listing table, or ``sources.tables.list_files``
    over the folder). With ``include_open_month`` the month of ``as_of`` counts as
    missing even when a file exists, since it may still receive rows.
    """
    calendar = month_calendar(spark, first_month, as_of)
    missing = periods.missing_periods(calendar, periods.landed_periods(listing, folder))
    if include_open_month:
        open_month = calendar.filter(F.col("period") == F.lit(as_timestamp(as_of).strftime("%Y-%m")))
        missing = missing.unionByName(open_month).distinct()
    return missing


def missing_periods(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Months from January 2024 to the month of ``as_of`` with no landed file."""
    return missing_months(spark, read_table(spark, root, "lake_listing"), as_of)


def recovered_rows(spark: SparkSession, source: DataFrame, missing: DataFrame, as_of,
                   first_month: str = FIRST_MONTH) -> DataFrame:
    """Source rows of the missing months, tagged with their period.

    The calendar's whole range is a plain filter (it reaches the scan); the month
    match is a semi-join against the missing months, a table bounded by the number
    of calendar months and therefore broadcast.
    """
    last = as_timestamp(as_of).date().replace(day=1)
    end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_calendar = periods.in_range(source, as_date(first_month), end)
    return periods.rows_in_periods(in_calendar, missing)


def recovery_table(out_root: str) -> PeriodTable:
    """Recovered months under ``out_root``: JSON Lines per month, and the ledger of the recovery runs."""
    return PeriodTable(f"{out_root}/data", f"{out_root}/_manifest", "period", "json")


def run_recovery(spark: SparkSession, source: DataFrame, listing: DataFrame, out_root: str,
                 as_of, attempts: int = 5, include_open_month: bool = False, retry_wait_sec: float = 60.0) -> DataFrame:
    """Recover every missing month into one JSON dataset per month, then record them.

    A month is missing when ``listing`` doesn't have it and no earlier run under ``out_root`` handled
    it after it had ended. A month handled while still open is thus recovered again, with the rows
    that arrived since; ``include_open_month`` does so even if ``listing`` has it.

    Recovering a month replaces its rows. All source columns are kept, with ISO datetimes and
    non-ASCII text as is; a month without rows writes nothing. A month that fails is tried again
    alone, up to ``attempts`` times, and doesn't stop the others. Returns ``run_at``, ``period``,
    ``rows`` and ``status`` of the months handled, as recorded after the data.
    """
    run_at, table = as_timestamp(as_of), recovery_table(out_root)
    closed = table.runs(spark).where("status <> 'failed'").filter(
        F.date_format(utc_wall(F.col("run_at")), "yyyy-MM") > F.col("period")).select("period").distinct()
    missing = periods.missing_periods(missing_months(spark, listing, as_of), closed)
    if include_open_month:
        missing = missing.unionByName(month_calendar(spark, FIRST_MONTH, as_of).filter(
            F.col("period") == F.lit(run_at.strftime("%Y-%m")))).distinct()
    months = {row.period: row for row in missing.collect()}  # a row per calendar month

    def rows(wanted: list[str]) -> DataFrame:
        chosen = spark.createDataFrame([months[period] for period in wanted], missing.schema)
        found = recovered_rows(spark, source, chosen, as_of)
        return found.select(*with_iso_timestamps(found))

    landed = table.land(spark, sorted(months), rows, run_at, attempts, retry_wait_sec)
    return spark.createDataFrame([(run_at, *row) for row in landed], "run_at timestamp, period string, rows bigint, status string")


def month_summary(missing: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows per missing month (``rows`` has a ``period`` column) with ok/empty status."""
    counts = rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    return (missing.select("period").join(counts, "period", "left")
            .select("period", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .withColumn("status", status_of(F.col("rows"))))


def recover_missing_months(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recover the watchings rows of every month missing from the lake; read them back."""
    out = run_folder(spark, "recovery")
    source = read_table(spark, root, RECOVERED_TABLE)
    run_recovery(spark, source, read_table(spark, root, "lake_listing"), out, as_of)
    landed = recovery_table(out).read(spark, "id bigint, created_at string, period string")
    return landed.select("period", "id", iso_utc_to_timestamp(F.col("created_at")).alias("created_at"))


def recovery_month_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per missing month: rows the recovery finds and ok/empty status."""
    listing = read_table(spark, root, "lake_listing")
    missing = missing_months(spark, listing, as_of)
    rows = recovered_rows(spark, read_table(spark, root, RECOVERED_TABLE).select("created_at"),
                          missing, as_of)
    return month_summary(missing, rows)


def scheduled_month_recovery(spark: SparkSession, root: str, run_times: tuple[str, ...] = RECOVERY_SCHEDULE) -> DataFrame:
    """Months that each scheduled recovery run handled, with the rows created before it ran."""
    out = run_folder(spark, "scheduled_recovery")
    source, listing = read_table(spark, root, RECOVERED_TABLE), read_table(spark, root, "lake_listing")
    for run_at in run_times:
        # The source as it was at the time of the run.
        run_recovery(spark, source.filter(F.col("created_at") < F.lit(as_timestamp(run_at))), listing, out, run_at)
    return recovery_table(out).runs(spark)
