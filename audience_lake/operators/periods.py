"""Periods: landed files, missing months, planned chunks and their coverage.

Calendars come from ``functions.calendar`` and hold one row per period, a size set
by the date range alone; that bound is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_lake.functions.calendar import day_start, utc_wall


def landed_periods(listing: DataFrame, folder: str, prefix: str = "stats_",
                   suffix: str = ".json") -> DataFrame:
    """Period keys of files directly inside ``folder`` whose name ends with ``suffix``.

    The key is the file name with every ``prefix`` and ``suffix`` removed; it is kept
    even when it is not a valid period. Size and time do not matter.
    """
    folder = folder if folder.endswith("/") else folder + "/"
    name = F.substring(F.col("path"), len(folder) + 1, 1 << 30)
    return (listing
            .filter(F.startswith(F.col("path"), F.lit(folder)))
            .select(name.alias("name"))
            .filter(~F.contains(F.col("name"), F.lit("/"))
                    & F.endswith(F.col("name"), F.lit(suffix)))
            .select(F.replace(F.replace(F.col("name"), F.lit(prefix), F.lit("")),
                              F.lit(suffix), F.lit("")).alias("period"))
            .distinct())


def missing_periods(calendar: DataFrame, landed: DataFrame) -> DataFrame:
    """Calendar periods without a landed key; landed keys outside the calendar do nothing."""
    return calendar.join(landed, "period", "left_anti")


def rows_in_periods(source: DataFrame, periods: DataFrame, column: str = "created_at") -> DataFrame:
    """Source rows tagged with the period whose ``[period_start, period_end)`` holds ``column``.

    Periods are calendar months, so the tag is the ``YYYY-MM`` of the value and the
    match is an equi-join on it against the (broadcast, bounded) period table. Callers
    apply the calendar's overall range with ``in_range`` first so it reaches the scan.
    """
    tagged = source.withColumn("period", F.date_format(utc_wall(F.col(column)), "yyyy-MM"))
    return tagged.join(F.broadcast(periods.select("period")), "period", "left_semi")


def in_range(source: DataFrame, start, end, column: str = "created_at") -> DataFrame:
    """Rows with ``column`` in ``[start 00:00, end 00:00)`` UTC; a pushed-down range."""
    return source.filter((F.col(column) >= day_start(start)) & (F.col(column) < day_start(end)))


def chunk_coverage(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per planned chunk: rows landed under its label, their distinct dates, ok/empty."""
    counts = (rows.groupBy("chunk")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("date").alias("distinct_dates")))
    return (chunks.join(counts, "chunk", "left")
            .select("chunk", "chunk_start", "chunk_end",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_dates", F.lit(0)).cast("bigint").alias("distinct_dates"))
            .withColumn("status", status_of(F.col("rows"))))


def status_of(rows):
    """``ok`` when a row count is above zero, otherwise ``empty``."""
    return F.when(rows > 0, F.lit("ok")).otherwise(F.lit("empty"))
