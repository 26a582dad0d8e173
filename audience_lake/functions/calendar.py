"""Calendars: ingest-date parts, day chunks and month periods.

Chunk and month tables are generated by Spark from their bounds with ``sequence``;
their size is set by the date range, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, as a zone-less value.

    Calendar parts taken from it are UTC parts whatever the session time zone is.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc_wall(ts))


def calendar_parts(ts: Column) -> list[Column]:
    """``year``, ``month``, ``day`` of a timestamp, in UTC."""
    wall = utc_wall(ts)
    return [F.year(wall).alias("year"), F.month(wall).alias("month"),
            F.dayofmonth(wall).alias("day")]


def yyyymmdd(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``yyyyMMdd`` text."""
    return F.date_format(utc_wall(ts), "yyyyMMdd")


def day_start(d: dt.date | str) -> Column:
    """Timestamp literal of midnight UTC at the start of day ``d``."""
    return F.lit(f"{d}T00:00:00Z").cast("timestamp")


def as_date(d: dt.date | str) -> dt.date:
    """A date from a ``date`` or ISO ``YYYY-MM-DD`` text."""
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def as_timestamp(t: dt.datetime | str) -> dt.datetime:
    """Parse an ``as_of`` value; naive values are UTC."""
    if isinstance(t, dt.datetime):
        value = t
    else:
        value = dt.datetime.fromisoformat(str(t).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def chunk_label(start: Column, end: Column) -> Column:
    """Chunk label ``YYYY-MM-DD_YYYY-MM-DD`` from its first and last day."""
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("_"), F.date_format(end, "yyyy-MM-dd"))


def day_chunks(spark: SparkSession, start, end, days: int = 30) -> DataFrame:
    """Consecutive ``days``-long chunks of the inclusive range, the last one clipped.

    Columns: ``chunk`` (``YYYY-MM-DD_YYYY-MM-DD``), ``chunk_index``, ``chunk_start``,
    ``chunk_end`` (both inclusive).
    """
    s, e = as_date(start), as_date(end)
    starts = F.sequence(F.lit(s), F.lit(e), F.expr(f"interval {days} days"))
    return (spark.range(1)
            .select(F.posexplode(starts).alias("chunk_index", "chunk_start"))
            .withColumn("chunk_end", F.least(F.date_add("chunk_start", days - 1), F.lit(e)))
            .select(chunk_label(F.col("chunk_start"), F.col("chunk_end")).alias("chunk"),
                    F.col("chunk_index").cast("int").alias("chunk_index"),
                    "chunk_start", "chunk_end"))


def chunk_of(d: Column, start, end, days: int = 30) -> Column:
    """Label of the chunk of ``day_chunks(start, end, days)`` containing date ``d``."""
    s, e = as_date(start), as_date(end)
    first = F.date_add(F.lit(s), (F.floor(F.datediff(d, F.lit(s)) / days) * days).cast("int"))
    last = F.least(F.date_add(first, days - 1), F.lit(e))
    return chunk_label(first, last)


def month_calendar(spark: SparkSession, first_month, as_of) -> DataFrame:
    """Every month from ``first_month`` through the month of ``as_of``.

    Columns: ``period`` (``YYYY-MM``), ``period_start`` and ``period_end`` (first day
    of the next month, exclusive).
    """
    first = as_date(first_month).replace(day=1)
    last = as_timestamp(as_of).date().replace(day=1)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    return (spark.range(1)
            .select(F.explode(months).alias("period_start"))
            .select(F.date_format("period_start", "yyyy-MM").alias("period"),
                    "period_start",
                    F.add_months("period_start", 1).alias("period_end")))
