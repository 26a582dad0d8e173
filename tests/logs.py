"""Build small message logs (Kafka source columns) for tests."""

from __future__ import annotations

import datetime as dt

from audience_lake.schemas import MESSAGE_LOG_SCHEMA

T0 = dt.datetime(2025, 10, 1, 8, 0, tzinfo=dt.timezone.utc)


def message_rows(values, topic="web.reports", partition=0, first_offset=0, keys=None, start=T0):
    """Rows of a log: one message per value (bytes, str or None), dense offsets."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        key = keys[i] if keys else None
        key = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((key, value, topic, partition, first_offset + i,
                     start + dt.timedelta(seconds=first_offset + i), 0))
    return rows


def log_frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def write_log(spark, rows, folder):
    """Append rows to a Parquet log folder as one new file."""
    log_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
