"""Bronze landing and message-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_lake.operators import messages as ops
from audience_lake.schemas import (
    CALENDAR_COLUMNS, LINEAGE_COLUMNS, NARROW_PAYLOAD, RAW_BRONZE_DDL, TABLE_TOPICS, WIDE_PAYLOAD,
)
from audience_lake.session import run_folder
from audience_lake.sources.message_log import MessageLog, read_log
from audience_lake.sources.tables import read_lake, table_path
from audience_lake.streaming.raw_bronze import land_raw_bronze
from audience_lake.streaming.typed_bronze import land_typed_bronze, read_typed_bronze


def report_log(root: str) -> MessageLog:
    """The live-report topic as a Parquet log under ``root``."""
    return MessageLog.parquet(table_path(root, "report_log"))


def table_log(root: str) -> MessageLog:
    """The ten replication topics as a Parquet log under ``root``."""
    return MessageLog.parquet(table_path(root, "table_log"))


def _typed_columns(wide: bool) -> list[str]:
    """Columns a typed Bronze job returns; the wide table keeps its ingest-date parts
    as partition folders only."""
    fields = WIDE_PAYLOAD if wide else NARROW_PAYLOAD
    if wide:
        return LINEAGE_COLUMNS + [n for n, _ in fields] + ["_corrupt_record"]
    return LINEAGE_COLUMNS + [n for n, _ in fields] + CALENDAR_COLUMNS


def stream_typed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the report log into typed Bronze with a checkpointed stream; read it back."""
    out = run_folder(spark, "typed_bronze")
    land_typed_bronze(spark, report_log(root), f"{out}/bronze", f"{out}/checkpoint")
    return read_typed_bronze(spark, [f"{out}/bronze"]).select(*_typed_columns(False))


def typed_bronze_wide(spark: SparkSession, root: str) -> DataFrame:
    """Land the report log into wide typed Bronze (every emitted field); read it back."""
    out = run_folder(spark, "typed_bronze_wide")
    land_typed_bronze(spark, report_log(root), f"{out}/bronze", f"{out}/checkpoint", wide=True)
    return read_typed_bronze(spark, [f"{out}/bronze"], wide=True).select(*_typed_columns(True))


def stream_raw_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the ten replication topics as raw JSON Bronze, each by a stream of its own; read it back.

    When a topic fails, the others are landed first, then an error names it.
    """
    out = run_folder(spark, "raw_bronze")
    queries = land_raw_bronze(spark, table_log(root), f"{out}/bronze", f"{out}/checkpoint", isolate_topics=True)
    failed = [topic for topic, query in zip(TABLE_TOPICS, queries) if query.exception()]
    if failed:
        raise RuntimeError(f"not landed: {', '.join(failed)}; the other topics are in {out}/bronze")
    return read_lake(spark, [f"{out}/bronze"], RAW_BRONZE_DDL).select(
        "raw_json", *LINEAGE_COLUMNS, "table_name", *CALENDAR_COLUMNS)


def typed_bronze_batch(spark: SparkSession, root: str, wide: bool = False) -> DataFrame:
    """Typed Bronze computed in batch over the whole report log (what the stream lands)."""
    return ops.typed_bronze(read_log(spark, report_log(root)), wide=wide)


def corrupt_report_messages(spark: SparkSession, root: str) -> DataFrame:
    """Report messages that cannot be parsed, with the reason."""
    return ops.corrupt_messages(read_log(spark, report_log(root)))


def payload_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which JSON fields each report type carries and which typed Bronze keeps."""
    return ops.payload_field_coverage(read_log(spark, report_log(root)))


def _both_logs(spark: SparkSession, root: str) -> DataFrame:
    cols = ["topic", "partition", "offset"]
    return (read_log(spark, report_log(root)).select(*cols)
            .unionByName(read_log(spark, table_log(root)).select(*cols)))


def next_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Resume point of every topic partition in both message logs."""
    return ops.next_offsets(_both_logs(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges inside each topic partition of both logs."""
    return ops.offset_gaps(_both_logs(spark, root))


def table_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per replicated table: volume, distinct keys and time span on its topic."""
    return ops.table_log_summary(read_log(spark, table_log(root)))


def report_log_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per report type and hour: the delay between fetching a report and its arrival in the log."""
    return ops.report_delays(typed_bronze_batch(spark, root, wide=True))
