"""Typed Bronze landing as a Structured Streaming query.

The log is read from its first offset over every partition; progress lives in the
query checkpoint, committed together with the files by the Parquet file sink, so a
stop and restart adds no duplicate and loses no message. Each trigger is bounded
(``max_offsets_per_trigger`` for Kafka, ``max_files_per_trigger`` for a Parquet log)
and an empty trigger writes nothing. The quarantine of unparseable messages is a
second query over the same log with its own checkpoint.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_lake.operators.messages import corrupt_messages, typed_bronze
from audience_lake.schemas import typed_bronze_ddl
from audience_lake.sinks.partitions import exact_ddl, with_exact_values, with_folder_values
from audience_lake.sources.message_log import MessageLog, stream_log
from audience_lake.sources.tables import read_lake

TYPED_BRONZE_PARTITIONS = ["year", "month", "day", "report_type"]
logger = logging.getLogger(__name__)


def landed_rows(query: StreamingQuery) -> int:
    """Messages read by the micro-batches this query ran, from its progress reports."""
    return sum(p.get("numInputRows", 0) for p in query.recentProgress)


def read_typed_bronze(spark: SparkSession, roots: list[str], wide: bool = False) -> DataFrame:
    """Landed typed Bronze. A message's type is never NULL, so in files without its exact value the
    folder that Spark gives to both NULL and empty text holds the messages whose type is empty."""
    landed = with_exact_values(read_lake(spark, roots, f"{typed_bronze_ddl(wide)}, {exact_ddl(['report_type'])}"), ["report_type"])
    return landed.withColumn("report_type", F.coalesce("report_type", F.lit("")))


def _start(df, root: str, checkpoint: str, partition_by: list[str], trigger: dict) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**trigger).start(root)


def land_typed_bronze(spark: SparkSession, log: MessageLog, bronze_root: str, checkpoint: str,
                      wide: bool = False, max_offsets_per_trigger: int | None = 50_000,
                      max_files_per_trigger: int | None = 100,
                      trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append every report message to typed Bronze, partitioned by ingest date and type.

    ``trigger`` defaults to ``availableNow`` (drain what is there, then stop); pass
    ``{"processingTime": "60 seconds"}`` to keep polling. With ``wait`` the call
    returns when the query has stopped.
    """
    stream = stream_log(spark, log, max_offsets_per_trigger, max_files_per_trigger)
    query = _start(with_folder_values(typed_bronze(stream, wide=wide), ["report_type"]), bronze_root, checkpoint,
                   TYPED_BRONZE_PARTITIONS, trigger or {"availableNow": True})
    if wait:
        query.awaitTermination()
        logger.info("typed Bronze: %s messages landed in %s", landed_rows(query), bronze_root)
    return query


def land_quarantine(spark: SparkSession, log: MessageLog, quarantine_root: str, checkpoint: str,
                    max_offsets_per_trigger: int | None = 50_000,
                    max_files_per_trigger: int | None = 100, trigger: dict | None = None,
                    wait: bool = True) -> StreamingQuery:
    """Append unparseable report messages, with the reason, beside typed Bronze."""
    stream = stream_log(spark, log, max_offsets_per_trigger, max_files_per_trigger)
    out = corrupt_messages(stream).withColumn("quarantined_at", F.current_timestamp())
    query = _start(out, quarantine_root, checkpoint, ["reason"], trigger or {"availableNow": True})
    if wait:
        query.awaitTermination()
    return query
