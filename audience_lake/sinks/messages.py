"""Message sinks: a Kafka topic set, or an appended Parquet log with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.sources.message_log import MessageLog
from audience_lake.sources.tables import read_lake


def write_messages(messages: DataFrame, sink: MessageLog) -> None:
    """Send (``topic``, ``key``, ``value``) rows; a NULL key sends the message unkeyed.

    Kafka producer settings (batching, linger, acks) pass through ``sink.options``.
    A Parquet log gets the rows appended with the columns a broker adds:
    each writing task is a partition, and offsets grow within it and from one write to the next.
    Several topics in one write share a partition's numbers, so a topic may skip some.
    """
    out = messages.select("topic", F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))
    if sink.kind == "kafka":
        opts = {k: v for k, v in sink.options.items() if k.startswith("kafka.")}
        out.write.format("kafka").options(**opts).save()
    else:
        first = _next_offset(messages.sparkSession, sink.path)
        # The lower 33 bits of the increasing id count the rows of a task from 0.
        row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        out.select("*", F.spark_partition_id().alias("partition"), (row + first).alias("offset"),
                   F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")
                   ).write.mode("append").parquet(sink.path)


def _next_offset(spark: SparkSession, path: str) -> int:
    """One more than the largest offset of a Parquet log; 0 for one that does not exist yet."""
    return read_lake(spark, [path], "offset bigint").agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
