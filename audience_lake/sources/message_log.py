"""Message logs: a Kafka topic set, or a Parquet table with the Kafka source columns.

Both give the same columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``), in batch or as a stream, so every operator
downstream is shared. Offsets are tracked per topic and partition: in batch through
explicit ranges, in streams by the query checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.schemas import MESSAGE_LOG_SCHEMA


@dataclass(frozen=True)
class MessageLog:
    """Where messages come from.

    ``kind`` is ``"kafka"`` (``options`` carry ``kafka.bootstrap.servers`` and
    ``subscribe`` or ``subscribePattern``) or ``"parquet"`` (``path`` is a Parquet
    file, folder or glob holding the Kafka source columns).
    """

    kind: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topics: list[str], **options: str) -> "MessageLog":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics)}
        opts.update(options)
        return MessageLog("kafka", options=opts)

    @staticmethod
    def parquet(path: str) -> "MessageLog":
        return MessageLog("parquet", path=path)


def _glob_of(path: str) -> str:
    """A glob matching exactly ``path``; file stream sources need a folder or a glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_log(spark: SparkSession, log: MessageLog, topics: list[str] | None = None,
             starting: dict[tuple[str, int], int] | None = None,
             ending: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """Batch read of a message log.

    ``starting``/``ending`` bound offsets per (topic, partition): ``starting`` is
    inclusive, ``ending`` exclusive, as in Kafka's ``startingOffsets`` and
    ``endingOffsets``. Without bounds the whole retained log is read. Expired offsets
    are tolerated (``failOnDataLoss=false``).
    """
    if log.kind == "kafka":
        reader = spark.read.format("kafka").options(**log.options).option("failOnDataLoss", "false")
        if starting:
            reader = reader.option("startingOffsets", _offsets_json(starting))
        if ending:
            reader = reader.option("endingOffsets", _offsets_json(ending))
        df = reader.load()
    else:
        df = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(log.path)
        df = df.filter(_range_filter(starting, ending))
    if topics is not None:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def stream_log(spark: SparkSession, log: MessageLog, max_offsets_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None,
               topics: list[str] | None = None) -> DataFrame:
    """Streaming read of a message log from its first offset.

    Each micro-batch is bounded by ``max_offsets_per_trigger`` for Kafka
    (``maxOffsetsPerTrigger``, spread over all topic partitions) and by
    ``max_files_per_trigger`` for a Parquet log (``maxFilesPerTrigger``).
    """
    if log.kind == "kafka":
        options = dict(log.options)
        if topics is not None and "subscribe" in options:
            options["subscribe"] = ",".join(topics)
        reader = (spark.readStream.format("kafka").options(**options)
                  .option("startingOffsets", "earliest").option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        df = reader.load()
    else:
        reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(_glob_of(log.path))
    if topics is not None:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def _offsets_json(bounds: dict[tuple[str, int], int]) -> str:
    import json
    out: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in bounds.items():
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)


def _range_filter(starting, ending):
    cond = F.lit(True)
    for bounds, inclusive in ((starting, True), (ending, False)):
        if not bounds:
            continue
        per_partition = F.lit(True)
        for (topic, partition), offset in bounds.items():
            here = (F.col("topic") == topic) & (F.col("partition") == partition)
            limit = (F.col("offset") >= offset) if inclusive else (F.col("offset") < offset)
            per_partition = per_partition & (~here | limit)
        cond = cond & per_partition
    return cond
