"""Raw Bronze landing of the replication topics as a Structured Streaming query.

One query subscribes to all topics and appends under one root per table
(``<root>/table_name=<table>/year=/month=/day=``). Offsets are checkpointed per topic
and partition, so a restart resumes where the last committed batch ended and a rerun
over the same topics adds nothing. With ``isolate_topics`` each topic runs as its own
query with its own checkpoint, so a failing topic does not stop the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from audience_lake.operators.messages import raw_bronze
from audience_lake.schemas import TABLE_TOPICS
from audience_lake.sources.message_log import MessageLog, stream_log

RAW_BRONZE_PARTITIONS = ["table_name", "year", "month", "day"]
log = logging.getLogger(__name__)


def land_raw_bronze(spark: SparkSession, source: MessageLog, bronze_root: str, checkpoint: str,
                    topics: dict[str, str] = TABLE_TOPICS,
                    max_offsets_per_trigger: int | None = 50_000,
                    max_files_per_trigger: int | None = None,
                    trigger: dict | None = None, isolate_topics: bool = False,
                    wait: bool = True) -> list[StreamingQuery]:
    """Append every replication message as raw JSON text with lineage."""
    trig = trigger or {"availableNow": True}
    if isolate_topics:
        # A file sink owns its folder (it keeps a commit log there), so each topic
        # writes its own table_name=<table> folder: the same layout as the shared query.
        plans = [([t], f"{bronze_root}/table_name={topics[t]}", RAW_BRONZE_PARTITIONS[1:],
                  t.replace(".", "_")) for t in topics]
    else:
        plans = [(list(topics), bronze_root, RAW_BRONZE_PARTITIONS, "all")]
    queries = []
    for group, root, partition_by, name in plans:
        stream = stream_log(spark, source, max_offsets_per_trigger, max_files_per_trigger,
                            topics=group)
        rows = raw_bronze(stream, {t: topics[t] for t in group})
        if isolate_topics:
            rows = rows.drop("table_name")
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{checkpoint}/{name}")
                 .partitionBy(*partition_by)
                 .trigger(**trig)
                 .start(root))
        queries.append(query)
    if wait:
        for query in queries:
            try:
                query.awaitTermination()
                log.info("raw Bronze: %s messages landed",
                         sum(p.get("numInputRows", 0) for p in query.recentProgress))
            except Exception as err:  # one topic's failure must not stop the rest
                if not isolate_topics:
                    raise
                log.error("raw Bronze query %s failed: %s", query.name, err)
    return queries
