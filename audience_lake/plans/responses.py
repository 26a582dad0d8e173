"""Jobs over landed reporting-service responses."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audience_lake.operators import responses as ops
from audience_lake.operators.summaries import landed_summary
from audience_lake.schemas import HISTORY_DIMENSIONS, HISTORY_METRICS, LIVE_REPORTS, REPORT_TOPIC
from audience_lake.session import run_folder
from audience_lake.sinks.messages import write_messages
from audience_lake.sinks.periods import PeriodTable
from audience_lake.sinks.writers import observed
from audience_lake.sources.message_log import MessageLog
from audience_lake.sources.tables import read_table

log = logging.getLogger(__name__)

HISTORY_EXTRACT_DDL = ", ".join(f"`{c}` string" for c in HISTORY_DIMENSIONS + HISTORY_METRICS) \
    + ", chunk string"


def publish_report_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each live-report response row as one unkeyed JSON message for the report topic."""
    return ops.report_messages(read_table(spark, root, "report_responses"))


def publish_reports(messages: DataFrame, sink: MessageLog, topic: str = REPORT_TOPIC,
                    report_types: list[str] | None = None) -> DataFrame:
    """Send report messages unkeyed to ``topic``; returns rows sent per report type.

    All messages go out in one write, with the count per report type observed on the
    way. If that write fails, each report type is sent on its own so that a failing
    report does not stop the others; its count is then NULL.
    """
    types = report_types or list(LIVE_REPORTS)
    spark = messages.sparkSession
    unkeyed = messages.select(F.lit(topic).alias("topic"),
                              F.lit(None).cast("string").alias("key"), "value", "report_type")
    seen = Observation("published_reports")
    counted = unkeyed.observe(seen, *[F.count_if(F.col("report_type") == t).alias(t)
                                      for t in types])
    try:
        write_messages(counted.drop("report_type"), sink)
        got = observed(seen, *types)
        counts = [(t, got[t]) for t in types]
    except Exception as err:
        log.error("publishing all reports at once failed (%s); sending them one by one", err)
        counts = []
        for report_type in types:
            batch = unkeyed.filter(F.col("report_type") == report_type)
            one = Observation(f"published_{report_type}")
            try:
                write_messages(batch.observe(one, F.count(F.lit(1)).alias("rows"))
                               .drop("report_type"), sink)
                counts.append((report_type, observed(one, "rows")["rows"]))
            except Exception as type_err:
                log.error("report %s not published: %s", report_type, type_err)
                counts.append((report_type, None))
    return spark.createDataFrame(counts, "report_type string, rows bigint")


def decode_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Positional response values named by header, metric text coerced to numbers."""
    return ops.decode_rows(read_table(spark, root, "report_responses"))


def land_history_extract(spark: SparkSession, responses: DataFrame, out_root: str) -> DataFrame:
    """Land historical responses as one text dataset per chunk; returns the load summary.

    A rerun chunk is replaced and the others are left alone. A chunk without rows writes nothing, and
    if it had rows before, the ledger hides them from ``history_extract_table(...).read``.
    """
    # A row per chunk that the responses cover.
    planned = responses.filter(F.col("report_type") == "daily_history").select(
        F.concat("start_date", F.lit("_"), "end_date").alias("chunk")).distinct()
    chunks = [row.chunk for row in planned.orderBy("chunk").collect()]
    rows = ops.history_extract(responses)
    landed = history_extract_table(out_root).land(
        spark, chunks, lambda wanted: rows.filter(F.col("chunk").isin(wanted)), dt.datetime.now(dt.timezone.utc), attempts=1)
    return landed_summary(spark, landed).withColumnRenamed("written_units", "written_chunks")


def history_extract_table(out_root: str) -> PeriodTable:
    """The landed historical report: text columns, one partition per chunk."""
    return PeriodTable(out_root, f"{out_root}/_manifest", "chunk")


def land_history_responses(spark: SparkSession, root: str) -> DataFrame:
    """Land the historical responses as per-chunk text extracts; read them back."""
    out = run_folder(spark, "history_extract")
    land_history_extract(spark, read_table(spark, root, "report_responses"), out)
    landed = history_extract_table(out).read(spark, HISTORY_EXTRACT_DDL)
    return landed.select("chunk", *HISTORY_DIMENSIONS, *HISTORY_METRICS)
