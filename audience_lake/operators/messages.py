"""Operators over message logs (Kafka source columns).

Typed Bronze parses report messages into columns; raw Bronze keeps replication
messages as JSON text. Both are row-wise projections, so they run in a single
pipelined stage in batch and in streams alike. The log summaries (resume offsets,
gaps, per-table volumes) are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.functions.calendar import calendar_parts, utc_date
from audience_lake.functions.json import iso_utc_to_timestamp, is_json_object, json_string, parse_object, utf8_text
from audience_lake.functions.text import lower_trim
from audience_lake.operators.percentiles import exact_percentile
from audience_lake.schemas import NARROW_PAYLOAD, TABLE_TOPICS, WIDE_PAYLOAD
from audience_lake.sinks.writers import written


def project_envelope(log: DataFrame) -> DataFrame:
    """Lineage columns from the log: key as text, broker time, partition, offset.

    The value stays binary in ``value`` so each consumer decides how to decode it.
    """
    return log.select(
        F.col("value"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )


def topic_table(topic: Column, topics: dict[str, str] = TABLE_TOPICS) -> Column:
    """Bronze table name of a replication topic; NULL for topics outside the map."""
    pairs = []
    for name, table in topics.items():
        pairs += [F.lit(name), F.lit(table)]
    return F.try_element_at(F.create_map(*pairs), topic)


def typed_bronze(log: DataFrame, wide: bool = False, ingested_at: Column | None = None) -> DataFrame:
    """Report messages as typed Bronze rows, one per message, resent copies included.

    The value is decoded as UTF-8 and parsed as one JSON object into the payload
    columns (``NARROW_PAYLOAD``, or ``WIDE_PAYLOAD`` with ``wide``). A NULL, empty,
    non-UTF-8 or non-object value leaves the payload NULL and the row is kept with
    ``report_type = 'unknown'``. The wide form also takes counts written as whole
    decimals, fills ``source``/``medium`` from ``sessionSource``/``sessionMedium`` and
    keeps the text of unparseable messages in ``_corrupt_record``. ``ingested_at`` is
    the processing time; ``year``, ``month``, ``day`` are its calendar parts.
    """
    fields = WIDE_PAYLOAD if wide else NARROW_PAYLOAD
    ingested = ingested_at if ingested_at is not None else F.current_timestamp()
    env = project_envelope(log).withColumn("ingested_at", ingested)
    decoded = env.select("kafka_key", "kafka_timestamp", "kafka_partition", "kafka_offset",
                         "ingested_at", utf8_text(F.col("value")).alias("_text"))
    with_fields = parse_object(decoded, "_text", fields, whole_decimals=wide)
    corrupt = ([F.when(F.col("_text").isNotNull() & ~F.col("_is_object"), F.col("_text"))
                .alias("_corrupt_record")] if wide else [])
    parsed = with_fields.select(
        "kafka_key", "kafka_timestamp", "kafka_partition", "kafka_offset", "ingested_at",
        *[name for name, _ in fields], *corrupt)
    fixes = {"report_type": F.coalesce(F.col("report_type"), F.lit("unknown"))}
    if wide:
        fixes["source"] = F.coalesce(F.col("source"), F.col("sessionSource"))
        fixes["medium"] = F.coalesce(F.col("medium"), F.col("sessionMedium"))
    return parsed.withColumns(fixes).select("*", *calendar_parts(F.col("ingested_at")))


def raw_bronze(log: DataFrame, topics: dict[str, str] = TABLE_TOPICS,
               ingested_at: Column | None = None) -> DataFrame:
    """Replication messages as raw Bronze rows: JSON text plus lineage and table name.

    Messages of topics outside ``topics`` are left out.
    """
    ingested = ingested_at if ingested_at is not None else F.current_timestamp()
    return (log.withColumn("table_name", topic_table(F.col("topic"), topics))
            .filter(F.col("table_name").isNotNull())
            .select(F.col("value").cast("string").alias("raw_json"),
                    F.col("key").cast("string").alias("kafka_key"),
                    F.col("timestamp").alias("kafka_timestamp"),
                    F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    ingested.alias("ingested_at"),
                    "table_name")
            .select("*", *calendar_parts(F.col("ingested_at"))))


def next_offsets(log: DataFrame) -> DataFrame:
    """Resume point of every topic partition holding a message: largest offset plus one."""
    return (log.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset")))


def offset_gaps(log: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between the first and last offset of each partition.

    A partition of a topic can hold billions of offsets, so it is never ordered as one
    window. Offsets are cut into blocks of ``block_size``: gaps inside a block come
    from a window over that block only, gaps across blocks from a window over the
    per-block minimum and maximum (one row per non-empty block). Repeated offsets do
    not create gaps.
    """
    keyed = log.select("topic", "partition", "offset",
                       F.floor(F.col("offset") / block_size).alias("block"))
    inner_w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (keyed.withColumn("prev", F.lag("offset").over(inner_w))
             .filter(F.col("offset") - F.col("prev") > 1)
             .select("topic", "partition", (F.col("prev") + 1).alias("first_missing"),
                     (F.col("offset") - 1).alias("last_missing")))
    blocks = keyed.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("block")
    outer = (blocks.withColumn("prev_hi", F.lag("hi").over(outer_w))
             .filter(F.col("lo") - F.col("prev_hi") > 1)
             .select("topic", "partition", (F.col("prev_hi") + 1).alias("first_missing"),
                     (F.col("lo") - 1).alias("last_missing")))
    return inner.unionByName(outer)


def quarantine_reason(value: Column) -> Column:
    """Why a message value cannot be parsed, or NULL when it is one JSON object.

    Checked in order: ``null``, ``empty`` (zero bytes), ``not_utf8``, ``not_json``
    (anything but exactly one JSON object, white space around it allowed).
    """
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(~is_json_object(text), F.lit("not_json")))


def corrupt_messages(log: DataFrame) -> DataFrame:
    """Messages whose value cannot be parsed, with the reason and the text when it is text."""
    reason = quarantine_reason(F.col("value"))
    return (log.select(F.col("partition").alias("kafka_partition"),
                       F.col("offset").alias("kafka_offset"),
                       F.col("timestamp").alias("kafka_timestamp"),
                       reason.alias("reason"), F.col("value"))
            .filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "kafka_timestamp", "reason",
                    F.when(F.col("reason").isin("empty", "not_json"),
                           F.col("value").cast("string")).alias("raw_text")))


def payload_field_coverage(log: DataFrame, kept_fields: list[str] | None = None) -> DataFrame:
    """Per report type and top-level JSON field: messages holding it with a non-NULL value.

    Only values that are one JSON object count. ``report_type`` is the object's
    string field as written (NULL when missing, null or not a string).
    ``in_typed_bronze`` marks the fields typed Bronze keeps.

    Messages are first counted per report type and set of non-null fields (a handful
    of distinct sets, combined map-side); only those counts are then split into
    fields, so the per-field rows never scale with the number of messages.
    """
    kept = kept_fields or [name for name, _ in NARROW_PAYLOAD]
    text = utf8_text(F.col("value"))
    objects = log.select(text.alias("text")).filter(is_json_object(F.col("text")))
    fields = F.from_json(F.col("text"), "map<string,string>")
    present = F.array_sort(F.array_distinct(
        F.map_keys(F.map_filter(fields, lambda k, v: v.isNotNull()))))
    rtype = json_string(F.from_json(F.col("text"), "report_type variant")["report_type"])
    field_sets = (objects
                  .select(rtype.alias("report_type"),
                          present.alias("fields"))
                  .groupBy("report_type", "fields")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (field_sets.select("report_type", "n", F.explode("fields").alias("field"))
            .groupBy("report_type", "field")
            .agg(F.sum("n").cast("bigint").alias("messages"))
            .withColumn("in_typed_bronze", F.col("field").isin(*kept)))


def report_delays(bronze: DataFrame) -> DataFrame:
    """Per report type and UTC hour of the broker time: messages, and their delay since the fetch time.

    ``bronze`` is wide typed Bronze. The fetch time is the ``timestamp`` field, read as UTC; messages
    whose field isn't an ISO time count but have no delay. The 95th percentile is exact.
    """
    hour = F.timestamp_seconds(F.expr("unix_seconds(kafka_timestamp) - pmod(unix_seconds(kafka_timestamp), 3600)"))
    delay = F.unix_micros("kafka_timestamp") - F.unix_micros(iso_utc_to_timestamp(F.col("timestamp")))
    # Equal delays are counted first, and what is counted here is read several times.
    counts = written(bronze.groupBy(lower_trim(F.col("report_type")).alias("report_type"), hour.alias("hour"), delay.alias("delay"))
                     .agg(F.count(F.lit(1)).alias("n")), "report_delays")
    keys = ["report_type", "hour"]
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("timed_messages"),
        F.min("delay").alias("least"), F.sum(F.col("delay").cast("decimal(20,0)") * F.col("n")).alias("sum"), F.max("delay").alias("most"))
    p95 = exact_percentile(counts.filter("delay IS NOT NULL"), keys, "delay", 95)
    return totals.join(p95, keys, "left").select(
        *keys, "messages", "timed_messages", (F.col("least") / 1e6).alias("min_delay_sec"),
        (F.try_divide(F.col("sum").cast("double"), "timed_messages") / 1e6).alias("avg_delay_sec"),
        (F.col("delay") / 1e6).alias("p95_delay_sec"), (F.col("most") / 1e6).alias("max_delay_sec"))


def table_log_summary(log: DataFrame, topics: dict[str, str] = TABLE_TOPICS) -> DataFrame:
    """Per replicated table: messages, distinct keys, first and last time, active UTC days."""
    return (log.withColumn("table_name", topic_table(F.col("topic"), topics))
            .filter(F.col("table_name").isNotNull())
            .groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.col("key").cast("string")).alias("distinct_keys"),
                 F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at"),
                 F.count_distinct(utc_date(F.col("timestamp"))).alias("active_days")))
