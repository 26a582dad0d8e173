"""Replicated operational tables: publishing rows and rebuilding current state.

Publishing turns each source row into a keyed JSON message. Current state keeps the
newest message per table and id with a map-side-combinable ``max_by`` aggregate; the
change log compares each message with the previous one of the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.functions.calendar import utc_date
from audience_lake.functions.json import (
    finite, iso_date, iso_utc_to_timestamp, json_number, json_string, with_iso_timestamps,
)
from audience_lake.operators.messages import topic_table
from audience_lake.schemas import KEYLESS_TOPICS, MESSAGE_ORDER, TABLE_TOPICS
from audience_lake.sinks.writers import written

ID_KEYED_TOPICS = {t: n for t, n in TABLE_TOPICS.items() if t not in KEYLESS_TOPICS}


def encode_row_json(df: DataFrame) -> Column:
    """The row as one JSON object: every column by name, NULL as ``null``.

    Timestamps become UTC ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` text, decimals stay JSON
    numbers with all their digits, arrays become JSON arrays, text keeps its Unicode.
    """
    return F.to_json(F.struct(*with_iso_timestamps(df)), {"ignoreNullFields": "false"})


def publish_rows(df: DataFrame, topic: str, key_column: str | None = "id") -> DataFrame:
    """Messages (``topic``, ``key``, ``value``) for every row of one table.

    ``key`` is ``key_column`` as text. Without a key column it is the SHA-256 of the
    row's JSON, which, unlike a fetch position, is stable across runs.
    """
    value = encode_row_json(df)
    key = (F.col(key_column).cast("string") if key_column and key_column in df.columns
           else F.sha2(value, 256))
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def publish_positions(df: DataFrame, topic: str) -> DataFrame:
    """Messages (``topic``, ``key``, ``value``) of a table without an id, keyed by the rows' positions.

    ``n`` rows get the keys 0 to n-1, each once. Every task numbers its own rows while they are
    written; the tasks' counts, one row each, then say where each task's numbers start.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # a task's rows, counted from 0
    rows = written(df.select(encode_row_json(df).alias("value"), F.spark_partition_id().alias("task"), row.alias("row")), "positions")
    counts = rows.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    return rows.join(F.broadcast(starts), "task").select(
        F.lit(topic).alias("topic"), (F.col("start") + F.col("row")).cast("string").alias("key"), "value")


def deleted_rows(log: DataFrame) -> DataFrame:
    """Rows deleted at the source: in an older full snapshot of their table, but not in its newest.

    A snapshot is all messages of one topic on one UTC date. ``last_seen`` is the date of the last one
    that holds the row, ``missing_since`` that of the next. A row that left and came back isn't deleted.
    """
    seen = id_keyed_messages(log).select("table_name", "id", utc_date(F.col("kafka_timestamp")).alias("day"))
    last = seen.groupBy("table_name", "id").agg(F.max("day").alias("last_seen"))
    # A row per table and snapshot date, messages with odd keys included.
    days = (log.filter(F.col("topic").isin(*ID_KEYED_TOPICS))
            .select(topic_table(F.col("topic"), ID_KEYED_TOPICS).alias("table_name"), utc_date(F.col("timestamp")).alias("last_seen")).distinct()
            .withColumn("missing_since", F.lead("last_seen").over(Window.partitionBy("table_name").orderBy("last_seen"))))
    return (last.join(F.broadcast(days.filter("missing_since IS NOT NULL")), ["table_name", "last_seen"])
            .select("table_name", "id", "last_seen", "missing_since"))


def id_keyed_messages(log: DataFrame) -> DataFrame:
    """Messages of the id-keyed topics with ``table_name`` and ``id`` (integer keys only)."""
    return (log.filter(F.col("topic").isin(*ID_KEYED_TOPICS))
            .select(topic_table(F.col("topic"), ID_KEYED_TOPICS).alias("table_name"),
                    F.col("key").cast("string").try_cast("bigint").alias("id"),
                    F.col("value"),
                    F.col("timestamp").alias("kafka_timestamp"),
                    F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"))
            .filter(F.col("id").isNotNull()))


def latest_rows(log: DataFrame) -> DataFrame:
    """Newest message per table and id, with the number of messages seen for that row."""
    msgs = id_keyed_messages(log)
    newest = F.max_by(F.struct(F.col("value").cast("string").alias("raw_json"),
                               *[F.col(c) for c in MESSAGE_ORDER]),
                      F.struct(*[F.col(c) for c in MESSAGE_ORDER]))
    return (msgs.groupBy("table_name", "id")
            .agg(newest.alias("m"), F.count(F.lit(1)).alias("versions"))
            .select("table_name", "id", "m.raw_json", "m.kafka_timestamp", "m.kafka_partition",
                    "m.kafka_offset", "versions"))


def typed_current_state(latest: DataFrame, table_name: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Parse the newest JSON of one table with a declared schema.

    ``fields`` are (name, kind) with kind ``bigint``, ``double``, ``string``,
    ``boolean``, ``decimal(p,s)``, ``timestamp`` (zone-less ISO text read as UTC) or
    ``date`` (``YYYY-MM-DD`` text). Missing fields, nulls, wrong JSON types and
    unparseable text give NULL.
    """
    def declared(kind: str) -> str:
        # Text and decimals are read as VARIANT so that their JSON type can be checked.
        if kind in ("string", "timestamp", "date") or kind.startswith("decimal"):
            return "variant"
        return kind

    schema = ", ".join(f"`{n}` {declared(k)}" for n, k in fields)
    rows = latest.filter(F.col("table_name") == table_name).select(
        "id", "kafka_partition", "kafka_offset", F.from_json("raw_json", schema).alias("j"))
    cols = []
    for name, kind in fields:
        c = F.col("j")[name]
        if kind == "string":
            c = json_string(c)
        elif kind == "timestamp":
            c = iso_utc_to_timestamp(json_string(c))
        elif kind == "date":
            c = iso_date(json_string(c))
        elif kind.startswith("decimal"):
            c = json_number(c, kind)
        elif kind == "double":
            c = finite(c)
        cols.append(c.alias(name))
    return rows.select("id", *cols, "kafka_partition", "kafka_offset")


def changes(log: DataFrame, bucket: str = "minute") -> DataFrame:
    """Messages that changed their row: value differs byte for byte from the previous
    message of the same table and id (broker time, partition, offset order). The first
    message of a row and identical resends are not changes.

    A row that is updated all the time must not gather in one task, so messages are
    cut into time buckets (``date_trunc(bucket, kafka_timestamp)``). The previous
    message inside a bucket comes from a window over that bucket only; for the first
    message of a bucket it is the last message of the row's previous non-empty
    bucket, found by a window over per-bucket summaries (one row per bucket).
    """
    msgs = id_keyed_messages(log).withColumn(
        "_bucket", F.date_trunc(bucket, F.col("kafka_timestamp")))
    row_key = ["table_name", "id"]
    order = [F.col(c) for c in MESSAGE_ORDER]
    inner_w = Window.partitionBy(*row_key, "_bucket").orderBy(*order)
    inner = (msgs
             .withColumn("_prev", F.lag(F.struct(F.col("value").alias("value"),
                                                 F.col("kafka_partition").alias("p"),
                                                 F.col("kafka_offset").alias("o"))).over(inner_w)))
    summary = (msgs.groupBy(*row_key, "_bucket")
               .agg(F.max_by(F.struct(F.col("value").alias("value"),
                                      F.col("kafka_partition").alias("p"),
                                      F.col("kafka_offset").alias("o")),
                             F.struct(*order)).alias("_last")))
    outer_w = Window.partitionBy(*row_key).orderBy("_bucket")
    carried = (summary.withColumn("_carried", F.lag("_last").over(outer_w))
               .select(*row_key, "_bucket", "_carried"))
    firsts = inner.filter(F.col("_prev").isNull()).join(carried, [*row_key, "_bucket"], "left") \
        .withColumn("_prev", F.col("_carried")).drop("_carried")
    rest = inner.filter(F.col("_prev").isNotNull())
    both = rest.unionByName(firsts)
    return (both.filter(F.col("_prev").isNotNull()
                        & ~F.col("value").eqNullSafe(F.col("_prev.value")))
            .select("table_name", "id", "kafka_timestamp", "kafka_partition", "kafka_offset",
                    F.col("_prev.p").alias("previous_partition"),
                    F.col("_prev.o").alias("previous_offset")))


def newest_snapshot(log: DataFrame, topics: list[str] = KEYLESS_TOPICS) -> DataFrame:
    """Messages of each topic on the latest UTC date on which that topic has any message.

    The per-topic latest date is a tiny aggregate (one row per topic, bounded by
    ``topics``), broadcast back to the messages.
    """
    msgs = log.filter(F.col("topic").isin(*topics)).withColumn("_day", utc_date(F.col("timestamp")))
    latest = msgs.groupBy("topic").agg(F.max("_day").alias("_day"))
    return (msgs.join(F.broadcast(latest), ["topic", "_day"], "left_semi")
            .select(topic_table(F.col("topic")).alias("table_name"),
                    F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.col("key").cast("string").try_cast("bigint").alias("position"),
                    F.col("value").cast("string").alias("raw_json")))


def smallest_ids(df: DataFrame, n: int, key: str = "id", margin: float = 0.05) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: an ordered, opt-in cap.

    An ordered limit over a large table would send ``n`` rows from every input
    partition to one task. Instead a threshold is chosen with ``percentile_approx``
    slightly above the wanted fraction, only rows at or below it are kept (about
    ``n`` of them), and the exact ordered limit runs on those. If the estimate falls
    short the fraction is widened and tried again, so the result is always exact.
    """
    total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, n / total * (1 + margin) + 1.0 / total)
    while True:
        threshold = df.agg(F.percentile_approx(key, fraction, 10_000).alias("t")).first()["t"]
        candidates = df.filter(F.col(key) <= F.lit(threshold))
        if fraction >= 1.0 or candidates.count() >= n:
            return candidates.orderBy(F.col(key).asc()).limit(n)
        fraction = min(1.0, fraction * 2)


def unapplied(log: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Messages at or beyond the next offset already applied for their topic partition.

    ``applied`` has (``topic``, ``partition``, ``next_offset``), one row per topic
    partition, a table bounded by the partitions of the log, so it is broadcast.
    """
    if applied is None:
        return log
    marks = F.broadcast(applied.select("topic", "partition", "next_offset"))
    joined = log.join(marks, ["topic", "partition"], "left")
    return (joined.filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))


def merge_latest(state: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Current state after applying ``delta`` (``latest_rows`` of new messages only):
    per table and id the newest message wins and the message counts add up."""
    if state is None:
        return delta
    both = state.unionByName(delta)
    newest = F.max_by(F.struct("raw_json", *[F.col(c) for c in MESSAGE_ORDER]),
                      F.struct(*[F.col(c) for c in MESSAGE_ORDER]))
    return (both.groupBy("table_name", "id")
            .agg(newest.alias("m"), F.sum("versions").cast("bigint").alias("versions"))
            .select("table_name", "id", "m.raw_json", "m.kafka_timestamp", "m.kafka_partition",
                    "m.kafka_offset", "versions"))
