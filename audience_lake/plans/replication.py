"""Replication jobs: publish operational tables, rebuild their current state."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.operators import replicas
from audience_lake.operators.periods import status_of
from audience_lake.plans.bronze import table_log
from audience_lake.schemas import KEYLESS_TABLES, REPLICATED_TABLES, TABLE_TOPICS
from audience_lake.sinks.messages import write_messages
from audience_lake.sinks.writers import observed, overwrite_periods, written
from audience_lake.sources.message_log import MessageLog, read_log
from audience_lake.session import run_folder
from audience_lake.sources.tables import read_lake, read_table, table_path

log = logging.getLogger(__name__)

# Declared schemas of the typed current-state tables, read from the replicated JSON.
WATCHINGS_FIELDS = [
    ("user_id", "bigint"), ("profile_id", "bigint"), ("content_id", "bigint"),
    ("started_at", "timestamp"), ("ended_at", "timestamp"), ("duration_watched", "bigint"),
    ("progress", "double"), ("device", "string"), ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
]
USERS_FIELDS = [
    ("email", "string"), ("display_name", "string"), ("country", "string"),
    ("birth_date", "date"), ("is_active", "boolean"), ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
]
USER_SUBSCRIPTIONS_FIELDS = [
    ("user_id", "bigint"), ("subscription_id", "bigint"), ("status", "string"),
    ("start_date", "date"), ("end_date", "date"), ("amount", "decimal(10,2)"),
    ("created_at", "timestamp"),
]

# Default opt-in cap of the capped snapshot (rows per table).
SNAPSHOT_CAP = 50_000


def table_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the replicated tables as a keyed JSON message on its table's topic."""
    out = None
    for table, topic in REPLICATED_TABLES.items():
        msgs = replicas.publish_rows(read_table(spark, root, table), topic)
        out = msgs if out is None else out.unionByName(msgs)
    return out


def replicate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish every row of the operational tables as keyed JSON messages."""
    return table_messages(spark, root)


def run_replication(spark: SparkSession, tables: dict[str, DataFrame], sink: MessageLog) -> DataFrame:
    """Send each table's rows to its topic; a failing table does not stop the rest.

    ``tables`` maps table name to its (possibly JDBC-partitioned) DataFrame. Returns
    rows sent and ok/empty status per table (status ``failed`` and NULL rows for a
    table that could not be sent).
    """
    results = []
    for table, df in tables.items():
        try:
            sent = Observation(f"replicated_{table}")
            topic = KEYLESS_TABLES.get(table) or TOPIC_OF_TABLE.get(table, f"ops.{table}")
            msgs = replicas.publish_rows(df, topic) if "id" in df.columns else replicas.publish_positions(df, topic)
            write_messages(msgs.observe(sent, F.count(F.lit(1)).alias("rows")), sink)
            n = observed(sent, "rows")["rows"]
            results.append((table, n, "ok" if n > 0 else "empty"))
        except Exception as err:
            log.error("table %s not replicated: %s", table, err)
            results.append((table, None, "failed"))
    return spark.createDataFrame(results, "table_name string, rows bigint, status string")


def replicate_keyless_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish every row of the operational tables without an id, keyed by its position; read the log back."""
    sink = MessageLog.parquet(f"{run_folder(spark, 'keyless')}/log")
    run = run_replication(spark, {table: read_table(spark, root, table) for table in KEYLESS_TABLES}, sink)
    failed = [row.table_name for row in run.collect() if row.status == "failed"]
    if failed:
        raise RuntimeError(f"not published: {', '.join(failed)}; the other tables are in {sink.path}")
    return read_log(spark, sink).select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replica_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Rows deleted at the source, found by comparing full snapshots of the replicated tables."""
    return replicas.deleted_rows(read_log(spark, MessageLog.parquet(table_path(root, "purge_log"))))


def latest_replica_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest message per replicated table and row id, as an upsert target."""
    return replicas.latest_rows(read_log(spark, table_log(root)))


def current_replica_watchings(spark: SparkSession, root: str) -> DataFrame:
    """Typed current state of the replicated watchings table."""
    latest = replicas.latest_rows(read_log(spark, table_log(root), topics=["ops.watchings"]))
    return replicas.typed_current_state(latest, "watchings", WATCHINGS_FIELDS)


def current_replica_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed current state of the replicated users table."""
    latest = replicas.latest_rows(read_log(spark, table_log(root), topics=["ops.users"]))
    return replicas.typed_current_state(latest, "users", USERS_FIELDS)


def current_replica_user_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Typed current state of the replicated plan purchases."""
    latest = replicas.latest_rows(
        read_log(spark, table_log(root), topics=["ops.user-subscriptions"]))
    return replicas.typed_current_state(latest, "user_subscriptions", USER_SUBSCRIPTIONS_FIELDS)


def latest_snapshot_keyless(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the tables without an id, from their newest snapshot."""
    return replicas.newest_snapshot(read_log(spark, table_log(root)))


def replica_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the id-keyed replicated tables."""
    return replicas.changes(read_log(spark, table_log(root)))


def capped_table_snapshot(spark: SparkSession, root: str, n: int = SNAPSHOT_CAP) -> DataFrame:
    """The ``n`` smallest ids of each operational table (an opt-in, ordered cap)."""
    out = None
    for table in REPLICATED_TABLES:
        kept = replicas.smallest_ids(read_table(spark, root, table).select("id"), n)
        kept = kept.select(F.lit(table).alias("table_name"), "id")
        out = kept if out is None else out.unionByName(kept)
    return out


def replication_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows one replication run publishes per table, with status and the run total."""
    out = None
    for table in REPLICATED_TABLES:
        counts = read_table(spark, root, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows")
        out = counts if out is None else out.unionByName(counts)
    return (out.withColumn("status", status_of(F.col("rows")))
            .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()).cast("bigint")))


# Topic of each of the replicated tables, as the consumers know them.
TOPIC_OF_TABLE = {table: topic for topic, table in TABLE_TOPICS.items()}

STATE_DDL = ("table_name string, id bigint, raw_json string, kafka_timestamp timestamp, "
             "kafka_partition int, kafka_offset bigint, versions bigint")
APPLIED_DDL = "topic string, partition int, next_offset bigint"


def _latest_version(spark: SparkSession, state_root: str) -> int | None:
    """Newest version of the state table that finished writing (has its marker)."""
    try:
        marks = (spark.read.option("basePath", state_root)
                 .text(f"{state_root}/version=*/committed"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return marks.agg(F.max("version")).first()[0]


def merge_current_state(spark: SparkSession, log: DataFrame, state_root: str) -> DataFrame:
    """Upsert the id-keyed replication messages of ``log`` into the current-state table.

    The table lives under ``<state_root>/version=<n>`` with the offsets it has applied;
    each merge reads the newest complete version, applies only messages beyond those
    offsets, and writes version n+1 (a table cannot be overwritten while it is read).
    A rerun over the same log therefore changes nothing, and a run that dies before
    its ``committed`` marker is written is ignored by the next one. Returns the new state.
    """
    current = _latest_version(spark, state_root)
    state = applied = None
    if current is not None:
        base = f"{state_root}/version={current}"
        state = read_lake(spark, [f"{base}/state"], STATE_DDL)
        applied = read_lake(spark, [f"{base}/applied"], APPLIED_DDL)
    fresh = replicas.unapplied(log.filter(F.col("topic").isin(*replicas.ID_KEYED_TOPICS)), applied)
    # The end of each partition is fixed first: messages that arrive during the merge wait for the next.
    marks = spark.createDataFrame(next_offsets_of(fresh).collect(), APPLIED_DDL)
    fresh = fresh.join(F.broadcast(marks), ["topic", "partition"]).filter("offset < next_offset").drop("next_offset")
    merged = replicas.merge_latest(state, replicas.latest_rows(fresh))
    if applied is not None:
        marks = (applied.unionByName(marks).groupBy("topic", "partition")
                 .agg(F.max("next_offset").alias("next_offset")))
    return _write_version(spark, state_root, (current or 0) + 1, merged, marks)


def _write_version(spark: SparkSession, state_root: str, version: int, state: DataFrame, marks: DataFrame) -> DataFrame:
    target = f"{state_root}/version={version}"
    state.write.mode("overwrite").parquet(f"{target}/state")
    marks.coalesce(1).write.mode("overwrite").parquet(f"{target}/applied")
    spark.createDataFrame([("done",)], "marker string").coalesce(1).write.mode("overwrite") \
        .text(f"{target}/committed")
    return read_lake(spark, [f"{target}/state"], STATE_DDL)


def remove_deleted_rows(spark: SparkSession, log: DataFrame, state_root: str) -> int:
    """Remove rows deleted at the source from the merged current-state table; returns how many.

    Run it after ``merge_current_state`` over the same log. With nothing left to remove no new version
    is written, so a rerun changes nothing.
    """
    current = _latest_version(spark, state_root)
    if current is None:
        return 0
    base = f"{state_root}/version={current}"
    state = read_lake(spark, [f"{base}/state"], STATE_DDL)
    gone = written(state.join(replicas.deleted_rows(log), ["table_name", "id"], "left_semi").select("table_name", "id"), "deletes")
    removed = gone.count()
    if removed:
        _write_version(spark, state_root, current + 1, state.join(gone, ["table_name", "id"], "left_anti"),
                       read_lake(spark, [f"{base}/applied"], APPLIED_DDL))
    return removed


def next_offsets_of(log: DataFrame) -> DataFrame:
    """Next offset per topic partition of ``log`` (largest plus one)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def replace_keyless_snapshots(spark: SparkSession, log: DataFrame, out_root: str) -> None:
    """Replace each keyless table under ``out_root`` with its newest snapshot.

    Partitioned by ``table_name`` with dynamic overwrite: a table whose topic has no
    messages keeps its last snapshot.
    """
    overwrite_periods(replicas.newest_snapshot(log), out_root, ["table_name"])


TYPED_REPLICAS = {"watchings": WATCHINGS_FIELDS, "users": USERS_FIELDS,
                  "user_subscriptions": USER_SUBSCRIPTIONS_FIELDS}


def write_typed_replicas(spark: SparkSession, state_root: str, out_root: str) -> dict[str, int]:
    """Write the typed current-state tables from the newest merged state version.

    Each table is overwritten under ``<out_root>/<table>``; returns rows per table.
    """
    current = _latest_version(spark, state_root)
    if current is None:
        return {}
    state = read_lake(spark, [f"{state_root}/version={current}/state"], STATE_DDL)
    rows = {}
    for table, fields in TYPED_REPLICAS.items():
        counted = Observation(f"typed_{table}")
        typed = replicas.typed_current_state(state, table, fields)
        typed.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
            .parquet(f"{out_root}/{table}")
        rows[table] = observed(counted, "rows")["rows"]
    return rows
