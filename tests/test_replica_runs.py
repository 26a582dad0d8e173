"""Tables without an id, and rows deleted at the source."""

from __future__ import annotations

import datetime as dt
import json

from audience_lake.operators import replicas
from audience_lake.plans import replication
from audience_lake.schemas import KEYLESS_TABLES
from audience_lake.sources.jdbc import hash_predicates
from audience_lake.sources.message_log import MessageLog, read_log
from audience_lake.sources.tables import read_table


def test_keys_are_the_positions_of_all_rows(spark, sf001):
    sent = replication.replicate_keyless_tables(spark, sf001).collect()
    for table, topic in KEYLESS_TABLES.items():
        rows = read_table(spark, sf001, table).collect()
        own = [row for row in sent if row.topic == topic]
        assert sorted(int(row.key) for row in own) == list(range(len(rows)))

        def text(value):
            return value.isoformat() if isinstance(value, dt.datetime) else value

        assert sorted(json.dumps(json.loads(row.value), sort_keys=True) for row in own) == \
            sorted(json.dumps({name: text(value) for name, value in row.asDict().items()}, sort_keys=True) for row in rows)


def test_positions_over_many_and_empty_tasks(spark):
    rows = spark.range(0, 1000, 1, 37).filter("id % 100 > 50 or id < 300").withColumnRenamed("id", "n")
    found = replicas.publish_positions(rows, "t").collect()
    assert sorted(int(row.key) for row in found) == list(range(rows.count()))
    assert {json.loads(row.value)["n"] for row in found} == {row.n for row in rows.collect()}


def test_a_failing_or_empty_table_does_not_stop_the_rest(spark, sf001, scratch):
    tables = {"user_fav": read_table(spark, sf001, "user_fav").filter("false"), "user_like": read_table(spark, sf001, "user_like"),
              "category_category": read_table(spark, sf001, "category_category").selectExpr("raise_error('made up for the test') AS parent_id")}
    run = {row.table_name: row.status for row in replication.run_replication(spark, tables, MessageLog.parquet(scratch + "/log")).collect()}
    assert run == {"user_fav": "empty", "user_like": "ok", "category_category": "failed"}


def log_of(spark, snapshots: dict[int, list]):
    """A made-up log of one topic with a full snapshot on each day of January."""
    rows = [(str(key).encode(), b"{}", "ops.users", 0, 100 * day + i, dt.datetime(2026, 1, day), 0)
            for day, keys in snapshots.items() for i, key in enumerate(keys)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_deleted_rows_leave_the_current_state(spark, scratch):
    # 2 leaves for good, 3 leaves and comes back, 4 only ever was in the second snapshot.
    log = log_of(spark, {1: [1, 2, 3, "x"], 5: [1, 1, 4], 9: [1, 3]})
    found = {(row.id, row.last_seen.day, row.missing_since.day) for row in replicas.deleted_rows(log).collect()}
    assert found == {(2, 1, 5), (4, 5, 9)}
    replication.merge_current_state(spark, log, scratch)
    assert replication.remove_deleted_rows(spark, log, scratch) == 2
    assert replication.remove_deleted_rows(spark, log, scratch) == 0
    assert {row.id for row in replication.merge_current_state(spark, log, scratch).collect()} == {1, 3}
    # A row that comes back later is taken in again.
    more = log_of(spark, {1: [1, 2, 3, "x"], 5: [1, 1, 4], 9: [1, 3], 12: [1, 2]})
    assert {row.id for row in replication.merge_current_state(spark, more, scratch).collect()} == {1, 2, 3}
    assert replication.remove_deleted_rows(spark, more, scratch) == 1


def test_hash_predicates_cover_every_row_once(spark, sf001):
    # No database is used: the conditions are plain SQL, shown on a Spark table.
    rows = read_table(spark, sf001, "user_like")
    for hash_sql in ("hash(user_id, content_id, value, created_at)", "CASE WHEN value > 0 THEN -user_id END"):
        parts = [rows.where(predicate).count() for predicate in hash_predicates(hash_sql, 5)]
        assert sum(parts) == rows.count() and min(parts) > 0
        assert rows.where(" AND ".join(f"NOT ({p})" for p in hash_predicates(hash_sql, 5))).isEmpty()


def test_log_reads_back(spark, sf001, scratch):
    sink = MessageLog.parquet(scratch + "/log")
    for _ in range(2):
        replication.run_replication(spark, {"user_like": read_table(spark, sf001, "user_like")}, sink)
    assert read_log(spark, sink).count() == 2 * read_table(spark, sf001, "user_like").count()
