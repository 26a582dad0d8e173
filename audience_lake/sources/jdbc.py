"""Partitioned JDBC snapshots of operational tables.

The table is split into ``num_partitions`` parts that executors read in parallel; ``num_partitions``
also caps the connections opened on the source. Tables with an id are split into its ranges, others by
a hash of their columns. Range filters applied to the result (such as ``operators.periods.in_range`` on
``created_at``) are pushed into the SQL sent to the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hash_predicates(hash_sql: str, num_partitions: int) -> list[str]:
    """SQL conditions that together hold for every row exactly once.

    ``hash_sql`` is a whole-number expression in the source's dialect, such as
    ``hashtext(t::text)``; it may be negative or NULL.
    """
    first = f"MOD({hash_sql}, {num_partitions}) = 0 OR ({hash_sql}) IS NULL"
    # The remainder of a negative number is negative.
    return [first] + [f"MOD({hash_sql}, {num_partitions}) IN ({i}, {i - num_partitions})" for i in range(1, num_partitions)]


def keyless_snapshot(spark: SparkSession, url: str, table: str, hash_sql: str, num_partitions: int = 8,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read every column of a table without an id, each part by one of ``hash_predicates``."""
    return spark.read.jdbc(url, table, predicates=hash_predicates(hash_sql, num_partitions), properties=dict(properties or {}))


def table_snapshot(spark: SparkSession, url: str, table: str, partition_column: str = "id",
                   num_partitions: int = 8, properties: dict[str, str] | None = None,
                   where: str | None = None) -> DataFrame:
    """Read every column of ``table``; bounds of ``partition_column`` are looked up first."""
    props = dict(properties or {})
    source = f"(SELECT * FROM {table}{' WHERE ' + where if where else ''}) t"
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({partition_column}) lo, MAX({partition_column}) hi "
                               f"FROM {table}{' WHERE ' + where if where else ''}")
              .load().first())
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    reader = spark.read.format("jdbc").options(url=url, dbtable=source, **props)
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lo)).option("upperBound", str(hi))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
