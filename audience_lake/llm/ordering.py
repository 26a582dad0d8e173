"""Positions of rows in a global order, without sorting a table or a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.llm.storage import settle


def running_totals(rows: DataFrame, within: list[str], order: list[str], weight: str = "1") -> DataFrame:
    """Add ``before``, the weights of the earlier rows of the same group, and ``total``, those of the group.

    Rows of a group (equal, not null values in ``within``) are ordered by ``order``. They are dealt to
    tasks by ranges, so a group of any size spreads over many tasks; each task sums its own rows, and
    one sum per task and group is added up in order. Rows that tie in ``order`` take places in turn.
    """
    ranged = rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    placed = settle(ranged.select(
        "*", F.expr(weight).cast("long").alias("weight_"), F.spark_partition_id().alias("part_"),
        F.monotonically_increasing_id().alias("row_")), "ordering")
    task = ["part_", *within]
    earlier = Window.partitionBy(*within).orderBy("part_")
    sums = placed.groupBy(*task).agg(F.sum("weight_").alias("sum_")).select(
        *task, (F.sum("sum_").over(earlier) - F.col("sum_")).alias("earlier_"),
        F.sum("sum_").over(Window.partitionBy(*within)).alias("total"))
    own = F.sum("weight_").over(Window.partitionBy(*task).orderBy("row_")) - F.col("weight_")
    return placed.withColumn("own_", own).join(sums, task).select(
        *rows.columns, (F.col("own_") + F.col("earlier_")).alias("before"), "total")
