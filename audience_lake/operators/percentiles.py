"""Exact percentiles of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Values are narrowed down by their upper bits first, so no step orders more than 2**20 buckets of a
# group that spans less than 2**60.
WIDTHS = (1 << 40, 1 << 20, 1)


def exact_percentile(values: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """Per group the smallest whole-number ``value`` that at least ``percent`` % of its rows don't exceed.

    ``values`` is read once per width, so pass counts or a written table; it may carry a count of equal
    rows in ``n``. Keys and values must not be null. No group is gathered in one task: rows are counted
    per bucket, the bucket that holds the wanted rank is chosen, and only its rows are looked at again.
    """
    rest = values if "n" in values.columns else values.withColumn("n", F.lit(1))
    sizes = rest.groupBy(*keys).agg(F.sum("n").alias("rank"))
    wanted = sizes.withColumn("rank", F.expr(f"(rank * {percent} + 99) div 100"))
    for width in WIDTHS:
        rest = rest.withColumn("bucket", F.floor(F.col(value) / F.lit(width).cast("decimal(20,0)")).cast("bigint"))
        counts = rest.groupBy(*keys, "bucket").agg(F.sum("n").alias("rows"))
        until = F.sum("rows").over(Window.partitionBy(*keys).orderBy("bucket"))
        chosen = (counts.withColumn("until", until).join(wanted, keys)
                  .filter("until >= rank AND until - rows < rank")
                  .select(*keys, "bucket", (F.col("rank") - F.col("until") + F.col("rows")).alias("rank")))
        rest = rest.join(chosen.drop("rank"), [*keys, "bucket"], "left_semi").drop("bucket")
        wanted = chosen.drop("bucket")
    return chosen.select(*keys, F.col("bucket").alias(value))
