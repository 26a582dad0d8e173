"""Summaries of Silver and of load runs.

Each is a grouped aggregate; rankings are computed over the aggregated groups, whose
number is bounded by the dimension (report types, countries, device labels), never by
the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.operators.periods import status_of


def _ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def exact_sum(c: str):
    """Sum of a two-place metric as an exact decimal, so it does not depend on row order.

    Values too large for the decimal (1e24 and more) are added as doubles.
    """
    exact = F.col(c).try_cast("decimal(28,4)")
    small, large = F.sum(exact).cast("double"), F.sum(F.when(exact.isNull(), F.col(c)))
    return F.coalesce(small + large, small, large)


def partition_counts(silver: DataFrame) -> DataFrame:
    """Rows per Silver partition (``report_type``, ``date``); NULL date is its own partition."""
    return silver.groupBy("report_type", "date").agg(F.count(F.lit(1)).alias("rows"))


def rows_by_report_type(silver: DataFrame) -> DataFrame:
    """Silver rows per report type, ranked largest first (ties by name)."""
    counts = silver.groupBy("report_type").agg(F.count(F.lit(1)).alias("rows"))
    return _ranked(counts, "rows", "report_type")


def users_by_country(silver: DataFrame) -> DataFrame:
    """Sum of ``activeUsers`` per non-NULL country, ranked largest first.

    A sum of report values across report types and dates, not a distinct count.
    """
    sums = (silver.filter(F.col("country").isNotNull())
            .groupBy("country").agg(exact_sum("activeUsers").alias("active_users")))
    return _ranked(sums, "active_users", "country")


def top_countries(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most active users (rank 1 to k)."""
    return users_by_country(silver).filter(F.col("rank") <= k)


def users_by_device(silver: DataFrame) -> DataFrame:
    """Sum of ``activeUsers`` per device label, ranked largest first."""
    sums = silver.groupBy("device_category_fr").agg(exact_sum("activeUsers").alias("active_users"))
    return _ranked(sums, "active_users", "device_category_fr")


def landed_summary(spark: SparkSession, landed: list[tuple[str, int | None, str]]) -> DataFrame:
    """Load summary of the chunks a run wrote: rows, status and the run's totals on every row."""
    total, written = sum(n or 0 for _, n, _ in landed), sum(1 for _, n, _ in landed if n)
    return spark.createDataFrame([(chunk, n or 0, status, total, written) for chunk, n, status in landed],
                                 "chunk string, rows bigint, status string, total_rows bigint, written_units bigint")


def load_summary(planned: DataFrame, landed: DataFrame, unit: str) -> DataFrame:
    """Rows per planned unit with ok/empty status, plus run totals on every row.

    ``planned`` has one row per unit; ``landed`` has one row per written row with the
    unit column. ``total_rows`` sums rows; ``written_units`` counts units with rows.
    """
    counts = landed.groupBy(unit).agg(F.count(F.lit(1)).alias("rows"))
    per_unit = (planned.select(unit).join(counts, unit, "left")
                .select(unit, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
                .withColumn("status", status_of(F.col("rows"))))
    everything = Window.partitionBy()
    return per_unit.withColumns({
        "total_rows": F.sum("rows").over(everything).cast("bigint"),
        "written_units": F.count_if(F.col("rows") > 0).over(everything).cast("bigint"),
    })
