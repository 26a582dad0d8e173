"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_lake.session import run_folder


# Bytes of rows that a Python worker gets at once. Rows of text are large, and Spark's default of
# 64 MB, several times over in each worker, is more than a small executor has.
BATCH_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of at most ``BATCH_BYTES``, from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def settle(frame: DataFrame, job: str, codec: str = "snappy") -> DataFrame:
    """Write ``frame`` to a new folder under the cluster's shared folder and read it back."""
    small_batches(frame.sparkSession)
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
