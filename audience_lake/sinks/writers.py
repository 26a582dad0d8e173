"""Partitioned writers.

Batch writes ask for a ``rebalance`` on the partition columns first, so each output
partition is written by a few tasks of even size instead of every task writing a
small file into every partition. Period datasets (chunks, days, months) are written
with dynamic partition overwrite: a rerun replaces only the periods it produces and
leaves the others alone; a period without rows is not touched.
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession

from audience_lake.session import run_folder


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.hint("rebalance", *columns) if columns else df


def append_partitioned(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Append to a partitioned Parquet table (typed and raw Bronze)."""
    _rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(root)


def overwrite_table(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Replace a whole partitioned Parquet table (Silver)."""
    _rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(root)


def overwrite_periods(df: DataFrame, root: str, partition_by: list[str], fmt: str = "parquet",
                      attempts: int = 1, retry_wait_sec: float = 0.0) -> None:
    """Replace only the periods present in ``df``; retried whole up to ``attempts`` times.

    Dynamic overwrite makes a retry idempotent: a period is either fully rewritten or
    left as it was. JSON output is JSON Lines, NULLs written as ``null``, non-ASCII
    text kept as is; turn timestamps into ISO text first (``with_iso_timestamps``).
    """
    writer = (_rebalanced(df, partition_by).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    if fmt == "json":
        writer = writer.format("json").option("ignoreNullFields", "false")
    else:
        writer = writer.format(fmt)
    for attempt in range(1, attempts + 1):
        try:
            writer.save(root)
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(retry_wait_sec)


def delete_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job itself created in this run, such as a staged copy."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def observed(seen: Observation, *names: str) -> dict[str, int]:
    """Counts observed during a write that has finished.

    Where Spark can tell from its plan that there are no rows, it drops the observation with the rest
    of the plan; the counts are 0 then.
    """
    try:
        return {name: seen.get[name] for name in names}
    except (Py4JError, KeyError):
        return dict.fromkeys(names, 0)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back: computed once, kept if executors are lost."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
