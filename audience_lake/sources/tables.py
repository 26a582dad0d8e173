"""Lake table readers.

A table is a Parquet file or folder under a root, named ``<name>.parquet``. Readers
return lazy DataFrames so that Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; pass ``schema`` to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_lake(spark: SparkSession, paths: list[str], schema: StructType | str,
              fmt: str = "parquet") -> DataFrame:
    """Read one or more partitioned Parquet roots with a declared schema.

    Partition columns are typed by ``schema`` instead of being inferred (inference
    turns ``20240501`` into an integer and an all-NULL column into ``void``).
    Roots that do not exist yet are skipped; with none left the result is empty.
    """
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.schema(schema).format(fmt).load(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def list_files(spark: SparkSession, folder: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Files under ``folder`` as (``path``, ``size``, ``modification_time``).

    Listed by Spark's ``binaryFile`` source with only its metadata columns selected,
    so file contents are never read; the listing itself runs in parallel for large
    folders. ``glob`` filters file names (``pathGlobFilter``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("modification_time"))
