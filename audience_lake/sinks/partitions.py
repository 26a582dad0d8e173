"""Text columns as partition folders, without loss.

A partition folder is named after its value, so it can't tell NULL from empty text, and a long
value makes a file name that no file system takes. Tables partitioned by free text therefore keep
the value itself in a column of the files, ``<name>_exact``; the folder has a form of bounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer values (in bytes) are cut and told apart by a hash. Escaping triples a folder name at worst.
LONGEST_NAME = 60


def folder_value(text: Column) -> Column:
    """``text`` as a folder name: itself when short, else its first 20 characters and a hash."""
    short = F.concat(F.left(text, F.lit(20)), F.lit("~"), F.md5(text.cast("binary")))
    return F.when(F.octet_length(text) > LONGEST_NAME, short).otherwise(text)


def with_folder_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ready to be written partitioned by ``columns``, with their values kept beside."""
    return df.withColumns({f"{c}_exact": F.col(c) for c in columns} | {c: folder_value(F.col(c)) for c in columns})


def with_exact_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows read from such a table, with their own values; files without them keep the folder's."""
    exact = [f"{c}_exact" for c in columns]
    return df.withColumns({c: F.coalesce(e, c) for c, e in zip(columns, exact)}).drop(*exact)


def exact_ddl(columns: list[str]) -> str:
    """Declared schema of the columns that hold the values."""
    return ", ".join(f"`{c}_exact` string" for c in columns)
