"""Joining large text tables with id lists without shuffling the texts that have no partner.

The ids' hashes are reduced to at most ``SLOTS`` numbers. That list has a fixed bound whatever the
data, so it is broadcast, and rows outside it need no join. The rest are joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def _slots(ids: DataFrame, key: str) -> DataFrame:
    return F.broadcast(ids.select(_slot(key).alias("_slot")).distinct())


def likely_in(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``ids``; only rows that are surely not are dropped."""
    return rows.withColumn("_slot", _slot(key)).join(_slots(ids, key), "_slot", "left_semi").drop("_slot")


def surely_not_in(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows that ``likely_in`` drops."""
    return rows.withColumn("_slot", _slot(key)).join(_slots(ids, key), "_slot", "left_anti").drop("_slot")


def leave_out(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``ids``; rows with a null key stay."""
    return surely_not_in(rows, ids, key).unionAll(
        likely_in(rows, ids, key).join(ids.select(key), key, "left_anti").select(rows.columns))
