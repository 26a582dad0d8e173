"""Text cleaning for report dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_trim(c: Column) -> Column:
    """Lower-case and strip surrounding spaces (spaces only, as SQL ``trim`` does)."""
    return F.trim(F.lower(c))


def null_if_in(c: Column, tokens: list[str]) -> Column:
    """NULL when the value is one of ``tokens`` (exact match), otherwise the value."""
    return F.when(~c.isin(*tokens) | c.isNull(), c)
