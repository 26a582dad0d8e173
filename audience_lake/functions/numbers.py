"""Numeric coercion and rounding of report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience_lake.functions.json import decimal_double


def metric_double(c: Column, places: int) -> Column:
    """A metric as a double, NULL read as 0.0, rounded half up to ``places``.

    Spark's ``round`` on a double rounds the shortest decimal form half up, so
    1.005 rounds to 1.01.
    """
    return F.round(F.coalesce(c.cast("double"), F.lit(0.0)), places)


def decimal_text(c: Column) -> Column:
    """Text read as a decimal number ('12', '0.45', '1e-05', '3.0'); NULL for other text."""
    return decimal_double(c)


def metric_text_long(c: Column) -> Column:
    """Metric text without a '.' read as a whole number; NULL when it does not parse."""
    return F.when(~F.contains(c, F.lit(".")), c.try_cast("bigint"))


def metric_text_double(c: Column) -> Column:
    """Metric text with a '.' read as a decimal number; NULL when it does not parse."""
    return F.when(F.contains(c, F.lit(".")), decimal_double(c))
