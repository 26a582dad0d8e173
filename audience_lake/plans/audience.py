"""Audience of the video platform and the web site: concurrent viewings, programmes, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_lake.operators import audience
from audience_lake.sources.tables import read_table


def peak_concurrent_viewings(spark: SparkSession, root: str) -> DataFrame:
    """Per day the most viewings running at the same moment, and when, to size the platform."""
    return audience.peak_concurrency(read_table(spark, root, "watchings"))


def program_audience_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly viewings, viewers and hours of each programme, ranked by watch time."""
    return audience.monthly_program_audience(*(read_table(spark, root, table) for table in ("watchings", "contents", "programs")))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions built from hits: who came from where, landed and left on which page."""
    return audience.sessions(read_table(spark, root, "hits"))
