"""Landed responses of the reporting service.

A response holds header lists and rows of positional values. These operators name
the values by header, type the metric text, and rebuild the messages and extracts the
producers send. Everything is an ``explode`` plus array expressions, evaluated per
row on executors; a response is never gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_lake.functions.json import (
    iso_timestamp, join_members, json_quote, metric_number_json, strip_braces,
)
from audience_lake.functions.numbers import metric_text_double, metric_text_long
from audience_lake.schemas import HISTORY_DIMENSIONS, HISTORY_METRICS, LIVE_REPORTS


def response_rows(responses: DataFrame) -> DataFrame:
    """One row per element of ``rows`` with its 0-based ``row_index``; NULL or empty
    lists give none."""
    return responses.select("*", F.posexplode("rows").alias("row_index", "row")).drop("rows") \
        .withColumn("row_index", F.col("row_index").cast("int"))


def _named_values(headers: str, values: Column, all_headers: Column) -> Column:
    """(header, text) of each header, the text NULL where the value list is shorter.

    ``all_headers`` starts with ``headers``. A header that comes again later in it is left
    out, so the last value of a repeated name counts.
    """
    pairs = F.transform(F.col(headers), lambda h, i: F.struct(
        h.alias("h"), F.try_element_at(values, i + 1).alias("t")))
    return F.filter(pairs, lambda p, i: p["h"].isNotNull() & ~F.coalesce(
        F.array_contains(F.slice(all_headers, i + 2, F.size(all_headers)), p["h"]), F.lit(False)))


def decode_rows(responses: DataFrame) -> DataFrame:
    """One row per response, row and header, with the text and, for metrics, its number.

    Metric text with a '.' parses as a decimal number into ``number_double``, other text
    as a whole number into ``number_long``; failures leave both NULL.
    """
    rows = response_rows(responses)

    def cells(kind: str, headers: str, values: Column) -> Column:
        return F.transform(
            F.col(headers),
            lambda h, i: F.struct(F.lit(kind).alias("kind"), i.cast("int").alias("position"),
                                  h.alias("field"), F.try_element_at(values, i + 1).alias("text")))

    exploded = rows.select(
        "response_id", "report_type", "row_index",
        F.explode(F.concat(cells("dimension", "dimension_headers", F.col("row.dimension_values")),
                           cells("metric", "metric_headers", F.col("row.metric_values")))).alias("c"))
    is_metric = F.col("c.kind") == "metric"
    return exploded.select(
        "response_id", "report_type", "row_index", "c.kind", "c.position", "c.field", "c.text",
        F.when(is_metric, metric_text_long(F.col("c.text"))).alias("number_long"),
        F.when(is_metric, metric_text_double(F.col("c.text"))).alias("number_double"))


def report_messages(responses: DataFrame, report_types: list[str] | None = None) -> DataFrame:
    """Each live-report response row as one JSON report message.

    The object holds ``report_type``, ``timestamp`` (fetch time as zone-less UTC ISO
    text), each dimension header with its text and each metric header with a number
    typed as the live producer types it (see ``metric_number_json``).
    """
    types = report_types or list(LIVE_REPORTS)
    rows = response_rows(responses.filter(F.col("report_type").isin(*types)))
    dims = F.map_from_entries(_named_values("dimension_headers", F.col("row.dimension_values"),
                                            F.concat("dimension_headers", "metric_headers")))
    metric_members = F.transform(
        _named_values("metric_headers", F.col("row.metric_values"), F.col("metric_headers")),
        lambda p: F.concat(json_quote(p["h"]), F.lit(":"), metric_number_json(p["t"])))
    head = strip_braces(F.to_json(F.struct(F.col("report_type"),
                                           iso_timestamp(F.col("fetched_at")).alias("timestamp"))))
    value = join_members([head, strip_braces(F.to_json(dims)),
                          F.array_join(metric_members, ",")])
    return rows.select("response_id", "row_index", "report_type", value.alias("value"))


def history_extract(responses: DataFrame) -> DataFrame:
    """Rows of the latest historical response per chunk, values named by header, as text.

    ``chunk`` is ``start_date_end_date``; among responses of one chunk the latest
    ``fetched_at`` wins, ties to the greater ``response_id``. The winner per chunk is
    found with a grouped ``max_by`` (one row per chunk) and joined back.
    """
    hist = responses.filter(F.col("report_type") == "daily_history").withColumn(
        "chunk", F.concat(F.col("start_date"), F.lit("_"), F.col("end_date")))
    winners = hist.groupBy("chunk").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    chosen = hist.join(winners, ["chunk", "response_id"], "left_semi")
    rows = response_rows(chosen)

    def by_name(headers: str, values: str, name: str) -> Column:
        pos = F.array_position(F.col(headers), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col(values), pos.cast("int"))).alias(name)

    return rows.select(
        "chunk",
        *[by_name("dimension_headers", "row.dimension_values", d) for d in HISTORY_DIMENSIONS],
        *[by_name("metric_headers", "row.metric_values", m) for m in HISTORY_METRICS])
