"""Bronze to Silver: clean, deduplicate, enrich.

Cleaning and enrichment are projections. Deduplication keeps the newest message per
grain with a grouped ``max_by``, which Spark pre-aggregates on the map side: a hot
grain (one report row republished in every snapshot) collapses to one row per task
before the shuffle instead of gathering in one task. Because the kept row holds
strings, Spark plans it as a sort-based aggregate on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_lake.functions.calendar import calendar_parts
from audience_lake.functions.numbers import decimal_text, metric_double
from audience_lake.functions.text import lower_trim, null_if_in
from audience_lake.schemas import (
    CALENDAR_COLUMNS, LINEAGE_COLUMNS, MESSAGE_ORDER, SILVER_COLUMNS, SILVER_DEDUP_KEYS, SILVER_HISTORY_KEYS,
    SILVER_METRICS, SILVER_WIDE_DEDUP_KEYS, WIDE_PAYLOAD,
)

# Placeholder values that mean "no value", per column, after normalisation.
PAGE_PATH_PLACEHOLDERS = ["(not set)", "", "(none)"]
PLACE_PLACEHOLDERS = ["(not set)", ""]

# Rounding of the seven Silver metrics (decimal places).
METRIC_PLACES = {"sessions": 2, "screenPageViews": 2, "activeUsers": 2, "newUsers": 2,
                 "bounceRate": 4, "averageSessionDuration": 2, "eventCount": 2}

# Display labels of device categories; anything else, NULL included, is "Autre".
DEVICE_LABELS = {"mobile": "Mobile", "desktop": "Desktop", "tablet": "Tablette"}
OTHER_DEVICE_LABEL = "Autre"


def require_report_type(df: DataFrame) -> DataFrame:
    """Drop rows without a report type."""
    return df.filter(F.col("report_type").isNotNull())


def normalize_text(df: DataFrame) -> DataFrame:
    """Lower-case and trim ``report_type``, ``source``, ``deviceCategory``, ``eventName``;
    trim ``country`` and ``city``. ``pagePath``, ``pageTitle``, ``medium`` and ``date``
    are left as they are."""
    return df.withColumns({
        "report_type": lower_trim(F.col("report_type")),
        "source": lower_trim(F.col("source")),
        "deviceCategory": lower_trim(F.col("deviceCategory")),
        "eventName": lower_trim(F.col("eventName")),
        "country": F.trim(F.col("country")),
        "city": F.trim(F.col("city")),
    })


def null_placeholders(df: DataFrame) -> DataFrame:
    """Placeholders become NULL: '(not set)', '' and '(none)' in ``pagePath``;
    '(not set)' and '' in ``country``, ``city`` and ``eventName``. Runs after
    ``normalize_text``, so ' (NOT SET) ' in ``eventName`` is caught too."""
    return df.withColumns({
        "pagePath": null_if_in(F.col("pagePath"), PAGE_PATH_PLACEHOLDERS),
        "country": null_if_in(F.col("country"), PLACE_PLACEHOLDERS),
        "city": null_if_in(F.col("city"), PLACE_PLACEHOLDERS),
        "eventName": null_if_in(F.col("eventName"), PLACE_PLACEHOLDERS),
    })


def fill_and_round(df: DataFrame, extra_unrounded: list[str] | None = None) -> DataFrame:
    """The seven metrics as doubles, NULL as 0.0, rounded half up (bounceRate to 4
    places, the others to 2). ``extra_unrounded`` metrics become doubles with NULL as
    0.0 and are not rounded."""
    cols = {name: metric_double(F.col(name), places) for name, places in METRIC_PLACES.items()}
    for name in extra_unrounded or []:
        cols[name] = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return df.withColumns(cols)


def clean(df: DataFrame, extra_unrounded: list[str] | None = None) -> DataFrame:
    """The Silver cleaning steps in order: filter, normalise, placeholders, metrics."""
    return fill_and_round(null_placeholders(normalize_text(require_report_type(df))),
                          extra_unrounded)


def device_label(device: Column) -> Column:
    """Display label of a cleaned device category (``DEVICE_LABELS``, else ``Autre``)."""
    out = F.when(F.lit(False), F.lit(None))
    for raw, label in DEVICE_LABELS.items():
        out = out.when(device == raw, F.lit(label))
    return out.otherwise(F.lit(OTHER_DEVICE_LABEL))


def enrich(df: DataFrame, transformed_at: Column | None = None) -> DataFrame:
    """Add ``transformed_at``, ``device_category_fr``, ``is_new_user``,
    ``bounce_rate_pct`` and ``avg_session_duration_min`` (from rounded metrics)."""
    return df.withColumns({
        "transformed_at": transformed_at if transformed_at is not None else F.current_timestamp(),
        "device_category_fr": device_label(F.col("deviceCategory")),
        "is_new_user": F.coalesce(F.col("newUsers") > 0, F.lit(False)),
        "bounce_rate_pct": F.round(F.col("bounceRate") * 100, 2),
        "avg_session_duration_min": F.round(F.col("averageSessionDuration") / 60, 2),
    })


def keep_newest(df: DataFrame, keys: list[str], order: list[str] = MESSAGE_ORDER) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the row greatest in ``order``.

    A grouped ``max_by``, so it combines on the map side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(winner.alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
            .select(*df.columns))


def dedup_counts(cleaned: DataFrame, keys: list[str] = SILVER_DEDUP_KEYS) -> DataFrame:
    """Rows before and after deduplication and how many it removes, in one pass."""
    return (cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
            .select(F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                    F.col("rows_after").cast("bigint").alias("rows_after"),
                    (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after"))
                    .cast("bigint").alias("rows_removed")))


def silver(bronze: DataFrame, keys: list[str] = SILVER_DEDUP_KEYS,
           transformed_at: Column | None = None) -> DataFrame:
    """Typed Bronze (narrow) to Silver: clean, keep the newest row per grain, enrich."""
    return enrich(keep_newest(clean(bronze), keys), transformed_at).select(*SILVER_COLUMNS)


def silver_wide(bronze_wide: DataFrame, keys: list[str],
                transformed_at: Column | None = None) -> DataFrame:
    """Wide typed Bronze to Silver, keeping every emitted dimension and metric."""
    extra = ["engagedSessions", "scrolledUsers", "eventCountPerUser", "userEngagementDuration"]
    out = enrich(keep_newest(clean(bronze_wide, extra), keys), transformed_at)
    kept = [c for c in bronze_wide.columns if c not in CALENDAR_COLUMNS]
    return out.select(*kept, "transformed_at", "device_category_fr",
                      "is_new_user", "bounce_rate_pct", "avg_session_duration_min")


# Metrics of wide Silver that are not rounded.
WIDE_METRICS = ["engagedSessions", "scrolledUsers", "eventCountPerUser", "userEngagementDuration"]


def silver_history_wide(history: DataFrame, transformed_at: Column | None = None) -> DataFrame:
    """Historical report to wide Silver rows, in the columns and grain of the live ones.

    ``sessionSource`` and ``sessionMedium`` stay as given; fields that history lacks are NULL, metrics
    it lacks 0.0. Among rows that clean to one grain the choice is that of ``silver_history``.
    """
    now = transformed_at if transformed_at is not None else F.current_timestamp()
    lacking = {name: F.lit(None).cast("double" if name in WIDE_METRICS else "string")
               for name in ["timestamp", "operatingSystem", "browser", "_corrupt_record", *WIDE_METRICS]}
    bronze = history_bronze(history, now).withColumns(lacking | {"sessionSource": F.col("source"), "sessionMedium": F.col("medium")})
    kept = keep_newest(clean(bronze, WIDE_METRICS), SILVER_WIDE_DEDUP_KEYS, order=["_raw"])
    return enrich(kept, now).select(
        *LINEAGE_COLUMNS, *[name for name, _ in WIDE_PAYLOAD], "_corrupt_record", "transformed_at", "device_category_fr",
        "is_new_user", "bounce_rate_pct", "avg_session_duration_min")


def history_bronze(history: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The landed historical report in the typed Bronze layout, report type ``daily_history``.

    Metric text is read as a decimal number; dimensions come as given; ``source`` and
    ``medium`` come from ``sessionSource`` and ``sessionMedium``. Lineage columns
    other than ``ingested_at`` are NULL. The raw dimension texts ride along in
    ``_raw`` to order rows that collide after cleaning.
    """
    ingested = ingested_at if ingested_at is not None else F.current_timestamp()
    null = F.lit(None)
    metrics = {m: decimal_text(F.col(m)) for m in SILVER_METRICS}
    return history.select(
        null.cast("string").alias("kafka_key"), null.cast("timestamp").alias("kafka_timestamp"),
        null.cast("int").alias("kafka_partition"), null.cast("bigint").alias("kafka_offset"),
        ingested.alias("ingested_at"),
        F.lit("daily_history").alias("report_type"),
        F.col("date"), F.col("pagePath"), null.cast("string").alias("pageTitle"),
        metrics["sessions"].alias("sessions"),
        metrics["screenPageViews"].alias("screenPageViews"),
        metrics["activeUsers"].alias("activeUsers"),
        metrics["newUsers"].alias("newUsers"),
        metrics["bounceRate"].alias("bounceRate"),
        metrics["averageSessionDuration"].alias("averageSessionDuration"),
        F.col("country"), null.cast("string").alias("city"), F.col("deviceCategory"),
        null.cast("string").alias("eventName"), metrics["eventCount"].alias("eventCount"),
        F.col("sessionSource").alias("source"), F.col("sessionMedium").alias("medium"),
        *calendar_parts(ingested),
        F.struct(F.col("pagePath").alias("p"), F.col("sessionSource").alias("s"),
                 F.col("country").alias("c"), F.col("deviceCategory").alias("d")).alias("_raw"),
    )


def silver_history(history: DataFrame, transformed_at: Column | None = None,
                   ingested_at: Column | None = None) -> DataFrame:
    """Historical report to Silver rows with the same cleaning and enrichment as live rows.

    One row per ``SILVER_HISTORY_KEYS`` after cleaning; exact repeats collapse, and
    among differing rows the greatest raw pagePath, sessionSource, country,
    deviceCategory text wins.
    """
    now = F.current_timestamp()
    bronze = history_bronze(history, ingested_at if ingested_at is not None else now)
    kept = keep_newest(clean(bronze), SILVER_HISTORY_KEYS, order=["_raw"])
    return enrich(kept, transformed_at if transformed_at is not None else now).select(*SILVER_COLUMNS)
