"""Schemas and presets shared by the sources, operators and jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# Message-log layout: the columns of Spark's Kafka source. A Parquet log uses the same.
MESSAGE_LOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Lineage columns every Bronze row carries, in output order.
LINEAGE_COLUMNS = ["kafka_key", "kafka_timestamp", "kafka_partition", "kafka_offset", "ingested_at"]
CALENDAR_COLUMNS = ["year", "month", "day"]

# Report payload fields kept by typed Bronze ("narrow" preset), name and SQL type, in
# the order of the Bronze table.
NARROW_PAYLOAD = [
    ("report_type", "string"), ("date", "string"), ("pagePath", "string"),
    ("pageTitle", "string"), ("sessions", "bigint"), ("screenPageViews", "bigint"),
    ("activeUsers", "bigint"), ("newUsers", "bigint"), ("bounceRate", "double"),
    ("averageSessionDuration", "double"), ("country", "string"), ("city", "string"),
    ("deviceCategory", "string"), ("eventName", "string"), ("eventCount", "bigint"),
    ("source", "string"), ("medium", "string"),
]

# Every field the report producers emit ("wide" preset), in the order of the wide
# Bronze table. ``_corrupt_record`` follows these columns.
WIDE_PAYLOAD = [
    ("report_type", "string"), ("timestamp", "string"), ("date", "string"),
    ("pagePath", "string"), ("pageTitle", "string"), ("sessionSource", "string"),
    ("sessionMedium", "string"), ("operatingSystem", "string"), ("browser", "string"),
    ("country", "string"), ("city", "string"), ("deviceCategory", "string"),
    ("eventName", "string"), ("source", "string"), ("medium", "string"),
    ("sessions", "bigint"), ("screenPageViews", "bigint"), ("activeUsers", "bigint"),
    ("newUsers", "bigint"), ("eventCount", "bigint"), ("engagedSessions", "bigint"),
    ("scrolledUsers", "bigint"), ("bounceRate", "double"), ("averageSessionDuration", "double"),
    ("eventCountPerUser", "double"), ("userEngagementDuration", "double"),
]

# Replication topics and the Bronze table each one lands in.
TABLE_TOPICS = {
    "ops.watchings": "watchings",
    "ops.users": "users",
    "ops.profiles": "profiles",
    "ops.contents": "contents",
    "ops.subscriptions": "subscriptions",
    "ops.user-subscriptions": "user_subscriptions",
    "ops.programs": "programs",
    "ops.categories": "categories",
    "ops.user-fav": "user_fav",
    "ops.user-like": "user_like",
}

# Topics whose message key is the source row's position in its snapshot, not an id.
KEYLESS_TOPICS = ["ops.categories", "ops.user-fav", "ops.user-like"]

# Operational tables that the replication job publishes, with their topics.
REPLICATED_TABLES = {
    "watchings": "ops.watchings",
    "users": "ops.users",
    "user_subscriptions": "ops.user-subscriptions",
    "contents": "ops.contents",
    "programs": "ops.programs",
}

# Operational tables without an id, with their topics; a message's key is the row's position.
KEYLESS_TABLES = {
    "category_category": "ops.categories",
    "user_fav": "ops.user-fav",
    "user_like": "ops.user-like",
}

# Topic of the live report messages.
REPORT_TOPIC = "web.reports"

# The five live reports: dimensions and metrics of each, as the live producer requests them.
LIVE_REPORTS = {
    "page_views": (["pagePath", "pageTitle"],
                   ["screenPageViews", "activeUsers", "averageSessionDuration"]),
    "user_traffic": (["sessionSource", "sessionMedium"],
                     ["sessions", "newUsers", "bounceRate"]),
    "device_info": (["deviceCategory", "operatingSystem", "browser"],
                    ["activeUsers", "sessions"]),
    "events": (["eventName"], ["eventCount", "eventCountPerUser"]),
    "content_engagement": (["pagePath"],
                           ["userEngagementDuration", "engagedSessions", "scrolledUsers"]),
}

# The historical daily report: dimensions and metrics of the backfill extract.
HISTORY_DIMENSIONS = ["date", "pagePath", "deviceCategory", "country", "sessionSource",
                      "sessionMedium"]
HISTORY_METRICS = ["sessions", "activeUsers", "newUsers", "screenPageViews", "bounceRate",
                   "averageSessionDuration", "eventCount"]

# Silver table: typed Bronze with the seven report metrics as doubles, plus enrichment.
SILVER_METRICS = ["sessions", "screenPageViews", "activeUsers", "newUsers", "bounceRate",
                  "averageSessionDuration", "eventCount"]
SILVER_COLUMNS = (
    LINEAGE_COLUMNS
    + [name for name, _ in NARROW_PAYLOAD]
    + CALENDAR_COLUMNS
    + ["transformed_at", "device_category_fr", "is_new_user", "bounce_rate_pct",
       "avg_session_duration_min"]
)

# Deduplication grain of Silver: report type, date and five dimensions (seven columns).
SILVER_DEDUP_KEYS = ["report_type", "date", "pagePath", "country", "city", "deviceCategory",
                     "eventName"]
# Full grain of the wide Silver table: report type plus every dimension.
SILVER_WIDE_DEDUP_KEYS = ["report_type", "date", "pagePath", "pageTitle", "country", "city",
                          "deviceCategory", "eventName", "source", "medium", "operatingSystem",
                          "browser"]
# Grain of the historical report once it is in Silver.
SILVER_HISTORY_KEYS = ["report_type", "date", "pagePath", "deviceCategory", "country",
                       "source", "medium"]

# Newest-first order of messages: broker time, then partition, then offset.
MESSAGE_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``a string, b bigint`` for ``from_json``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


LINEAGE_DDL = ("kafka_key string, kafka_timestamp timestamp, kafka_partition int, "
               "kafka_offset bigint, ingested_at timestamp")
CALENDAR_DDL = "year int, month int, day int"


def typed_bronze_ddl(wide: bool = False) -> str:
    """Declared schema of typed Bronze (narrow, or wide with ``_corrupt_record``)."""
    payload = ddl(WIDE_PAYLOAD if wide else NARROW_PAYLOAD)
    corrupt = ", `_corrupt_record` string" if wide else ""
    return f"{LINEAGE_DDL}, {payload}{corrupt}, {CALENDAR_DDL}"


def silver_ddl() -> str:
    """Declared schema of Silver: typed Bronze with the seven metrics as doubles, plus
    the enrichment columns."""
    payload = ddl([(n, "double" if n in SILVER_METRICS else k) for n, k in NARROW_PAYLOAD])
    return (f"{LINEAGE_DDL}, {payload}, {CALENDAR_DDL}, transformed_at timestamp, "
            "device_category_fr string, is_new_user boolean, bounce_rate_pct double, "
            "avg_session_duration_min double")


def silver_wide_ddl() -> str:
    """Declared schema of wide Silver: every emitted field, all metrics as doubles, plus enrichment."""
    payload = ddl([(n, k if k == "string" else "double") for n, k in WIDE_PAYLOAD])
    return (f"{LINEAGE_DDL}, {payload}, `_corrupt_record` string, transformed_at timestamp, device_category_fr string, "
            "is_new_user boolean, bounce_rate_pct double, avg_session_duration_min double")


RAW_BRONZE_DDL = f"raw_json string, {LINEAGE_DDL}, table_name string, {CALENDAR_DDL}"
