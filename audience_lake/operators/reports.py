"""Web-traffic reports computed from the hit table.

One operator, ``report``, groups de-duplicated hits by any dimensions and computes
any of the standard metrics; the live reports and the daily history report are
presets of it. Hits delivered twice share an ``event_id`` and count once.

Plan shape: hits are pruned to the needed columns and filtered by time at the scan,
copies removed (one shuffle), then folded twice: one row per (dimensions, session)
and one per (dimensions, user), each a hash aggregate combined on the map side, so
hot groups such as the home page or a crawler's user id shrink before any shuffle.
A last aggregation per dimensions counts and sums the stacked folds: distinct counts
become plain counts and no row is expanded per distinct column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_lake.functions.calendar import as_date, day_start, utc_date, yyyymmdd
from audience_lake.schemas import HISTORY_DIMENSIONS, LIVE_REPORTS

# Event names that mark page views, first visits and scrolls.
PAGE_VIEW_EVENT = "page_view"
FIRST_VISIT_EVENT = "first_visit"
SCROLL_EVENT = "scroll"


def _seconds(msec_sum: Column) -> Column:
    return msec_sum.cast("double") / F.lit(1000.0)


# Each metric part is computed on one of two folds of the unique hits: one row per
# (dimensions, session) or one row per (dimensions, user). Counting those rows gives
# the distinct counts, so no distinct aggregate (and no row expansion) is needed.
_SESSION_FOLD = {
    "events": lambda: F.count(F.lit(1)),
    "page_views": lambda: F.count_if(F.col("eventName") == PAGE_VIEW_EVENT),
    "engagement_msec": lambda: F.sum(F.coalesce(F.col("engagement_msec"), F.lit(0))),
    "engaged": lambda: F.bool_or(F.coalesce(F.col("session_engaged"), F.lit(False))),
}
_USER_FOLD = {
    "first_visit": lambda: F.bool_or(F.col("eventName") == FIRST_VISIT_EVENT),
    "scrolled": lambda: F.bool_or(F.col("eventName") == SCROLL_EVENT),
}


def _is_session() -> Column:
    return F.col("_fold") == F.lit("s")


def _is_user() -> Column:
    return (F.col("_fold") == F.lit("u")) & F.col("user_id").isNotNull()


# Group-level parts: (fold columns needed, aggregate over the union of both folds).
_PARTS = {
    "events": (("events",), lambda: F.sum("_events")),
    "page_views": (("page_views",), lambda: F.sum("_page_views")),
    "engagement_msec": (("engagement_msec",), lambda: F.sum("_engagement_msec")),
    "sessions": ((), lambda: F.count_if(_is_session())),
    "engaged_sessions": (("engaged",), lambda: F.count_if(_is_session() & F.col("_engaged"))),
    "users": ((), lambda: F.count_if(_is_user())),
    "new_users": (("first_visit",), lambda: F.count_if(_is_user() & F.col("_first_visit"))),
    "scrolled_users": (("scrolled",), lambda: F.count_if(_is_user() & F.col("_scrolled"))),
}
_USER_PARTS = {"users", "new_users", "scrolled_users"}


@dataclass(frozen=True)
class Metric:
    """A report metric: the group-level parts it needs, how it is derived, its type."""

    parts: tuple[str, ...]
    value: Callable[[dict[str, Column]], Column]
    kind: str


METRICS: dict[str, Metric] = {
    "eventCount": Metric(("events",), lambda p: p["events"], "bigint"),
    "screenPageViews": Metric(("page_views",), lambda p: p["page_views"], "bigint"),
    "activeUsers": Metric(("users",), lambda p: p["users"], "bigint"),
    "sessions": Metric(("sessions",), lambda p: p["sessions"], "bigint"),
    "newUsers": Metric(("new_users",), lambda p: p["new_users"], "bigint"),
    "engagedSessions": Metric(("engaged_sessions",), lambda p: p["engaged_sessions"], "bigint"),
    "scrolledUsers": Metric(("scrolled_users",), lambda p: p["scrolled_users"], "bigint"),
    "userEngagementDuration": Metric(("engagement_msec",),
                                     lambda p: _seconds(p["engagement_msec"]), "double"),
    "averageSessionDuration": Metric(("engagement_msec", "sessions"),
                                     lambda p: _seconds(p["engagement_msec"]) / p["sessions"],
                                     "double"),
    "bounceRate": Metric(("sessions", "engaged_sessions"),
                         lambda p: (p["sessions"] - p["engaged_sessions"]) / p["sessions"],
                         "double"),
    "eventCountPerUser": Metric(("events", "users"),
                                lambda p: F.try_divide(p["events"].cast("double"), p["users"]),
                                "double"),
}

HIT_COLUMNS = ["event_id", "ts", "user_id", "session_id", "eventName", "engagement_msec",
               "session_engaged"]


def hits_in_days(hits: DataFrame, start=None, end=None) -> DataFrame:
    """Hits whose ``ts`` falls on a UTC day of ``[start, end]``; a range on ``ts`` that
    reaches the Parquet scan. Either bound may be None."""
    df = hits
    if start is not None:
        df = df.filter(F.col("ts") >= day_start(as_date(start)))
    if end is not None:
        df = df.filter(F.col("ts") < day_start(as_date(end) + dt.timedelta(days=1)))
    return df


def unique_hits(hits: DataFrame, dimensions: list[str], start=None, end=None,
                received_by: dt.datetime | None = None) -> DataFrame:
    """Hits of the inclusive UTC date range, one row per ``event_id``, needed columns only.

    ``date`` (``yyyyMMdd`` of ``ts``) is derived when asked for as a dimension.
    ``received_by`` keeps only hits received at or before that time.
    """
    df = hits_in_days(hits, start, end)
    if received_by is not None:
        df = df.filter(F.col("received_at") <= F.lit(received_by))
    stored = [d for d in dimensions if d != "date"]
    cols = list(dict.fromkeys(HIT_COLUMNS + stored))
    # Rows sharing an event_id are identical copies, so a distinct over the pruned
    # columns removes them; unlike dropDuplicates it plans as a code-generated hash
    # aggregate (no sort, no per-column first()).
    df = df.select(*cols).distinct()
    if "date" in dimensions:
        df = df.withColumn("date", yyyymmdd(F.col("ts")))
    return df


def aggregate_report(events: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """Group unique hits by ``dimensions`` (stored text, NULL its own group) and compute ``metrics``.

    Hits are folded to one row per (dimensions, session) for session counts, event
    counts and sums, and to one row per (dimensions, user) for user counts; both folds
    combine on the map side. The two folds are stacked and one final aggregation per
    dimensions counts and sums them, so every distinct count becomes a plain count.
    """
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}; known: {sorted(METRICS)}")
    needed = list(dict.fromkeys(p for m in metrics for p in METRICS[m].parts))
    session_cols = [c for p in needed if p not in _USER_PARTS for c in _PARTS[p][0]]
    user_cols = [c for p in needed if p in _USER_PARTS for c in _PARTS[p][0]]
    folds = []
    if any(p not in _USER_PARTS for p in needed):
        folds.append(events.groupBy(*dimensions, "session_id")
                     .agg(F.lit("s").alias("_fold"),
                          *[_SESSION_FOLD[c]().alias(f"_{c}") for c in dict.fromkeys(session_cols)])
                     .drop("session_id"))
    if any(p in _USER_PARTS for p in needed):
        folds.append(events.groupBy(*dimensions, "user_id")
                     .agg(F.lit("u").alias("_fold"),
                          *[_USER_FOLD[c]().alias(f"_{c}") for c in dict.fromkeys(user_cols)]))
    stacked = folds[0]
    for fold in folds[1:]:
        stacked = stacked.unionByName(fold, allowMissingColumns=True)
    if "user_id" not in stacked.columns:
        stacked = stacked.withColumn("user_id", F.lit(None).cast("bigint"))
    grouped = stacked.groupBy(*dimensions).agg(*[_PARTS[p][1]().alias(f"_{p}") for p in needed])
    parts = {p: F.col(f"_{p}") for p in needed}
    return grouped.select(*dimensions, *[METRICS[m].value(parts).cast(METRICS[m].kind).alias(m)
                                         for m in metrics])


def report(hits: DataFrame, dimensions: list[str], metrics: list[str], start=None, end=None,
           received_by: dt.datetime | None = None) -> DataFrame:
    """Any report over hits: chosen dimensions, chosen standard metrics, inclusive dates."""
    return aggregate_report(unique_hits(hits, dimensions, start, end, received_by),
                            dimensions, metrics)


def live_report(hits: DataFrame, name: str, start=None, end=None,
                received_by: dt.datetime | None = None) -> DataFrame:
    """One of the five live reports (``page_views``, ``user_traffic``, ``device_info``,
    ``events``, ``content_engagement``)."""
    dims, mets = LIVE_REPORTS[name]
    return report(hits, dims, mets, start, end, received_by)


DAILY_HISTORY_METRICS = ["sessions", "activeUsers", "newUsers", "screenPageViews", "bounceRate",
                         "averageSessionDuration", "eventCount"]


def daily_history_report(hits: DataFrame, start=None, end=None) -> DataFrame:
    """The daily report per page, device, country and traffic origin."""
    return report(hits, HISTORY_DIMENSIONS, DAILY_HISTORY_METRICS, start, end)


def snapshot_of_live_reports(hits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The five live reports for the UTC date of ``as_of`` and the day before, from hits
    received by ``as_of``, as one table tagged with ``report_type`` and ``fetched_at``.

    Each unique hit is tagged once per report, with that report's dimensions only, and all reports are
    aggregated together: the hits are read and de-duplicated once.
    """
    day = as_of.astimezone(dt.timezone.utc).date()
    all_dims = list(dict.fromkeys(d for dims, _ in LIVE_REPORTS.values() for d in dims))
    all_mets = list(dict.fromkeys(m for _, mets in LIVE_REPORTS.values() for m in mets))
    events = unique_hits(hits, all_dims, day - dt.timedelta(days=1), day, received_by=as_of)
    tags = F.array(*[F.struct(F.lit(name).alias("report_type"), *[
        (F.col(d) if d in dims else F.lit(None).cast("string")).alias(f"of_{d}") for d in all_dims]) for name, (dims, _) in LIVE_REPORTS.items()])
    tagged = events.withColumn("_tag", F.explode(tags)).select(*HIT_COLUMNS, "_tag.*")
    found = aggregate_report(tagged, ["report_type", *[f"of_{d}" for d in all_dims]], all_mets)
    return found.select("report_type", F.lit(as_of).cast("timestamp").alias("fetched_at"), *[F.col(f"of_{d}").alias(d) for d in all_dims], *[
        F.when(F.col("report_type").isin([name for name, (_, mets) in LIVE_REPORTS.items() if m in mets]), F.col(m)).alias(m)
        for m in all_mets])


def late_arrivals(hits: DataFrame) -> DataFrame:
    """Per event day: events, late arrivals (received on a later UTC day), early ones
    (received before the event time) and the longest delay in seconds."""
    events = hits.select("event_id", "ts", "received_at").distinct()
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    return (events.groupBy(yyyymmdd(F.col("ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(utc_date(F.col("received_at")) > utc_date(F.col("ts"))).alias("late_events"),
                 F.count_if(F.col("received_at") < F.col("ts")).alias("early_events"),
                 F.max(delay).alias("max_delay_sec")))


def approx_daily_users(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct hits and a HyperLogLog++ estimate of distinct users.

    Copies of a hit are removed first (they are identical rows), so the exact count is a plain count
    and the estimate keeps one fixed-size sketch per day and task, whose cost does not
    grow with the number of users. ``rsd`` is the target relative standard deviation.
    """
    events = hits.select("event_id", "ts", "user_id").distinct()
    return (events.groupBy(yyyymmdd(F.col("ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est")))
