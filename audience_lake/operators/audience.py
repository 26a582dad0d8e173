"""Audience measures over viewings and web hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.functions.calendar import utc_wall
from audience_lake.operators.reports import PAGE_VIEW_EVENT

DAY, MINUTE = 86_400_000_000, 60_000_000


def _whole(micros: Column, unit: int) -> Column:
    return F.floor(micros / F.lit(unit).cast("decimal(20,0)")).cast("bigint")


def peak_concurrency(viewings: DataFrame) -> DataFrame:
    """Per UTC date the most viewings running at one instant (``peak``) and when first (``peak_at``).

    A viewing runs from ``started_at`` up to, but without, ``ended_at``, or ``watched_sec`` long if that
    is NULL; one that ends at or before its start is left out. Dates on which none runs have no row.

    Starts and ends are summed per instant, then counted up in three steps: over days, over the minutes
    of a day, and over the instants of a minute. No step orders more than one of these at a time, so
    the length of the table doesn't matter.
    """
    begin = F.unix_micros("started_at")
    end = F.coalesce(F.unix_micros("ended_at"), begin + F.col("watched_sec").cast("bigint") * 1_000_000)
    spans = viewings.select(begin.alias("begin"), end.alias("end")).filter("end > begin")
    instants = (spans.select(F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
                .groupBy("e.at").agg(F.sum("e.change").alias("change"))
                .select("at", "change", _whole(F.col("at"), MINUTE).alias("minute"), _whole(F.col("at"), DAY).alias("day")))

    def before(*within: str, order: str) -> Column:
        return F.coalesce(F.sum("change").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    minutes = instants.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    # One row per date from here on.
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    days = days.select("day", "change", before(order="day").alias("carried"), F.lead("day").over(Window.orderBy("day")).alias("next"))
    running = (instants.withColumn("inside", F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at")))
               .join(minutes.select("minute", before("day", order="minute").alias("earlier")), "minute")
               .join(days.select("day", "carried"), "day")
               .select("day", "at", (F.col("carried") + F.col("earlier") + F.col("inside")).alias("running")))
    # Midnight starts with what the day before left running, unless something begins or ends just then.
    midnights = days.select("day", (F.col("day") * DAY).alias("at"), F.col("carried").alias("running"))
    quiet = days.filter("carried + change > 0").select(
        F.explode(F.sequence(F.col("day") + 1, F.col("next"))).alias("day"), "next", (F.col("carried") + F.col("change")).alias("running")
    ).filter("day < next").select("day", (F.col("day") * DAY).alias("at"), "running")
    at_midnight = running.filter(F.col("at") == F.col("day") * DAY).select("day")
    states = running.unionByName(midnights.join(at_midnight, "day", "left_anti")).unionByName(quiet)
    return (states.groupBy("day").agg(F.max(F.struct("running", (-F.col("at")).alias("at"))).alias("top")).filter("top.running > 0")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("top.running").cast("bigint").alias("peak"),
                    F.timestamp_micros(-F.col("top.at")).alias("peak_at")))


def sessions(hits: DataFrame) -> DataFrame:
    """One row per web session: origin, landing and exit page, engagement.

    Hits delivered twice count once. First and last values follow event time, ties by event id, and are
    combined within tasks before the shuffle, so a session of any length is one row per task there.
    """
    unique = hits.select("event_id", "session_id", "ts", "user_id", "sessionSource", "sessionMedium", "eventName", "pagePath",
                         "engagement_msec", "session_engaged").distinct()
    view = F.col("eventName") == PAGE_VIEW_EVENT

    def place(*columns: str) -> Column:
        return F.struct("ts", "event_id", *columns)

    folded = unique.groupBy("session_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.min(place("sessionSource", "sessionMedium")).alias("first"),
        F.min(F.when(F.col("user_id").isNotNull(), place("user_id"))).alias("known"),
        F.min(F.when(view, place("pagePath"))).alias("landing"), F.max(F.when(view, place("pagePath"))).alias("exit"),
        F.count(F.lit(1)).alias("events"), F.count_if(view).alias("page_views"),
        F.sum(F.coalesce("engagement_msec", F.lit(0))).alias("msec"), F.bool_or(F.coalesce("session_engaged", F.lit(False))).alias("engaged"))
    return folded.select(
        "session_id", "known.user_id", "started_at", "ended_at", F.col("first.sessionSource").alias("source"),
        F.col("first.sessionMedium").alias("medium"), "events", "page_views", F.col("landing.pagePath").alias("landing_page"),
        F.col("exit.pagePath").alias("exit_page"), (F.col("msec").cast("double") / 1000).alias("engagement_sec"), "engaged")


def monthly_program_audience(viewings: DataFrame, contents: DataFrame, programs: DataFrame) -> DataFrame:
    """Viewings, distinct viewers and hours per UTC month and programme, ranked by watch time.

    Viewings without a known programme form one row per month with a NULL programme. Viewings are
    summed per content and user before they meet the catalogue, so a hot programme is small by then.
    """
    month = F.date_format(utc_wall(F.col("started_at")), "yyyy-MM")
    watched = viewings.groupBy(month.alias("month"), "content_id", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("watched_sec").alias("seconds"))
    known = contents.select(F.col("id").alias("content_id"), "program_id").join(
        programs.select(F.col("id").alias("program_id"), "title"), "program_id")
    # Twice grouped, first with the user: distinct viewers become rows to count.
    grouped = (watched.join(known, "content_id", "left").groupBy("month", "program_id", "title", "user_id")
               .agg(F.sum("views").alias("views"), F.sum("seconds").alias("seconds"))
               .groupBy("month", "program_id", "title").agg(F.sum("views").alias("views"), F.count("user_id").alias("viewers"),
                                                            F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds")))
    order = Window.partitionBy("month").orderBy(F.desc("seconds"), F.col("program_id").asc_nulls_last())
    return grouped.select("month", "program_id", "title", "views", "viewers", (F.col("seconds") / 3600).cast("double").alias("watch_hours"),
                          F.row_number().over(order).alias("rank"))
