"""Hand-written edge rows for each operator, checked against expected values."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from audience_lake.functions.calendar import day_chunks, month_calendar
from audience_lake.operators import messages, periods, refine, replicas
from audience_lake.schemas import NARROW_PAYLOAD, SILVER_DEDUP_KEYS
from tests.logs import log_frame, message_rows

UTC = dt.timezone.utc


def typed(spark, values, wide=False):
    rows = messages.typed_bronze(log_frame(spark, message_rows(values)), wide=wide)
    return {r["kafka_offset"]: r for r in rows.collect()}


def test_unparseable_values_are_kept_as_unknown(spark):
    got = typed(spark, ["{bad", "", None, '[{"report_type": "events"}]', '{"a": 1} {"b": 2}'])
    payload = [n for n, _ in NARROW_PAYLOAD if n != "report_type"]
    for row in got.values():
        assert row["report_type"] == "unknown"
        assert all(row[c] is None for c in payload)


def test_counts_take_integers_only_unless_wide(spark):
    v = ['{"report_type": "events", "eventCount": 3.0}', '{"report_type": "events", "eventCount": 3}',
         '{"report_type": "events", "eventCount": "3"}', '{"report_type": "events", "eventCount": 3.5}']
    narrow, wide = typed(spark, v), typed(spark, v, wide=True)
    assert [narrow[i]["eventCount"] for i in range(4)] == [None, 3, None, None]
    assert [wide[i]["eventCount"] for i in range(4)] == [3, 3, None, None]
    assert all(narrow[i]["report_type"] == "events" for i in range(4))


def test_rates_take_any_number(spark):
    got = typed(spark, ['{"report_type": "user_traffic", "bounceRate": 1}'])
    assert got[0]["bounceRate"] == 1.0


def test_wide_fills_source_and_keeps_corrupt_text(spark):
    v = ['{"report_type": "user_traffic", "sessionSource": "x"}', "{bad", "", None]
    narrow, wide = typed(spark, v), typed(spark, v, wide=True)
    assert narrow[0]["source"] is None and wide[0]["source"] == "x"
    assert [wide[i]["_corrupt_record"] for i in range(4)] == [None, "{bad", "", None]


def test_fields_are_case_sensitive(spark):
    got = typed(spark, ['{"Report_Type": "events", "eventname": "x", "eventName": "y"}'])
    assert got[0]["report_type"] == "unknown" and got[0]["eventName"] == "y"


def bronze_frame(spark, rows):
    fields = ", ".join(f"`{n}` {k}" for n, k in NARROW_PAYLOAD)
    schema = ("kafka_key string, kafka_timestamp timestamp, kafka_partition int, "
              f"kafka_offset bigint, ingested_at timestamp, {fields}, year int, month int, day int")
    base = {c.split()[0].strip("`"): None for c in schema.split(", ")}
    full = []
    for r in rows:
        d = dict(base, **r)
        full.append(tuple(d[c.split()[0].strip("`")] for c in schema.split(", ")))
    return spark.createDataFrame(full, schema)


def test_cleaning_rules(spark):
    df = bronze_frame(spark, [
        {"report_type": " EVENTS ", "eventName": " (NOT SET) ", "kafka_offset": 1},
        {"report_type": "events", "country": " (not set) ", "kafka_offset": 2},
        {"report_type": "events", "country": "(NOT SET)", "kafka_offset": 3},
        {"report_type": "events", "country": "(none)", "pagePath": "(none)", "kafka_offset": 4},
        {"report_type": "events", "pagePath": " (none)", "source": " Search ", "medium": " CPC ",
         "kafka_offset": 5},
        {"report_type": None, "kafka_offset": 6},
    ])
    got = {r["kafka_offset"]: r for r in refine.clean(df).collect()}
    assert 6 not in got
    assert got[1]["report_type"] == "events" and got[1]["eventName"] is None
    assert got[2]["country"] is None
    assert got[3]["country"] == "(NOT SET)"
    assert got[4]["country"] == "(none)" and got[4]["pagePath"] is None
    assert got[5]["pagePath"] == " (none)"
    assert got[5]["source"] == "search" and got[5]["medium"] == " CPC "


def test_metrics_rounding_and_enrichment(spark):
    df = bronze_frame(spark, [
        {"report_type": "x", "kafka_offset": 1},
        {"report_type": "x", "bounceRate": 0.45678, "kafka_offset": 2, "date": "a"},
        {"report_type": "x", "averageSessionDuration": 125.456, "kafka_offset": 3, "date": "b"},
        {"report_type": "x", "averageSessionDuration": 1.005, "kafka_offset": 4, "date": "c"},
        {"report_type": "x", "deviceCategory": " TABLET ", "kafka_offset": 5, "date": "d"},
        {"report_type": "x", "deviceCategory": "smart tv", "kafka_offset": 6, "date": "e"},
    ])
    got = {r["kafka_offset"]: r for r in refine.silver(df).collect()}
    r = got[1]
    assert all(r[m] == 0.0 for m in ["sessions", "screenPageViews", "activeUsers", "newUsers",
                                     "bounceRate", "averageSessionDuration", "eventCount"])
    assert r["is_new_user"] is False and r["device_category_fr"] == "Autre"
    assert got[2]["bounceRate"] == 0.4568 and got[2]["bounce_rate_pct"] == 45.68
    assert got[3]["averageSessionDuration"] == 125.46 and got[3]["avg_session_duration_min"] == 2.09
    assert got[4]["averageSessionDuration"] == 1.01
    assert got[5]["device_category_fr"] == "Tablette"
    assert got[6]["device_category_fr"] == "Autre"


def test_dedup_keeps_newest_and_matches_nulls(spark):
    t = dt.datetime(2025, 10, 1, tzinfo=UTC)
    df = bronze_frame(spark, [
        {"report_type": "events", "kafka_timestamp": t, "kafka_partition": 0, "kafka_offset": 1,
         "eventCount": 1},
        {"report_type": "events", "kafka_timestamp": t, "kafka_partition": 0, "kafka_offset": 2,
         "eventCount": 2},
        {"report_type": "events", "kafka_timestamp": t, "kafka_partition": 0, "kafka_offset": 3,
         "eventCount": 3, "source": "other"},
    ])
    got = refine.silver(df).collect()
    assert len(got) == 1 and got[0]["kafka_offset"] == 3
    wider = refine.keep_newest(refine.clean(df), SILVER_DEDUP_KEYS + ["source"]).collect()
    assert sorted(r["kafka_offset"] for r in wider) == [2, 3]
    audit = refine.dedup_counts(refine.clean(df)).first()
    assert (audit["rows_before"], audit["rows_after"], audit["rows_removed"]) == (3, 1, 2)


def test_next_offsets_stay_put_on_empty_batch(spark):
    log = log_frame(spark, message_rows(["{}"] * 10))
    assert messages.next_offsets(log).first()["next_offset"] == 10
    both = log.unionByName(log.limit(0))
    assert messages.next_offsets(both).first()["next_offset"] == 10


def test_offset_gaps_inside_and_across_blocks(spark):
    offsets = [0, 1, 2, 5, 6, 9, 10, 30, 31, 31]
    rows = [(None, b"{}", "t", 0, o, dt.datetime(2025, 1, 1, tzinfo=UTC), 0) for o in offsets]
    log = log_frame(spark, rows)
    for block in (4, 1 << 20):
        got = sorted((r["first_missing"], r["last_missing"])
                     for r in messages.offset_gaps(log, block_size=block).collect())
        assert got == [(3, 4), (7, 8), (11, 29)], block


def test_row_json_encoding(spark):
    df = spark.createDataFrame(
        [(7, decimal.Decimal("1.50"), dt.date(2024, 1, 2),
          dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC), None, ["a", "é"])],
        "id bigint, amount decimal(10,2), day date, at timestamp, note string, tags array<string>")
    msg = replicas.publish_rows(df, "ops.x").first()
    value = json.loads(msg["value"])
    assert msg["key"] == "7"
    assert value == {"id": 7, "amount": 1.5, "day": "2024-01-02", "at": "2024-01-02T03:04:05",
                     "note": None, "tags": ["a", "é"]}
    assert "1.50" in msg["value"]


def test_month_bounds_are_half_open(spark):
    src = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 31, 23, 59, 59, 999999, tzinfo=UTC)),
         (2, dt.datetime(2024, 2, 1, tzinfo=UTC))], "id bigint, created_at timestamp")
    months = month_calendar(spark, "2024-01-01", "2024-02-15").filter(F.col("period") == "2024-01")
    got = [r["id"] for r in periods.rows_in_periods(src, months).collect()]
    assert got == [1]


def test_day_chunks_cover_the_range_once(spark):
    chunks = day_chunks(spark, "2024-05-01", "2026-02-28", 30).orderBy("chunk_index").collect()
    assert len(chunks) == 23
    assert chunks[-1]["chunk"] == "2026-02-20_2026-02-28"
    days = sum((c["chunk_end"] - c["chunk_start"]).days + 1 for c in chunks)
    assert days == (dt.date(2026, 2, 28) - dt.date(2024, 5, 1)).days + 1


def test_missing_months_include_the_open_month(spark):
    listing = spark.createDataFrame(
        [(f"s3a://lake/rec/stats_2024-0{m}.json",) for m in (1, 3, 4)], "path string")
    cal = month_calendar(spark, "2024-01-01", "2024-04-15")
    landed = periods.landed_periods(listing, "s3a://lake/rec/")
    got = sorted(r["period"] for r in periods.missing_periods(cal, landed).collect())
    assert got == ["2024-02"]
    # The open month counts as missing only when no file for it has landed yet.
    cal_may = month_calendar(spark, "2024-01-01", "2024-05-02")
    got = sorted(r["period"] for r in periods.missing_periods(cal_may, landed).collect())
    assert got == ["2024-02", "2024-05"]


def test_landed_period_names(spark):
    folder = "s3a://lake/rec/"
    names = ["stats_2024-01.json", "stats_2024-05 (1).json", "stats_2024-13.json",
             "STATS_2024-02.JSON", "stats_2024-06.json.tmp", "old/stats_2023-12.json",
             "README.txt", "stats_2024-10.json"]
    listing = spark.createDataFrame([(folder + n,) for n in names], "path string")
    got = sorted(r["period"] for r in periods.landed_periods(listing, folder).collect())
    assert got == ["2024-01", "2024-05 (1)", "2024-10", "2024-13"]


def test_change_log_across_buckets(spark):
    # Replication messages made up for the test: one row updated across hours.
    t = dt.datetime(2025, 10, 1, 8, 0, tzinfo=UTC)
    vals = [("a", 0), ("a", 10), ("b", 20), ("b", 65), ("c", 130), ("c", 131), ("a", 300)]
    rows = [(b"7", v.encode(), "ops.users", 0, i, t + dt.timedelta(minutes=m), 0)
            for i, (v, m) in enumerate(vals)]
    rows.append((b"x", b"z", "ops.users", 0, 99, t, 0))
    log = log_frame(spark, rows)
    for bucket in ("hour", "minute", "year"):
        got = sorted((r["kafka_offset"], r["previous_offset"])
                     for r in replicas.changes(log, bucket).collect())
        assert got == [(2, 1), (4, 3), (6, 5)], bucket


def test_smallest_ids_is_exact(spark):
    df = spark.range(0, 20_000, 1, 16).select((F.col("id") * 7 % 20_011).alias("id"))
    for n in (1, 10, 999, 5_000, 20_000, 30_000):
        got = [r["id"] for r in replicas.smallest_ids(df, n).collect()]
        want = sorted(r["id"] for r in df.collect())[:n]
        assert sorted(got) == want, n


def test_exactly_one_json_object(spark):
    from audience_lake.functions.json import is_json_object
    cases = {' {"a":1} ': True, '\t{"a":1}\n': True, "{}": True, '{"a":{"b":[1,2]}}': True,
             '{"a":1} {"b":2}': False, '[{"a":1}]': False, "": False, '{"a":1}]': False,
             '{"a":1}}': False, '{"a": 1, "b"': False, "null": False, '"x"': False,
             '{"a":1},{"b":1}': False, '{"a":1}] [': False, "{bad": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_json_object(F.col("t")).alias("ok")).collect()}
    assert got == cases


def test_text_fields_take_json_strings_only(spark):
    got = typed(spark, ['{"report_type": "events", "eventName": 5, "pagePath": true, "city": "x"}',
                        '{"report_type": 7}'])
    assert got[0]["eventName"] is None and got[0]["pagePath"] is None and got[0]["city"] == "x"
    assert got[1]["report_type"] == "unknown"


def test_typed_replica_fields_check_json_types(spark):
    from audience_lake.plans.replication import USER_SUBSCRIPTIONS_FIELDS
    t = dt.datetime(2025, 10, 1, tzinfo=UTC)
    # Replicated rows made up for the test, with wrongly typed fields.
    values = ['{"user_id": 1, "status": "active", "amount": 9.99, "start_date": "2025-01-02",'
              ' "created_at": "2025-01-02T03:04:05.5"}',
              '{"user_id": "1", "status": 3, "amount": "9.99", "start_date": 20250102,'
              ' "created_at": "2025-01-02 03:04:05"}']
    rows = [(str(i + 1).encode(), v.encode(), "ops.user-subscriptions", 0, i, t, 0)
            for i, v in enumerate(values)]
    latest = replicas.latest_rows(log_frame(spark, rows))
    got = {r["id"]: r for r in replicas.typed_current_state(
        latest, "user_subscriptions", USER_SUBSCRIPTIONS_FIELDS).collect()}
    good, bad = got[1], got[2]
    assert good["user_id"] == 1 and good["status"] == "active"
    assert good["amount"] == decimal.Decimal("9.99") and good["start_date"] == dt.date(2025, 1, 2)
    assert good["created_at"] == dt.datetime(2025, 1, 2, 3, 4, 5, 500000)
    assert all(bad[c] is None for c in ["user_id", "status", "amount", "start_date", "created_at"])
