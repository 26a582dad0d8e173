"""Property checks against brute-force Python versions, on generated inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience_lake.functions.calendar import day_chunks
from audience_lake.operators import messages, refine, replicas
from audience_lake.schemas import SILVER_DEDUP_KEYS
from tests.logs import log_frame

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(start=st.dates(dt.date(2020, 1, 1), dt.date(2026, 1, 1)),
       span=st.integers(0, 400), days=st.integers(1, 45))
def test_chunks_cover_range_exactly_once(spark, start, span, days):
    end = start + dt.timedelta(days=span)
    chunks = day_chunks(spark, start, end, days).collect()
    covered = []
    for c in chunks:
        assert c["chunk"] == f"{c['chunk_start']}_{c['chunk_end']}"
        assert (c["chunk_end"] - c["chunk_start"]).days < days
        covered += [c["chunk_start"] + dt.timedelta(d)
                    for d in range((c["chunk_end"] - c["chunk_start"]).days + 1)]
    assert sorted(covered) == [start + dt.timedelta(d) for d in range(span + 1)]


@SETTINGS
@given(offsets=st.lists(st.integers(0, 300), min_size=1, max_size=60),
       block=st.sampled_from([1, 2, 7, 64, 1 << 20]))
def test_offset_gaps_match_brute_force(spark, offsets, block):
    rows = [(None, b"{}", "t", 0, o, dt.datetime(2025, 1, 1, tzinfo=UTC), 0) for o in offsets]
    got = sorted((r["first_missing"], r["last_missing"])
                 for r in messages.offset_gaps(log_frame(spark, rows), block).collect())
    present = sorted(set(offsets))
    want = [(a + 1, b - 1) for a, b in zip(present, present[1:]) if b - a > 1]
    assert got == want


@SETTINGS
@given(history=st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c"]),
                                  st.integers(0, 600)), min_size=1, max_size=25),
       bucket=st.sampled_from(["minute", "hour", "day"]))
def test_change_log_matches_brute_force(spark, history, bucket):
    # Replication messages made up for the test: (row id, value, minute of arrival).
    t0 = dt.datetime(2025, 10, 1, tzinfo=UTC)
    rows = [(str(rid).encode(), v.encode(), "ops.users", i % 2, i, t0 + dt.timedelta(minutes=m), 0)
            for i, (rid, v, m) in enumerate(history)]
    got = sorted((r["id"], r["kafka_offset"], r["previous_offset"])
                 for r in replicas.changes(log_frame(spark, rows), bucket).collect())
    want = []
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(int(r[0]), []).append(r)
    for rid, msgs in by_id.items():
        msgs.sort(key=lambda r: (r[5], r[3], r[4]))
        for prev, cur in zip(msgs, msgs[1:]):
            if cur[1] != prev[1]:
                want.append((rid, cur[4], prev[4]))
    assert got == sorted(want)


def _bronze_rows(seed: int, n: int):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 10, 1, tzinfo=UTC)
    out = []
    for i in range(n):
        out.append({
            "report_type": rnd.choice(["events", " Events ", None, "page_views"]),
            "eventName": rnd.choice(["click", "(not set)", "", None, " CLICK "]),
            "pagePath": rnd.choice(["/", "(none)", " /a", None]),
            "country": rnd.choice(["FR", " FR ", "(not set)", None]),
            "eventCount": rnd.choice([None, 1, 2, 3]),
            "bounceRate": rnd.choice([None, 0.45678, 1.005, 0.1]),
            "kafka_timestamp": t0 + dt.timedelta(seconds=rnd.randint(0, 5)),
            "kafka_partition": rnd.randint(0, 2),
            "kafka_offset": i,
        })
    return out


@SETTINGS
@given(seed=st.integers(0, 10_000), n=st.integers(1, 40))
def test_cleaning_is_idempotent_and_dedup_ignores_order(spark, seed, n):
    from tests.test_edge_cases import bronze_frame
    rows = _bronze_rows(seed, n)
    cleaned = refine.clean(bronze_frame(spark, rows))
    again = refine.clean(cleaned)
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    shuffled = rows[:]
    random.Random(seed + 1).shuffle(shuffled)
    a = refine.keep_newest(refine.clean(bronze_frame(spark, rows)), SILVER_DEDUP_KEYS).collect()
    b = refine.keep_newest(refine.clean(bronze_frame(spark, shuffled)).repartition(3),
                           SILVER_DEDUP_KEYS).collect()
    assert sorted(r["kafka_offset"] for r in a) == sorted(r["kafka_offset"] for r in b)


HIT_SCHEMA = ("event_id bigint, ts timestamp, received_at timestamp, user_id bigint, "
              "session_id bigint, eventName string, pagePath string, pageTitle string, "
              "sessionSource string, sessionMedium string, deviceCategory string, "
              "operatingSystem string, browser string, country string, city string, "
              "engagement_msec bigint, session_engaged boolean")


def _hits(seed: int, n: int):
    # Hits made up for the test: copies, NULL users inside sessions, NULL dimensions, a hot page.
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 11, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        ts = t0 + dt.timedelta(hours=rnd.randint(0, 72))
        row = (i, ts, ts, rnd.choice([None, 1, 2, 3]), rnd.randint(1, 6),
               rnd.choice(["page_view", "first_visit", "scroll", "click"]),
               rnd.choice(["/", "/", "/", "/a", None]), rnd.choice(["T", None]),
               rnd.choice(["s", None]), "m", rnd.choice(["mobile", " Desktop ", None]),
               "os", "b", rnd.choice(["FR", None]), "c",
               rnd.choice([None, 0, 1500, 2500]), rnd.choice([None, True, False]))
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(row)
    return rows


def _brute_force(rows, dims_idx, start=None):
    events = {r[0]: r for r in rows}.values()
    groups: dict = {}
    for r in events:
        groups.setdefault(tuple(r[i] for i in dims_idx), []).append(r)
    out = {}
    for key, rs in groups.items():
        sessions = {r[4] for r in rs}
        engaged = {r[4] for r in rs if r[16]}
        users = {r[3] for r in rs if r[3] is not None}
        out[key] = {
            "eventCount": len(rs),
            "screenPageViews": sum(1 for r in rs if r[5] == "page_view"),
            "activeUsers": len(users),
            "sessions": len(sessions),
            "newUsers": len({r[3] for r in rs if r[3] is not None and r[5] == "first_visit"}),
            "engagedSessions": len(engaged),
            "scrolledUsers": len({r[3] for r in rs if r[3] is not None and r[5] == "scroll"}),
            "userEngagementDuration": sum(r[15] or 0 for r in rs) / 1000.0,
            "bounceRate": (len(sessions) - len(engaged)) / len(sessions),
            "eventCountPerUser": len(rs) / len(users) if users else None,
        }
    return out


@SETTINGS
@given(seed=st.integers(0, 10_000), n=st.integers(1, 60))
def test_report_matches_brute_force(spark, seed, n):
    from audience_lake.operators.reports import report
    rows = _hits(seed, n)
    hits = spark.createDataFrame(rows, HIT_SCHEMA)
    metrics = ["eventCount", "screenPageViews", "activeUsers", "sessions", "newUsers",
               "engagedSessions", "scrolledUsers", "userEngagementDuration", "bounceRate",
               "eventCountPerUser"]
    for dims, idx in ((["pagePath", "pageTitle"], (6, 7)), (["deviceCategory", "country"], (10, 13))):
        got = {tuple(r[d] for d in dims): {m: r[m] for m in metrics}
               for r in report(hits, dims, metrics).collect()}
        want = _brute_force(rows, idx)
        assert got.keys() == want.keys()
        for key in want:
            for m in metrics:
                a, b = got[key][m], want[key][m]
                assert (a is None and b is None) or abs(a - b) < 1e-9, (key, m, a, b)
