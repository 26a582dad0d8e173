"""Published messages: compared as parsed JSON objects against the source rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from audience_lake.plans import replication, reporting, responses
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def iso(ts: dt.datetime) -> str:
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.isoformat()


def py_metric(text):
    # The producer's rule: text with '.' is a float, other text an int, failures null.
    try:
        return float(text) if "." in text else int(text)
    except (ValueError, TypeError):
        return None


def same_json(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if type(a) is not type(b):
            return False
        return math.isclose(a, b, rel_tol=1e-12) if isinstance(a, float) else a == b
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_messages_match_producer_rule(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = {(r["response_id"], r["row_index"]): (r["report_type"], json.loads(r["value"]))
           for r in responses.publish_report_responses(spark, root).collect()}
    expected = {}
    for resp in pq.read_table(os.path.join(root, "report_responses.parquet")).to_pylist():
        if resp["report_type"] == "daily_history" or not resp["rows"]:
            continue
        for i, row in enumerate(resp["rows"]):
            obj = {"report_type": resp["report_type"], "timestamp": iso(resp["fetched_at"])}
            dims, mets = row["dimension_values"] or [], row["metric_values"] or []
            for j, h in enumerate(resp["dimension_headers"]):
                obj[h] = dims[j] if j < len(dims) else None
            for j, h in enumerate(resp["metric_headers"]):
                obj[h] = py_metric(mets[j]) if j < len(mets) else None
            expected[(resp["response_id"], i)] = (resp["report_type"], obj)
    assert got.keys() == expected.keys()
    for key, (rtype, obj) in expected.items():
        assert got[key][0] == rtype
        assert same_json(got[key][1], obj), (key, got[key][1], obj)


def source_json(v):
    if isinstance(v, dt.datetime):
        return iso(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return [source_json(x) for x in v]
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_replicated_rows_round_trip(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = {}
    for r in replication.replicate_tables(spark, root).collect():
        got.setdefault((r["topic"], r["key"]), []).append(json.loads(r["value"]))
    topics = {"watchings": "ops.watchings", "users": "ops.users",
              "user_subscriptions": "ops.user-subscriptions", "contents": "ops.contents",
              "programs": "ops.programs"}
    n = 0
    for table, topic in topics.items():
        for row in pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist():
            n += 1
            (value,) = got[(topic, str(row["id"]))]
            expected = {k: source_json(v) for k, v in row.items()}
            assert value.keys() == expected.keys()
            for k in expected:
                a, b = value[k], expected[k]
                if isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=1e-12), (table, k, a, b)
                else:
                    assert a == b, (table, k, a, b)
    assert n == sum(len(v) for v in got.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_user_estimates_within_five_percent(spark, folder):
    import duckdb
    root = os.path.join(data_dir(), folder)
    exact = dict(duckdb.sql(f"""
        SELECT strftime(timezone('UTC', ts), '%Y%m%d'), count(DISTINCT user_id)
        FROM read_parquet('{root}/hits.parquet') GROUP BY 1""").fetchall())
    hits = dict(duckdb.sql(f"""
        SELECT strftime(timezone('UTC', ts), '%Y%m%d'), count(DISTINCT event_id)
        FROM read_parquet('{root}/hits.parquet') GROUP BY 1""").fetchall())
    rows = reporting.approx_daily_active_users(spark, root).collect()
    assert {r["date"] for r in rows} == set(exact)
    for r in rows:
        assert r["hits"] == hits[r["date"]]
        want = exact[r["date"]]
        assert abs(r["active_users_est"] - want) <= 0.05 * want, (r, want)
