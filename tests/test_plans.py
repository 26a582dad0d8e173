"""Physical plans: pushed filters, pruned columns, bounded broadcasts, no Python UDFs."""

from __future__ import annotations

import contextlib
import importlib
import io
import re

import pytest

from audience_lake.plans import extracts, reporting

MODULES = ["bronze", "extracts", "replication", "reporting", "responses", "silver"]
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonMapInArrow"]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def all_jobs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"audience_lake.plans.{mod}")
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "root"):
                    out.append((name, fn))
    return out


LANDING = {"stream_typed_bronze", "typed_bronze_wide", "stream_raw_bronze", "ingest_previous_day",
           "recover_missing_months", "backfill_history", "land_history_responses"}


@pytest.mark.parametrize("name,fn", [j for j in all_jobs() if j[0] not in LANDING],
                         ids=[j[0] for j in all_jobs() if j[0] not in LANDING])
def test_no_python_udf_in_plan(spark, sf0001, name, fn):
    text = plan_text(fn(spark, sf0001))
    for op in PYTHON_OPERATORS:
        assert op not in text, f"{name} runs {op}"


def test_backfill_range_reaches_the_scan(spark, sf0001):
    text = plan_text(reporting.backfill_rows(
        spark.read.parquet(f"{sf0001}/hits.parquet"), "2025-10-01", "2025-12-31"))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThanOrEqual(ts" in p and "LessThan(ts" in p for p in pushed), pushed


def test_report_reads_only_needed_columns(spark, sf0001):
    text = plan_text(reporting.report_page_views(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("received_at" not in s and "country" not in s for s in schemas), schemas


def test_recovery_month_filter_reaches_the_scan_and_calendar_is_broadcast(spark, sf0001):
    text = plan_text(extracts.recovery_month_summary(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("created_at" in p for p in pushed), pushed


def test_previous_day_filter_reaches_the_scan(spark, sf0001):
    df = extracts.previous_day_rows(spark.read.parquet(f"{sf0001}/watchings.parquet"), "2025-12-31")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan_text(df))
    assert any("GreaterThanOrEqual(created_at" in p and "LessThan(created_at" in p for p in pushed)


def test_silver_date_range_prunes_partitions(spark, sf0001, tmp_path):
    from audience_lake.operators.summaries import users_by_country
    from audience_lake.plans.silver import read_silver, silver_table
    root = str(tmp_path / "silver")
    silver_table(spark, sf0001).write.partitionBy("report_type", "date").parquet(root)
    df = users_by_country(read_silver(spark, root, "20251101", "20251130"))
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[[^\]]*date", text), text
    full = users_by_country(read_silver(spark, root)).count()
    assert df.count() <= full
