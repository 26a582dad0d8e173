"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os

from audience_lake.__main__ import available_jobs, main


def test_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"report_page_views", "top_countries", "stream_typed_bronze"} <= names
    assert len(available_jobs()) >= 47


def test_runs_a_job_into_a_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "pages")
    assert main(["run", "report_page_views", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
