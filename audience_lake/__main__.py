"""Run one job over a folder of tables and write its result.

    python -m audience_lake list
    python -m audience_lake run report_page_views s3a://lake/landing s3a://lake/reports/pages

The result is written as Parquet (``--format`` for others) with ``--mode``
(default ``overwrite``). Set ``spark.checkpoint.dir`` through ``spark-submit --conf``
for the jobs that land data.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from audience_lake.session import build_session

PLAN_MODULES = ["audience", "bronze", "extracts", "live_silver", "replication", "reporting", "responses", "silver", "silver_refresh"]


def available_jobs() -> dict:
    """Every public job ``(spark, root, ...)`` of the plan modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"audience_lake.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list the jobs or run one; returns the exit code."""
    parser = argparse.ArgumentParser(prog="audience_lake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the input tables as <name>.parquet")
    run.add_argument("out", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = build_session(f"audience-lake-{args.job}")
    jobs[args.job](spark, args.root).write.format(args.format).mode(args.mode).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
