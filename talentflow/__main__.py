"""Run one job from the command line.

    python -m talentflow <job> <tables folder> [--output <folder>] [--year N] [--show N]

``<job>`` is the name of a job function without its ``_job`` suffix, for
example ``quarterly_hires``, ``validate_feed_files`` or ``load_hires_table``.
With ``--output`` the result is written there as Parquet; otherwise the first
rows are printed.  Use ``--list`` to see the jobs.

    python -m talentflow load_csv_files <tables folder> --departments <csv> --jobs <csv> --hires <csv>

loads three headerless CSV files into the folder's tables, which are created when they
are absent; jobs that read stored tables then take that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from talentflow.plans import continued, feed_jobs, history, load, report_jobs
from talentflow.streaming import uploads as upload_stream

MODULES = (report_jobs, feed_jobs, load, history, continued, upload_stream)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="talentflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--year", type=int, help="report year, for jobs that take one")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for feed in ("departments", "jobs", "hires"):
        parser.add_argument(f"--{feed}", help=f"CSV file, folder or pattern of the {feed} feed, for load_csv_files")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "load_csv_files" and args.tables and args.departments and args.jobs and args.hires:
        spark = SparkSession.builder.appName("talentflow load_csv_files").getOrCreate()
        continued.load_csv_files(spark, args.tables, args.departments, args.jobs, args.hires).show(args.show)
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    fn = available[args.job]
    kwargs = {}
    if args.year is not None:
        if "year" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no year")
        kwargs["year"] = args.year
    spark = SparkSession.builder.appName(f"talentflow {args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
