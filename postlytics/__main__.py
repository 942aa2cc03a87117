"""Command line: ``python -m postlytics JOB BASE_DIR [--show N] [--out PATH]``.

Runs one job of :mod:`postlytics.plans` over the tables in BASE_DIR and shows its first rows
or writes the result as Parquet. ``python -m postlytics --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from postlytics.plans import (batch_jobs, change_reports, csv_jobs, message_reports,
                              post_reports, run_reports, stream_jobs)

MODULES = (post_reports, message_reports, run_reports, change_reports, csv_jobs, batch_jobs,
           stream_jobs)


def jobs() -> dict:
    """Every public job taking ``(spark, base_dir)`` as its first two parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlytics")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"postlytics-{args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
