"""Command line: run one job over a folder of input tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/clickstack \\
        --conf spark.clickstack.asOf=2026-12-15T12:00:00Z \\
        -m clickstack product_popularity hdfs:///warehouse/clickstream --output hdfs:///reports/popularity

    python -m clickstack --list

With ``--output`` the result is written as Parquet (failing if the path
exists unless ``--mode`` says otherwise); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickstack import runs


def jobs() -> dict[str, object]:
    """Every job of :mod:`clickstack.runs` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    """Runs one job over a table folder (see the module docstring)."""
    parser = argparse.ArgumentParser(prog="clickstack", description="Run a clickstack job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --output")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickstack-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
