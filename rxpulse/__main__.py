"""Run one report from the command line.

    python -m rxpulse <report> <data_dir> [--out PATH] [--format parquet|csv|json] [--show N]

Without ``--out`` the first rows are printed; with it the whole result is
written (overwriting PATH).  ``python -m rxpulse --list`` names the reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rxpulse.config import session_settings
from rxpulse.plans import jobs


def reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rxpulse", description="Run one rxpulse report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip()}")
        return 0
    if args.report not in available or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"rxpulse {args.report}").config(map=session_settings()).getOrCreate()
    df = available[args.report](spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
