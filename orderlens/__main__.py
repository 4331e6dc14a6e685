"""Run one report from the command line.

    python -m orderlens REPORT SOURCE_FOLDER [--out PATH] [--show N] [--master URL]

Writes the report as Parquet to ``--out`` when given, otherwise prints the
first ``--show`` rows.  ``python -m orderlens --list`` lists the reports.
"""

from __future__ import annotations

import argparse
import inspect

from orderlens import jobs
from orderlens.config import build_session


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description="Run a sales report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("source", nargs="?", help="folder with <table>.parquet source tables")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    reports = _reports()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if args.report not in reports or not args.source:
        parser.error(f"unknown report {args.report!r} or missing source folder")
    spark = build_session(args.master)
    df = reports[args.report](spark, args.source)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
