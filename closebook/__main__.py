"""Run one report from the command line.

    python -m closebook REPORT FOLDER [--show N] [--csv OUT] [--master URL]

REPORT is any report of ``closebook.plans`` (``--list`` shows them); FOLDER
holds the source tables. The report is shown, or written as a header-bearing
CSV folder with ``--csv``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from closebook.plans import monthly_review
from closebook.plans.full_review import monthly_finance_review


def report_functions() -> dict:
    reports = {name: fn for name, fn in inspect.getmembers(monthly_review, inspect.isfunction)
               if fn.__module__ == monthly_review.__name__ and name != "tables_at"}
    return reports | {"monthly_finance_review": monthly_finance_review}


def main(argv=None) -> int:
    reports = report_functions()
    parser = argparse.ArgumentParser(prog="closebook", description="Run a monthly review report.")
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("folder", nargs="?", help="folder of the source tables")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--csv", help="write the report to this CSV folder instead")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; use --list")
    from closebook.session import build_session
    from closebook.sources.extracts import export_extract

    spark = build_session("closebook-cli", master=args.master)
    df = reports[args.report](spark, args.folder)
    if args.csv:
        print(f"{export_extract(df, args.csv)} rows written to {args.csv}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
