"""Command line: run the whole load, or show one report.

    python -m starloom etl SOURCE_DIR WAREHOUSE_DIR [--raw RAW_DIR] [--clean CLEAN_DIR] [--primary-only]
    python -m starloom report NAME SOURCE_DIR [--rows N]
    python -m starloom explain NAME SOURCE_DIR
    python -m starloom list
"""

from __future__ import annotations

import argparse
import sys

from starloom import jobs, pipeline_jobs
from starloom.plans.pipeline import run_etl
from starloom.session import build_session
from starloom.sources.tables import LEGACY_TABLES, PRIMARY_TABLES, FileSource
from starloom.sources.warehouse import Warehouse

_SKIP = {"sources", "star", "read_sources", "build_star"}


def report_names() -> dict:
    found = {}
    for module in (jobs, pipeline_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _SKIP
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="load the star from a folder of source tables")
    etl.add_argument("source_dir")
    etl.add_argument("warehouse_dir")
    etl.add_argument("--raw")
    etl.add_argument("--clean")
    etl.add_argument("--primary-only", action="store_true")
    rep = sub.add_parser("report", help="show one report or job")
    rep.add_argument("name")
    rep.add_argument("source_dir")
    rep.add_argument("--rows", type=int, default=50)
    exp = sub.add_parser("explain", help="print the formatted physical plan of one report or job")
    exp.add_argument("name")
    exp.add_argument("source_dir")
    sub.add_parser("list", help="list the available reports and jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_names())))
        return 0
    spark = build_session()
    if args.command == "etl":
        legacy = None if args.primary_only else FileSource(args.source_dir, dict(LEGACY_TABLES))
        status = run_etl(spark, FileSource(args.source_dir, dict(PRIMARY_TABLES)), legacy,
                         Warehouse(args.warehouse_dir), raw_dir=args.raw, clean_dir=args.clean)
        status.show(truncate=False)
        return 0
    names = report_names()
    if args.name not in names:
        print(f"unknown report {args.name!r}; try 'python -m starloom list'", file=sys.stderr)
        return 2
    df = names[args.name](spark, args.source_dir)
    if args.command == "explain":
        df.explain("formatted")
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
