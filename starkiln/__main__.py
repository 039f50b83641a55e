"""Command line: list the jobs, or run one over a folder of source tables.

    python -m starkiln list
    python -m starkiln run branch_year_report /data/sales --out /data/reports/branch_year
    python -m starkiln run refresh_warehouse /data/sales --show 20
"""

from __future__ import annotations

import argparse
import inspect

from starkiln import runs
from starkiln.session import build_session


def available() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starkiln")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs and reports")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("name")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result here as Parquet (overwrites)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)

    jobs = available()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    spark = build_session(args.master)
    result = jobs[args.name](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
