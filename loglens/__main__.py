"""Run one job from the command line.

    python -m loglens JOB TABLES_FOLDER [--out FOLDER] [--show N] [--master URL]

JOB is the name of a function in ``loglens.plans`` (for example ``host_top_k``,
``second_filter_export`` or ``stream_count_and_archive``); ``python -m loglens --list``
prints them.  The result is written as Parquet to ``--out`` when given, and its
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loglens.plans import archives, filters, registry_jobs, streams, traffic, uploads, words
from loglens.session import build_session

MODULES = (traffic, registry_jobs, filters, words, archives, streams, uploads)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
