"""Run one job over a folder of input tables and write its result as Parquet.

    python -m seqtables JOB --tables DIR --out PATH
    spark-submit --py-files seqtables.zip seqtables/__main__.py JOB --tables DIR --out PATH

JOB is a function of ``seqtables.plans`` taking ``(spark, tables_dir)``, for
example ``reads.load_small_fastq`` or ``regions.cds_per_region``; ``--list``
prints them all.  Without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["reads", "read_stats", "regions", "sequences", "genomes", "assembly", "similarity"]


def jobs() -> dict:
    found = {}
    for short in PLAN_MODULES:
        mod = importlib.import_module(f"seqtables.plans.{short}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[f"{short}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seqtables", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, such as reads.load_small_fastq")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="Parquet path for the result (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:45s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; use --list")
    if not args.tables:
        parser.error("--tables is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"seqtables {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
