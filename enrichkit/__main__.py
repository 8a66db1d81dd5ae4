"""Run one batch job over a folder of input tables and write its result.

    python -m enrichkit list
    python -m enrichkit run final_customers /data/tables /data/dest/final
    spark-submit --py-files enrichkit.zip enrichkit/__main__.py run final_customers \
        s3a://bucket/tables s3a://bucket/dest/final

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); nothing here sets a master or tuning options.
"""

from __future__ import annotations

import argparse
import sys

from enrichkit.plans import attribution, audit, customers, profiles, raw_files, spend, uploads, visits

MODULES = (visits, spend, profiles, customers, attribution, audit, uploads, raw_files)


def jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[:-len("_job")]] = getattr(module, attr)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="enrichkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a job and write its result as a Parquet snapshot")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="snapshot path to replace")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; try 'list'")

    from pyspark.sql import SparkSession

    from enrichkit.sources.snapshot import write_snapshot

    spark = SparkSession.builder.appName(f"enrichkit-{args.job}").getOrCreate()
    write_snapshot(registry[args.job](spark, args.folder), args.output, reads=[args.folder])
    return 0


if __name__ == "__main__":
    sys.exit(main())
