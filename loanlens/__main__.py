"""Command line: list the jobs, or run one over a folder of tables.

    python -m loanlens list
    python -m loanlens run portfolio_segmentation /data/tables /data/out/segments
"""

from __future__ import annotations

import argparse
import sys

from loanlens.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder with one <table>.parquet per table")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m loanlens list`")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"loanlens-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    df.write.mode("errorifexists").format(args.format).save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
