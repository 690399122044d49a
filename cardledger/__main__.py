"""Run one job over a folder of store tables and write its result as Parquet.

    python -m cardledger JOB TABLE_FOLDER OUTPUT_FOLDER
    python -m cardledger --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardledger.jobs import JOBS
from cardledger.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="new folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in JOBS:
        parser.print_usage()
        return 2
    builder = SparkSession.builder.appName(f"cardledger-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
