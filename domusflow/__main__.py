"""Run one job from the command line.

    python -m domusflow plans.analysis_jobs.zone_share /data/tables [--out PATH] [--show N]

The job is named by its module path inside the package and its function;
it is called as job(spark, tables_dir). With --out the result is written as
Parquet to PATH, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m domusflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.listing_jobs.stage_listings")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"domusflow.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"domusflow {func_name}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
