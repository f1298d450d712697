"""Command line for the end-to-end denial run, for spark-submit or python -m remitflow.

    python -m remitflow --tables <folder> --out <folder> [--dirs <root> ...] [--load-run N]
                        [--rules <path>] [--stamp YYYYMMDD_HHMMSS]

--tables names the folder holding claim_store and the lookup tables (and
remit_files, read when no --dirs are given). --dirs reads landing folders of
.edi files instead. The run validates the lookups, merges the files' claims
into the store, and writes the version log, rejects, the merged store, the
detail report and the procedure rollup under --out; it prints their paths.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from remitflow.plans.pipeline import next_load_run, run_denial_analysis_job
from remitflow.sources.files import scan_folders


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="remitflow", description="Load 835 remittances and write denial reports.")
    parser.add_argument("--tables", required=True, help="folder of claim_store and lookup tables")
    parser.add_argument("--out", required=True, help="folder the run writes under")
    parser.add_argument("--dirs", nargs="*", default=None, help="landing folders of .edi files, in load order")
    parser.add_argument(
        "--load-run", type=int, default=None, help="load run of the first folder, by default the next one after earlier runs"
    )
    parser.add_argument("--rules", default=None, help="payer rules table (seeded when absent)")
    parser.add_argument("--stamp", default=None, help="report stamp, YYYYMMDD_HHMMSS")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("remitflow").getOrCreate()
    run = args.load_run or next_load_run(spark, f"{args.out.rstrip('/')}/claim_version_log")
    files = scan_folders(spark, args.dirs, run) if args.dirs else None
    paths = run_denial_analysis_job(spark, args.tables, args.out, args.rules, args.stamp, files)
    print(json.dumps(paths, indent=2))
    return paths


if __name__ == "__main__":
    main()
