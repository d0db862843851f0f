"""Command line: run a named job over a folder of report tables.

    python -m reportlens list
    python -m reportlens load /data/export.csv /data/reports
    python -m reportlens run top_state_class_share /data/reports [--show 20] [--output /data/out/table]

``load`` turns the source's own CSV export into the table the jobs read.
``run`` prints the first rows, or writes the whole result as Parquet with
``--output``.  The Spark session comes from the environment (``spark-submit``
or a local session); ``spark.checkpoint.dir`` names the shared folder that
table-writing and streaming jobs use.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reportlens.plans.catalog import JOBS
from reportlens.session import write_table
from reportlens.sources.csv_reports import read_source_export
from reportlens.sources.tables import REPORTS, table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reportlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    load = sub.add_parser("load", help="load a CSV export")
    load.add_argument("export", help="CSV file, or folder of CSV files, with the source's headers")
    load.add_argument("base_dir", help="folder to write sighting_reports.parquet to")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding sighting_reports.parquet and the lookup tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="write the whole result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:28s} {doc}")
        return

    if args.command == "load":
        spark = SparkSession.builder.appName("reportlens-load").getOrCreate()
        write_table(read_source_export(spark, args.export), table_path(args.base_dir, REPORTS))
        return

    spark = SparkSession.builder.appName(f"reportlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
