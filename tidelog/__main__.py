"""Command line for the daily jobs, for ``spark-submit`` or ``python -m``.

    python -m tidelog ingest   --staging s3a://stage --lake s3a://lake [--uri-root s3a://stage]
    python -m tidelog snapshot --lake s3a://lake --snapshots s3a://snap --catalog s3a://cfg/keys.csv --as-of 2024-03-31
    python -m tidelog stream   --staging s3a://stage --lake s3a://lake --checkpoint s3a://ckpt/ingest

The Spark session (master, memory, checkpoint folder) comes from the
submitting environment.  Each command prints a short report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidelog")
    sub = parser.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="append every accepted staged file once to its table's log")
    ing.add_argument("--staging", required=True)
    ing.add_argument("--lake", required=True)
    ing.add_argument("--uri-root", default=None, help="URI that lineage records for the staging root")
    ing.add_argument("--parallelism", type=int, default=4)

    snp = sub.add_parser("snapshot", help="write every table's snapshot for one day")
    snp.add_argument("--lake", required=True)
    snp.add_argument("--snapshots", required=True)
    snp.add_argument("--catalog", required=True)
    snp.add_argument("--as-of", required=True)
    snp.add_argument("--parallelism", type=int, default=4)

    stm = sub.add_parser("stream", help="append newly landed change files, then stop")
    stm.add_argument("--staging", required=True)
    stm.add_argument("--lake", required=True)
    stm.add_argument("--checkpoint", required=True)
    stm.add_argument("--uri-root", default=None)
    stm.add_argument("--table", default=None, help="only this table path, e.g. erp/sales/ACCOUNT")
    stm.add_argument("--max-files-per-trigger", type=int, default=100)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidelog-{args.command}").getOrCreate()

    if args.command == "ingest":
        from tidelog.plans.ingest import ingest_staging_root

        result = ingest_staging_root(spark, args.staging, args.lake, args.uri_root,
                                     parallelism=args.parallelism)
        result["ingested"].groupBy("table_path").count().show(truncate=False)
        result["rejected"].show(truncate=False)
    elif args.command == "snapshot":
        from tidelog.plans.daily import snapshot_lake

        snapshot_lake(spark, args.lake, args.snapshots, args.catalog, args.as_of,
                      parallelism=args.parallelism).show(truncate=False)
    else:
        from tidelog.streaming.ingest import ingest_stream

        ingest_stream(spark, args.staging, args.lake, args.checkpoint, table_path=args.table,
                      uri_root=args.uri_root, max_files_per_trigger=args.max_files_per_trigger)


if __name__ == "__main__":
    main()
