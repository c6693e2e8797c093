"""Operational reports: how far each table's log is behind its staging,
and what an ingest run recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.plans import dataset as ds
from tidelog.plans import ingest
from tidelog.sources import staging


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per table: the newest stamp in its log, the newest accepted staged
    stamp, and the staged files (and their records) not in the log yet.

    Tables known only to staging have no logged stamp; tables with no
    pending work have zero pending files.  A file without records has nothing
    to ingest and is never pending."""
    logged = None
    for name, tpath in ds.LOG_TABLES.items():
        part = ds.table(spark, root, name).groupBy("cdc_filename").agg(
            F.max(F.substring("cdc_file_seq", 1, 18)).alias("s")
        ).withColumn("table_path", F.lit(tpath))
        logged = part if logged is None else logged.unionByName(part)
    last_logged = logged.groupBy("table_path").agg(F.max("s").alias("last_logged_stamp"))
    files = staging.accepted(ds.table(spark, root, "staged_files")).select("file_path", "table_path", "stamp")
    counts = ds.table(spark, root, "staged_records").groupBy("file_path").agg(F.count("*").alias("n"))
    pending = files.join(logged.select(F.col("cdc_filename").alias("file_path")), "file_path", "left_anti")
    pending = pending.join(counts, "file_path").groupBy("table_path").agg(
        F.count("*").alias("pending_files"), F.sum("n").alias("pending_records"))
    staged = files.groupBy("table_path").agg(F.max("stamp").alias("last_staged_stamp"))
    out = last_logged.join(staged, "table_path", "full").join(pending, "table_path", "left")
    return out.select(
        "table_path", "last_logged_stamp", "last_staged_stamp",
        F.coalesce("pending_files", F.lit(0)).cast("long").alias("pending_files"),
        F.coalesce("pending_records", F.lit(0)).cast("long").alias("pending_records"),
    )


def ingest_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all staging into a fresh lake, then summarise the run per
    table from its ledger: load and change files, records, stamp range and
    rejected objects."""
    lake = session.work_dir(spark, "lake")
    result = ingest.ingest_lake(spark, ds.staged(spark, root), lake)
    led = result["ingested"].groupBy("table_path").agg(
        F.sum((F.col("kind") == "load").cast("long")).alias("load_files"),
        F.sum((F.col("kind") == "change").cast("long")).alias("change_files"),
        F.sum("records").alias("records"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )
    rej = result["rejected"].groupBy("table_path").agg(F.count("*").alias("rejected_files"))
    return led.join(rej, "table_path", "full").select(
        "table_path",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("load_files", "change_files", "records")],
        "first_stamp", "last_stamp",
        F.coalesce("rejected_files", F.lit(0)).cast("long").alias("rejected_files"),
    )
