"""Queries over the staging zone: classification, parsing, lineage.

Each function takes ``(spark, root)``; ``root`` holds ``staged_files`` and
``staged_records``.  Nothing here writes to the lake except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import csv, names
from tidelog.operators import lineage
from tidelog.plans import dataset as ds
from tidelog.plans import ingest
from tidelog.sources import staging


def _objects(spark, root) -> DataFrame:
    return ds.table(spark, root, "staged_files")


def _files_of(spark, root, table_path: str, kinds=("load", "change")) -> DataFrame:
    return staging.accepted(_objects(spark, root)).where(
        (F.col("table_path") == table_path) & F.col("kind").isin(*kinds)
    )


def validate_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every staged object classified as load, change, ignored or rejected."""
    return staging.classify(_objects(spark, root)).select(
        "file_path", "table_path", "kind", "stamp", "reason"
    )


def staging_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Accepted staged files with table, kind, stamp, load part and size."""
    return staging.accepted(_objects(spark, root)).select(
        "file_path", "table_path", names.table_name("table_path").alias("table_name"),
        "kind", "stamp", "load_part", "size_bytes",
    )


def change_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Stamp of every load- or change-shaped file name, its validity and
    its zone-free timestamp text."""
    objs = _objects(spark, root)
    stamp = names.name_stamp("file_path")
    return objs.where(stamp.isNotNull()).select(
        "file_path",
        stamp.alias("stamp"),
        names.stamp_instant(stamp).isNotNull().alias("valid"),
        names.change_timestamp(stamp).alias("cdc_last_modified"),
    )


def day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Change-day partition values of every accepted staged file."""
    acc = staging.accepted(_objects(spark, root))
    parts = names.day_parts("stamp")
    return acc.select("file_path", *[v.alias(k) for k, v in parts.items()])


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long after its stamp (read as UTC) each accepted file landed, and
    whether it landed on a later UTC date than its stamp's."""
    acc = staging.accepted(_objects(spark, root))
    s = F.col("stamp")
    stamp_utc = F.make_timestamp(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"), F.substring(s, 10, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        (F.substring(s, 14, 2).cast("int") + F.substring(s, 16, 3).cast("int") / 1000).cast(
            "decimal(8,6)"),
        F.lit("UTC"),
    )
    lag = (F.unix_micros("landed_at") - F.unix_micros(stamp_utc)) / F.lit(1_000_000.0)
    landed_day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    stamp_day = F.floor(F.unix_micros(stamp_utc) / F.lit(86_400_000_000))
    return acc.select(
        "file_path", "table_path", "stamp",
        lag.cast("double").alias("lag_seconds"),
        (landed_day > stamp_day).alias("late"),
    )


def header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct header per table with its file count and stamp range."""
    return staging.accepted(_objects(spark, root)).groupBy("table_path", "header").agg(
        F.count("*").alias("files"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )


def sequence_key(spark: SparkSession, root: str) -> DataFrame:
    """The 82-character ordering key of every record of an accepted file."""
    acc = staging.accepted(_objects(spark, root)).select("file_path", "stamp")
    recs = ds.table(spark, root, "staged_records").select("file_path", "record_no")
    return recs.join(acc, "file_path").select(
        "file_path", "record_no", names.sequence_key("stamp", "record_no").alias("cdc_file_seq")
    )


def _scan(spark, root, table_path, kinds, columns=None) -> DataFrame:
    st = ds.staged(spark, root)
    files = _files_of(spark, root, table_path, kinds)
    cols = columns if columns is not None else staging.header_columns(files)
    return staging.to_columns(staging.parsed(st, files), cols), cols


def scan_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records of the CONTACT full-load parts, all strings."""
    df, cols = _scan(spark, root, "crm/core/CONTACT", ("load",))
    return df.select("file_path", "record_no", *[c for c in cols if c != "Op"])


def scan_change_files(spark: SparkSession, root: str) -> DataFrame:
    """All ACCOUNT change files as one table, columns matched by header name."""
    df, cols = _scan(spark, root, ds.ACCOUNT, ("change",))
    return df.select("file_path", "record_no", *cols)


def tag_full_load(spark: SparkSession, root: str) -> DataFrame:
    """SHIPMENT full-load records marked as ``L`` events."""
    df, cols = _scan(spark, root, "erp/stock/SHIPMENT", ("load",))
    tagged = lineage.tag_full_load(df)
    return tagged.select("file_path", "record_no", "Op", *[c for c in cols if c != "Op"])


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """ORDER_LINE change records with the six lineage columns; nothing is
    written."""
    df, cols = _scan(spark, root, ds.ORDER_LINE, ("change",))
    return lineage.enrich(df, cols)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from their file header's, written
    with their text to a quarantine table and returned."""
    acc = staging.accepted(_objects(spark, root)).select(
        "file_path", csv.field_count("header").alias("header_fields"))
    recs = ds.table(spark, root, "staged_records")
    bad = (
        recs.join(acc, "file_path")
        .withColumn("record_fields", csv.field_count("text"))
        .where(F.col("record_fields") != F.col("header_fields"))
        .select("file_path", "record_no", F.col("header_fields").cast("int"),
                F.col("record_fields").cast("int"), "text")
    )
    path = session.work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_path", "record_no", "header_fields", "record_fields")


def _lake_with_staged(spark, root, table_path, kinds) -> str:
    lake = session.work_dir(spark, "lake")
    st = ds.staged(spark, root)
    ingest.ingest_table(spark, st, table_path, lake, kinds)
    return f"{lake}/{table_path}"


def ingest_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the CONTACT load parts (twice: the rerun appends nothing) and
    the load-only WAREHOUSE table; return CONTACT's log."""
    lake = session.work_dir(spark, "lake")
    st = ds.staged(spark, root)
    for _ in range(2):
        ingest.ingest_table(spark, st, "crm/core/CONTACT", lake, ("load",))
    ingest.ingest_table(spark, st, "erp/stock/WAREHOUSE", lake, ("load",))
    from tidelog.sources import eventlog

    return eventlog.read_log(spark, f"{lake}/crm/core/CONTACT")


def ingest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the ACCOUNT change files, late ones included, into a fresh
    log; return what the log holds."""
    from tidelog.sources import eventlog

    path = _lake_with_staged(spark, root, ds.ACCOUNT, ("change",))
    return eventlog.read_log(spark, path)


def ingest_lake(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every accepted staged file of every table once; return the
    files recorded in the ledger by this run."""
    lake = session.work_dir(spark, "lake")
    result = ingest.ingest_lake(spark, ds.staged(spark, root), lake)
    return result["ingested"]
