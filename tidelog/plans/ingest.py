"""Ingest: staged CSV records become events appended to day-partitioned logs.

Safety rules:

* Staged input is never deleted or moved.
* Objects are classified first; rejected names are reported and never
  written, and nothing is appended before classification is done.
* Each table's append contains only events whose ``(cdc_filename,
  cdc_file_seq)`` is not in the log yet (checked within the change days the
  batch touches), and the ledger is updated after the append.  A run
  stopped between the two, or a plain rerun, therefore adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.operators import lineage
from tidelog.sources import eventlog, staging
from tidelog.sources.staging import Staging

LEDGER_COLUMNS = ["file_path", "table_path", "kind", "stamp", "records", "run_id", "ingested_at"]


def table_events(st: Staging, files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Events of the given accepted files of one table, columns matched by
    header name (a column a file lacks is NULL)."""
    cols = columns if columns is not None else staging.header_columns(files)
    long = staging.parsed(st, files)
    return lineage.enrich(staging.to_columns(long, cols), cols)


def _event_columns(header: list[str]) -> list[str]:
    """``Op`` and the columns of a batch.  Logs are read by column name, so a
    batch needs no columns that only earlier ones had."""
    return ["Op", *(c for c in header if c != "Op")]


def ingest_files(spark: SparkSession, st: Staging, files: DataFrame, log_path: str) -> DataFrame:
    """Append the events of ``files`` (accepted files of one table) to the
    log at ``log_path``; returns the events that were new."""
    events = table_events(st, files, _event_columns(staging.header_columns(files)))
    fresh = eventlog.new_events(spark, events, log_path, file_days(files))
    eventlog.append_log(fresh, log_path)
    return fresh


def file_days(files: DataFrame) -> list[tuple[int, int, int]]:
    """Change days of accepted files, from their stamps (metadata only)."""
    rows = files.select(F.substring("stamp", 1, 8).alias("d")).distinct().collect()
    return sorted((int(r["d"][:4]), int(r["d"][4:6]), int(r["d"][6:8])) for r in rows)


def ingest_table(spark: SparkSession, st: Staging, table_path: str, lake_root: str,
                 kinds: tuple[str, ...] = ("load", "change")) -> str:
    """Ingest one table's accepted files of the given kinds into
    ``<lake_root>/<table_path>``; returns the log path."""
    files = staging.accepted(st.objects).where(
        (F.col("table_path") == table_path) & F.col("kind").isin(*kinds)
    )
    path = f"{lake_root.rstrip('/')}/{table_path}"
    ingest_files(spark, st, files, path)
    return path


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    if not session.path_exists(spark, ledger_path):
        return None
    return spark.read.parquet(ledger_path)


def for_each_table(tables: list[str], job, parallelism: int = 4) -> None:
    """Run ``job(table)`` for independent tables on a small thread pool;
    Spark runs the jobs of different threads side by side.  The first
    failure is raised once all started tables have finished."""
    if parallelism <= 1 or len(tables) <= 1:
        for t in tables:
            job(t)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(job, t) for t in tables]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def ingest_lake(spark: SparkSession, st: Staging, lake_root: str,
                ledger_path: str | None = None, work_root: str | None = None,
                parallelism: int = 4) -> dict:
    """Ingest every accepted staged file once into the log at the same
    relative path under ``lake_root``, and record it in the ledger.

    Returns ``{"ingested": DataFrame, "rejected": DataFrame, "ledger": path}``;
    ``ingested`` has one row per file of this run with ``file_path,
    table_path, kind, stamp, records``.
    """
    lake_root = lake_root.rstrip("/")
    ledger_path = ledger_path or f"{lake_root}/_ingest_ledger"
    run_id = uuid.uuid4().hex
    classified = staging.classify(st.objects)
    rejected = classified.where(F.col("kind") == "rejected").select(
        "file_path", "table_path", "reason"
    )
    pending = classified.where(F.col("kind").isin(*staging.ACCEPTED_KINDS))
    ledger = read_ledger(spark, ledger_path)
    if ledger is not None:
        pending = pending.join(ledger.select("file_path"), "file_path", "left_anti")

    tables = [r["table_path"] for r in pending.select("table_path").distinct().collect()]
    if not tables:
        empty = spark.createDataFrame([], "file_path string, table_path string, kind string, "
                                          "stamp string, records bigint")
        return {"ingested": empty, "rejected": rejected, "ledger": ledger_path}

    # Parse once into a schema-free table partitioned by table path, so each
    # table's pass reads only its own records.
    work = work_root or session.work_dir(spark, "ingest")
    parsed_path = f"{work}/parsed-{run_id}"
    long = staging.parsed(st, pending)
    long.write.partitionBy("table_path").mode("overwrite").parquet(parsed_path)
    # The schema is known, also where no file has a record.  An empty table path
    # (files directly under the bucket) is read back as NULL.
    parsed = spark.read.schema(long.schema).parquet(parsed_path).na.fill("", ["table_path"])
    counts = parsed.groupBy("file_path").agg(F.count("*").alias("records"))
    report = (
        pending.select("file_path", "table_path", "kind", "stamp")
        .join(counts, "file_path", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    )
    report_rows = report.persist()

    headers = staging.header_columns_by_table(pending)
    days: dict[str, list] = {}
    for r in pending.select("table_path", F.substring("stamp", 1, 8).alias("d")).distinct().collect():
        days.setdefault(r["table_path"], []).append((int(r["d"][:4]), int(r["d"][4:6]), int(r["d"][6:8])))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger_lock = threading.Lock()

    def one_table(tpath: str) -> None:
        log_path = f"{lake_root}/{tpath}".rstrip("/")
        cols = _event_columns(headers.get(tpath, []))
        table_long = parsed.where(F.col("table_path") == tpath)
        events = lineage.enrich(staging.to_columns(table_long, cols), cols)
        fresh = eventlog.new_events(spark, events, log_path, days.get(tpath, []))
        eventlog.append_log(fresh, log_path)
        entries = (
            report_rows.where(F.col("table_path") == tpath)
            .withColumn("run_id", F.lit(run_id))
            .withColumn("ingested_at", F.lit(now))
            .select(*LEDGER_COLUMNS)
        )
        # Logs live in separate folders and are written concurrently; the
        # shared ledger folder takes one writer at a time.
        with ledger_lock:
            entries.write.mode("append").parquet(ledger_path)

    for_each_table(sorted(tables), one_table, parallelism)
    report_rows.unpersist()
    if work_root is None:
        # The parsed copy was made by this run under its own work folder.
        session.remove_run_folder(spark, work)
    result = spark.read.parquet(ledger_path).where(F.col("run_id") == run_id)
    return {
        "ingested": result.select("file_path", "table_path", "kind", "stamp", "records"),
        "rejected": rejected,
        "ledger": ledger_path,
    }


def ingest_staging_root(spark: SparkSession, staging_root: str, lake_root: str,
                        uri_root: str | None = None, ledger_path: str | None = None,
                        parallelism: int = 4, group_files: int = staging.GROUP_FILES) -> dict:
    """Ingest every accepted file found under ``staging_root`` into the logs
    under ``lake_root`` (see :func:`ingest_lake`).  Files that the ledger holds
    are not opened again; the others are read in groups, each recorded before the
    next, so that neither the driver nor a rerun depends on how many there are."""
    ledger_path = ledger_path or f"{lake_root.rstrip('/')}/_ingest_ledger"
    ingested = None
    while True:
        st = staging.from_directory(spark, staging_root, uri_root, read_ledger(spark, ledger_path), group_files)
        result = ingest_lake(spark, st, lake_root, ledger_path=ledger_path, parallelism=parallelism)
        ingested = result["ingested"] if ingested is None else ingested.unionByName(result["ingested"])
        if not st.more:
            return {**result, "ingested": ingested}
