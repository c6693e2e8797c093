"""Parquet storage of event logs and snapshot stores.

Layout, with the same relative table path in every zone::

    <lake>/<table_path>/cdc_year=2024/cdc_month=3/cdc_day=5/part-*.parquet
    <snapshots>/<table_path>/cdc_snapshot_date=2024-03-31/part-*.parquet

The log is append-only and partitioned by change day (values not
zero-padded).  A snapshot partition holds a whole table on one date and is
replaced, never appended, when that date is written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog import session
from tidelog.functions import names
from tidelog.operators.lineage import LINEAGE, PARTITIONS
from tidelog.operators.snapshot import KEY, SNAPSHOT_DATE, as_date, key_text
from tidelog.sources import journal

LINEAGE_SCHEMA = T.StructType(
    [T.StructField("Op", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LINEAGE[:3]]
    + [T.StructField(c, T.IntegerType()) for c in PARTITIONS]
)


def log_columns(df: DataFrame) -> list[str]:
    """``Op``, the source columns, then the six lineage columns."""
    src = [c for c in df.columns if c not in ("Op", *LINEAGE, SNAPSHOT_DATE, KEY)]
    return ["Op", *src, *LINEAGE]


def in_log_order(df: DataFrame) -> DataFrame:
    return df.select(*log_columns(df))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A table's whole log with its day partitions as integer columns,
    schemas of different appends merged by name.  A table without committed
    data yields an empty DataFrame instead of an error.

    The columns come from the log's journal; only a log without one has its
    files opened to merge their schemas."""
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], LINEAGE_SCHEMA)
    columns = journal.column_types(spark, path)
    if columns:
        schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in columns.items())
        return in_log_order(session.in_small_splits(spark, lambda own: own.read.schema(schema).parquet(path)))
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except Exception as exc:  # no data files at all
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LINEAGE_SCHEMA)
        raise
    for c in PARTITIONS:
        df = df.withColumn(c, F.col(c).cast("int"))
    return in_log_order(df)


def append_log(df: DataFrame, path: str) -> int:
    """Append events to a table's log, one folder per change day, and note in its
    journal which days they touched.  Returns the number of events."""
    rows, seen = session.for_writing(in_log_order(df)), Observation()
    day = names.change_day()

    def append() -> list:
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(day).alias("first"), F.max(day).alias("last")).write.partitionBy(
            *PARTITIONS).mode("append").parquet(path)
        return [seen.get[k] for k in ("first", "last") if seen.get[k]]

    journal.recorded(df.sparkSession, path, [(f.name, f.dataType.simpleString()) for f in rows.schema], append)
    return seen.get["rows"]


def new_events(spark: SparkSession, df: DataFrame, path: str,
               days: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """The events of ``df`` that the log at ``path`` does not hold yet,
    compared by ``(cdc_filename, cdc_file_seq)`` within the change days
    ``df`` touches.  Appending only these makes a retried ingest safe.

    ``days`` (the change days of the batch) can be given from file
    metadata, since every record of a file shares its file's day.  Only the
    folders of those days are listed and read, two columns of them.
    """
    if days is None:
        days = [tuple(r) for r in df.select(*PARTITIONS).distinct().collect()]
    folders = [f"{path}/" + "/".join(f"{c}={v}" for c, v in zip(PARTITIONS, day)) for day in days]
    folders = [f for f in folders if session.path_exists(spark, f)]
    if not folders:
        return df
    event = ["cdc_filename", "cdc_file_seq"]
    held = spark.read.schema("cdc_filename string, cdc_file_seq string").parquet(*folders)
    return df.join(held, event, "left_anti").select(*df.columns)


def snapshot_partition(store: str, as_of) -> str:
    return f"{store.rstrip('/')}/{SNAPSHOT_DATE}={as_date(as_of).isoformat()}"


def write_snapshot(df: DataFrame, store: str, as_of, keys: list[str] | None = None,
                   files: int | None = None) -> int:
    """Write one dated snapshot partition, replacing what the date held, and
    return its number of rows.

    Keyed snapshots are range-partitioned and sorted by key (string order),
    so each file covers a disjoint key range in order; ``files=1`` writes a
    single file.  An empty result leaves the date empty.
    """
    out = session.for_writing(df.select(*log_columns(df)))
    if keys:
        if files:
            out = out.repartitionByRange(files, *keys)
        else:
            out = out.repartitionByRange(*keys)
        out = out.sortWithinPartitions(*keys)
    elif files:
        out = out.coalesce(files)
    seen = Observation()
    out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(snapshot_partition(store, as_of))
    return seen.get["rows"]


def _bucket_counts(spark: SparkSession, store: str) -> list[int]:
    return [int(n) for n in session.child_dirs(spark, f"{store.rstrip('/')}/_key_buckets")]


def _relation(spark: SparkSession, path: str, schema: str, buckets: int) -> DataFrame:
    """The files of ``path`` as a table that Spark knows to be bucketed by key.

    Only tables carry bucket numbers, so one is declared over the folder and
    dropped again; the files stay where they are."""
    table = f"snapshot_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def write_buckets(df: DataFrame, store: str, as_of, keys: list[str]) -> int:
    """Like :func:`write_snapshot`, in as many key buckets as the whole ``store``
    has, each file sorted by key.  The next snapshot can then be advanced from
    this one without moving its rows.

    Rows that come with their ``cdc_key`` are taken to be dealt out by it already.
    """
    df = session.for_writing(df)
    spark = df.sparkSession
    buckets = store_buckets(spark, store)
    if KEY not in df.columns:
        df = df.withColumn(KEY, key_text(keys)).repartition(buckets, KEY)
    table, seen = f"snapshot_{uuid.uuid4().hex}", Observation()
    df.select(*log_columns(df), KEY).observe(seen, F.count(F.lit(1)).alias("rows")).write.format("parquet").bucketBy(
        buckets, KEY).sortBy(*keys).mode("overwrite").option("path", snapshot_partition(store, as_of)).saveAsTable(table)
    spark.sql(f"DROP TABLE {table}")
    return seen.get["rows"]


def store_buckets(spark: SparkSession, store: str, log: DataFrame | None = None) -> int:
    """The number of key buckets of a store: that of its first bucketed snapshot,
    then the session's number of shuffle partitions, or more where ``log`` is given
    and has too many events for so few tasks."""
    found = _bucket_counts(spark, store)
    if not found:
        needed = log.count() // session.TASK_ROWS + 1 if log is not None else 1
        found = [max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))]
        session.make_folder(spark, f"{store.rstrip('/')}/_key_buckets/{found[0]}")
    return min(found)


def read_snapshot(spark: SparkSession, store: str, as_of) -> DataFrame | None:
    """The snapshot of one date, or None when that date has no committed
    write (a missing ``_SUCCESS`` marker means a partial write)."""
    df = read_base(spark, store, as_of)
    return df.select(*log_columns(df), SNAPSHOT_DATE) if df is not None else None


def read_base(spark: SparkSession, store: str, as_of) -> DataFrame | None:
    """:func:`read_snapshot` to advance from: a snapshot in buckets has its
    ``cdc_key``, and joins by it leave its rows where they are."""
    path = snapshot_partition(store, as_of)
    if not session.is_committed(spark, path):
        return None
    df = spark.read.parquet(path)
    if KEY in df.columns:
        schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)
        df = _relation(spark, path, schema, store_buckets(spark, store))
    return df.withColumn(SNAPSHOT_DATE, F.lit(as_date(as_of)).cast("date"))


def in_stored_order(spark: SparkSession, store: str, as_of) -> DataFrame:
    """A snapshot written as key ranges (:func:`write_snapshot`) with ``position``,
    the 1-based rank of each row by key.  It follows from the order of the files,
    their sizes and a row's place in its file, so nothing is sorted again."""
    path = snapshot_partition(store, as_of)
    rows = spark.read.parquet(path).select("*", F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("_part"),
                                           F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_part", "_file").agg(F.count("*").alias("_size")).select(
        "_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(files), "_file").withColumn("position", F.col("_before") + F.col("_row") + 1).drop(
        "_part", "_file", "_row", "_before")


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Every date of a snapshot store, schemas merged, with the snapshot
    date as a date column."""
    df = spark.read.option("mergeSchema", True).option("basePath", store).parquet(store)
    df = df.withColumn(SNAPSHOT_DATE, F.col(SNAPSHOT_DATE).cast("date"))
    return df.select(*log_columns(df), SNAPSHOT_DATE)


def previous_snapshot(snapshots: DataFrame, run_date) -> DataFrame:
    """Yesterday's snapshot rows (``Op = 'S'``) for a run date; a partition
    filter on the store."""
    return snapshots.where(
        (F.col("Op") == "S") & (F.col(SNAPSHOT_DATE) == F.date_sub(F.lit(as_date(run_date)), 1))
    )


def mark_log_read(spark: SparkSession, store: str, as_of, read_at: int) -> None:
    """Record when the log was read for the snapshot of ``as_of``."""
    session.make_folder(spark, f"{store.rstrip('/')}/_log_read/{as_date(as_of).isoformat()}/{read_at}")


def log_read_at(spark: SparkSession, store: str, as_of) -> int | None:
    """When the log was last read for the snapshot of ``as_of``, if recorded."""
    times = session.child_dirs(spark, f"{store.rstrip('/')}/_log_read/{as_date(as_of).isoformat()}")
    return max(map(int, times), default=None)


def first_day_written_since(spark: SparkSession, log_path: str, since: int):
    """The earliest change day with events appended at ``since`` (storage time,
    milliseconds) or later; None without any.  The log's journal knows; the files
    are listed only where it has a gap."""
    complete, first = journal.first_day_since(spark, log_path, since)
    if complete:
        return first
    files = session.listing(spark, log_path, "*.parquet").where(F.col("modificationTime") >= F.timestamp_millis(F.lit(since)))
    part = lambda name: F.regexp_extract("path", rf"/cdc_{name}=(\d+)/", 1).cast("int")
    return files.agg(F.min(F.make_date(part("year"), part("month"), part("day")))).first()[0]


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; stops at the first row."""
    return not df.isEmpty()

