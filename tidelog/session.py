"""Session-level helpers: shared work folders and file-system checks.

Jobs that persist intermediate state (snapshot stores, ledgers, stream
checkpoints) put it under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only when a session has none (a unit test on one
machine) is a private temporary folder set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import urllib.parse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Event logs unpack to many times their stored size, and tasks sort or group what
#: they read before they send it on; so they read less at once than Spark's 128 MB.
SPLIT_BYTES = 16 << 20
#: Rows that a task sorts or groups at once after :func:`dealt_out`.
TASK_ROWS = 250_000
#: Parts into which :func:`for_writing` lets shuffles deal rows; Spark joins small ones again.
WRITE_PARTS = 600
#: Folders that a task of :func:`for_writing` fills side by side.
OPEN_FOLDERS = 100


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a temporary one only
    when the session has none."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="tidelog-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidelog/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker
    exists.  A folder without it holds a partial or failed write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty if it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def listing(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """``path, length, modificationTime`` of the files under ``root`` whose names
    match ``names``, without their content.

    Spark deals out files by their size, which says nothing about a listing, so
    this one has its own session in which all cores get a like share of the files."""
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 50))
    files = own.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", names).load(root)
    return DataFrame(files._jdf, spark).select("path", "length", "modificationTime", "_metadata")


def in_small_splits(spark: SparkSession, load: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """What ``load`` reads from Parquet files, at most :data:`SPLIT_BYTES` of them in a task.

    The size of splits is a setting of the session that reads, so the files are
    opened in one of their own; a view hands them over to ``spark``."""
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    view = f"rows_{uuid.uuid4().hex}"
    load(own).createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def for_writing(df: DataFrame) -> DataFrame:
    """``df`` in a session of its own, to be written by tasks whose memory does not grow
    with the rows: shuffles deal out more parts than the session's setting, which Spark
    joins again up to a fixed size, and rows for several folders are not sorted first."""
    spark = df.sparkSession
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    parts = max(WRITE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SPLIT_BYTES))
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS))
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return own.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def dealt_out(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, which has about so many ``rows``, dealt out by ``columns``: to more tasks
    than the session's shuffle partitions, if these would get over :data:`TASK_ROWS` each."""
    tasks = rows // TASK_ROWS + 1
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*columns)
    return df.repartition(tasks, *columns)


def storage_time(spark: SparkSession, folder: str) -> int:
    """The time of the storage that holds ``folder``, in milliseconds, to compare
    with the times of its files: that of an empty file made and removed here."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/_clock-{uuid.uuid4().hex}")
    fs.create(p).close()
    now = fs.getFileStatus(p).getModificationTime()
    fs.delete(p, False)
    return int(now)


def quoted(name: str) -> str:
    """A name as a part of a folder name."""
    return urllib.parse.quote(name, safe="")


def unquoted(part: str) -> str:
    return urllib.parse.unquote(part)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the calling job created in this same run
    (for example an intermediate copy under :func:`work_dir`).  Never call
    it on a path that came from an argument, a setting or the data."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
