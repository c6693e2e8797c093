"""Log maintenance: removing events that a retried append stored twice, and
shrinking the old part of a log to what snapshots still need."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import names
from tidelog.operators import snapshot as snap
from tidelog.operators.lineage import PARTITIONS
from tidelog.sources import eventlog, journal


def duplicated_days(spark: SparkSession, path: str) -> list[tuple[int, int, int]]:
    """Change days of the log at ``path`` that hold copies of an event."""
    log = eventlog.read_log(spark, path)
    rows = (
        session.dealt_out(log, log.count(), "cdc_filename", "cdc_file_seq").groupBy(*PARTITIONS, "cdc_filename", "cdc_file_seq")
        .count()
        .where("count > 1")
        .select(*PARTITIONS)
        .distinct()
        .collect()
    )
    return sorted(tuple(r) for r in rows)


def dedupe_log(spark: SparkSession, path: str, work_root: str | None = None) -> list[tuple]:
    """Keep one copy of each ``(cdc_filename, cdc_file_seq)`` in the log at
    ``path``, rewriting only the day partitions that hold copies.

    Copies share their lineage and are equal in every column, so the kept
    copy is determined and keyed snapshots are unchanged.  The cleaned days
    are first written to a work folder, then swapped in with a dynamic
    partition overwrite, so the log is never read and overwritten by the
    same job.  Returns the rewritten days.
    """
    days = duplicated_days(spark, path)
    if not days:
        return []
    cond = F.lit(False)
    for y, m, d in days:
        cond = cond | ((F.col("cdc_year") == y) & (F.col("cdc_month") == m) & (F.col("cdc_day") == d))
    own = work_root is None
    base = (work_root or session.work_dir(spark, "dedupe")).rstrip("/")
    work = base + "/days"
    copied = eventlog.read_log(spark, path).where(cond)
    rows, event = copied.count(), ["cdc_filename", "cdc_file_seq"]
    # A day is shared by as many tasks as its rows need, so each writes few files.
    share = F.pmod(F.xxhash64(*event), F.lit(rows // len(days) // session.TASK_ROWS + 1))
    dealt = session.dealt_out(copied.withColumn("_share", share), rows, *PARTITIONS, "_share")
    cleaned = dealt.dropDuplicates([*PARTITIONS, "_share", *event]).drop("_share")
    cleaned.write.partitionBy(*PARTITIONS).mode("overwrite").parquet(work)
    staged = eventlog.in_log_order(session.in_small_splits(spark, lambda own: own.read.schema(cleaned.schema).parquet(work)))

    def swap() -> list[dt.date]:
        staged.write.partitionBy(*PARTITIONS).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
        return [dt.date(*day) for day in days]

    journal.recorded(spark, path, [(f.name, f.dataType.simpleString()) for f in staged.schema], swap)
    if own:
        # The cleaned copy was made by this run; the log now holds it.
        session.remove_run_folder(spark, base)
    return days


def compact_log(spark: SparkSession, path: str, keys: list[str], cutoff) -> list[dt.date]:
    """Keep of all events before ``cutoff`` the last one of each key, deletes
    included, so that snapshots from the day before the cutoff on stay as they are,
    whatever late files still come.  Returns the days that were rewritten.

    The events that stay are first stored under ``<path>/_compaction``, then the
    days are replaced one after the other.  If that is cut off, the next run takes
    the stored events back in, so none is lost.  Keyless tables are refused: their
    snapshots need every event.
    """
    if not keys:
        raise ValueError("a log without a key needs all its events")
    path = path.rstrip("/")
    log = eventlog.read_log(spark, path)
    old = log.where(names.change_day() < F.lit(snap.as_date(cutoff)))
    days = [dt.date(*r) for r in old.select(*PARTITIONS).distinct().collect()]
    copies = f"{path}/_compaction"
    cut_off = [f"{copies}/{name}" for name in session.child_dirs(spark, copies) if not name.startswith("finished-")]
    cut_off = [c for c in cut_off if session.is_committed(spark, c) and not session.path_exists(spark, c.replace("/_compaction/", "/_compaction/finished-"))]
    for copy in cut_off:
        old = old.unionByName(spark.read.schema(log.schema).parquet(copy))

    copy = f"{copies}/{uuid.uuid4().hex}"
    snap.winners(old, keys).write.partitionBy(*PARTITIONS).parquet(copy)
    last = spark.read.schema(log.schema).parquet(copy)
    if cut_off or last.count() < old.count():
        last.write.partitionBy(*PARTITIONS).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
        filled = {dt.date(*r) for r in last.select(*PARTITIONS).distinct().collect()}
        for day in sorted(set(days) - filled):
            folder = "/".join([path, *(f"{c}={v}" for c, v in zip(PARTITIONS, (day.year, day.month, day.day)))])
            last.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(folder)
    else:
        days = []
    for done in (*cut_off, copy):
        session.make_folder(spark, done.replace("/_compaction/", "/_compaction/finished-"))
    session.remove_run_folder(spark, copy)
    return sorted(days)
