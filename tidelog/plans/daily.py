"""Daily snapshot jobs for one table or a whole lake.

A run for date ``T`` uses yesterday's snapshot as its base when that
partition is committed and has ``Op = 'S'`` rows; otherwise it replays the
whole log up to ``T``.  Either way the written partition equals a rebuild,
and writing the same date again replaces it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog import session
from tidelog.operators import snapshot as snap
from tidelog.plans.ingest import for_each_table
from tidelog.sources import catalog, eventlog


@dataclass
class SnapshotRun:
    table_path: str
    as_of: dt.date
    method: str  # "advanced" or "rebuilt"
    path: str
    rows: int


def build_snapshot(spark: SparkSession, log: DataFrame, store: str, keys: list[str] | None,
                   as_of, replay_from=None, log_path: str | None = None) -> tuple[DataFrame, str]:
    """The snapshot of ``as_of`` as a DataFrame, and how it was made.

    With ``log_path``, days that got log files after the base was made are
    replayed as well, so late files count; a base that does not say when it
    read the log is not used."""
    t = snap.as_date(as_of)
    base_date = t - dt.timedelta(days=1)
    base = eventlog.read_base(spark, store, base_date)
    if base is not None:
        base = base.where(F.col("Op") == "S")
        if eventlog.has_rows(base):
            r = snap.as_date(replay_from) if replay_from is not None else base_date
            if log_path is not None:
                read_at = eventlog.log_read_at(spark, store, base_date)
                if read_at is None:
                    return snap.rebuild(log, keys, t), "rebuilt"
                # Two seconds cover storage that keeps whole seconds only.
                r = min(r, eventlog.first_day_written_since(spark, log_path, read_at - 2000) or r)
            buckets = eventlog.store_buckets(spark, store) if snap.KEY in base.columns else None
            return snap.advance(base, log, keys, r, t, buckets), "advanced"
    return snap.rebuild(log, keys, t), "rebuilt"


def snapshot_table(spark: SparkSession, log_path: str, store: str, keys: list[str] | None,
                   as_of, replay_from=None, files: int | None = None,
                   log: DataFrame | None = None, read_at: int | None = None, same_log: bool = False) -> SnapshotRun:
    """Write the snapshot of ``as_of`` for the log at ``log_path`` into
    ``store``; ``replay_from`` lowers the replay start when files stamped
    before the base landed after it.  ``log`` may pass the log already read,
    and ``read_at`` the storage time just before that.  With ``same_log`` the day
    before was made from the same ``log``, so no file can have come since.

    A keyed snapshot is stored in key buckets, so that the next one moves only
    the changes; with ``files`` it is stored as so many sorted key ranges."""
    if log is None or read_at is None:
        read_at = session.storage_time(spark, store)
        log = eventlog.read_log(spark, log_path)
    if keys and not files:
        eventlog.store_buckets(spark, store, log)
    df, method = build_snapshot(spark, log, store, keys, as_of, replay_from, None if same_log else log_path)
    if keys and not files:
        rows = eventlog.write_buckets(df, store, as_of, keys)
    else:
        rows = eventlog.write_snapshot(df, store, as_of, keys, files=files)
    eventlog.mark_log_read(spark, store, as_of, read_at)
    return SnapshotRun(log_path, snap.as_date(as_of), method, eventlog.snapshot_partition(store, as_of), rows)


def backfill(spark: SparkSession, log_path: str, store: str, keys: list[str] | None,
             first, last) -> list[SnapshotRun]:
    """Write one snapshot per day from ``first`` to ``last``, each advanced
    from the day before (the first day rebuilds when it has no base)."""
    runs = []
    day = snap.as_date(first)
    end = snap.as_date(last)
    read_at = session.storage_time(spark, store)
    log = eventlog.read_log(spark, log_path)
    while day <= end:
        runs.append(snapshot_table(spark, log_path, store, keys, day, log=log, read_at=read_at, same_log=bool(runs)))
        day += dt.timedelta(days=1)
    return runs


LAKE_RESULT = T.StructType([
    T.StructField("table_path", T.StringType()),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
    T.StructField("keyed", T.BooleanType()),
    T.StructField("snapshot_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def snapshot_lake(spark: SparkSession, lake_root: str, snapshot_root: str, catalog_path: str,
                  as_of, parallelism: int = 4) -> DataFrame:
    """Snapshot every table of a lake on ``as_of`` with its catalog key.

    The catalog is read once.  Tables are found by their committed log
    files; a table missing from the catalog is snapshotted keyless and
    reported as such; a table whose catalog names a column it lacks is not
    written and reported as failed.  Returns one row per table:
    ``table_path, key_columns, keyed, snapshot_rows, status``.
    """
    lake_root = lake_root.rstrip("/")
    cat = catalog.read_key_catalog(spark, catalog_path)
    tables = catalog.lake_manifest(spark, lake_root).select("table_path")
    resolved = catalog.resolve_keys(tables, cat).collect()
    results: dict[str, tuple] = {}

    def one_table(tpath: str) -> None:
        keys = list(by_path[tpath])
        log_path = f"{lake_root}/{tpath}"
        store = f"{snapshot_root.rstrip('/')}/{tpath}"
        read_at = session.storage_time(spark, store)
        log = eventlog.read_log(spark, log_path)
        if any(k not in log.columns for k in keys):
            results[tpath] = (tpath, keys, bool(keys), None, "failed: unknown key column")
            return
        run = snapshot_table(spark, log_path, store, keys or None, as_of, log=log, read_at=read_at)
        results[tpath] = (tpath, keys, bool(keys), run.rows, "keyed" if keys else "keyless")

    by_path = {r["table_path"]: r["key_columns"] for r in resolved}
    for_each_table(sorted(by_path), one_table, parallelism)
    return spark.createDataFrame([results[t] for t in sorted(results)], LAKE_RESULT)
