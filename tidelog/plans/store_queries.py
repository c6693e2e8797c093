"""Queries that run the snapshot and log jobs against real storage.

Each function takes ``(spark, root)``, writes what the job writes (a log, a
snapshot store, a ledger) under a fresh folder of the session's checkpoint
folder, and returns what it reads back, so the result reflects storage and
not only the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import names
from tidelog.operators import snapshot as snap
from tidelog.plans import dataset as ds
from tidelog.plans import daily, ingest
from tidelog.plans.current import CurrentTable
from tidelog.sources import catalog, eventlog, staging

MARCH_31 = dt.date(2024, 3, 31)


def _account(spark, root) -> DataFrame:
    return ds.log(spark, root, "account_events")


def write_lake(spark: SparkSession, root: str, lake: str, logs=tuple(ds.LOG_TABLES)) -> str:
    """Store the dataset's logs as day-partitioned logs under ``lake``
    (each log in its own folder, written side by side)."""
    ingest.for_each_table(
        list(logs),
        lambda name: eventlog.append_log(ds.log(spark, root, name), f"{lake}/{ds.LOG_TABLES[name]}"),
    )
    return lake


def _account_store(spark, root, dates) -> str:
    """A snapshot store of ACCOUNT holding the rebuilt snapshots of ``dates``."""
    store = session.work_dir(spark, "snapshots") + "/" + ds.ACCOUNT
    log = _account(spark, root)
    for d in dates:
        eventlog.write_snapshot(snap.rebuild(log, ds.ACCOUNT_KEY, d), store, d, ds.ACCOUNT_KEY)
    return store


def snapshot_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ACCOUNT for 2024-03-15 from the whole log, write the dated
    partition (sorted by key) and return it."""
    store = session.work_dir(spark, "snapshots") + "/" + ds.ACCOUNT
    as_of = dt.date(2024, 3, 15)
    eventlog.write_snapshot(snap.rebuild(_account(spark, root), ds.ACCOUNT_KEY, as_of), store, as_of,
                            ds.ACCOUNT_KEY)
    return eventlog.read_snapshot(spark, store, as_of)


def snapshot_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Advance the 2024-03-29 ACCOUNT snapshot, stored in key buckets, to
    2024-03-31 by replaying log days from 2024-03-29; equals a rebuild."""
    base_day, as_of, replay = dt.date(2024, 3, 29), MARCH_31, dt.date(2024, 3, 29)
    store, log = session.work_dir(spark, "snapshots") + "/" + ds.ACCOUNT, _account(spark, root)
    eventlog.store_buckets(spark, store, log)
    eventlog.write_buckets(snap.rebuild(log, ds.ACCOUNT_KEY, base_day), store, base_day, ds.ACCOUNT_KEY)
    base = eventlog.read_base(spark, store, base_day)
    df = snap.advance(base, log, ds.ACCOUNT_KEY, replay, as_of, eventlog.store_buckets(spark, store))
    eventlog.write_buckets(df, store, as_of, ds.ACCOUNT_KEY)
    return eventlog.read_snapshot(spark, store, as_of)


def snapshot_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ORDER_LINE snapshot job for 2024-03-16, run twice over a store
    that holds 2024-03-15 from an earlier run."""
    lake = session.work_dir(spark, "lake")
    write_lake(spark, root, lake, ["order_line_events"])
    log_path = f"{lake}/{ds.ORDER_LINE}"
    store = session.work_dir(spark, "snapshots") + "/" + ds.ORDER_LINE
    daily.snapshot_table(spark, log_path, store, ds.ORDER_LINE_KEY, dt.date(2024, 3, 15))
    for _ in range(2):
        run = daily.snapshot_table(spark, log_path, store, ds.ORDER_LINE_KEY, dt.date(2024, 3, 16))
    return eventlog.read_snapshot(spark, store, run.as_of)


def snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily ACCOUNT snapshots for March 2024, each advanced from the day
    before; one row per day and present key with the winner's Op as stored in the log."""
    lake = session.work_dir(spark, "lake")
    write_lake(spark, root, lake, ["account_events"])
    log_path = f"{lake}/{ds.ACCOUNT}"
    store = session.work_dir(spark, "snapshots") + "/" + ds.ACCOUNT
    daily.backfill(spark, log_path, store, ds.ACCOUNT_KEY, dt.date(2024, 3, 1), MARCH_31)
    snaps = eventlog.read_snapshots(spark, store).select(
        "cdc_snapshot_date", "ID", "cdc_filename", "cdc_file_seq")
    ops = eventlog.read_log(spark, log_path).select(
        "cdc_filename", "cdc_file_seq", F.col("Op").alias("winner_op")
    ).dropDuplicates(["cdc_filename", "cdc_file_seq"])
    return snaps.join(ops, ["cdc_filename", "cdc_file_seq"], "left").select(
        "cdc_snapshot_date", "ID", "cdc_file_seq", "winner_op")


def snapshot_lake(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot every table of a lake on 2024-03-31 with its catalog key."""
    lake = write_lake(spark, root, session.work_dir(spark, "lake"))
    out = daily.snapshot_lake(spark, lake, session.work_dir(spark, "snapshots"),
                              f"{root.rstrip('/')}/key_catalog.parquet", MARCH_31)
    return out.select("table_path", "key_columns", "keyed", "snapshot_rows")


def key_sorted_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Position of each ACCOUNT row of 2024-03-31 in key (string) order, as
    written: files hold disjoint, sorted key ranges."""
    store = _account_store(spark, root, [MARCH_31])
    return eventlog.in_stored_order(spark, store, MARCH_31).select("position", "ID", "cdc_file_seq")


def has_previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Whether yesterday's snapshot has rows, for run dates 2024-03-29 to
    2024-04-01, over a store holding 2024-03-29 and 2024-03-30."""
    store = _account_store(spark, root, [dt.date(2024, 3, 29), dt.date(2024, 3, 30)])
    first, last = dt.date(2024, 3, 29), dt.date(2024, 4, 1)
    wanted = [first + dt.timedelta(days=i - 1) for i in range((last - first).days + 1)]
    present = (
        eventlog.read_snapshots(spark, store)
        .where(F.col("cdc_snapshot_date").isin(*wanted))
        .where(F.col("Op") == "S")
        .select(F.col("cdc_snapshot_date").alias("d"))
        .distinct()
        .withColumn("has_previous", F.lit(True))
    )
    runs = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    return runs.join(present, F.date_sub("run_date", 1) == F.col("d"), "left").select(
        "run_date", F.coalesce("has_previous", F.lit(False)).alias("has_previous"))


def previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's rows for run date 2024-03-31 from a store holding
    2024-03-29 to 2024-03-31."""
    store = _account_store(spark, root, [dt.date(2024, 3, 29), dt.date(2024, 3, 30), MARCH_31])
    return eventlog.previous_snapshot(eventlog.read_snapshots(spark, store), MARCH_31)


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every row of a store holding 2024-03-30 and 2024-03-31."""
    store = _account_store(spark, root, [dt.date(2024, 3, 30), MARCH_31])
    return eventlog.read_snapshots(spark, store)


def snapshot_as_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored 2024-03-30 snapshot in the shape of the log."""
    d = dt.date(2024, 3, 30)
    store = _account_store(spark, root, [d])
    return snap.snapshot_as_events(eventlog.read_snapshot(spark, store, d))


def union_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's stored snapshot plus the log rows of 2024-03-31, matched
    by column name."""
    d = dt.date(2024, 3, 30)
    store = _account_store(spark, root, [d])
    base = snap.snapshot_as_events(eventlog.read_snapshot(spark, store, d))
    today = snap.day_slice(_account(spark, root), MARCH_31, MARCH_31)
    out = base.unionByName(today, allowMissingColumns=True)
    return out.select(*eventlog.log_columns(out))


def write_event_log(spark: SparkSession, root: str) -> DataFrame:
    """ORDER_LINE appended to an empty log in two batches, read back."""
    path = session.work_dir(spark, "lake") + "/" + ds.ORDER_LINE
    log = ds.log(spark, root, "order_line_events")
    cut = F.lit(dt.date(2024, 3, 15))
    eventlog.append_log(log.where(names.change_day() <= cut), path)
    eventlog.append_log(log.where(names.change_day() > cut), path)
    return eventlog.read_log(spark, path)


def scan_event_log(spark: SparkSession, root: str) -> DataFrame:
    """An ACCOUNT log of the stored events plus the ingested staged change
    files (which add TIER), read back with schemas merged."""
    lake = write_lake(spark, root, session.work_dir(spark, "lake"), ["account_events"])
    ingest.ingest_table(spark, ds.staged(spark, root), ds.ACCOUNT, lake, ("change",))
    return eventlog.read_log(spark, f"{lake}/{ds.ACCOUNT}")


def dedupe_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated appends from a stored ACCOUNT log by rewriting only
    the day partitions that hold copies; return the log read back."""
    from tidelog.plans.maintenance import dedupe_log

    lake = write_lake(spark, root, session.work_dir(spark, "lake"), ["account_events"])
    path = f"{lake}/{ds.ACCOUNT}"
    dedupe_log(spark, path)
    return eventlog.read_log(spark, path)


def compact_event_log(spark: SparkSession, root: str) -> DataFrame:
    """A stored ACCOUNT log whose events before 2024-03-15 are reduced to the
    last one of each key, read back."""
    from tidelog.plans.maintenance import compact_log

    lake = write_lake(spark, root, session.work_dir(spark, "lake"), ["account_events"])
    path = f"{lake}/{ds.ACCOUNT}"
    compact_log(spark, path, ds.ACCOUNT_KEY, dt.date(2024, 3, 15))
    return eventlog.read_log(spark, path)


def scan_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The key catalog as stored, with row positions."""
    return catalog.read_key_catalog(spark, f"{root.rstrip('/')}/key_catalog.parquet")


def primary_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Key columns of each table known from the logs or staged files, with
    ``keyed``, ``keyless`` or ``unknown_column``."""
    from tidelog.functions import csv

    log_tables = None
    for name, tpath in ds.LOG_TABLES.items():
        cols = [c for c in ds.table(spark, root, name).columns]
        part = spark.createDataFrame([(tpath, cols)], "table_path string, cols array<string>")
        log_tables = part if log_tables is None else log_tables.unionByName(part)
    staged_tables = staging.accepted(ds.table(spark, root, "staged_files")).select(
        "table_path", csv.header_names("header").alias("cols"))
    tables = log_tables.unionByName(staged_tables).select("table_path", F.explode_outer("cols").alias("col")).groupBy(
        "table_path").agg(F.collect_set("col").alias("table_columns"))
    cat = catalog.read_key_catalog(spark, f"{root.rstrip('/')}/key_catalog.parquet")
    return catalog.resolve_keys(tables, cat).select(
        "table_path", "table_name", "key_columns", catalog.key_status().alias("status"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT keys inserted, deleted or updated between the snapshots of
    2024-03-30 and 2024-03-31."""
    log = _account(spark, root)
    old = snap.rebuild(log, ds.ACCOUNT_KEY, dt.date(2024, 3, 30))
    new = snap.rebuild(log, ds.ACCOUNT_KEY, MARCH_31)
    return diff_states(old, new, "ID", ("inserted", "deleted", "updated"))


def diff_states(old: DataFrame, new: DataFrame, key: str, labels) -> DataFrame:
    """Keys whose presence or winning sequence key differs between two
    states (one row per key each; NULL is one key)."""
    appeared, vanished, replaced = labels
    o = old.select(F.col(key).alias("_ok"), F.col("cdc_file_seq").alias("old_seq"))
    n = new.select(F.col(key).alias("_nk"), F.col("cdc_file_seq").alias("new_seq"))
    j = o.join(n, o["_ok"].eqNullSafe(n["_nk"]), "full")
    in_old = F.col("old_seq").isNotNull()
    in_new = F.col("new_seq").isNotNull()
    change = (
        F.when(in_new & ~in_old, F.lit(appeared))
        .when(in_old & ~in_new, F.lit(vanished))
        .when(F.col("old_seq") != F.col("new_seq"), F.lit(replaced))
    )
    return j.select(
        F.when(in_old, F.col("_ok")).otherwise(F.col("_nk")).alias(key),
        change.alias("change"), "old_seq", "new_seq",
    ).where(F.col("change").isNotNull())


def live_key_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live ACCOUNT keys per day of March 2024 with keys that appeared and
    vanished since the previous day.

    Instead of 31 snapshots, each key's presence is followed day by day:
    its last event of a day decides whether it is present after that day,
    and only changes of presence are counted.  Per key there is at most one
    row per day, so no key can overload a task."""
    from pyspark.sql import Window

    log = snap.until(_account(spark, root), MARCH_31).withColumn("day", names.change_day())
    w_day = Window.partitionBy("ID", "day").orderBy(*snap.event_order())
    last = log.withColumn("_r", F.row_number().over(w_day)).where("_r = 1").select(
        "ID", "day", snap.is_live().alias("live"))
    prev = F.lag("live").over(Window.partitionBy("ID").orderBy("day"))
    changes = last.withColumn("was", F.coalesce(prev, F.lit(False))).where(F.col("live") != F.col("was"))
    per_day = changes.groupBy("day").agg(
        F.sum(F.col("live").cast("long")).alias("appeared"),
        F.sum((~F.col("live")).cast("long")).alias("vanished"),
    )
    first = log.agg(F.min("day").alias("lo"))
    days = first.select(F.explode(F.sequence(F.least("lo", F.lit(dt.date(2024, 3, 1))),
                                             F.lit(MARCH_31))).alias("day"))
    cal = days.join(per_day, "day", "left").fillna(0, ["appeared", "vanished"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cal.withColumn("live_keys", F.sum(F.col("appeared") - F.col("vanished")).over(running)).where(
        F.col("day") >= F.lit(dt.date(2024, 3, 1))
    ).select(F.col("day").alias("snapshot_date"), F.col("live_keys").cast("long"),
             F.col("appeared").cast("long"), F.col("vanished").cast("long"))


def _staged_account_events(spark, root, until_day=None) -> DataFrame:
    st = ds.staged(spark, root)
    files = staging.accepted(st.objects).where(
        (F.col("table_path") == ds.ACCOUNT) & (F.col("kind") == "change"))
    if until_day is not None:
        files = files.where(F.substring("stamp", 1, 8) <= F.lit(until_day.strftime("%Y%m%d")))
    return ingest.table_events(st, files)


def late_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT keys whose 2024-03-31 state changes once the late staged
    files stamped on or before that day are included."""
    log = _account(spark, root)
    late = _staged_account_events(spark, root, MARCH_31)
    before = snap.rebuild(log, ds.ACCOUNT_KEY, MARCH_31)
    after = snap.rebuild(log.unionByName(late, allowMissingColumns=True), ds.ACCOUNT_KEY, MARCH_31)
    return diff_states(before, after, "ID", ("appeared", "vanished", "replaced"))


def current_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A current ACCOUNT table started from the log up to 2024-03-31 and
    merged with the staged change files in landing-day batches (each batch
    merged twice to show reruns change nothing)."""
    table = CurrentTable(spark, session.work_dir(spark, "current") + "/" + ds.ACCOUNT, ds.ACCOUNT_KEY)
    table.initialize(snap.until(_account(spark, root), MARCH_31))
    st = ds.staged(spark, root)
    files = staging.accepted(st.objects).where(
        (F.col("table_path") == ds.ACCOUNT) & (F.col("kind") == "change"))
    landing_days = sorted(r[0] for r in files.select(F.to_date("landed_at")).distinct().collect())
    cols = staging.header_columns(files)
    for day in landing_days:
        batch = ingest.table_events(st, files.where(F.to_date("landed_at") == F.lit(day)), cols)
        table.merge(batch)
        table.merge(batch)
    out = table.read()
    return out.select(*eventlog.log_columns(out))


def daily_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the staged ACCOUNT files into the log, then advance the
    snapshot from 2024-03-31 to 2024-04-02 with the replay start lowered to
    the earliest change day ingested since the base."""
    lake = write_lake(spark, root, session.work_dir(spark, "lake"), ["account_events"])
    log_path = f"{lake}/{ds.ACCOUNT}"
    store = session.work_dir(spark, "snapshots") + "/" + ds.ACCOUNT
    daily.snapshot_table(spark, log_path, store, ds.ACCOUNT_KEY, MARCH_31)
    st = ds.staged(spark, root)
    account_only = staging.Staging(
        st.objects.where(names.table_path("file_path") == ds.ACCOUNT), st.records)
    result = ingest.ingest_lake(spark, account_only, lake)
    earliest = result["ingested"].agg(F.min("stamp")).first()[0]
    first = dt.date(2024, 4, 1)
    # Files stamped before the base but ingested after it are replayed.
    replay = dt.datetime.strptime(earliest[:8], "%Y%m%d").date() if earliest else None
    replay = min(replay, MARCH_31) if replay else None
    daily.snapshot_table(spark, log_path, store, ds.ACCOUNT_KEY, first, replay_from=replay)
    # The 2024-04-01 base was built after the ingest, so it already holds it.
    daily.snapshot_table(spark, log_path, store, ds.ACCOUNT_KEY, dt.date(2024, 4, 2))
    return eventlog.read_snapshot(spark, store, dt.date(2024, 4, 2))
