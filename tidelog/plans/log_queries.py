"""Reports and state queries over a dataset's stored event logs.

Each function takes ``(spark, root)`` where ``root`` holds the dataset's
tables, and returns a DataFrame; nothing is collected.  Dates are the ones
the reports are defined for (March 2024 in the shipped logs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import names
from tidelog.operators import history, snapshot as snap
from tidelog.operators.heavy_hitters import heavy_hitters
from tidelog.operators.sequence import with_position
from tidelog.plans import dataset as ds

LAST_DAY = dt.date(2024, 3, 31)


def _account(spark, root) -> DataFrame:
    return ds.log(spark, root, "account_events")


def _order_line(spark, root) -> DataFrame:
    return ds.log(spark, root, "order_line_events")


def _audit(spark, root) -> DataFrame:
    return ds.log(spark, root, "audit_events")


def _logs(spark, root, names_=("account_events", "order_line_events", "audit_events"),
          cols=("Op", "cdc_filename", "cdc_file_seq", "cdc_year", "cdc_month", "cdc_day")) -> DataFrame:
    """The lake's logs stacked on their common columns, with table paths."""
    out = None
    for n in names_:
        part = ds.table(spark, root, n).select(*cols).withColumn(
            "table_path", F.lit(ds.LOG_TABLES[n])
        )
        out = part if out is None else out.unionByName(part)
    return out


def _dealt_logs(spark, root) -> DataFrame:
    """:func:`_logs` with the copies of an event in one task, and a bounded number of
    events in each."""
    logs = _logs(spark, root)
    return session.dealt_out(logs, logs.count(), "cdc_filename", "cdc_file_seq")


# --- snapshots computed directly from a log ---------------------------------

def snapshot_keyed(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT on 2024-03-31: latest event per ID, deleted keys removed."""
    return snap.rebuild(_account(spark, root), ds.ACCOUNT_KEY, LAST_DAY)


def snapshot_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """ORDER_LINE on 2024-03-31 keyed by (ORDER_ID, LINE_NO); a later full
    load does not truncate lines it omits."""
    return snap.rebuild(_order_line(spark, root), ds.ORDER_LINE_KEY, LAST_DAY)


def snapshot_keyless(spark: SparkSession, root: str) -> DataFrame:
    """The keyless audit log on 2024-03-31: every live event, repeats kept."""
    return snap.rebuild(_audit(spark, root), None, LAST_DAY)


def stamp_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every ORDER_LINE event marked as a snapshot row of 2024-03-31."""
    return snap.stamp_snapshot(_order_line(spark, root), LAST_DAY)


def live_rows(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT events with one of the four live codes."""
    return snap.live_rows(_account(spark, root))


def log_day_slice(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT events of change days 2024-03-10 to 2024-03-12."""
    return snap.day_slice(_account(spark, root), "2024-03-10", "2024-03-12")


def join_winning_events(spark: SparkSession, root: str) -> DataFrame:
    """The winning event of every ACCOUNT key, deletes included."""
    return snap.winners(_account(spark, root), ds.ACCOUNT_KEY)


def latest_seq_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Greatest sequence key per (ORDER_ID, LINE_NO), every Op counted."""
    return snap.latest_seq_per_key(_order_line(spark, root), ds.ORDER_LINE_KEY)


def distinct_winning_seqs(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct per-ID greatest sequence key of the ACCOUNT log."""
    return snap.latest_seq_per_key(_account(spark, root), ds.ACCOUNT_KEY).select("last_seq").distinct()


def sorted_winning_seqs(spark: SparkSession, root: str) -> DataFrame:
    """The distinct winning sequence keys in ascending order with their rank."""
    seqs = distinct_winning_seqs(spark, root)
    ranked = with_position(seqs, [(F.col("last_seq"), True)])
    return ranked.select("position", "last_seq").orderBy("position")


def as_of_state(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT state at 2024-03-15 12:00:00.000 (inside a day): winners among
    events stamped at or before that instant, live keys only, Op as stored."""
    instant = "2024-03-15 12:00:00.000"
    log = _account(spark, root).where(F.col("cdc_last_modified") <= F.lit(instant))
    return snap.live_rows(snap.winners(log, ds.ACCOUNT_KEY))


# --- lineage and quality reports ---------------------------------------------

def date_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each change day of the ACCOUNT log as zero-padded ``yyyy-MM-dd``."""
    days = _account(spark, root).select("cdc_year", "cdc_month", "cdc_day").distinct()
    return days.withColumn("change_date", names.date_text())


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each source file of the ACCOUNT log: base name, table path, rows."""
    return (
        _account(spark, root)
        .groupBy("cdc_filename")
        .agg(F.count("*").alias("rows"))
        .select(
            "cdc_filename",
            names.base_name("cdc_filename").alias("file_name"),
            names.table_path("cdc_filename").alias("table_path"),
            "rows",
        )
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded file of the three logs: rows, distinct events, greatest
    number of copies of one event, sequence range and live rows."""
    per_event = (
        _dealt_logs(spark, root)
        .groupBy("cdc_filename", "cdc_file_seq")
        .agg(F.count("*").alias("n"), F.sum(snap.is_live().cast("long")).alias("live"))
    )
    return per_event.groupBy("cdc_filename").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.max("n").alias("copies"),
        F.min("cdc_file_seq").alias("first_seq"),
        F.max("cdc_file_seq").alias("last_seq"),
        F.sum("live").alias("live_rows"),
    ).select(
        "cdc_filename",
        names.table_path("cdc_filename").alias("table_path"),
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("copies").cast("long"),
        "first_seq",
        "last_seq",
        F.col("live_rows").cast("long"),
    )


def duplicate_appends(spark: SparkSession, root: str) -> DataFrame:
    """Events stored more than once in a log (a retried append)."""
    return (
        _dealt_logs(spark, root)
        .groupBy("table_path", "cdc_filename", "cdc_file_seq")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def change_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct events per table, change day and Op as stored."""
    return (
        _dealt_logs(spark, root)
        .withColumn("change_day", names.change_day())
        .groupBy("table_path", "change_day", "Op")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("cdc_filename", "cdc_file_seq").alias("distinct_events"),
        )
    )


def null_key_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of keyed logs with a NULL in a key column."""
    acc = ds.table(spark, root, "account_events").where(F.col("ID").isNull()).select(
        F.lit(ds.ACCOUNT).alias("table_path"), "cdc_filename", "cdc_file_seq", "Op"
    )
    ol = ds.table(spark, root, "order_line_events").where(
        F.col("ORDER_ID").isNull() | F.col("LINE_NO").isNull()
    ).select(F.lit(ds.ORDER_LINE).alias("table_path"), "cdc_filename", "cdc_file_seq", "Op")
    return acc.unionByName(ol).dropDuplicates(["table_path", "cdc_filename", "cdc_file_seq"])


def unknown_ops_report(spark: SparkSession, root: str) -> DataFrame:
    """Events whose Op is neither live nor ``D``, per table and code."""
    known = (*snap.LIVE_OPS, snap.DELETE_OP)
    odd = _logs(spark, root).where(~F.coalesce(F.col("Op").isin(*known), F.lit(False)))
    return odd.groupBy("table_path", "Op").agg(
        F.count("*").alias("events"), F.count_distinct("cdc_filename").alias("files")
    )


def top_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The 20 ACCOUNT keys with the most distinct events."""
    counts = (
        history.distinct_events(_account(spark, root), "ID")
        .groupBy("ID")
        .agg(F.count("*").alias("events"))
    )
    top = counts.orderBy(F.desc("events"), F.asc("ID")).limit(20)
    return with_position(top, [(F.col("events"), False), (F.col("ID"), True)], name="rank",
                         partitions=1).select(F.col("rank").cast("int"), "ID", "events")


def resurrected_keys(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT keys that became live again right after a delete."""
    return history.resurrections(_account(spark, root), "ID")


def key_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every ACCOUNT key with its validity interval."""
    return history.versions(_account(spark, root), "ID")


def key_history_composite(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every (ORDER_ID, LINE_NO) with its validity interval; a
    reload does not end keys that it omits."""
    return history.versions(_order_line(spark, root), ds.ORDER_LINE_KEY)


def account_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a single ACCOUNT field, with its old and new value."""
    fields = ["NAME", "STATUS", "BALANCE", "CURRENCY", "REGION", "NOTES", "UPDATED_AT", "EMAIL"]
    return history.field_changes(_account(spark, root), "ID", fields)


def order_events_with_account(spark: SparkSession, root: str) -> DataFrame:
    """Every ORDER_LINE event with the status and region that its account had at
    that moment; NULL if the account was deleted then, or not there yet."""
    events = _order_line(spark, root).select(
        "cdc_filename", "cdc_file_seq", "Op", *ds.ORDER_LINE_KEY, "ACCOUNT_ID", "cdc_last_modified").dropDuplicates(["cdc_filename", "cdc_file_seq"])
    values = {"cdc_file_seq": "account_seq", "STATUS": "account_status", "REGION": "account_region"}
    return history.with_version(events, "ACCOUNT_ID", _account(spark, root), "ID", values).drop("cdc_last_modified")


def snapshot_keyless_compact(spark: SparkSession, root: str) -> DataFrame:
    """The keyless audit log on 2024-03-31 with each event once, however often
    a retried ingest stored it."""
    return snap.rebuild(_audit(spark, root).dropDuplicates(["cdc_filename", "cdc_file_seq"]), None, LAST_DAY)


def reconcile_reload(spark: SparkSession, root: str) -> DataFrame:
    """Where the full load of 2024-03-15 disagrees with the ORDER_LINE state that
    the changes before it add up to: changes that the feed lost."""
    log, fields = _order_line(spark, root), ["ACCOUNT_ID", "SKU", "QTY", "UNIT_PRICE", "STATE"]
    load = snap.day_slice(log, "2024-03-15", "2024-03-15").where("Op = 'L'")
    earlier = log.where(F.col("cdc_file_seq") < load.agg(F.min("cdc_file_seq")).scalar())
    side = lambda rows, name: snap.winners(rows, ds.ORDER_LINE_KEY).select(
        snap.key_text(ds.ORDER_LINE_KEY).alias("key"), F.struct(*ds.ORDER_LINE_KEY, *fields, "cdc_file_seq", "Op").alias(name))
    both = side(earlier, "state").where(snap.is_live(F.col("state.Op"))).join(side(load, "load"), "key", "full")
    differing = F.filter(F.array(*(F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"load.{c}")), c) for c in fields)), lambda c: c.isNotNull())
    in_state, in_load = F.col("state").isNotNull(), F.col("load").isNotNull()
    finding = F.when(~in_load, "only_state").when(~in_state, "only_load").when(F.size(differing) > 0, "different")
    return both.select(
        *(F.when(in_load, F.col(f"load.{k}")).otherwise(F.col(f"state.{k}")).alias(k) for k in ds.ORDER_LINE_KEY), finding.alias("finding"),
        F.when(in_state & in_load, differing).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.col("state.cdc_file_seq").alias("state_seq"), F.col("load.cdc_file_seq").alias("load_seq")).where("finding IS NOT NULL")


def approx_distinct_keys_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL keys changed per keyed table and day
    (HyperLogLog++ with 1% relative error)."""
    acc = ds.table(spark, root, "account_events").where(F.col("ID").isNotNull()).select(
        F.lit(ds.ACCOUNT).alias("table_path"), names.change_day().alias("change_day"),
        F.col("ID").alias("k1"), F.lit("").alias("k2"))
    ol = ds.table(spark, root, "order_line_events").where(
        F.col("ORDER_ID").isNotNull() & F.col("LINE_NO").isNotNull()
    ).select(F.lit(ds.ORDER_LINE).alias("table_path"), names.change_day().alias("change_day"),
             F.col("ORDER_ID").alias("k1"), F.col("LINE_NO").alias("k2"))
    return acc.unionByName(ol).groupBy("table_path", "change_day").agg(
        F.approx_count_distinct(F.struct("k1", "k2"), rsd=0.01).cast("double").alias("approx_keys")
    )


def approx_top_keys(spark: SparkSession, root: str) -> DataFrame:
    """ACCOUNT keys holding at least 1% of all log rows, with their count.

    Each partition proposes its own frequent keys and only those candidates
    are counted over the log, so no count per distinct key is shuffled; the
    counts are exact (see :mod:`tidelog.operators.heavy_hitters`)."""
    top = heavy_hitters(_account(spark, root), "ID", 0.01)
    return top.select("ID", F.col("rows").cast("double").alias("est_events"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Live order lines on 2024-03-31 whose account is absent that day."""
    lines = snap.rebuild(_order_line(spark, root), ds.ORDER_LINE_KEY, LAST_DAY)
    accounts = snap.rebuild(_account(spark, root), ds.ACCOUNT_KEY, LAST_DAY).select(
        F.col("ID").alias("ACCOUNT_ID")
    ).where(F.col("ACCOUNT_ID").isNotNull())
    return lines.join(accounts, "ACCOUNT_ID", "left_anti").select("ORDER_ID", "LINE_NO", "ACCOUNT_ID")


def reload_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order lines missing from the latest full load yet live on 2024-03-31
    because a reload never truncates."""
    log = _order_line(spark, root)
    is_load = names.base_name("cdc_filename").rlike(names.LOAD_NAME)
    loads = log.where(is_load & (F.col("Op") == "L"))
    # Scalar subqueries: the latest load's stamp and its first sequence key.
    latest_stamp = loads.agg(F.max(F.substring("cdc_file_seq", 1, 18))).scalar()
    latest = loads.where(F.substring("cdc_file_seq", 1, 18) == latest_stamp)
    latest_keys = latest.select(*ds.ORDER_LINE_KEY).distinct()
    first_latest = latest.agg(F.min("cdc_file_seq")).scalar()
    earlier = log.where(F.col("cdc_file_seq") < first_latest).select(*ds.ORDER_LINE_KEY).distinct()
    state = snap.rebuild(log, ds.ORDER_LINE_KEY, LAST_DAY).select(
        *ds.ORDER_LINE_KEY, F.col("cdc_file_seq").alias("last_seq"))
    cond = [state[k].eqNullSafe(latest_keys[k]) for k in ds.ORDER_LINE_KEY]
    missing = state.join(latest_keys, cond, "left_anti")
    cond2 = [missing[k].eqNullSafe(earlier[k]) for k in ds.ORDER_LINE_KEY]
    return missing.join(earlier, cond2, "left_semi")
