"""Per-key event history: versions with validity intervals, revivals.

Events of a key are ordered by ``cdc_file_seq``, ties by the base name of
``cdc_filename``; copies of one event (same file and sequence key) count
once.  Neighbours of a key with very many events are found within each hour of
changes and linked across hours (:mod:`tidelog.operators.sequence`), so a key
holding a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import names
from tidelog.operators.sequence import with_next, with_previous
from tidelog.operators.snapshot import is_live


def _order():
    return [F.col("cdc_file_seq"), names.base_name("cdc_filename"), F.col("cdc_filename")]


def _change_hour():
    return F.substring("cdc_file_seq", 1, len("yyyyMMdd-HH"))


def distinct_events(log: DataFrame, key: str | list[str]) -> DataFrame:
    """Events of non-NULL keys, copies of one event (same key, file and
    sequence key) counted once."""
    keys = [key] if isinstance(key, str) else key
    return log.dropna(subset=keys).dropDuplicates([*keys, "cdc_filename", "cdc_file_seq"])


def versions(log: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per event of each key (one column or several, none of them
    NULL): ``live`` and the interval ``[valid_from, valid_to)`` up to the key's
    next event (NULL for the last).  A non-live event opens a gap."""
    keys = [key] if isinstance(key, str) else key
    ev = log.dropna(subset=keys).select(*keys, "cdc_filename", "cdc_file_seq", "Op", "cdc_last_modified")
    nxt = with_next(ev, keys, _change_hour(), _order(), ["cdc_last_modified"])
    return nxt.select(
        *keys, "cdc_filename", "cdc_file_seq", "Op",
        is_live().alias("live"),
        F.col("cdc_last_modified").alias("valid_from"),
        F.col("next_cdc_last_modified").alias("valid_to"),
    )


def field_changes(log: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``column_name, old_value, new_value, changed_at`` for every column whose
    value differs between two events of a key that follow each other and are both
    live.  Values are compared as exact strings, NULL as a value of its own."""
    ev = log.dropna(subset=[key]).select(key, "cdc_filename", "cdc_file_seq", "Op", "cdc_last_modified", *columns)
    both = with_previous(ev.withColumn("live", is_live()), [key], _change_hour(), _order(), ["live", *columns])
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in columns))
    changed = both.where("live AND prev_live").select(
        key, "cdc_filename", "cdc_file_seq",
        F.inline(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))), F.col("cdc_last_modified"))
    return changed.withColumnRenamed("cdc_last_modified", "changed_at")


def with_version(events: DataFrame, key: str, versions: DataFrame, version_key: str, values: dict[str, str]) -> DataFrame:
    """``events`` with the values that the row named by ``key`` had at their time.

    ``versions`` is another table's log and ``values`` maps its columns to new
    names.  The latest version stamped at or before an event counts; the values
    are NULL if that is a delete, or if there is none.

    Both logs are stacked, and each event takes the last version before it in the
    same hour, or else the last of the hours before, of which each key has one row;
    so a key that holds much of both logs is spread over many tasks."""
    file = F.struct(names.base_name("cdc_filename").alias("name"), F.col("cdc_filename"))
    value = F.struct(*(F.when(is_live(), F.col(c)).alias(n) for c, n in values.items()))
    time, seq = F.col("cdc_last_modified").alias("_time"), F.col("cdc_file_seq").alias("_seq")
    changes = versions.where(F.col(version_key).isNotNull()).select(
        F.struct(F.col(version_key).alias("key")).alias("_key"), time, seq, file.alias("_file"), value.alias("_value"))
    asked = events.select(F.struct(F.col(key).alias("key")).alias("_key"), time, seq, F.struct(*events.columns).alias("_event"))
    both = changes.unionByName(asked, allowMissingColumns=True).withColumn("_span", F.substring("_time", 1, len("yyyy-MM-dd HH")))

    # Of versions with one sequence key, that with the smaller file name is the last.
    inside = Window.partitionBy("_key", "_span").orderBy("_time", F.col("_event").isNotNull(), "_seq", F.col("_file").desc(), F.xxhash64("_event"))
    both = both.withColumn("_near", F.last("_value", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_place", F.row_number().over(inside))
    spans = both.groupBy("_key", "_span").agg(F.max_by("_near", "_place").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_key", "_span", F.last("_last", ignorenulls=True).over(before).alias("_beyond"))
    found = F.coalesce("_near", "_beyond")
    return both.where("_event IS NOT NULL").join(spans, ["_key", "_span"]).select("_event.*", *(found[n].alias(n) for n in values.values()))


def resurrections(log: DataFrame, key: str) -> DataFrame:
    """Keys with a live event directly after a non-live one: ``deletes``
    (non-live events), ``revivals`` and ``last_revival_seq``."""
    ev = log.dropna(subset=[key]).select(key, "cdc_filename", "cdc_file_seq", is_live().alias("live"))
    prev = with_previous(ev, [key], _change_hour(), _order(), ["live"])
    revival = F.col("live") & (F.col("prev_live") == F.lit(False))
    return (
        prev.groupBy(key)
        .agg(
            F.sum((~F.col("live")).cast("long")).alias("deletes"),
            F.sum(revival.cast("long")).alias("revivals"),
            F.max(F.when(revival, F.col("cdc_file_seq"))).alias("last_revival_seq"),
        )
        .where("revivals > 0")
    )
