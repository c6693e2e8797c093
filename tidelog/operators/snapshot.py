"""Reducing an event log to the state of a table on a day.

Rules, shared by every snapshot path:

* An event is *live* when its ``Op`` is exactly ``L``, ``S``, ``I`` or
  ``U``; anything else (``D``, lower case, unknown, NULL) deletes its key.
* Keyed tables: per key value (exact strings, NULL equal to NULL) the
  winner is the event with the greatest ``cdc_file_seq``, ties going to the
  smaller base name of ``cdc_filename``; the key is present only when its
  winner is live.  The live filter runs *after* the winner is chosen, so a
  later delete is never skipped.
* Keyless tables keep every live event; deletes and updates remove nothing
  (repeats stay).
* Snapshot rows get ``Op = 'S'`` and ``cdc_snapshot_date``; they keep the
  winner's lineage so they compete with newer events the next day.

The winner is picked with ``row_number() = 1`` over a key window; Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards one row per key and a hot key costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import names

LIVE_OPS = ("L", "S", "I", "U")
DELETE_OP = "D"
SNAPSHOT_DATE = "cdc_snapshot_date"
#: The key of a stored snapshot row as one text, by which snapshots are dealt into buckets.
KEY = "cdc_key"
#: Bits of the map that tells the latest events of a log from others (8 MB).
SLOTS = 1 << 26


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def is_live(op: str | Column = "Op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    return F.coalesce(c.isin(*LIVE_OPS), F.lit(False))


def live_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``Op`` is one of the four live codes (case-sensitive).
    A plain ``IN`` filter (NULL is not kept) reaches the Parquet scan."""
    return df.where(F.col("Op").isin(*LIVE_OPS))


def event_order(descending: bool = True) -> list[Column]:
    """Order of events within a key: sequence key, then base name of the
    file, then the full URI (only to make ties between buckets stable)."""
    seq = F.col("cdc_file_seq")
    base = names.base_name("cdc_filename")
    if descending:
        return [seq.desc(), base.asc(), F.col("cdc_filename").asc()]
    return [seq.asc(), base.desc(), F.col("cdc_filename").desc()]


def winners(df: DataFrame, keys: list[str]) -> DataFrame:
    """The winning event of each key value, deletes included."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*event_order())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def without_replaced(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` without nearly all events that a later one of their key replaces, as a
    first step for :func:`winners` over a long log.

    Only keys and sequence keys are shuffled to find the latest of each key.  These
    are noted in a bitmap of bounded size, by which each task drops its other events
    before it sorts or sends whole rows.  A few stay by chance, where hashes meet."""
    slot = F.pmod(F.xxhash64(*keys, "cdc_file_seq"), F.lit(SLOTS))
    bit = F.expr("shiftleft(1L, cast(_slot & 63 AS int))")
    newest = Window.partitionBy(*keys).orderBy(F.desc("cdc_file_seq"))
    latest = df.select(*keys, "cdc_file_seq").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    taken = latest.select(slot.alias("_slot")).select(F.shiftright("_slot", 6).alias("_word"), bit.alias("_bit")).groupBy(
        "_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = df.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6))
    held = marked.join(F.broadcast(taken), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    return held.select(*df.columns)


def key_text(keys: list[str]) -> Column:
    """One text for each key value, never NULL: a JSON list tells NULL from texts."""
    return F.to_json(F.array(*[F.col(k) for k in keys]))


def latest_seq_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Greatest sequence key per key value (partial aggregation per task)."""
    return df.groupBy(*keys).agg(F.max("cdc_file_seq").alias("last_seq"))


def stamp_snapshot(df: DataFrame, as_of) -> DataFrame:
    """Set ``Op`` to ``S`` and attach the snapshot date."""
    return df.withColumn("Op", F.lit("S")).withColumn(
        SNAPSHOT_DATE, F.lit(as_date(as_of)).cast("date")
    )


def snapshot_as_events(df: DataFrame) -> DataFrame:
    """A snapshot in the shape of the log: the snapshot date dropped."""
    return df.drop(SNAPSHOT_DATE)


def until(df: DataFrame, as_of) -> DataFrame:
    """Events of change days up to ``as_of`` (a partition filter on a log)."""
    return df.where(names.change_day() <= F.lit(as_date(as_of)))


def day_slice(df: DataFrame, lo, hi) -> DataFrame:
    """Events of change days ``lo`` to ``hi`` inclusive."""
    return df.where(names.change_day().between(F.lit(as_date(lo)), F.lit(as_date(hi))))


def reduce(df: DataFrame, keys: list[str] | None, as_of) -> DataFrame:
    """Snapshot rows of the events in ``df`` (already bounded by date)."""
    if keys:
        df = winners(df, keys)
    return stamp_snapshot(live_rows(df), as_of)


def rebuild(log: DataFrame, keys: list[str] | None, as_of) -> DataFrame:
    """Snapshot on ``as_of`` by replaying every event up to that day; later
    events are left out, so the result does not depend on the clock."""
    events = until(log, as_of)
    return reduce(without_replaced(events, keys) if keys else events, keys, as_of)


def base_and_changes(base: DataFrame, log: DataFrame, replay_from, as_of) -> tuple[DataFrame, DataFrame]:
    """The two inputs of an advance: base rows whose change day is before
    ``replay_from`` (as events), and log events of ``replay_from`` to
    ``as_of``."""
    r = as_date(replay_from)
    kept = snapshot_as_events(base).where(names.change_day() < F.lit(r))
    return kept, day_slice(log, r, as_of)


def combine(base: DataFrame, log: DataFrame, replay_from, as_of) -> DataFrame:
    """Events that rebuild a snapshot from a base, matched by column name."""
    kept, changes = base_and_changes(base, log, replay_from, as_of)
    return kept.unionByName(changes, allowMissingColumns=True)


def advance(base: DataFrame, log: DataFrame, keys: list[str] | None, replay_from, as_of,
            buckets: int | None = None) -> DataFrame:
    """Snapshot on ``as_of`` from the snapshot ``base`` of an earlier day.

    Replaying every log day from ``replay_from`` (at most the day after the
    base) makes the result equal a rebuild even when files stamped before
    the base landed after it: any later delete is replayed too, and the
    trimmed base keeps keyless tables from counting the overlap twice.

    Replayed events are younger than the base rows that are left, so a key with
    any takes its latest one and the others keep their base row.  Where ``base``
    is stored in ``buckets`` by its ``cdc_key``, only the changes are dealt out to
    them; the base stays in place, and the result keeps the column.
    """
    if not keys:
        return reduce(combine(base, log, replay_from, as_of), None, as_of)
    kept, changes = base_and_changes(base, log, replay_from, as_of)
    latest = winners(changes, keys).withColumn(KEY, key_text(keys))
    if buckets:
        latest = latest.repartition(buckets, KEY)
    else:
        kept = kept.withColumn(KEY, key_text(keys))
    unchanged = kept.join(latest.select(KEY).hint("shuffle_hash"), KEY, "left_anti")
    rows = stamp_snapshot(live_rows(unchanged.unionByName(latest, allowMissingColumns=True)), as_of)
    return rows if buckets else rows.drop(KEY)
