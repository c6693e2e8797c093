"""Turns of conversations in order, without gathering a conversation in one task.

All turns are range-partitioned and sorted once, so that a long conversation
lies in several partitions.  ``place`` numbers the rows in that order (upper
bits: partition, lower bits: row), and totals along a conversation add up
through one row for each conversation and partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.saved import written

#: Bits of ``place`` that number the rows of a partition.
ROW_BITS = 33


def ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place`` of every turn that has a ``conv_id``.

    A conversation runs by ``turn``, NULL first; equal turns run by role and
    text.  A NULL role or text counts as empty; other columns are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    # Range bounds are drawn on the driver, so they take only the start of a text;
    # the row id deals out even a row that is repeated very often.
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order, F.left("text", F.lit(50)), "copy")
    return written(rows.sortWithinPartitions(*order, F.left("text", F.lit(50)), "text", "copy").select(
        "conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")


#: How totals are formed along a conversation: the aggregate, and how two results add up.
SUM = (F.sum, Column.__add__)
XOR = (F.bit_xor, Column.bitwiseXOR)


def running(rows: DataFrame, totals: dict[str, tuple[tuple, Column]], whole: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Adds to :func:`ordered` rows, for each ``name: (kind, value)`` of
    ``totals``, the total over the turns of the conversation up to this one; for
    each ``name: (aggregate, value)`` of ``whole``, that over all its turns (an
    aggregate that may be applied to its own results)."""
    rows = rows.withColumn("part", F.shiftright("place", ROW_BITS))
    here = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("conv_id")
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(
        *(of(value).alias(name) for name, ((of, _), value) in totals.items()),
        *(of(value).alias(name) for name, (of, value) in whole.items()))
    parts = parts.select(
        "conv_id", "part",
        *(F.coalesce(of(name).over(before), F.lit(0)).alias(f"{name}_before") for name, ((of, _), _) in totals.items()),
        *(of(name).over(every).alias(name) for name, (of, _) in whole.items()))
    inside = rows.select("*", *(of(value).over(here).alias(name) for name, ((of, _), value) in totals.items()))
    return inside.join(parts, ["conv_id", "part"]).select(
        *(c for c in rows.columns if c != "part"), *whole,
        *(add(F.col(name), F.col(f"{name}_before")).alias(name) for name, ((_, add), _) in totals.items()))


def digests(rows: DataFrame, key: str, order: list[str], value: str, separator: str) -> DataFrame:
    """``key, sha256``: the lower-case digest of each key's ``value`` texts in
    ``order``, joined by ``separator``.

    A digest is sequential, so a key's rows pass through one task, one batch at
    a time; only the state of the digest is kept between batches.
    """
    def run(batches):
        current, state = None, None
        for batch in batches:
            keys, sums = [], []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        keys.append(current)
                        sums.append(state.hexdigest())
                    current, state = k, hashlib.sha256(text.encode())
                else:
                    state.update(f"{separator}{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind := batch.schema.field(0).type), pa.array(sums, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()], pa.string())], [key, "sha256"])

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    return sorted_rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
