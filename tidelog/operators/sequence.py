"""Neighbouring events within a key and ranks over a table, without a hot key
or the whole table landing in one task.

``lead`` over ``Window.partitionBy(key)`` sends every event of a key to a
single task.  :func:`with_next` and :func:`with_previous` divide the events of a
key with very many into *spans* that follow one another, such as hours:
neighbours are found inside each span, and the events at its edges are linked
through one row per key and span.  Keys with fewer events stay whole, so every row
is moved only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog import session

#: A group with more rows than this is divided into spans.
GROUP_ROWS = 100_000


def _with_neighbour(df, group, span, order, values, prefix, shift, edge) -> DataFrame:
    rows = df.withColumn("_group", F.struct(*group))
    large = rows.groupBy("_group").agg(F.count("*").alias("_size")).where(F.col("_size") > GROUP_ROWS).select("_group", F.lit(True).alias("_large"))
    rows = rows.join(F.broadcast(large), "_group", "left").withColumn("_span", F.struct(F.when(F.col("_large"), span).alias("span")))
    spans = rows.where("_large").groupBy("_group", "_span").agg(edge(F.struct(*values), F.struct(*order)).alias("_edge"))
    spans = spans.withColumn("_beyond", shift("_edge").over(Window.partitionBy("_group").orderBy("_span"))).drop("_edge")
    places = {f"_order{i}": c for i, c in enumerate(order)}
    inside = Window.partitionBy("_group", "_span").orderBy(*places)
    # Copies of a row follow each other.
    dealt = session.dealt_out(rows, df.count(), "_group", "_span").withColumns(places)
    once = dealt.withColumn("_before", F.lag(F.struct(*places)).over(inside)).where(~F.col("_before").eqNullSafe(F.struct(*places)))
    near = once.withColumn("_near", shift(F.struct(*values)).over(inside)).join(spans, ["_group", "_span"], "left")
    found = F.coalesce("_near", "_beyond")
    return near.select(*df.columns, *(found[v].alias(f"{prefix}{v}") for v in values))


def with_next(df: DataFrame, group: list[str], span: Column, order: list[Column], values: list[str],
              prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><v>`` for each column in ``values``: the value of the next
    row of the same ``group`` in ``order``, NULL for a group's last row.

    ``order`` makes the order total within a group: rows that are equal in it are
    copies, of which one stays.  ``span`` is not NULL and never decreases along it.
    NULL is a group like any other.
    """
    return _with_neighbour(df, group, span, order, values, prefix, F.lead, F.min_by)


def with_previous(df: DataFrame, group: list[str], span: Column, order: list[Column], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Like :func:`with_next` for the previous row."""
    return _with_neighbour(df, group, span, order, values, prefix, F.lag, F.max_by)


def with_position(df: DataFrame, order: list[tuple[Column, bool]], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ``order``, a list of ``(expression,
    ascending)`` pairs that makes a total order.

    Rows are range-partitioned and sorted once.  Row ids then hold a row's
    partition (upper bits) and its place there; the sizes of the partitions
    before, one row each, complete the rank.  The rows are checkpointed, as a
    second evaluation could draw other range bounds.
    """
    sort = [e.asc_nulls_first() if asc else e.desc_nulls_last() for e, asc in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    session.checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()
    rows = ranged.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.count("*").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_row") - F.shiftleft("_part", 33)
    return rows.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + place + 1).alias(name))
