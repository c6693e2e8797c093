"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has at least one row in so many; so there are at most so many hot keys.
SHARE = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, members: str) -> DataFrame:
    """``rows`` with the columns of ``table``, NULL where it lacks their key.

    ``table`` has one row for each ``key``, and in ``members`` how many rows have
    it.  Hot keys are broadcast, as their number is bounded, so that their rows
    stay where they are; only the others are shuffled."""
    hot = F.col(members) * SHARE >= (table.agg(F.sum(members)).first()[0] or 0)
    often = F.broadcast(table.where(hot))
    return rows.join(often, key).unionByName(rows.join(often, key, "left_anti").join(table.where(~hot), key, "left"))
