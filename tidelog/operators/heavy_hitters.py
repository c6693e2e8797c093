"""Keys holding at least a given share of all rows, without counting every key.

Counting every key exactly shuffles one partial count per distinct key and
task, although only a handful of keys can hold 1 % of a table.  A key with
at least ``share * N`` rows overall holds at least ``share`` of the rows of
at least one partition (otherwise its total would stay below
``share * N``).  So:

1. each partition counts its own keys (Arrow batches in ``mapInPandas``)
   and proposes those that may have ``share`` of its rows.  It holds only
   ``4 / share`` counts from one batch to the next: with more, all are lowered
   alike, by no more than a quarter of ``share`` of the rows in the end, and
   what was taken off is added again before the choice.  So no frequent key is
   missed, and there are fewer than ``2 / share`` candidates per partition;
2. the candidates, bounded by ``2 * partitions / share`` rows, are broadcast and
   counted exactly over the table (map-side partial counts, tiny shuffle).

The result is exact: every key at or above the share, with its true count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _local_candidates(key: str, share: float):
    held = math.ceil(4 / share)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        rows = lowered = 0
        for b in batches:
            rows += len(b)
            vc = b[key].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > held:
                cut = counts.nlargest(held + 1).iloc[-1]
                counts = counts[counts > cut] - cut
                lowered += cut
        if counts is None or rows == 0:
            return
        keep = counts[counts + lowered >= share * rows]
        if len(keep):
            yield pd.DataFrame({key: keep.index.astype(object)})

    return run


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """``key, rows``: every non-NULL key holding at least ``share`` of the
    rows of ``df`` (NULL keys count towards the total only)."""
    ids = df.select(key)
    key_type = ids.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type)])
    candidates = ids.mapInPandas(_local_candidates(key, share), schema).distinct()
    # The row total is a scalar subquery: computed once, no join.
    total = ids.agg(F.count(F.lit(1))).scalar()
    counted = (
        ids.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.where(F.col("rows") >= total * F.lit(share)).select(key, "rows")
