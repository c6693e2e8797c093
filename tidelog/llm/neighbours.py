"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by three rounds of random signs and a fast Hadamard
transform, and hashed to the nearest signed axis.  Every table has its own
rotation.  A query looks into the buckets of its ``PROBES`` nearest axes in each
table; what it finds there is ranked by exact cosine similarity.

Buckets are compared in tiles of at most about ``TILE`` vectors and ``TILE``
queries, so a bucket that holds much of the data is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.saved import saved

#: Of the five nearest among 500 vectors of 64 numbers, four tables find 0.89 and
#: six 0.96; larger sets do better.
TABLES = 6
PROBES = 20
TILE = 10_000
#: Vectors of another length share no bucket: the length is part of its number.
_LENGTH_SHIFT = 32


def _hadamard(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first: axis k is
    2k, or 2k + 1 on its negative side."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        turned = _hadamard(turned * row)
    order = np.argsort(-np.abs(turned), 1, kind="stable")[:, :count]
    return 2 * order + (np.take_along_axis(turned, order, 1) < 0)


def _hashed(tables: int, probes: int, every: int):
    def run(batches):
        for batch in batches:
            column = batch.column(1)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes = np.diff(column.offsets.to_numpy())
            starts = column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(sizes) - sizes if len(flat) == sizes.sum() else starts
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                vectors = flat[starts[rows][:, None] + np.arange(size)]
                with np.errstate(over="ignore", invalid="ignore"):
                    length = np.linalg.norm(vectors, axis=1)
                good = np.isfinite(vectors).all(1) & (length > 0)
                rows, vectors = rows[good], vectors[good]
                if not len(rows):
                    continue
                unit = vectors / np.abs(vectors).max(1, keepdims=True)
                axes = np.stack([nearest_axes(unit, t, probes) for t in range(tables)], 1) + (int(size) << _LENGTH_SHIFT)
                asks = ids[rows] % every == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows].astype(np.int64)), pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array(list(axes[:, :, 0]), pa.list_(pa.int64())),
                     pa.array([list(a) if q else None for a, q in zip(axes, asks)], pa.list_(pa.list_(pa.int64())))],
                    ["vec_id", "vector", "home", "probes"])

    return run


def _nearest(tile: pd.DataFrame, count: int) -> pd.DataFrame:
    asks = tile["asks"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = np.frombuffer(b"".join(tile["vector"]), np.float64).reshape(len(tile), -1)
    scale = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / scale
    vectors = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
    queries, query_ids, points, point_ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
    found = []
    for start in range(0, len(queries) if len(points) else 0, 256):
        near = queries[start : start + 256] @ points.T
        for query, query_id, line in zip(queries[start:], query_ids[start:], near):
            line[point_ids == query_id] = -2
            least = np.partition(line, -count)[-count] if len(line) > count else -1.5
            chosen = np.flatnonzero((line >= least - 1e-12) & (line > -1.5))
            exact = (points[chosen] * query).sum(1)
            best = np.lexsort((point_ids[chosen], -exact))[:count]
            found += zip([query_id] * len(best), point_ids[chosen][best], exact[best])
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _compared(rows: DataFrame, key: list[str], count: int) -> DataFrame:
    """``query_id, vec_id, score`` of the nearest in each tile, every pair once."""
    near = rows.groupBy(*key).applyInPandas(lambda tile: _nearest(tile, count), "query_id long, vec_id long, score double")
    return near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def _with_all(short: DataFrame, missing: int, vectors: DataFrame, count: int) -> DataFrame:
    """The nearest of all vectors to those whose buckets held fewer than ``count``."""
    rows, columns = vectors.count() // TILE + 1, missing // TILE + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.length("vector").alias("size")
    points = vectors.select("vec_id", "vector", size, part(rows).alias("row"), every(columns).alias("column"), F.lit(False).alias("asks"))
    queries = short.select("vec_id", "vector", size, every(rows).alias("row"), part(columns).alias("column"), F.lit(True).alias("asks"))
    return _compared(points.unionByName(queries), ["size", "row", "column"], count)


def nearest_neighbours(vectors: DataFrame, every: int = 50, count: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors (vec_id,
    embedding)`` whose id is divisible by ``every``, the ``count`` others found
    with the largest cosine, ties to the smaller id.  A query whose buckets hold
    fewer than ``count`` others is compared with all vectors.

    Vectors that are NULL, empty, zero, or hold a NULL or non-finite number
    take no part, nor do rows without an id; vectors are compared with those of
    their own length.  Rows that repeat an id and a vector count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    hashed = saved(rows.mapInArrow(_hashed(tables, probes, every), "vec_id long, vector binary, home array<bigint>, probes array<array<bigint>>"))
    homes = hashed.select("vec_id", "vector", F.posexplode("home").alias("table", "bucket"))
    asked = hashed.where("probes IS NOT NULL").select("vec_id", "vector", F.posexplode("probes").alias("table", "near"))
    asked = asked.select("vec_id", "vector", "table", F.explode("near").alias("bucket"))
    tiles = lambda df, name: df.groupBy("table", "bucket").agg(F.ceil(F.count("*") / TILE).cast("int").alias(name))
    sizes = F.broadcast(tiles(homes, "rows").join(tiles(asked, "columns"), ["table", "bucket"]))  # a row per table and axis
    row, column = F.pmod(F.xxhash64("vec_id"), "rows").cast("int"), F.pmod(F.xxhash64("vec_id"), "columns").cast("int")
    key = ["table", "bucket", "row", "column"]
    spread = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    points = homes.join(sizes, ["table", "bucket"]).select("table", "bucket", row.alias("row"), spread("columns").alias("column"), "vec_id", "vector", F.lit(False).alias("asks"))
    queries = asked.join(sizes, ["table", "bucket"]).select("table", "bucket", spread("rows").alias("row"), column.alias("column"), "vec_id", "vector", F.lit(True).alias("asks"))
    found = saved(_compared(points.unionByName(queries), key, count))
    enough = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n")).where(F.col("n") >= count)
    short = saved(hashed.where("probes IS NOT NULL").join(enough, "vec_id", "left_anti").select("vec_id", "vector"))
    missing = short.count()
    if missing:
        more = _with_all(short, missing, hashed.select("vec_id", "vector"), count)
        found = found.join(short.withColumnRenamed("vec_id", "query_id"), "query_id", "left_anti").unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The five nearest of every fiftieth vector among all ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
