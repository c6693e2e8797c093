"""A prefix trie of conversations, to see and measure the turns that they share.

A node stands for the first turns that some conversations have in common.  It
is named by an exclusive-or of 128-bit hashes of its turns, each hashed with its
depth, so that the names of a conversation's prefixes add up natively.

Totals over subtrees come from a centroid decomposition of the forest below the
root.  Every component is cut at its centroid: the deepest node that holds over
half of the component's weight.  The nodes that hold over half are the path from
the centroid to the component's top, and each adds the total of what is cut off.
The rest falls into components of at most half the weight, which are cut in
turn.  Spark cuts the components that are too large for one task, numpy the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hot import lookup
from tidelog.llm.saved import written
from tidelog.llm.turns import SUM, XOR, ordered, running

#: A larger component is cut by Spark, unless there are more of them than this.
TASK_NODES = 200_000
LARGE_COMPONENTS = 10_000
#: A conversation's nodes are moved to their new component in stretches of 2 ** 12.
STRETCH_BITS = 12


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row for each node) over the subtrees of a forest.

    Nodes are sorted by depth, and ``parent`` is -1 for a top.  ``weight`` belongs
    to the subtree of a node and is larger than that of each child."""
    n, weight, totals = len(parent), weight.copy(), np.zeros_like(values)
    levels = [level[parent[level] >= 0] for level in np.split(np.arange(n), np.flatnonzero(np.diff(depth)) + 1)]
    top = np.arange(n)
    for level in levels:
        top[level] = top[parent[level]]
    uncut = np.ones(n, bool)
    while uncut.any():
        path = np.flatnonzero(uncut & (2 * weight > weight[top]))
        centre = np.full(n, -1)
        centre[top[path]] = path  # the deepest comes last and stays
        centres = centre[top[path]]
        below = np.zeros(n, bool)
        below[centres] = True
        tops = top.copy()
        for level in levels:
            inside = level[uncut[level] & below[parent[level]]]
            below[inside] = True
            tops[inside] = np.where(parent[inside] == centre[top[inside]], inside, tops[parent[inside]])
        cut = np.zeros_like(values)
        np.add.at(cut, top[below], values[below])
        totals[path] += cut[top[path]]
        weight[path] -= weight[centres]
        uncut[centres] = False
        top = tops
    return totals


def _add_totals(table: pa.Table) -> pa.Table:
    """Adds what is still missing in ``n_leaves`` and ``saved_bytes`` of whole components."""
    table = table.sort_by("depth")
    at = {node: i for i, node in enumerate(table["node"].to_pylist())}
    parent = np.array([at.get(node, -1) for node in table["parent"].to_pylist()], int)
    component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    parent[component[parent] != component] = -1
    columns = ("n_leaves", "saved_bytes")
    found = subtree_totals(parent, table["depth"].to_numpy(), table["weight"].to_numpy(),
                           np.stack([table["leaf"].to_numpy(), table["saved"].to_numpy()], 1))
    for k, name in enumerate(columns):
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(table[name].to_numpy() + found[:, k]))
    return table


def _cut_large(nodes: DataFrame, paths: DataFrame, limit: int) -> DataFrame:
    """Cuts components at their centroids until none has more than ``limit`` nodes."""
    while True:
        sizes = nodes.groupBy("component").agg(F.count("*").alias("size"), F.max("weight").alias("whole")).where(F.col("size") > limit)
        heavy = nodes.join(F.broadcast(sizes), "component").where(2 * F.col("weight") > F.col("whole"))
        centres = written(heavy.groupBy("component").agg(
            F.max("whole").alias("whole"), F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre")), "centroids")
        if centres.isEmpty():
            return nodes
        stretch = F.shiftright("depth", STRETCH_BITS)
        nodes = nodes.join(F.broadcast(centres), "component", "left").withColumn("stretch", stretch)
        asked = nodes.where(F.col("depth") > F.col("centre.depth")).select(
            "conv_id", "component", "stretch", (F.col("centre.depth") + 1).alias("depth"), F.col("centre.node").alias("parent")).distinct()
        branches = asked.join(paths.select("conv_id", "depth", "parent", F.col("node").alias("branch")), ["conv_id", "depth", "parent"])
        nodes = nodes.join(branches.drop("depth", "parent"), ["conv_id", "component", "stretch"], "left")
        nodes = written(nodes.withColumn("branch", F.when(F.col("depth") > F.col("centre.depth"), F.col("branch"))), "cut")
        is_centre = F.coalesce(F.col("node") == F.col("centre.node"), F.lit(False))
        on_path = F.coalesce(2 * F.col("weight") > F.col("whole"), F.lit(False))
        cut = nodes.where(is_centre | F.col("branch").isNotNull()).groupBy("component").agg(
            F.sum("leaf").alias("cut_leaf"), F.sum("saved").alias("cut_saved"))
        more = lambda name: F.when(on_path, F.col(name)).otherwise(0)
        left = lambda name: F.when(is_centre, 0).otherwise(F.col(name)).alias(name)
        nodes = written(nodes.join(F.broadcast(cut), "component", "left").select(
            "node", "parent", "depth", "conv_id", "n_convs", "n_children", "parent_conv_id",
            (F.col("n_leaves") + more("cut_leaf")).alias("n_leaves"), (F.col("saved_bytes") + more("cut_saved")).alias("saved_bytes"),
            left("leaf"), left("saved"),
            F.when(on_path & ~is_centre, F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(is_centre, F.col("node")).otherwise(F.coalesce("branch", "component")).alias("component")), "components")


def trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns (conv_id, turn, role, text)``; turns are the same if role
    and text are.  ``conversations (conv_id)`` adds some without turns.

    The first result has for each ``node``: ``conv_id`` (the smallest conversation
    through it), ``depth``, ``parent_conv_id``, the numbers of conversations through
    it (``n_convs``), of children and of leaves below it, and ``saved_bytes``: the
    UTF-8 bytes of texts that need no second copy in its subtree, itself included.
    The root has depth 0 and no parent.  The second result is ``node, conv_id``:
    where each conversation ends.

    Turns are taken in the order of :func:`tidelog.llm.turns.ordered`, which also
    says what NULL means.  Without conversations there is no root.
    """
    one, root = F.lit(1), "0" * 32
    rows = running(ordered(turns), {"depth": (SUM, one)}, {"n_turns": (F.sum, one)})
    rows = written(rows.select(
        "conv_id", "place", "depth", (F.col("n_turns") - F.col("depth") + 1).alias("rest"), F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y")), "turn-hashes")
    name = lambda x, y: F.lower(F.concat(F.lpad(F.hex(x), 16, "0"), F.lpad(F.hex(y), 16, "0")))
    paths = running(rows, {"to_x": (XOR, F.col("x")), "to_y": (XOR, F.col("y"))}, {"first": (F.min, F.struct("depth", "x", "y"))})
    paths = written(paths.select(
        "conv_id", "depth", "rest", "bytes", name(F.col("to_x"), F.col("to_y")).alias("node"),
        name(F.col("to_x").bitwiseXOR(F.col("x")), F.col("to_y").bitwiseXOR(F.col("y"))).alias("parent"),
        name(F.col("first.x"), F.col("first.y")).alias("component")), "paths")

    nodes = written(paths.groupBy("node", "parent", "component", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("rest").alias("weight")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    inner = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    nodes = lookup(nodes, inner, "parent", "siblings").drop("siblings").select(
        "*", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes")).drop("bytes")
    nodes = written(nodes, "forest")

    total = nodes.agg(F.count("*"), F.sum("leaf"), F.sum("saved"), F.count_if(F.col("depth") == 1)).first()
    nodes = _cut_large(nodes, paths, max(task_nodes, total[0] // LARGE_COMPONENTS))
    spark = turns.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total[0] // task_nodes)
    below = nodes.groupBy(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task")).applyInArrow(_add_totals, nodes.schema)

    ends = paths.where("rest = 1").select("node", "conv_id")
    if conversations is not None:
        bare = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(bare.select(F.lit(root).alias("node"), "conv_id"))
    ends = written(ends, "ends")
    smallest, conversations_ = ends.agg(F.min("conv_id"), F.count("*")).first()
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    below = below.select(*columns).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent_conv_id")))
    top = [(root, smallest, 0, None, conversations_, total[3], total[1] or 1, total[2] or 0)] if conversations_ else []
    return below.unionByName(spark.createDataFrame(top, below.schema)), ends
