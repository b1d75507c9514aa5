"""A Merkle manifest of a dataset: one root for all records, and a short proof for each.

The records of each ``tree`` (say, a language) are leaves in order of their
``key``. Two neighbouring nodes make the node above them, a last node without a
neighbour is hashed alone, and one root remains. The roots of all trees are in
turn the leaves of one tree above them, whose root stands for the dataset.

Trees are written as postorder logs. A builder takes ``block`` neighbouring nodes,
aligned so that its tree is a part of the whole one, and appends each node as soon
as its children are there. The tops of all blocks are the next layer's leaves,
until one is left. Because a log's order follows from the number of leaves alone,
the place of any node is known in closed form, and a proof is read by looking up
the places of the siblings on the way up.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from benefitlake.llm.texts import written

PATH = "array<struct<digest:string,left:boolean>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record: each value as text after its length in bytes and a colon; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to. It equals the real root only if the record is unchanged."""
    return F.aggregate(
        path, leaf, lambda node, step: F.sha2(F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256)
    )


def prove(records: DataFrame, root: str, block: int = 4096) -> DataFrame:
    """``records`` with ``subroot`` (of their tree), ``root`` and ``path`` (from the leaf up to the root) added.

    ``records`` has ``tree``, ``key`` and ``leaf``; other columns are kept. A path
    names each sibling and whether it stands on the left; where a node has none,
    the digest is empty. Null trees and keys come first; equal keys are ordered by
    leaf, and repeated records are leaves of their own. No records have no root.
    ``root`` names a fresh folder on shared storage.
    """
    others = [c for c in records.columns if c not in ("tree", "key", "leaf")]
    # Numbered names, so that no column clashes with one of the builders'.
    named = [F.col(c).alias(f"other_{i}") for i, c in enumerate(others)]
    trees = _grown(written(records.select("tree", "key", "leaf", *named), f"{root}/leaves"), f"{root}/trees", block)
    above = _grown(
        trees.tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("leaf")), f"{root}/roots", block
    )
    top = above.tops.first()
    nothing = above.tops.select("tree", F.array().cast(PATH).alias("path"))
    roots = written(_paths(above, nothing, block).select(F.col("key").alias("tree"), "path", F.col("leaf").alias("subroot")), f"{root}/paths")
    proven = _paths(trees, roots.select("tree", "path"), block)
    subroots = roots.select(F.col("tree").alias("top_tree"), "subroot")
    return proven.join(subroots, F.col("tree").eqNullSafe(F.col("top_tree")), "left").select(
        "tree", "key", "leaf", *[F.col(f"other_{i}").alias(c) for i, c in enumerate(others)], "subroot", F.lit(top and top.leaf).cast("string").alias("root"), "path"
    )


@dataclass
class _Logs:
    """Layers of nodes, leaves first. All but the first also hold the log of the block below each node."""

    layers: list[DataFrame]
    tops: DataFrame


def _grown(leaves: DataFrame, root: str, block: int) -> _Logs:
    """Write the logs of every tree, layer by layer."""
    nodes = _numbered(leaves, root)
    layers, tops = [nodes], nodes.where("size = 1").select("tree", "leaf")
    logs = StructType(nodes.select("tree", "place", "size", "leaf").schema.fields).add("log", ArrayType(StringType()))
    while layers[-1].where("size > 1").take(1):
        blocks = _in_blocks(layers[-1].select("tree", "place", "size", "leaf"), block)
        built = blocks.groupBy("tree", "block").applyInArrow(lambda nodes: _built(nodes, block), logs)
        layers.append(written(built, f"{root}/layer-{len(layers)}"))
        tops = tops.unionByName(layers[-1].where("size = 1").select("tree", "leaf"))
    return _Logs(layers, tops)


def _in_blocks(nodes: DataFrame, block: int) -> DataFrame:
    return nodes.where("size > 1").withColumn("block", F.floor(F.col("place") / block))


def _numbered(leaves: DataFrame, root: str) -> DataFrame:
    """Leaves with their ``place`` in the tree and its ``size``.

    The table is sorted over all tasks and written; counts for each task and tree
    then turn a row's place in its task into one in its tree.
    """
    order = ["tree", "key", "leaf"]
    apart = leaves.withColumn("spread", F.monotonically_increasing_id())
    ranged = apart.repartitionByRange(*order, "spread").sortWithinPartitions(*order).drop("spread")
    placed = written(ranged.withColumn("row", F.monotonically_increasing_id()), f"{root}/sorted")
    task = F.shiftright("row", 33)
    counts = placed.groupBy(F.col("tree").alias("part_tree"), task.alias("task")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("part_tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = counts.select("part_tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("part_tree")) & (task == F.col("task"))
    return placed.join(parts, same).select(*leaves.columns, (F.col("row") + F.col("shift")).alias("place"), "size")


def _built(nodes: pa.Table, block: int) -> pa.Table:
    """One builder: the log of a block, as the node above it."""
    nodes = nodes.sort_by("place")
    size, place = nodes["size"][0].as_py(), nodes["place"][0].as_py() // block
    log = postorder_log([leaf.encode() for leaf in nodes["leaf"].to_pylist()], _height(size, block))
    return pa.table({
        "tree": nodes["tree"].slice(0, 1), "place": pa.array([place], pa.int64()), "size": pa.array([-(-size // block)], pa.int64()),
        "leaf": [log[-1].decode()], "log": [[node.decode() for node in log]],
    })


def _height(size: int, block: int) -> int:
    """Levels above the leaves of a block in a tree with ``size`` leaves."""
    return (min(size, block) - 1).bit_length()


def postorder_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes over ``leaves`` up to ``height``, in the order in which they are complete."""
    log, left, last = [], [b""] * (height + 1), [b""] * (height + 1)
    for i, node in enumerate(leaves):
        level = 0
        while True:
            log.append(node)
            last[level] = node
            if not i >> level & 1 or level == height:
                break
            node = hashlib.sha256(left[level] + node).hexdigest().encode()
            level += 1
        left[level] = node
    # What the end of the leaves left open.
    for level in range(height):
        if len(leaves) % (2 << level):
            paired = (len(leaves) - 1) >> level & 1
            last[level + 1] = hashlib.sha256((left[level] if paired else b"") + last[level]).hexdigest().encode()
            log.append(last[level + 1])
    return log


def log_place(level: int, node: np.ndarray, leaves: int) -> np.ndarray:
    """Where a postorder log over ``leaves`` leaves holds the given nodes of a level.

    Before a node's subtree stand all nodes that were complete when its first leaf
    came: ``2 s - popcount(s)`` for ``s`` leaves. The node is the last of its subtree,
    whose size is the sum of its levels.
    """
    start = node << level
    below = np.minimum(1 << level, leaves - start)
    size = sum(-(-below // (1 << i)) for i in range(level + 1))
    return 2 * start - np.bitwise_count(start) + size - 1


def _paths(logs: _Logs, above: DataFrame, block: int) -> DataFrame:
    """The leaves with their ``path``, going down from each tree's top, whose path is given in ``above``."""
    above = above.withColumnRenamed("tree", "top_tree")
    for nodes in reversed(logs.layers):
        known = nodes.where("size = 1").join(above, F.col("tree").eqNullSafe(F.col("top_tree")), "left").drop("top_tree")
        if nodes is not logs.layers[-1]:
            children = _in_blocks(nodes, block)
            parents = upper.select("tree", F.col("place").alias("block"), "log", "path")
            read = children.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block"))
            found = read.applyInArrow(lambda some, parent: _read(some, parent, block), known.schema)
            known = known.unionByName(found)
        upper = known
    return known


def _read(nodes: pa.Table, parent: pa.Table, block: int) -> pa.Table:
    """Read the siblings of a block's nodes from its log, and add the path from the block's top on."""
    log, above = parent["log"][0].values, parent["path"][0].values
    leaves, height = len(nodes), _height(nodes["size"][0].as_py(), block)
    place = nodes["place"].to_numpy() % block
    digests = pa.concat_arrays([log, pa.array([""]), above.field("digest")])
    lone, steps = len(log), np.arange(len(log) + 1, len(digests))
    at = np.empty((leaves, height + len(steps)), np.int64)
    left = np.zeros(at.shape, bool)
    for level in range(height):
        sibling = (place >> level) ^ 1
        there = sibling << level < leaves
        at[:, level] = np.where(there, log_place(level, np.where(there, sibling, 0), leaves), lone)
        left[:, level] = place >> level & 1
    at[:, height:] = steps
    left[:, height:] = above.field("left").to_numpy(zero_copy_only=False)
    items = pa.StructArray.from_arrays([digests.take(pa.array(at.ravel())), pa.array(left.ravel())], ["digest", "left"])
    ends = np.arange(leaves + 1, dtype=np.int32) * at.shape[1]
    return nodes.drop_columns("block").append_column("path", pa.ListArray.from_arrays(pa.array(ends), items))
