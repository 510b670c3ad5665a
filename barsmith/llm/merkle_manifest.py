"""A Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each.

The rows of a group, in order of their ids, are the leaves of a tree in which
every eight neighbours become the hash of their hashes. The groups' top hashes
are the leaves of a last tree, whose top is the root.

Trees are cut into aligned blocks of 4,096 leaves. A task builds a block; the
blocks' tops are leaves of a smaller tree, built the same way, until each tree
fits into one block. A changed row makes a new version of its tree by *path
copying*: only the leaf's ancestors are made anew, and all other nodes are
shared with the first version. The copies inside a block come from the block's
nodes, and those above it from the few steps that lead from the block to the
root, so versions of rows far apart never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.numbering import numbered
from barsmith.sinks.workspace import stage

FANOUT, BLOCK_LEVELS = 8, 4
BLOCK = FANOUT**BLOCK_LEVELS
_STEPS = "array<struct<before:string,after:string>>"
#: Per level upwards, what stands before and after a node among its siblings.
Steps = list[dict[str, str]]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Block:
    """The nodes over some neighbouring leaves of a tree with ``size`` leaves in all."""

    def __init__(self, leaves: Sequence[str], size: int) -> None:
        self.levels = [list(leaves)]
        while size > 1 and len(self.levels) <= BLOCK_LEVELS:
            below, size = self.levels[-1], -(-size // FANOUT)
            self.levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def steps(self, place: int) -> Steps:
        """The siblings that a new version of a leaf shares with the first one, level by level."""
        out = []
        for nodes in self.levels[:-1]:
            first = place - place % FANOUT
            out.append({"before": "".join(nodes[first:place]), "after": "".join(nodes[place + 1:first + FANOUT])})
            place //= FANOUT
        return out


def copied_path(leaf: str, steps: Steps) -> str:
    """The top of the version in which ``leaf`` is new."""
    for step in steps:
        leaf = digest(step["before"] + leaf + step["after"])
    return leaf


def leaf_hash(values: Sequence[Column]) -> Column:
    """The hash of a row: each value's length in bytes, a colon and the value, or - for a null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _above(nodes: DataFrame) -> DataFrame:
    """(tree, block, steps, top): how the top of each block of nodes leads to the top of its tree."""
    def top(rows: pa.Table) -> pa.Table:
        rows, size = rows.sort_by("place"), rows["size"][0].as_py()
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "hash": [Block(rows["hash"].to_pylist(), size).top], "size": pa.array([-(-size // BLOCK)], pa.int64())})

    tops = stage(nodes.sparkSession, nodes.groupBy("tree", "block").applyInArrow(top, "tree string, place long, hash string, size long"), "tops")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.array().cast(_STEPS).alias("steps"), F.col("hash").alias("top"))
    return node_paths(tops.withColumn("block", F.floor(F.col("place") / BLOCK))).withColumnRenamed("place", "block")


def node_paths(nodes: DataFrame) -> DataFrame:
    """(tree, place, steps, top): how each of the nodes (tree, place, hash, size, block) leads to the top of its tree."""
    def climb(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, rest = rows.sort_by("place"), above["steps"][0].as_py()
        block = Block(rows["hash"].to_pylist(), rows["size"][0].as_py())
        steps = pa.array([block.steps(i) + rest for i in range(len(rows))], pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "steps": steps, "top": pa.array(above["top"].to_pylist() * len(rows), pa.string())})

    paths = nodes.groupBy("tree", "block").cogroup(_above(nodes).groupBy("tree", "block")).applyInArrow(climb, f"tree string, place long, steps {_STEPS}, top string")
    return stage(nodes.sparkSession, paths, "paths")


def verify_rows(docs: DataFrame, columns: Sequence[str], received: Mapping[str, Column], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Per row: its id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``columns`` are hashed, in this order. ``received`` gives the values that a
    reader got for some of them: ``folded_root`` is the root of the version with
    the received row, and ``verified`` tells whether it is still the root.
    ``subroot`` is the top of the row's group, and ``proof_sha256`` the hash of all
    siblings that a proof lists, from the leaf upwards. Groups are in order of
    their names, the null group first. Null ids come first in a group, and rows
    that share an id are ordered by their hashes. An empty table gives no rows.
    """
    spark = docs.sparkSession
    leaf = leaf_hash([F.col(c) for c in columns])
    got = leaf_hash([received.get(c, F.col(c)) for c in columns])
    # A null group sorts before all names, and an empty name stays apart from it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stage(spark, docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"), got.alias("got")).withColumn("got", F.when(F.col("got") != F.col("hash"), F.col("got"))), "leaves")
    order = ["tree", "id", "hash", "copy"]
    ordered = stage(spark, leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order), "ordered")
    # Structs sort by their fields, nulls first, as the files do.
    placed = numbered(ordered, "tree", F.struct("id", "hash", "copy")).withColumn("block", F.floor(F.col("place") / BLOCK))

    above = stage(spark, _above(placed), "above")
    groups = stage(spark, above.where("block = 0").select(F.lit("").alias("all"), "tree", F.col("top").alias("hash")).repartitionByRange("tree").sortWithinPartitions("tree"), "groups")
    groups = numbered(groups, "all", F.col("tree")).withColumn("block", F.floor(F.col("place") / BLOCK))
    joined = node_paths(groups.select(F.col("all").alias("tree"), "place", "hash", "size", "block")).select("place", F.col("steps").alias("more"))
    path = above.join(groups.select("tree", "place").join(joined, "place").drop("place"), "tree")

    def prove(rows: pa.Table, path: pa.Table) -> pa.Table:
        rows, path = rows.sort_by("place"), path.to_pylist()[0]
        hashes, got = rows["hash"].to_pylist(), rows["got"].to_pylist()
        block, rest = Block(hashes, rows["size"][0].as_py()), path["steps"] + path["more"]
        root = copied_path(block.top, rest)
        steps = [block.steps(i) + rest for i in range(len(rows))]
        folded = [copied_path(new or own, s) for own, new, s in zip(hashes, got, steps, strict=True)]
        return pa.table({
            "id": rows["id"], "leaf": rows["hash"], "subroot": [path["top"]] * len(rows), "root": [root] * len(rows),
            "proof_sha256": [digest("".join([x["before"] + x["after"] for x in s])) for s in steps], "folded_root": folded, "verified": [f == root for f in folded]})

    return placed.groupBy("tree", "block").cogroup(path.groupBy("tree", "block")).applyInArrow(
        prove, f"id {dict(docs.dtypes)[id_col]}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean").withColumnRenamed("id", id_col)
