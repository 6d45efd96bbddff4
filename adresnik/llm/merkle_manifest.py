"""A manifest of a dataset as a Merkle tree, with a witness by which each row can be checked alone.

Rows are hashed to leaves. The leaves of each group stand in order, and every three consecutive nodes
have their hash as parent, until one node is left: the group's root. The groups' roots form a tree of
the same kind, whose root stands for the whole dataset. A row's witness holds the siblings on its way
up; folding a leaf with its witness gives the root again if, and only if, nothing has changed.

A task appends the leaves of one aligned block one by one. Each open subtree keeps the partial
witnesses of its leaves, and a sibling that is completed later extends them. The blocks' roots are
then appended in the same way, so a group may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresnik.llm.sorted_groups import group_bounds, whole_groups
from adresnik.llm.storage import stored

ARITY = 3
#: Levels of the tree that one task builds at a time, over blocks of 3^7 = 2187 nodes.
BLOCK_LEVELS = 7

WITNESS_TYPE = "array<struct<left:string,right:string>>"


def record_hash(*values: F.Column) -> F.Column:
    """Hex SHA-256 of the values in text form, each after its byte count and a colon, or ``-`` if null."""
    parts = []
    for value in values:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Subtrees:
    """The subtrees over the nodes appended so far, with each node's siblings up to the top of its subtree."""

    def __init__(self, size: int, levels: int):
        self.left = np.full((size, levels), "", object)
        self.right = np.full((size, levels), "", object)
        self.levels = levels
        self.waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, start: int, end: int, level: int = 0) -> None:
        """Append a complete subtree that spans the nodes from ``start`` to ``end``."""
        siblings = self.waiting[level]
        if level < self.levels:
            for other, a, b in siblings:
                self.right[a:b, level] += digest
                self.left[start:end, level] += other
        siblings.append((digest, start, end))
        if level < self.levels and len(siblings) == ARITY:
            self.close(level)

    def close(self, level: int) -> None:
        """Replace the waiting siblings of a level, three or fewer, by their parent."""
        siblings, self.waiting[level] = self.waiting[level], []
        if siblings:
            digest = sha256("".join(d for d, _, _ in siblings).encode()).hexdigest()
            self.append(digest, siblings[0][1], siblings[-1][2], level + 1)

    def finish(self) -> str:
        """Close all open subtrees, lowest first, and return the top."""
        for level in range(self.levels):
            self.close(level)
        return self.waiting[self.levels][0][0]


def levels_above(n: int) -> int:
    """How many levels lie between n nodes and the single one above them."""
    levels = 0
    while n > 1:
        n, levels = -(-n // ARITY), levels + 1
    return levels


def numbered(nodes: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows with their ``position`` in the order of their group, from 0, and its size ``n``.

    Rows are dealt by ranges of (group, order), so a group with most of the rows spreads over many tasks.
    """
    keys = [*group, *order]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("at", 33)
    spans = dealt.groupBy(*group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    every = Window.partitionBy(*group)
    before = F.sum("rows").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(*[F.col(g).alias(f"span_{g}") for g in group], "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(every).alias("n"))
    same = part == F.col("part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"span_{g}"))
    return dealt.join(spans, same).select(*nodes.columns, (F.col("at") - F.col("first") + F.col("before")).alias("position"), "n")


def block_witnesses(nodes: DataFrame) -> DataFrame:
    """For each node (``tree``, ``position``, ``n``, ``digest``) its witness within its block, and the block's ``top``."""
    size = ARITY**BLOCK_LEVELS
    blocks = nodes.withColumn("block", F.floor(F.col("position") / size)).select(
        F.xxhash64("tree", "block").alias("key"), "tree", "block", "position", "n", "digest"
    )

    def witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            trees, block, n = (table[c].to_numpy() for c in ("tree", "block", "n"))
            digests = table["digest"].to_pylist()
            for start, end in group_bounds(table["key"].to_numpy()):
                cuts = np.flatnonzero((np.diff(trees[start:end]) != 0) | (np.diff(block[start:end]) != 0)) + 1
                for a, b in zip([start, *(start + cuts)], [*(start + cuts), end]):
                    levels = min(BLOCK_LEVELS, levels_above(int(n[a])))
                    built = Subtrees(b - a, levels)
                    for i, digest in enumerate(digests[a:b]):
                        built.append(digest, i, i + 1)
                    top = built.finish()
                    steps = [pa.array(side.ravel(), pa.string()) for side in (built.left, built.right)]
                    steps = pa.StructArray.from_arrays(steps, ["left", "right"])
                    ends = pa.array(np.arange(b - a + 1) * levels, pa.int32())
                    own = table.slice(a, b - a).select(["tree", "block", "position"]).combine_chunks().to_batches()[0]
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.ListArray.from_arrays(ends, steps), pa.array([top] * (b - a))],
                        ["tree", "block", "position", "witness", "top"],
                    )

    dealt = blocks.repartition("key").sortWithinPartitions("key", "tree", "block", "position")
    return dealt.mapInArrow(witnesses, f"tree bigint, block bigint, position bigint, witness {WITNESS_TYPE}, top string")


def tree_witnesses(nodes: DataFrame) -> DataFrame:
    """For each node (``tree``, ``position``, ``n``, ``digest``) its whole ``witness``, and the ``root`` of its tree."""
    built = stored(block_witnesses(nodes), "block-witnesses")
    size = ARITY**BLOCK_LEVELS
    blocks = nodes.filter((F.col("n") > size) & (F.col("position") % size == 0))
    if blocks.isEmpty():
        return built.select("tree", "position", "witness", F.col("top").alias("root"))
    counts = blocks.select("tree", F.ceil(F.col("n") / size).alias("n"))
    tops = built.filter(F.col("position") % size == 0).select("tree", F.col("block").alias("position"), F.col("top").alias("digest"))
    upper = tree_witnesses(tops.join(counts.distinct(), "tree")).select("tree", F.col("position").alias("block"), F.col("witness").alias("upper"), "root")
    return built.join(upper, ["tree", "block"], "left").select(
        "tree", "position", F.concat("witness", F.coalesce("upper", F.array().cast(WITNESS_TYPE))).alias("witness"),
        F.coalesce("root", "top").alias("root"),
    )


def fold(leaf: F.Column, witness: F.Column) -> F.Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: F.Column) -> F.Column:
    """Hex SHA-256 of all siblings in a witness, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def build_manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, their group's root, ``root``, the dataset's, and ``witness``, their siblings up to it.

    The leaves of a ``group`` stand by ascending ``order``, nulls first, equal ones by their leaf; rows
    that repeat are leaves of their own. Null is a group like any other and comes first. An empty table has
    no rows and no root. The result keeps the columns given, but for ones named like those it adds.
    """
    rows = leaves.select(F.struct("*").alias("row"), F.col(group).alias("of"), F.col(order).alias("by"), F.col(leaf).alias("digest"))
    rows = stored(numbered(rows, ["of"], ["by", "digest"]), "leaves")
    groups = rows.filter("position = 0").select("of")
    groups = stored(numbered(groups.withColumn("all", F.lit(0)), ["all"], ["of"]).select("of", F.col("position").alias("tree"), F.col("n").alias("trees")), "groups")
    named = groups.withColumnRenamed("of", "name")
    placed = rows.join(named, F.col("of").eqNullSafe(F.col("name")))
    lower = stored(tree_witnesses(placed.select("tree", "position", "n", "digest")), "witnesses")
    subroots = lower.filter("position = 0").select("tree", F.col("root").alias("digest")).join(groups, "tree")
    upper = tree_witnesses(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("trees").alias("n"), "digest"))
    upper = upper.select(F.col("position").alias("tree"), F.col("witness").alias("upper"), F.col("root").alias("whole"))
    found = lower.join(upper, "tree").select("tree", "position", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("witness", "upper").alias("witness"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "witness")]
    return placed.join(found, ["tree", "position"]).select(*kept, "subroot", "root", "witness")
