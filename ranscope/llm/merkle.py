"""Merkle manifest of a document set: one root digest, and a short proof for every document.

The rows of each group (say, a language) are the leaves of a tree in id
order; every eight consecutive nodes become their common digest until one is
left, the group's subroot. The subroots are the leaves of one more tree,
whose last node is the root of the set.

Trees are kept as blocks: aligned subtrees of at most 4,096 leaves, each one
binary value. The roots of a tree's blocks are the leaves of its next blocks,
so a tree of any size takes a few rounds over ever smaller tables. Inside a
block, nodes lie in van Emde Boas order: the upper half of the levels first,
then each subtree below it, all split at half height again. A proof walks
from a leaf to the root and touches few memory lines, whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranscope.llm.common import UPPER, written

FANOUT = 8
# Levels of a block below its root: 8 ** 4 = 4,096 leaves.
HEIGHT = 4
LEAVES = FANOUT ** HEIGHT
DIGEST = 32


def subtree_size(levels: int) -> int:
    """Nodes of a full subtree of so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int = HEIGHT + 1) -> np.ndarray:
    """Where the ``index``-th nodes of a depth lie in a subtree of ``levels`` levels kept in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower = levels - upper
    tree, inside = np.divmod(index, FANOUT ** (depth - upper))
    return subtree_size(upper) + tree * subtree_size(lower) + address(depth - upper, inside, lower)


@cache
def addresses(depth: int) -> np.ndarray:
    """Addresses of all nodes of one depth of a block."""
    return address(depth, np.arange(FANOUT ** depth))


def node_digest(children: bytes) -> bytes:
    """Digest of a run of nodes: of their digests as hex text, one after another."""
    return hashlib.sha256(children.hex().encode()).digest()


def build_block(leaves: np.ndarray, whole_tree: bool) -> tuple[bytes, int]:
    """The nodes over ``leaves`` (one digest per row), and the depth of the leaves.

    A block that is its whole tree ends at the first single node, others
    reach their full height, as their trees have further nodes at each level.
    """
    depth = HEIGHT
    if whole_tree:
        depth = next(d for d in range(HEIGHT + 1) if FANOUT ** d >= len(leaves))
    nodes = np.zeros((subtree_size(HEIGHT + 1), DIGEST), np.uint8)
    level, used = leaves, 0
    for d in range(depth, -1, -1):
        slots = addresses(d)[:len(level)]
        nodes[slots] = level
        used = max(used, int(slots.max()) + 1)
        if d:
            packed, run = level.tobytes(), FANOUT * DIGEST
            level = np.frombuffer(b"".join(node_digest(packed[at:at + run]) for at in range(0, len(packed), run)), np.uint8).reshape(-1, DIGEST)
    return nodes[:used].tobytes(), depth


class Block:
    """A stored block, to look up siblings."""

    def __init__(self, nodes: bytes, n_leaves: int, depth: int):
        self.nodes, self.n_leaves, self.depth = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST), n_leaves, depth

    def proofs(self) -> Iterator[bytes]:
        """For each leaf, per level up to the block's root: its place in the run, the number of siblings, the siblings."""
        runs: list[list[bytes]] = []
        count = self.n_leaves
        for depth in range(self.depth, 0, -1):
            packed, run = self.nodes[addresses(depth)[:count]].tobytes(), FANOUT * DIGEST
            runs.append([packed[at:at + run] for at in range(0, len(packed), run)])
            count = len(runs[-1])
        for leaf in range(self.n_leaves):
            steps, index = [], leaf
            for level in runs:
                index, place = divmod(index, FANOUT)
                siblings = level[index]
                steps.append(bytes((place, len(siblings) // DIGEST - 1)) + siblings[:place * DIGEST] + siblings[(place + 1) * DIGEST:])
            yield b"".join(steps)


def proof_steps(proof: bytes) -> Iterator[tuple[int, bytes]]:
    """Place in the run and siblings of every level of a proof."""
    at = 0
    while at < len(proof):
        end = at + 2 + proof[at + 1] * DIGEST
        yield proof[at], proof[at + 2:end]
        at = end


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    for place, siblings in proof_steps(proof):
        leaf = node_digest(siblings[:place * DIGEST] + leaf + siblings[place * DIGEST:])
    return leaf


def proof_digest(proof: bytes) -> bytes:
    """Digest of all siblings of a proof, from the leaf's level to the root."""
    return node_digest(b"".join(siblings for _, siblings in proof_steps(proof)))


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: each value as its size in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


@dataclass
class Manifest:
    """Tables of a Merkle manifest.

    ``leaves``: ``tree, position`` and the columns given to :func:`build_manifest`.
    ``blocks``: per block ``level, tree, block, n_leaves, depth, nodes``; level 0 holds leaves, higher ones block roots.
    ``subroots``: ``tree, position, leaf``; its own blocks are those of ``tops``.
    """

    leaves: DataFrame
    blocks: list[DataFrame]
    subroots: DataFrame
    tops: list[DataFrame]


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position``: the place of each row inside its ``tree``, in ``order``.

    Rows are sorted over all tasks by tree and order, so a tree that holds most
    rows is cut as well; only the number of rows per task and tree is added up.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = written(rows.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
                     .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "sorted_leaves")
    per_task = spread.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select(F.col("tree").alias("__tree"), F.col("task").alias("__task"),
                             (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (spread.join(starts, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("task") == F.col("__task")))
            .withColumn("position", F.col("row") + F.col("shift")).drop("__tree", "__task", "task", "row", "shift"))


def _build_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks by level and ``tree, leaf`` (the last node of each tree), from ``tree, position, leaf``."""
    tree_type = leaves.schema["tree"].dataType.simpleString()
    schema = f"tree {tree_type}, block long, whole boolean, n_leaves int, depth int, root binary, nodes binary"

    def make(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        digests = np.frombuffer(b"".join(group["leaf"].to_pylist()), np.uint8).reshape(-1, DIGEST)
        whole = group["whole"][0].as_py()
        nodes, depth = build_block(digests, whole)
        return pa.Table.from_arrays([group["tree"].slice(0, 1), group["block"].slice(0, 1), pa.array([whole]), pa.array([len(digests)], pa.int32()),
                                     pa.array([depth], pa.int32()), pa.array([nodes[:DIGEST]]), pa.array([nodes])],
                                    ["tree", "block", "whole", "n_leaves", "depth", "root", "nodes"])

    blocks, subroots, level = [], None, leaves.select("tree", "position", "leaf")
    while True:
        sizes = level.groupBy(F.col("tree").alias("__tree")).agg((F.max("position") < LEAVES).alias("whole"))
        made = written(level.join(sizes, F.col("tree").eqNullSafe(F.col("__tree")))
                       .select("tree", F.expr(f"position div {LEAVES}").alias("block"), "position", "leaf", "whole")
                       .groupBy("tree", "block").applyInArrow(make, schema), "merkle_blocks")
        blocks.append(made)
        done = made.filter("whole").select("tree", F.col("root").alias("leaf"))
        subroots = done if subroots is None else subroots.union(done)
        level = made.filter("not whole").select("tree", F.col("block").alias("position"), F.col("root").alias("leaf"))
        if level.isEmpty():
            return blocks, subroots


def build_manifest(rows: DataFrame, tree: str, order: str) -> Manifest:
    """Build the trees over ``rows``, which hold ``leaf`` digests (:func:`row_digest`).

    Rows with the same ``tree`` value (null is one too) form a tree, in the
    order of ``order``, null first; rows equal there are ordered by their
    digest, so the root doesn't depend on how the rows are stored.
    """
    leaves = written(_positions(rows.withColumn("tree", F.col(tree)), [order, "leaf"]), "merkle_leaves")
    blocks, subroots = _build_trees(leaves)
    subroots = written(_positions(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "leaf"), ["name"]), "merkle_subroots")
    tops, _ = _build_trees(subroots)
    return Manifest(leaves, blocks, subroots, tops)


def _with_proofs(rows: DataFrame, blocks: DataFrame, above: DataFrame | None, make, schema: str) -> DataFrame:
    """``make(group, proofs)`` for the leaves of every block; proofs reach the root of the tree.

    ``above`` holds ``tree, position, above``: proofs of block roots. A group is one block, of bounded size.
    """
    known = blocks.select("tree", "block", "n_leaves", "depth", "nodes")
    if above is None:
        known = known.withColumn("above", F.lit(b""))
    else:
        known = known.join(above.select(F.col("tree").alias("__tree"), F.col("position").alias("__position"), "above"),
                           F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("block") == F.col("__position")), "left").drop("__tree", "__position")

    def run(group: pa.Table, block: pa.Table) -> pa.Table:
        stored = block.slice(0, 1).to_pylist()[0]
        rest = stored["above"] or b""
        proofs = [p + rest for p in Block(stored["nodes"], stored["n_leaves"], stored["depth"]).proofs()]
        return make(group.sort_by("position"), proofs)

    keyed = rows.withColumn("block", F.expr(f"position div {LEAVES}"))
    return keyed.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(run, schema)


def _node_proofs(blocks: list[DataFrame]) -> DataFrame | None:
    """``tree, position, above``: proofs of the roots of the lowest blocks, from the top level down."""
    above = None
    for lower, upper in zip(reversed(blocks[:-1]), reversed(blocks[1:]), strict=True):
        schema = f"tree {lower.schema['tree'].dataType.simpleString()}, position long, above binary"
        roots = lower.filter("not whole").select("tree", F.col("block").alias("position"))
        above = written(_with_proofs(roots, upper, above, lambda g, p: pa.Table.from_arrays(
            [g["tree"], g["position"], pa.array(p, pa.binary())], ["tree", "position", "above"]), schema), "merkle_paths")
    return above


def prove(manifest: Manifest, keep: list[str], make, schema: str) -> DataFrame:
    """Apply ``make(rows, proofs)`` to all leaves, block by block.

    ``rows`` is an Arrow table with ``leaf``, the columns ``keep``, ``subroot``
    and ``root``; ``proofs`` are in the same order and reach the root of the set.
    """
    named = _with_proofs(manifest.subroots, manifest.tops[0], _node_proofs(manifest.tops), lambda g, p: pa.Table.from_arrays(
        [g["name"], g["leaf"], pa.array(p, pa.binary()), pa.array([fold(leaf, q) for leaf, q in zip(g["leaf"].to_pylist(), p, strict=True)], pa.binary())],
        ["name", "subroot", "to_root", "root"]), f"name {manifest.subroots.schema['name'].dataType.simpleString()}, subroot binary, to_root binary, root binary")
    named = written(named, "merkle_roots")

    # The way from each subroot to the root ends every proof of its tree.
    above = _node_proofs(manifest.blocks)
    lowest = manifest.blocks[0].select("tree", F.col("block").alias("position"))
    if above is not None:
        lowest = lowest.join(above.select(F.col("tree").alias("__tree"), F.col("position").alias("__position"), "above"),
                             F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("position") == F.col("__position")), "left").drop("__tree", "__position")
    else:
        lowest = lowest.withColumn("above", F.lit(b""))
    ends = (lowest.join(named, F.col("tree").eqNullSafe(F.col("name")))
            .select("tree", "position", F.concat(F.coalesce("above", F.lit(b"")), "to_root").alias("above")))
    leaves = manifest.leaves.select("tree", "position", "leaf", *keep)
    tops = named.select("name", "subroot", "root")
    return _with_proofs(leaves.join(tops, F.col("tree").eqNullSafe(F.col("name"))).drop("name"), manifest.blocks[0], ends, make, schema)


def document_proofs(manifest: Manifest, id_col: str) -> DataFrame:
    """``id_col, leaf, subroot, root, proof`` of every row; :func:`fold` gives the root from leaf and proof."""
    id_type = manifest.leaves.schema[id_col].dataType.simpleString()
    return prove(manifest, [id_col], lambda rows, proofs: rows.select([id_col, "leaf", "subroot", "root"]).append_column("proof", pa.array(proofs, pa.binary())),
                 f"`{id_col}` {id_type}, leaf binary, subroot binary, root binary, proof binary")


def verify_rows(manifest: Manifest, id_col: str, claimed: str) -> DataFrame:
    """Check the digest ``claimed``, kept with the leaves, of every row against the root.

    Returns ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified``,
    digests as hex text. ``folded_root`` follows from the claimed digest and the
    row's siblings; it equals the root only if the row is unchanged.
    """
    id_type = manifest.leaves.schema[id_col].dataType.simpleString()

    def check(rows: pa.Table, proofs: list[bytes]) -> pa.Table:
        folded = [fold(leaf, p) for leaf, p in zip(rows[claimed].to_pylist(), proofs, strict=True)]
        roots = rows["root"].to_pylist()
        columns = {id_col: rows[id_col], "leaf": _hex(rows["leaf"].to_pylist()), "subroot": _hex(rows["subroot"].to_pylist()), "root": _hex(roots),
                   "proof_sha256": _hex(map(proof_digest, proofs)), "folded_root": _hex(folded),
                   "verified": pa.array([a == b for a, b in zip(folded, roots, strict=True)])}
        return pa.table(columns)

    return prove(manifest, [id_col, claimed], check, f"`{id_col}` {id_type}, leaf string, subroot string, root string, proof_sha256 string, "
                 "folded_root string, verified boolean")


def _hex(digests) -> pa.Array:
    return pa.array([d.hex() for d in digests], pa.string())


def tamper_check(docs: DataFrame, columns: list[str], tree: str, id_col: str, changed: Column, text_col: str = "text") -> DataFrame:
    """A manifest of ``docs`` and its check after the texts of the rows ``changed`` were put in lower case (A to Z)."""
    lower = F.when(changed, F.translate(text_col, UPPER, UPPER.lower())).otherwise(F.col(text_col))
    rows = docs.select(F.col(id_col), F.col(tree), row_digest(columns).alias("leaf"),
                       row_digest([lower if c == text_col else c for c in columns]).alias("claimed"))
    return verify_rows(build_manifest(written(rows, "row_digests"), tree, id_col), id_col, "claimed")
