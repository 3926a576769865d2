"""A Merkle manifest of a dataset: one digest for everything, and a short proof for every row.

Rows are the leaves of one tree for each group, such as a language, and the roots of
these trees are the leaves of the tree above.  Every run of eight neighbours is hashed
into their parent.

Trees are cut into aligned blocks of a few levels, so that each task handles blocks of
bounded size whatever the size of a group.  The roots of the blocks are the leaves of
the next blocks above.  Inside a block, nodes are stored in van Emde Boas order: the
upper half of its levels first, then one after another the subtrees below, each laid out
in the same way.  A path from a leaf to the root so touches few stretches of memory,
whatever their size, and the place of every node follows from its level and index.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.llm.frames import written
from rankfold.operators.ids import dense_index

#: Children of a node, levels below the root of a block, and leaves of a block.
RUN = 8
HEIGHT = 3
SPAN = RUN ** HEIGHT

PROOF = "array<struct<before: string, after: string>>"


def nodes_in(levels: int) -> int:
    return (RUN ** levels - 1) // (RUN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where a tree of so many ``levels`` stores the nodes ``index`` (from the left) at ``depth`` (0 for the root)."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    below = RUN ** (depth - upper)
    return nodes_in(upper) + index // below * nodes_in(levels - upper) + address(levels - upper, depth - upper, index % below)


@lru_cache(maxsize=64)
def row_addresses(levels: int, depth: int) -> np.ndarray:
    """The addresses of all nodes at ``depth``, from left to right."""
    return address(levels, depth, np.arange(RUN ** depth))


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while RUN ** height < leaves:
        height += 1
    return height


class Block:
    """A subtree of ``height`` levels above its leaves, of which the rightmost may be missing."""

    def __init__(self, height: int, leaves: int, nodes: np.ndarray | None = None):
        self.height, self.sizes = height, [-(-leaves // RUN ** (height - depth)) for depth in range(height + 1)]
        self.nodes = np.zeros(nodes_in(height + 1), "S64") if nodes is None else nodes

    def row(self, depth: int) -> np.ndarray:
        """Addresses of the nodes that exist at ``depth``."""
        return row_addresses(self.height + 1, depth)[:self.sizes[depth]]

    @classmethod
    def build(cls, height: int, digests: np.ndarray) -> Block:
        block = cls(height, len(digests))
        block.nodes[block.row(height)] = digests
        for depth in range(height - 1, -1, -1):
            below = block.nodes[block.row(depth + 1)].tobytes()
            block.nodes[block.row(depth)] = [
                sha256(below[at:at + 64 * RUN]).hexdigest() for at in range(0, len(below), 64 * RUN)]
        return block

    def siblings(self, leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level from the leaves up, the joined digests before and after the node on the way of each leaf."""
        found = []
        for depth in range(self.height, 0, -1):
            row = self.nodes[self.row(depth)].tobytes().decode()
            own = np.unique(leaves // RUN ** (self.height - depth), return_inverse=True)
            first = own[0] // RUN * RUN * 64
            before = np.array([row[at:64 * node] for at, node in zip(first, own[0])], object)
            after = np.array([row[64 * node + 64:at + 64 * RUN] for at, node in zip(first, own[0])], object)
            found.append((before[own[1]], after[own[1]]))
        return found


def build_block(nodes: pa.Table) -> pa.Table:
    """One block from the nodes of one tree that lie in its span."""
    order = np.argsort(nodes["at"].to_numpy())
    tree, at, n = (nodes[name][0].as_py() for name in ("tree", "at", "n"))
    digests = np.array(nodes["digest"].to_pylist(), "S64")[order]
    block = Block.build(min(HEIGHT, height_of(n)), digests)
    return pa.table({"tree": [tree], "block": [at // SPAN], "n": [n], "digest": [block.nodes[0].decode()],
                     "nodes": pa.array([block.nodes.tobytes()], pa.binary())})


def prove_nodes(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
    """The siblings of each node, first inside its block, then those of the block."""
    above = blocks.to_pylist()[0]
    n, at = nodes["n"][0].as_py(), nodes["at"].to_numpy()
    block = Block(min(HEIGHT, height_of(n)), min(SPAN, n - above["block"] * SPAN), np.frombuffer(above["nodes"], "S64"))
    steps = block.siblings(at % SPAN) + [(np.full(len(at), step["before"], object), np.full(len(at), step["after"], object))
                                         for step in above["proof"]]
    sides = [np.stack([step[side] for step in steps], 1).ravel() if steps else [] for side in (0, 1)]
    proof = pa.ListArray.from_arrays(
        np.arange(len(at) + 1, dtype=np.int32) * len(steps),
        pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in sides], ["before", "after"]))
    return pa.table({"tree": nodes["tree"], "at": nodes["at"], "digest": nodes["digest"], "carried": nodes["carried"],
                     "proof": proof, "subroot": [above["subroot"]] * len(at), "root": [above["root"]] * len(at)})


def with_proofs(nodes: DataFrame, most: int, joined: bool = False) -> DataFrame:
    """``tree``, ``at``, ``digest`` and ``carried`` of ``nodes``, with ``proof``, ``subroot`` and ``root``.

    ``nodes`` has one row for each node at one level of all trees: its ``tree``, index ``at`` and ``digest``, the number
    ``n`` of such nodes in its tree, at most ``most``, and anything to be ``carried`` along.  ``joined`` means that there
    is one tree, above all others.
    """
    key = ["tree", F.floor(F.col("at") / SPAN).alias("block")]
    blocks = written(nodes.select("tree", "at", "n", "digest").withColumn("block", key[1]).groupBy("tree", "block").applyInArrow(
        build_block, "tree long, block long, n long, digest string, nodes binary"), "merkle-blocks")
    load = F.col("nodes").alias("carried")
    if most > SPAN:
        up = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / SPAN).alias("n"), "digest", load)
        above = with_proofs(up, -(-most // SPAN), joined).withColumnRenamed("at", "block")
    elif not joined:
        trees = blocks.count()
        up = blocks.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("n"),
                           "digest", load)
        above = with_proofs(up, trees, joined=True).select(
            F.col("at").alias("tree"), F.lit(0).cast("long").alias("block"), "carried", "proof",
            F.col("digest").alias("subroot"), "root")
    else:
        above = blocks.select("tree", "block", load, F.array().cast(PROOF).alias("proof"),
                              F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above = above.select("tree", "block", F.col("carried").alias("nodes"), "proof", "subroot", "root")
    schema = T.StructType([*nodes.select("tree", "at", "digest", "carried").schema, *above.select("proof", "subroot", "root").schema])
    return nodes.withColumn("block", key[1]).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        prove_nodes, schema)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, in hex: each as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
              for c in columns]
    return F.sha2(F.concat(*fields), 256)


def prove_rows(rows: DataFrame, tree: Column, order: Column, digest: Column) -> DataFrame:
    """Every row of ``rows`` as ``carried``, with its ``digest``, ``proof``, ``subroot`` and ``root``.

    Rows with equal ``tree`` form one tree, in the order of ``order`` (nulls first, rows with equal order by digest); the
    roots of the trees, ordered by ``tree`` (null first, then bytewise), form the tree above.  ``subroot`` is the root of
    the row's own tree and ``root`` that of all.  A single node is its own root.  ``proof`` lists, from the row up, the
    joined digests ``before`` and ``after`` the node at each level; ``fold_proof`` turns it into the root.

    ``rows`` should hold only columns that the result needs, as they are written and shuffled along.  Every row counts,
    repeated ones too.  An empty table has no root.
    """
    slim = written(rows.select(tree.alias("group"), order.alias("order"), digest.alias("digest"),
                               F.struct("*").alias("carried")), "merkle-leaves")
    placed = dense_index(slim, ["group", "order", "digest"], "place")
    groups = placed.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    groups = written(dense_index(groups, ["start"], "tree"), "merkle-trees").withColumnRenamed("group", "own")
    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("place") - F.col("start")).alias("at"), "n", "digest", "carried")
    most = groups.agg(F.max("n")).first()[0]
    return with_proofs(leaves, most or 0).drop("tree", "at")


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's ``digest`` and its ``proof``; another root than the manifest's means a changed row."""
    return F.aggregate(proof, digest, lambda found, step: F.sha2(F.concat(step.before, found, step.after), 256))
