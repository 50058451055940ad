"""Merkle manifest of a table: digests in a tree, so that any row can be checked by itself.

A parent is the SHA-256 digest of its children's digests. While it is hashed, a copy of the
hash state is kept before each child slot. To replace a child, the matching copy resumes with
the replacement and the siblings to its right; what lies to its left is never hashed again.

Trees grow in blocks of consecutive nodes, each in one task. The tops of all blocks are the
nodes of the next round, so rounds grow with the logarithm of the largest tree. On the way
back each block gets the siblings above its top, and folds its rows through to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, index long, total long, digest string"
PATHS = "tree string, index long, subroot string, root string, path array<string>"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row: every value follows its length in UTF-8 bytes and a colon; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


class Block:
    """The part of a tree above some neighbouring nodes, with all hash states kept."""

    def __init__(self, digests: Sequence[str], arity: int, height: int | None):
        """Grow by ``height`` levels; None: until one node is left."""
        self.arity, self.levels, self.states = arity, [list(digests)], []
        while len(self.levels[-1]) > 1 if height is None else len(self.states) < height:
            below, states, above = self.levels[-1], [], []
            for first in range(0, len(below), arity):
                state = sha256()
                for child in below[first:first + arity]:
                    states.append(state.copy())
                    state.update(child.encode())
                above.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(above)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> list[str]:
        """For each level above node ``at``: the digests before it in its parent, then those after it."""
        path = []
        for nodes in self.levels[:-1]:
            first = at - at % self.arity
            path += ["".join(nodes[first:at]), "".join(nodes[at + 1:first + self.arity])]
            at //= self.arity
        return path

    def fold(self, at: int, digest: str, path: list[str]) -> str:
        """The block's top with node ``at`` replaced; ``path`` has the node's siblings."""
        for states, after in zip(self.states, path[1::2]):
            state = states[at].copy()
            state.update((digest + after).encode())
            digest, at = state.hexdigest(), at // self.arity
        return digest


class Shape(NamedTuple):
    """Children of a parent, and levels of a full block."""

    arity: int
    height: int

    @property
    def size(self) -> int:
        return self.arity ** self.height

    def grown(self, nodes: pa.Table) -> tuple[Block, pa.Table]:
        """The block over ``nodes``, and these in order. A tree of a single block grows up to its root."""
        nodes = nodes.sort_by("index")
        height = None if nodes["total"][0].as_py() <= self.size else self.height
        return Block(nodes["digest"].to_pylist(), self.arity, height), nodes

    def blocks(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.expr(f"index div {self.size}").alias("block"))


def _in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """Add each row's place in its tree (``index``) and the number of the tree's rows (``total``).

    One distributed sort; equal rows are spread over tasks. Only counts for each tree and
    sorted part are gathered to turn places in a part into places in a tree.
    """
    rows = stored(rows.orderBy("tree", *order, F.rand(0)).withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("place", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    placed = rows.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("index", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _tops(nodes: DataFrame, shape: Shape) -> DataFrame:
    """The top of every block of ``nodes``, as the nodes of the next round."""

    def top(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, table = shape.grown(table)
        total = -(-table["total"][0].as_py() // shape.size)
        return pa.table([[key[0].as_py()], [key[1].as_py()], [total], [block.top]], names=["tree", "index", "total", "digest"])

    return shape.blocks(nodes.select("tree", "index", "total", "digest")).applyInArrow(top, NODES)


def _rounds(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round by round, until every tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(stored(_tops(rounds[-1], shape), "manifest-nodes"))
    return rounds


def _with_paths(nodes: DataFrame, above: DataFrame, shape: Shape, function, schema: str) -> DataFrame:
    """Hand every block of ``nodes`` to ``function`` together with the row of ``above`` that is its top."""

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        block, table = shape.grown(table)
        return function(block, table, top.to_pylist()[0])

    return shape.blocks(nodes).cogroup(above.groupBy("tree", F.col("index").alias("block"))).applyInArrow(run, schema)


def _paths(block: Block, nodes: pa.Table, top: dict) -> pa.Table:
    """Siblings on the way from each node to the root."""
    paths = [block.siblings(i) + top["path"] for i in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "index": nodes["index"], "subroot": [top["subroot"]] * len(nodes), "root": [top["root"]] * len(nodes),
                     "path": pa.array(paths, pa.list_(pa.string()))})


def _proofs(block: Block, rows: pa.Table, top: dict) -> pa.Table:
    """Fold every row, as received, through its block and on to the root."""
    above = [(sha256(before.encode()), after) for before, after in zip(top["path"][::2], top["path"][1::2])]
    higher = "".join(top["path"])
    proofs, folded = [], []
    for i, (leaf, received) in enumerate(zip(rows["digest"].to_pylist(), rows["received"].to_pylist())):
        path = block.siblings(i)
        proofs.append(sha256(("".join(path) + higher).encode()).hexdigest())
        digest = block.fold(i, received or leaf, path)
        for state, after in above:
            state = state.copy()
            state.update((digest + after).encode())
            digest = state.hexdigest()
        folded.append(digest)
    columns = [rows["doc_id"], rows["digest"], [top["subroot"]] * len(rows), [top["root"]] * len(rows), proofs, folded, [d == top["root"] for d in folded]]
    return pa.table(columns, names=[field.split()[0] for field in PROOFS.split(", ")])


def verify(docs: DataFrame, fields: Sequence[str] = FIELDS, received: Mapping[str, str] | None = None, arity: int = 2,
           height: int = 12) -> DataFrame:
    """Build the manifest of ``docs`` and check every row, as it was received, against its root.

    Each value of ``lang`` has a tree of its own, over its rows by ``doc_id``. The roots of these
    trees, null first and then by their UTF-8 bytes, are the leaves of the tree that gives the root.
    ``received`` names, for a field, the column that holds it as received; other fields came unchanged.

    Returns ``doc_id``, the row's digest ``leaf``, ``subroot``, ``root``, the digest of its siblings
    ``proof_sha256``, the root ``folded_root`` recomputed from the row as received, and ``verified``,
    whether that is the root. Null ids come first; rows of one id are ordered by their digest, and
    fully equal rows are leaves of their own. A task holds ``arity ** height`` rows. An empty table gives no rows.
    """
    shape, received = Shape(arity, height), dict(received or {})
    changed = [~F.col(name).eqNullSafe(F.col(copy)) for name, copy in received.items()]
    arrived = leaf_digest(F.col(received.get(f, f)) for f in fields)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(map(F.col, fields)).alias("digest"),
        (F.when(F.array_contains(F.array(*changed), True), arrived) if changed else F.lit(None).cast("string")).alias("received"))
    leaves = stored(_in_order(leaves, F.col("doc_id").asc_nulls_first(), F.col("digest")), "manifest-leaves")
    rounds = _rounds(leaves, shape)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest")
    subroots = stored(_in_order(subroots, F.col("own")), "manifest-subroots")
    upper = _rounds(subroots, shape)

    none = F.array().cast("array<string>")
    paths = upper[-1].select("tree", "index", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("path"))
    for nodes in reversed(upper[:-1]):
        paths = _with_paths(nodes, paths, shape, _paths, PATHS)
    paths = paths.drop("tree", "subroot").join(subroots.select("index", F.col("own").alias("tree"), F.col("digest").alias("subroot")), "index")
    paths = paths.select("tree", F.lit(0).cast("long").alias("index"), "subroot", "root", "path")
    for nodes in reversed(rounds[1:-1]):
        paths = _with_paths(nodes, paths, shape, _paths, PATHS)
    return _with_paths(rounds[0], paths, shape, _proofs, PROOFS)
