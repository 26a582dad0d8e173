"""Merkle manifest of a dataset: one digest for all rows, and for each row a witness that proves it.

Rows are the leaves of one hash tree per group; the trees' roots are the leaves of a last tree. Up to
16 neighbours are hashed to the node above them. A witness holds a row's siblings on every level, so
one row can be checked against the root without reading the others.

Trees grow by appending. A node that joins an open run takes the digests before it as the first part
of its witness, and every later sibling extends the witnesses of those already there. Witnesses hang
on subtrees, so the rows below share them. Tasks grow aligned blocks of a tree in this way, and the
roots of the blocks are appended to a tree above them in the same way, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_lake.llm.ordering import running_totals
from audience_lake.llm.storage import settle

RUN = 16
# Levels that one task grows: a block has up to 16**3 leaves.
LEVELS = 3
WITNESS = "array<struct<left:string,right:string>>"
_WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Subtree:
    """A node with the subtrees below it and its siblings' digests, as far as they are known."""

    __slots__ = ("digest", "parts", "left", "right")

    def __init__(self, digest: str, parts: tuple | list = ()):
        self.digest, self.parts, self.left, self.right = digest, parts, "", []

    def witnesses(self, above: list[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
        """Witness of every leaf, in order: siblings before and after it on each level, lowest first."""
        if not self.parts:
            yield above
        for part in self.parts:
            yield from part.witnesses([(part.left, "".join(part.right)), *above])


class Stream:
    """A tree that grows by one leaf at a time; only the last run of each level is open."""

    def __init__(self):
        self.open = [[]]

    def append(self, node: Subtree, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        node.left = "".join([sibling.digest for sibling in run])
        for sibling in run:
            sibling.right.append(node.digest)
        run.append(node)
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self.append(Subtree(digest("".join([node.digest for node in run])), run), level + 1)

    def root(self, levels: int | None = None) -> Subtree:
        """Close what is open up to the node ``levels`` above the leaves, or to the only node left."""
        level = 0
        while level != levels:
            run = self.open[level]
            if levels is None and len(run) == 1 and not any(self.open[level + 1:]):
                return run[0]
            if run:
                self._close(level)
            level += 1
        return self.open[level][0]


def _grow(block: pa.Table, levels: int) -> Subtree:
    """The tree of one block. A tree that fits into the block ends at its own root."""
    block_size, stream = RUN ** levels, Stream()
    for leaf in block.column("digest").to_pylist():
        stream.append(Subtree(leaf))
    return stream.root(None if block.column("total")[0].as_py() <= block_size else levels)


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("before") / RUN ** levels))


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """(``tree``, ``before``, ``total``, ``digest``) of the level that the blocks' roots form."""
    def run(block: pa.Table) -> pa.Table:
        first, block = block.slice(0, 1), block.sort_by("before")
        total = -(-first.column("total")[0].as_py() // RUN ** levels)
        return pa.table({"tree": first.column("tree"), "before": first.column("block"), "total": pa.array([total], pa.int64()),
                         "digest": [_grow(block, levels).digest]})

    return _in_blocks(nodes, levels).groupBy("tree", "block").applyInArrow(
        run, "tree string, before long, total long, digest string")


def _climb(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the foot of each layer of blocks; the last has one node per tree, its root."""
    layers = [leaves]
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        layers.append(settle(_block_roots(layers[-1], levels), "manifest"))
        largest = -(-largest // RUN ** levels)
    return layers


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``witness`` up to the last root, ``subroot`` and ``root``, from those of their blocks."""
    columns = nodes.columns

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("before")
        higher = [(pair["left"], pair["right"]) for pair in top.column("witness")[0].as_py()]
        found = pa.array(list(_grow(block, levels).witnesses(higher)), _WITNESS)
        same = {name: pa.array([top.column(name)[0].as_py()] * len(block), pa.string()) for name in ("subroot", "root")}
        return pa.table({name: block.column(name) for name in columns} | {"witness": found} | same)

    keyed = above.select(F.col("tree").alias("tree_"), F.col("before").alias("block_"), "witness", "subroot", "root")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    return _in_blocks(nodes, levels).groupBy("tree", "block").cogroup(keyed.groupBy("tree_", "block_")).applyInArrow(
        run, f"{schema}, witness {WITNESS}, subroot string, root string")


def _witnessed(layers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest layer with witnesses, given those of the trees' roots."""
    for nodes in reversed(layers[:-1]):
        tops = _descend(nodes, tops, levels)
        if nodes is not layers[0]:
            tops = settle(tops, "manifest")
    return tops


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]).cast("binary"), 256)


def dataset_manifest(rows: DataFrame, fields: list[str], group: str, order: str, keep: list[str],
                     levels: int = LEVELS) -> DataFrame:
    """The columns ``keep`` of every row with ``leaf``, ``witness``, ``subroot`` and ``root``.

    ``leaf`` is the digest of the row's ``fields``. A group's rows, ordered by ``order`` (null first,
    then by digest), have the common ``subroot``; the subroots, ordered by group (null first, then by
    UTF-8 bytes), have the common ``root``. A tree of one leaf is that leaf. Repeated rows are leaves of
    their own. ``witness`` lists per level the digests before and after the row's own node, joined, and
    leads through the subroot to the root. A table without rows gives none.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [F.col(name).alias(f"keep_{i}") for i, name in enumerate(keep)]
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), row_digest([F.col(f) for f in fields]).alias("digest"), *kept)
    leaves = settle(running_totals(settle(leaves, "manifest"), ["tree"], ["order", "digest"]).drop("order"), "manifest")
    layers = _climb(leaves, levels)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = _climb(settle(running_totals(subroots, ["tree"], ["group"]), "manifest"), levels)
    top = forest[-1].withColumns({"witness": F.array().cast(WITNESS), "subroot": F.lit(""), "root": F.col("digest")})
    groups = _witnessed(forest, top, levels)
    tops = settle(groups.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("before"), "witness",
                                F.col("digest").alias("subroot"), "root"), "manifest")
    if len(layers) == 1:
        found = leaves.join(tops.drop("before"), "tree")
    else:
        found = _witnessed(layers, tops, levels)
    return found.select(*[F.col(f"keep_{i}").alias(name) for i, name in enumerate(keep)],
                        F.col("digest").alias("leaf"), "witness", "subroot", "root")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness; it equals the manifest's if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]).cast("binary"), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text: level by level, from left to right."""
    return F.array_join(F.transform(witness, lambda level: F.concat(level["left"], level["right"])), "")
