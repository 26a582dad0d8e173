"""Near-duplicate embeddings by lattice hashing.

In each of several tables a random projection maps a vector to three points in eight dimensions,
and each is decoded to the nearest point of the E8 lattice. The three lattice points name a cell.
A vector enters its own cell and the neighbouring ones it is closest to, so that a near vector
just across a border is met too. Vectors that meet are verified by exact cosine; crowded cells
are not paired but handed on whole as candidate groups, and every pair of a group is verified in
blocks. Only counts and the links that hold a group together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.llm.graph import connected_components
from audience_lake.llm.meetings import pair_meetings
from audience_lake.llm.storage import settle
from audience_lake.llm.text import mix
from audience_lake.sources.tables import read_table

COSINE = 0.93
# With these, 99.7 % of pairs at a cosine of 0.93 meet, and practically all at 0.96.
TABLES = 16
BLOCKS = 3
PROBES = 3
SCALE = 0.4
# Vectors of a candidate group that are compared in one piece.
PIECE = 4096

_ROOTS = np.array([row for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)
                   for row in [[a if k == i else b if k == j else 0 for k in range(8)]]]
                  + [row for row in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in row) % 2 == 0], float)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    nearest = np.rint(points)
    rest = points - nearest
    odd = np.flatnonzero(nearest.sum(1) % 2)
    worst = np.abs(rest[odd]).argmax(1)
    nearest[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return nearest


def nearest_lattice(points: np.ndarray) -> np.ndarray:
    """Nearest points of E8: integer points with an even sum, or those moved by a half in every direction."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, table: int, scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells that each unit vector enters in one table, its own cell first."""
    random = np.random.default_rng([table, vectors.shape[1]])
    points = vectors @ (random.normal(size=(vectors.shape[1], 8 * BLOCKS)) * scale) + random.random(8 * BLOCKS) * 2
    weights = random.integers(1, 2**62, 8 * BLOCKS) * 2 + 1
    parts, moves = [], []
    for block in range(BLOCKS):
        at = slice(8 * block, 8 * block + 8)
        cell = nearest_lattice(points[:, at])
        near = np.argpartition(-(points[:, at] - cell) @ _ROOTS.T, PROBES, 1)[:, :PROBES]
        # Twice a lattice point is whole, so its hash is linear and a move adds to it.
        parts.append(((2 * cell).astype(np.int64) * weights[at]).sum(1))
        moves.append(((2 * _ROOTS).astype(np.int64) * weights[at]).sum(1)[near])
    own = sum(parts)[:, None]
    return np.concatenate([own, *(own + move for move in moves)], 1).view(np.uint64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large and very small vectors keep a finite length.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _postings(vectors: DataFrame) -> DataFrame:
    """(``code``, ``doc``) of each cell that a row (``vec_id``, ``label``, ``embedding``) enters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = pa.array(lengths == length)
                part = batch.filter(rows)
                unit = _unit(_matrix(part.column("embedding")))
                salt = mix(part.column("label").to_numpy().astype(np.int64).view(np.uint64) + np.uint64(length << 40))
                for table in range(TABLES):
                    cells = mix(lattice_cells(unit, table) ^ salt[:, None] + np.uint64(table)) & ~np.uint64(1)
                    yield pa.RecordBatch.from_pydict({
                        "code": cells.ravel().view(np.int64), "doc": np.repeat(part.column("vec_id").to_numpy(), cells.shape[1])})

    return vectors.mapInArrow(run, "code long, doc long")


def _compare(piece: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of one piece: per vector the number of linked rows, and links that connect what is linked.

    A piece of two blocks compares each vector of one with each of the other; one of a single
    block compares all its vectors.
    """
    piece = piece.sort_values("block", kind="stable")
    unit, ids, copies = _unit(np.stack(piece["embedding"]).astype(np.float64)), piece["vec_id"].to_numpy(), piece["copies"].to_numpy()
    split = int((piece["block"] == piece["block"].iat[0]).sum())
    single = split == len(piece)
    columns = slice(0, None) if single else slice(split, None)
    label, links, ties = np.arange(len(ids)), np.zeros(len(ids), np.int64), []
    for first in range(0, split, 512):
        near = unit[first:min(first + 512, split)] @ unit[columns].T >= cosine
        if single:
            near[np.arange(len(near)), first + np.arange(len(near))] = False
        links[first:first + len(near)] += near @ copies[columns]
        if not single:
            links[columns] += copies[first:first + len(near)] @ near
        for row in np.flatnonzero(near.any(1)):
            others = np.flatnonzero(near[row]) + (columns.start or 0)
            groups, at = np.unique(label[others], return_index=True)
            fresh = groups != label[first + row]
            if fresh.any():
                ties.extend((ids[first + row], ids[other]) for other in others[at[fresh]])
                label[np.isin(label, groups)] = label[first + row]
    out = pd.DataFrame({"src": ids, "dst": ids, "n": links})
    return pd.concat([out, pd.DataFrame(ties, columns=["src", "dst"], dtype=np.int64).assign(n=0)])


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row (``vec_id``, ``embedding``, ``label``).

    Vectors with equal labels link at a cosine of ``cosine`` or more, in double precision. Rows with a
    null label, and vectors that are null, empty, zero or hold null or non-finite components, link
    with nothing; neither do vectors of different lengths. Equal vectors are compared once.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("embedding"))
    classes = settle(vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    crowd = 1 << 30
    met = settle(pair_meetings(_postings(classes.select("vec_id", "label", "embedding")), crowd), "vectors")
    side = classes.select("vec_id", "embedding")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_unit(_matrix(batch.column(c))) for c in ("a", "b"))
            # A little below the limit, for sums in another order; the groups decide.
            near = pa.array((a * b).sum(1) >= cosine - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("src"), batch.column("dst")], ["src", "dst"]).filter(near)

    pairs = (met.where(F.col("n") < crowd)
             .join(side.toDF("src", "a"), "src").join(side.toDF("dst", "b"), "dst")
             .where(F.size("a") == F.size("b")).select("src", "dst", "a", "b").mapInArrow(verify, "src long, dst long"))
    groups = settle(connected_components(pairs.unionAll(met.where(F.col("n") >= crowd).select("src", "dst"))), "vectors")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(classes, F.col("node") == F.col("vec_id")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    pieces = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "vec_id", "embedding", "copies", "block")
    found = settle(pieces.groupBy("component", "low", "high").applyInPandas(
        lambda piece: _compare(piece, cosine), "src long, dst long, n long"), "vectors")
    linked = found.where("src = dst").groupBy(F.col("src").alias("first")).agg(F.sum("n").alias("linked"))
    components = connected_components(found.where("src <> dst").select("src", "dst"))
    named = (classes.withColumnRenamed("vec_id", "first").join(linked, "first", "left")
             .join(components, F.col("first") == F.col("node"), "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return vectors.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding; the one with the smallest id of each group is kept."""
    found = near_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
