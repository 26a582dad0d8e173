"""Hard negatives for contrastive training, by walks over candidate lists that anchors share.

Anchors that point in similar directions form a cluster. For each cluster a block of candidates is
sorted once by an upper bound on their inner product with any member: the candidate's length times
the cosine of its angle to the cluster's centre less the cluster's radius. Every member walks this
list from the top and stops where the bound proves that nothing further down can enter its result.
The results are exact; the clusters only decide how far the walks go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_lake.llm.storage import settle

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive, and no more than the positive itself.
LOWEST_PERCENT = 80
# Vectors are compared as whole numbers: the floor of their components times this scale.
SCALE = 256
# Rows of a block of candidates, and anchors that meet it in one task.
BLOCK = 16_384
GROUP = 2_048
# Cluster centres are fitted on at most this many anchors. They change the cost, not the result.
SAMPLE = 2_048
CENTRES = 16
# Candidates that a walk takes at a step.
STEP = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Whole-number vectors of a column whose lists have one length."""
    values = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(len(column), -1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def fit_centres(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Unit vectors around which the given ones gather (k-means by cosine)."""
    units, _ = _directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(CENTRES, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.stack([units[nearest == k].sum(0) for k in range(len(centres))])
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, _directions(sums)[0], centres)
    return centres


def _first(member: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """Places of each member's ``count`` highest scores, ties by smaller id."""
    order = np.lexsort((vec_id, -score, member))
    starts = np.flatnonzero(np.r_[True, np.diff(member[order]) != 0]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < count]


def walk(members: dict[str, np.ndarray], candidates: dict[str, np.ndarray], centre: np.ndarray, same: bool,
         count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each member's first ``count`` candidates as (member, score, candidate's id).

    A candidate must have the member's label (``same``) or another one, and a score from the member's
    ``low`` to its ``high``.
    """
    units, lengths = _directions(members["vector"])
    angles = np.arccos(np.clip(units @ centre, -1, 1))
    others, sizes = _directions(candidates["vector"])
    apart = np.arccos(np.clip(others @ centre, -1, 1))
    # The margins cover rounding: a walk may go a little too far, never too short.
    bound = sizes * np.cos(np.maximum(0, apart - angles.max() - 1e-6)) + 1e-6 * sizes
    order = np.argsort(-bound)
    found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    least, walking = members["low"].copy(), np.arange(len(lengths))
    for start in range(0, len(order), STEP):
        walking = walking[lengths[walking] * bound[order[start]] + 1 >= least[walking]]
        if not len(walking):
            break
        step = order[start:start + STEP]
        scores = members["vector"][walking] @ candidates["vector"][step].T
        fits = (members["label"][walking, None] == candidates["label"][step]) == same
        fits &= (scores >= least[walking, None]) & (scores <= members["high"][walking, None])
        if same:
            fits &= members["vec_id"][walking, None] != candidates["vec_id"][step]
        row, column = np.nonzero(fits)
        if len(row):
            fresh = walking[row], scores[row, column], candidates["vec_id"][step[column]]
            found = tuple(np.concatenate(pair) for pair in zip(found, fresh))
            found = tuple(part[first] for first in [_first(*found, count)] for part in found)
            member, filled = np.unique(found[0], return_counts=True)
            last = np.cumsum(filled) - 1
            full = filled == count
            least[member[full]] = np.maximum(least[member[full]], found[1][last[full]])
    return found


def _search(anchors: DataFrame, vectors: DataFrame, centres: dict[int, np.ndarray], same: bool, count: int,
            blocks: int, groups: int) -> DataFrame:
    """(``anchor_id``, ``limit``, ``vec_id``, ``score``, ``rank``): first candidates of each anchor and limit.

    ``anchors`` has one row per anchor with its ``limits``: highest scores allowed, or one null for none.
    """
    def run(key: tuple, members: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        if len(members) and len(others):
            limits = members.column("limits").to_pylist()
            owner = np.repeat(np.arange(len(members)), [len(own) for own in limits])
            high = [limit for own in limits for limit in own]
            known = {"vector": _matrix(members.column("embedding"))[owner]}
            known |= {name: members.column(name).to_numpy()[owner] for name in ("vec_id", "label")}
            known["high"] = np.array([np.inf if limit is None else limit for limit in high], float)
            known["low"] = np.array([-np.inf if limit is None else -(-LOWEST_PERCENT * limit // 100) for limit in high], float)
            pool = {"vector": _matrix(others.column("embedding"))} | {name: others.column(name).to_numpy() for name in ("vec_id", "label")}
            centre = centres.get(key[0].as_py(), _directions(known["vector"].sum(0, keepdims=True))[0])
            nearest = (_directions(known["vector"])[0] @ centre.T).argmax(1)
            for cluster in np.unique(nearest):
                own = np.flatnonzero(nearest == cluster)
                member, score, vec_id = walk({name: values[own] for name, values in known.items()}, pool, centre[cluster], same, count)
                out.append(pa.table({"anchor_id": known["vec_id"][own[member]], "limit": pa.array([high[i] for i in own[member]], pa.int64()),
                                     "vec_id": vec_id, "score": score.astype(np.int64)}))
        return pa.concat_tables(out) if out else pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "limit", "vec_id", "score")})

    def part(name: str, of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(name)

    def each(name: str, of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1))).alias(name)

    # Both sides come from one table; new column identities keep them apart.
    anchors = anchors.toDF(*anchors.columns)
    near = (anchors.select("*", F.size("embedding").alias("size"), part("group", groups), each("block", blocks)).groupBy("size", "group", "block")
            .cogroup(vectors.select("*", F.size("embedding").alias("size"), part("block", blocks), each("group", groups)).groupBy("size", "group", "block"))
            .applyInArrow(run, "anchor_id long, limit long, vec_id long, score long"))
    first = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """Negatives of each positive of the rows for which ``anchor`` is true.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A score is the inner product of two vectors
    of whole numbers; higher scores come first, ties by smaller id. An anchor's positives are its first
    five other rows with its label. Each gets the first five rows of other labels that score between
    ``LOWEST_PERCENT`` of the positive's score and that score: one row each with ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if the id, label or vector is null, or the vector is empty or holds a null or
    non-finite component. Vectors of different lengths are not compared. Of rows that share an id one
    takes part, that with the smallest label and vector. Scores are exact below 2**53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))
    rows = settle(vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
                  .select("vec_id", "row.label", "row.embedding"), "negatives")
    anchors = rows.where(anchor)
    blocks, groups = (max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK), (anchors, GROUP)))
    sample: dict[int, list] = {}
    for row in anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect():
        sample.setdefault(len(row.embedding), []).append(row.embedding)
    centres = {length: fit_centres(np.array(found, float)) for length, found in sample.items()}

    free = anchors.withColumn("limits", F.array(F.lit(None).cast("long")))
    positives = settle(_search(free, rows, centres, True, POSITIVES, blocks, groups).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives")
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    negatives = _search(anchors.join(limits, "vec_id"), rows, centres, False, NEGATIVES, blocks, groups).select(
        "anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
