"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience_lake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def expected(rows: list[tuple]) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, other, own in usable
                        if i != anchor and len(other) == len(vector))
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            fits = [row for row in scored if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive][:5]
            out += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, group", [(16_384, 2_048), (100, 9)])
def test_negatives_of_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    random.seed(5)
    centres = np.random.default_rng(3).normal(size=(6, 8)) / 3
    rows = [(i, [float(np.float32(c + random.gauss(0, 0.1))) for c in centres[i % 6]], random.randrange(4), "x", 1) for i in range(700)]
    # One vector stands very often, so that scores tie.
    rows += [(1000 + i, rows[1][1], i % 3, None, None) for i in range(300)]
    rows += [(2000, None, 1, "", 0), (2010, [1.0] * 8, None, "", 0), (2020, [float("nan")] + [1.0] * 7, 1, "", 0),
             (2030, [None] + [1.0] * 7, 1, "", 0), (2040, [0.0] * 8, 1, "", 0), (2050, [], 1, "", 0), (2060, [1.0, 2.0], 1, "", 0),
             (2061, [1.0, 2.0], 1, "", 0), (2062, [1.0, 1.9], 2, "", 0), (None, [1.0] * 8, 1, "", 0)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows)


def test_no_rows_and_repeated_ids(spark):
    def mined(rows):
        return hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()

    assert mined([]) == []
    rows = [(10, [1.0], 1, "", 0), (11, [1.0], 1, "", 0), (12, [0.9], 2, "", 0)]
    assert [tuple(row) for row in mined(rows * 3)] == [(10, 11, 1, 12, 65536, 58880)] == expected(rows)


def test_walks_stop_early():
    """Members near a centre leave the far half of the candidates unread."""
    rng = np.random.default_rng(1)
    near, far = rng.normal([5, 0, 0], 0.1, (600, 3)), rng.normal([-5, 0, 0], 0.1, (2400, 3))
    pool = {"vector": np.floor(np.r_[far, near] * 256), "vec_id": np.arange(3000), "label": np.zeros(3000, int)}
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            reads.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    members = {"vector": np.floor(near[:20] * 256), "vec_id": np.arange(-20, 0), "label": np.zeros(20, int),
               "low": np.full(20, -np.inf), "high": np.full(20, np.inf)}
    everything = pool["vector"]
    member, score, vec_id = hard_negatives.walk(members, pool | {"vector": everything.view(Counted)}, np.array([1.0, 0, 0]), True, 5)
    best = np.sort(members["vector"] @ everything.T, 1)[:, :-6:-1]
    assert (score.reshape(20, 5) == best).all()
    assert sum(reads) < 1500
