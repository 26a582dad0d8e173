"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from audience_lake.llm.manifest import dataset_manifest, folded, siblings

SCHEMA = "doc_id long, text string, source string, tree string, witness int"
FIELDS = ["doc_id", "source", "text"]


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and, per leaf, its siblings joined, by the definition."""
    nodes, below, proofs = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for leaf in below[at + i]:
                    proofs[leaf] += "".join(run[:i] + run[i + 1:])
            above.append(h("".join(run)))
            members.append(sum(below[at:at + 16], []))
        nodes, below = above, members
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    def leaf(row):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))

    sources = sorted({row[2] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row[2] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *plain_tree([leaf(row) for row in own])))
    root, proofs = plain_tree([tree[1] for tree in trees])
    return sorted((row[0] if row[0] is not None else -1, leaf(row), subroot, root, h(proof + above))
                  for (own, subroot, below), above in zip(trees, proofs) for row, proof in zip(own, below))


@pytest.mark.parametrize("n, sources", [(700, 40), (17, 1), (1, 1), (5, 5), (300, 2)])
def test_trees_and_witnesses(spark, n, sources):
    random.seed(n)
    names = [None, "", "é", "z", "Ω"] + [f"s{i}" for i in range(sources)]
    rows = [(i * 7 % 1000, random.choice([None, "", "A b", "é\n" * i]),
             random.choice(names[:sources]) if random.random() < 0.6 else names[0], "x", 1) for i in range(n)]
    if n > 20:
        rows += [rows[3], rows[3], (None, "no id", None, None, None), (None, None, None, None, None)]
    # Blocks of one level each, so that small trees have many layers of blocks.
    for levels in (1, 3):
        found = dataset_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "source", "doc_id", ["doc_id", "tree"], levels)
        assert found.columns == ["doc_id", "tree", "leaf", "witness", "subroot", "root"]
        got = found.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")).cast("binary"), 256),
                           folded(F.col("leaf"), F.col("witness")), folded(F.lit("0" * 64), F.col("witness"))).collect()
        assert sorted(tuple(row[:5]) for row in got) == expected(rows)
        assert all(row[5] == row[3] and (row[6] != row[3]) for row in got)


def test_no_rows(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA), FIELDS, "source", "doc_id", ["doc_id"]).collect() == []
