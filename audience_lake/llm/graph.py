"""Connected components of an edge table, computed by star contraction.

Each round links every node's larger neighbours to its smallest neighbour, then every node's
smaller neighbours (and itself) to the smallest of them. Components shrink to stars around
their smallest node within a few rounds, however long their chains are. No component is ever
gathered in one task: the rounds are joins and combined minimums, and a crowded star centre is
split by adaptive execution like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_lake.llm.storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """(``src``, ``dst``) edges to one row (``node``, ``component``) per linked node.

    ``component`` is the smallest node reachable. Edges with a null end, loops and repeated
    edges change nothing; nodes without edges do not appear.
    """
    stars = settle(edges.where("src <> dst")
                   .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                   .distinct(), "components")
    state = _state(stars)
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = settle(larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionAll(lowest.select("a", F.col("m").alias("b"))).distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            break
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _state(stars: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: unchanged when a round changed nothing."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
