"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies. Its whole part is certain;
the fractional part is settled by pivotal rounding: two documents meet, probability moves from
one to the other at random until one of them is certain, and the other goes on. The expected
copies stay exact and their sum barely varies. Documents meet in order of size, so the words
taken stay close to the target too. Blocks of bounded size are rounded in parallel, and the one
undecided document of each block goes up a reduction tree until a source has at most one left.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_lake.llm.storage import settle
from audience_lake.llm.text import WORD_PATTERN, mix
from audience_lake.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
# Documents rounded together in one task, at every level of the tree.
BLOCK = 4096


def word_count(text: Column) -> Column:
    """Words in a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row (``source``, ``source_size``) per source.

    Sources by code point, null last, take the weights in turn and share ``share`` times the
    total size by them. No target exceeds ``most`` times its source's size; what is above is
    shared again by weight among the others.
    """
    ranged = settle(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                    .withColumn("part", F.spark_partition_id()), "mixing")
    parts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    turn = ((F.col("before") + F.col("place") - 1) % len(weights)).cast("int")
    weighed = (ranged.withColumn("place", place).join(before, "part")
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("most", most * F.col("source_size")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        below = F.col("most") > level * F.col("weight")
        capped, open_weight, n_full = weighed.agg(
            F.sum(F.when(~below, F.col("most")).otherwise(0.0)),
            F.sum(F.when(below, F.col("weight")).otherwise(0.0)),
            F.count_if(~below)).first()
        if n_full == full or not open_weight:
            break
        level, full = (share * total - capped) / open_weight, n_full
    return weighed.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def _pivot(block: pd.DataFrame, level: int) -> pd.DataFrame:
    """Round one block: every chance becomes 0 or 1 but for one document, which may stay between.

    Each ``level`` of the tree draws anew. A document that won once with its number would win again with it.
    """
    block = block.sort_values(["size", "doc_id"], ascending=False, kind="stable")
    chance, ids = block["chance"].to_numpy(copy=True), block["doc_id"].fillna(0).to_numpy(np.int64)
    draws = (mix(mix(ids.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) + np.uint64(level)) >> np.uint64(11)) / 2.0**53
    held = 0
    for i in range(1, len(chance)):
        a, b, draw = chance[held], chance[i], draws[i]
        if not 0 < a < 1:
            held = i
        elif 0 < b < 1:
            total = a + b
            if total <= 1:
                winner, loser = (held, i) if draw * total < a else (i, held)
                chance[winner], chance[loser] = total, 0.0
                held = winner
            else:
                winner, other = (held, i) if draw * (2 - total) < 1 - b else (i, held)
                chance[winner], chance[other] = 1.0, total - 1
                held = other
            if min(chance[held], 1 - chance[held]) < 1e-9:
                chance[held] = round(chance[held])
    return block.assign(chance=chance)


def _rounding(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda block: _pivot(block, level)


def pivotal_rounding(chances: DataFrame, block: int = BLOCK) -> DataFrame:
    """Round ``chance`` to 0 or 1 within each source, in rows that also have ``source``, ``doc_id`` and ``size``.

    Blocks hold about ``block`` documents and depend on ids and counts alone, so reruns agree.
    The last undecided document of a source is drawn with the chance it has left.
    """
    counts = chances.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / block).alias("blocks"))
    level = chances.join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("of", "blocks")
    schema, done = level.schema, None
    for depth in count():
        rounded = settle(level.groupBy("source", "block").applyInPandas(_rounding(depth), schema), "mixing")
        open_, decided = rounded.where("chance > 0 and chance < 1"), rounded.where("chance in (0, 1)")
        done = decided if done is None else done.unionAll(decided)
        if not open_.where("block > 0").head(1):
            break
        level = open_.withColumn("block", F.floor(F.col("block") / block))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    return done.unionAll(open_.withColumn("chance", (draw < F.col("chance")).cast("double"))).drop("block")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """Copies of each document (``doc_id``, ``source``, ``text``) that bring the sources to their targets.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies`` from 0 to
    ``most``. A repeated row is a document of its own. Null texts have size 0; a null source is a source of its own;
    a source without words gets no copies.
    """
    sized = settle(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    targets = settle(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "mixing")
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    shared = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(ratio).alias("whole"),
        (ratio - F.floor(ratio)).alias("chance"))
    return pivotal_rounding(shared).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, against its source's target."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
