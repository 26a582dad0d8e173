"""Joining texts whose sets of word n-grams overlap, by Jaccard similarity in prefix trees.

Two sets that are similar enough differ in few n-grams. If their n-grams are cut by hash into more parts
than that, some part is the same in both, so texts that share a part form candidate groups. N-grams that
stand in very many texts are left out of the parts. Each group's ordered sets are stored in a trie. A text
walks the trie from the root; the overlap counted on a shared path serves every set below it, and a subtree
is left as soon as its remaining length can't reach the overlap needed. Every link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.llm.graph import connected_components
from audience_lake.llm.joins import leave_out, likely_in
from audience_lake.llm.storage import settle
from audience_lake.llm.text import mix, ranges, shingles, text_bytes, text_slices
from audience_lake.sources.tables import read_table

SIZE = 5
# Least similarity in hundredths.
SIMILARITY = 80
# An n-gram is common if it makes up one in this many of all n-grams, so no more than these are common.
COMMON = 1 << 19
# Texts that an n-gram stands in at least to be common.
COMMON_FROM = 32
# N-grams that are counted at once, about.
COUNTED = 1 << 20
# Parts that the texts behind one common n-gram are dealt to.
SPREAD = 64
# Text bytes of a candidate group that are joined in one piece.
BLOCK_BYTES = 8 << 20
# Depths of the trie at which paths part.
DEPTHS = (8, 32, 128, 512, 2048, 8192)

_HASH_BITS = 48


def _ordered_sets(data: np.ndarray, offsets: np.ndarray, size: int, common: np.ndarray,
                  levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in global order as (level, hash) numbers, and each text's offsets."""
    codes, places = shingles(data, offsets, size)
    codes = codes >> np.uint64(64 - _HASH_BITS)
    if len(common):
        at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
        codes = codes | np.where(common[at] == codes, levels[at], 0).astype(np.uint64) << np.uint64(_HASH_BITS)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(places))
    codes = np.sort(codes | text << np.uint64(_HASH_BITS + 3))
    fresh = np.ones(len(codes), bool)
    fresh[1:] = codes[1:] != codes[:-1]
    codes = codes[fresh]
    owner = codes >> np.uint64(_HASH_BITS + 3)
    edges = np.searchsorted(owner, np.arange(len(offsets), dtype=np.uint64))
    return codes & np.uint64((1 << _HASH_BITS + 3) - 1), edges


def common_ngrams(texts: DataFrame, total: int, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams common in ``texts``, with a level from 1 to 7 by frequency.

    Every n-gram of every text is counted; ``total`` is the sum of the texts' set sizes. Tasks add up
    ``COUNTED`` n-grams at a time and deal them by hash to parts of about that size, where the counts of
    all tasks are added. An n-gram in very many texts is one entry for each time a task adds up.
    """
    none = np.zeros(0, np.uint64)
    parts = max(1, -(-total // COUNTED))
    least = max(COMMON_FROM, -(-total // COMMON))

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(waiting), return_counts=True)
        part = (found >> np.uint64(_HASH_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        edges = pa.array(np.append(first, len(found)), pa.int32())
        return pa.RecordBatch.from_pydict({"part": part[first].view(np.int64), "codes": pa.ListArray.from_arrays(
            edges, pa.array(found.view(np.int64))), "counts": pa.ListArray.from_arrays(edges, pa.array(counts))})

    def added(part: pa.Table) -> pa.Table:
        codes, counts = (part.column(name).combine_chunks().flatten().to_numpy() for name in ("codes", "counts"))
        found, where = np.unique(codes, return_inverse=True)
        n = np.bincount(where, counts).astype(np.int64)
        return pa.table({"code": found[n >= least], "n": n[n >= least]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in text_slices(offsets):
                waiting.append(_ordered_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size, none, none)[0])
                held += len(waiting[-1])
                if held >= COUNTED:
                    yield counted(waiting)
                    waiting, held = [], 0
        if held:
            yield counted(waiting)

    rows = (texts.select("text").mapInArrow(run, "part long, codes array<long>, counts array<long>")
            .groupBy("part").applyInArrow(added, "code long, n long").toArrow().sort_by("code"))
    levels = np.clip(np.log2(rows.column("n").to_numpy() / least).astype(np.int64) + 1, 1, 7)
    return rows.column("code").to_numpy().astype(np.uint64), levels


def ngram_sets(texts: DataFrame, size: int) -> DataFrame:
    """Per row (``doc_id``, ``text``): the size of its n-gram set, and a hash that equal sets share."""
    none = np.zeros(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in text_slices(offsets):
                codes, edges = _ordered_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size, none, none)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)))])[edges]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], pa.array(np.diff(edges)),
                                                  pa.array(np.diff(sums).view(np.int64))], ["doc_id", "n_shingles", "print"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, print long")


def _size_classes(largest: int, similarity: int) -> np.ndarray:
    """Upper bounds of classes of set sizes, so that similar sets are in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // similarity))
    return np.array(bounds)


def shared_parts(codes: np.ndarray, edges: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of each ordered set, of which any two similar sets share one: mark, text, and if it is a common n-gram.

    A pair belongs to the size class of its larger set, so a set is cut once for each class that its pairs may
    be in. Parts of one n-gram are left out where there are enough others. A set with too few parts, as
    most of its n-grams are common, is marked by its first n-grams instead, rare ones first.
    """
    sizes = np.diff(edges)
    rare = np.diff(np.concatenate([[0], np.cumsum(codes >> np.uint64(_HASH_BITS) == 0)])[edges])
    most = sizes * 100 // similarity
    bounds = _size_classes(int(most.max(initial=1)), similarity)
    parts = -(-11 * (2 * bounds * (100 - similarity) // (100 + similarity) + 1) // 9)
    lowest, highest = np.searchsorted(bounds, sizes), np.searchsorted(bounds, most)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)))])
    marks, owners, few = [], [], np.zeros(len(sizes), bool)
    for step in range(int((highest - lowest).max(initial=-1)) + 1):
        texts = np.flatnonzero((lowest + step <= highest) & (sizes > 0))
        own = (lowest + step)[texts]
        at, owner = ranges(edges[texts], rare[texts]), np.repeat(np.arange(len(texts)), rare[texts])
        part = (codes[at] >> np.uint64(_HASH_BITS - 32)) * parts[own[owner]].astype(np.uint64) >> np.uint64(32)
        heads = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])[:len(at)])
        lengths, first, owner = np.diff(np.append(heads, len(at))), at[heads], owner[heads]
        # N-grams in which a similar set of this class may differ; each of them spoils one part.
        spoilt = (sizes[texts] + np.minimum(bounds[own], most[texts])) * (100 - similarity) // (100 + similarity)
        enough = np.bincount(owner[lengths > 1], minlength=len(texts)) > spoilt
        few[texts[np.bincount(owner, minlength=len(texts)) <= spoilt]] = True
        kept = (lengths > 1) | ~enough[owner]
        marks.append(mix(sums[first + lengths] - sums[first] + own[owner].astype(np.uint64))[kept])
        owners.append(texts[owner[kept]])
    texts = np.flatnonzero(few)
    lengths = sizes[texts] - -(-similarity * sizes[texts] // 100) + 1
    single = codes[ranges(edges[texts], lengths)]
    often = np.concatenate([*(np.zeros(len(m), bool) for m in marks), single >> np.uint64(_HASH_BITS) > 0])
    return np.concatenate([*marks, mix(single)]), np.concatenate([*owners, np.repeat(texts, lengths)]), often


def _chained(postings: DataFrame) -> DataFrame:
    """Edges (``src``, ``dst``) between neighbours, in order of id, among the rows (``code``, ``doc``) of each code."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            code = np.concatenate([code[-1:], batch.column("code").to_numpy()])
            doc = np.concatenate([doc[-1:], batch.column("doc").to_numpy()])
            same = np.flatnonzero((code[1:] == code[:-1]) & (doc[1:] != doc[:-1]))
            yield pa.RecordBatch.from_pydict({"src": doc[same + 1], "dst": doc[same]})

    return postings.repartition("code").sortWithinPartitions("code", "doc").mapInArrow(chain, "src long, dst long")


def candidate_groups(texts: DataFrame, total: int, size: int, similarity: int) -> DataFrame:
    """(``node``, ``component``) of texts joined by shared parts, in any number of steps; ``total`` is the sum of set sizes.

    Every similar pair is within one group. The texts behind a mark are chained, so there are never more
    edges than marks. Texts behind a common n-gram are dealt to ``SPREAD`` parts and chained there; one
    text of each part and slice of rows also goes to a part that ties the chains together.
    """
    texts = texts.where("doc_id is not null").select("doc_id", "text")
    shared = texts.sparkSession.sparkContext.broadcast(common_ngrams(texts, total, size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in text_slices(offsets):
                codes, edges = _ordered_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size, *order)
                marks, owners, often = shared_parts(codes, edges, similarity)
                docs = batch.column("doc_id")[i:j].to_numpy()[owners]
                part = np.where(often, mix(docs.astype(np.uint64)) % np.uint64(SPREAD) + np.uint64(1), np.uint64(0))
                dealt = np.where(often, mix(marks + part), marks)
                _, first = np.unique(dealt[often], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "code": np.concatenate([dealt, marks[often][first]]).view(np.int64),
                    "doc": np.concatenate([docs, docs[often][first]])})

    return connected_components(_chained(texts.mapInArrow(deal, "code long, doc long")))


class Trie:
    """Ordered sets in a prefix tree whose edges carry the n-grams between two depths."""

    def __init__(self, codes: np.ndarray, edges: np.ndarray):
        self.values, self.codes = np.unique(codes, return_inverse=True)
        self.starts, self.sizes = edges[:-1], np.diff(edges)
        self.found = np.zeros(len(self.values), bool)
        self.alive = np.ones(len(self.sizes), bool)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)))])
        self.levels, above, depth = [], np.zeros(len(self.sizes), np.int64), 0
        for until in (*DEPTHS, int(self.sizes.max(initial=0))):
            if depth >= self.sizes.max(initial=0):
                break
            until = max(until, depth + 1)
            stop = np.minimum(self.sizes, until)
            # A path is known by its set up to this depth; sets that ended keep a node of their own.
            path = np.stack([sums[self.starts + stop] - sums[self.starts], stop.astype(np.uint64)], 1)
            _, first, node = np.unique(path, axis=0, return_index=True, return_inverse=True)
            node = node.ravel()
            largest, smallest = np.zeros(len(first), np.int64), np.full(len(first), 1 << 60)
            np.maximum.at(largest, node, self.sizes)
            np.minimum.at(smallest, node, self.sizes)
            begin = np.minimum(self.sizes[first], depth)
            self.levels.append((node, above[first], self.starts[first] + begin, stop[first] - begin, largest, smallest, until))
            above, depth = node, until

    def similar(self, text: int, similarity: int) -> np.ndarray:
        """Living texts whose set is similar to that of ``text``."""
        own = self.codes[self.starts[text]:self.starts[text] + self.sizes[text]]
        size, texts = len(own), np.flatnonzero(self.alive)
        self.found[own] = True
        overlap = np.zeros(1, np.int64)
        for node, above, start, length, largest, smallest, depth in self.levels:
            visited = np.unique(node[texts])
            steps = np.concatenate([[0], np.cumsum(self.found[self.codes[ranges(start[visited], length[visited])]])])
            ends = np.cumsum(length[visited])
            below = np.zeros(len(start), np.int64)
            below[visited] = overlap[above[visited]] + steps[ends] - steps[ends - length[visited]]
            overlap = below
            most = overlap + np.minimum(size - overlap, np.maximum(largest - depth, 0))
            reached = (100 + similarity) * most >= similarity * (size + smallest)
            texts = texts[reached[node[texts]]]
            if not len(texts):
                break
        self.found[own] = False
        if not len(texts):
            return texts
        return texts[(100 + similarity) * overlap[node[texts]] >= similarity * (size + self.sizes[texts])]

    def links(self, similarity: int) -> list[tuple[int, int]]:
        """Similar pairs that connect whatever similar pairs connect; texts already reached are left out of the tree."""
        out = []
        for seed in range(len(self.sizes)):
            if not self.alive[seed]:
                continue
            self.alive[seed] = False
            waiting = [seed]
            while waiting and self.alive.any():
                text = waiting.pop()
                near = self.similar(text, similarity)
                self.alive[near] = False
                out.extend((text, int(other)) for other in near)
                waiting.extend(near.tolist())
        return out


def _join_groups(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (``src``, ``dst``) within each ``piece`` of rows (``piece``, ``doc_id``, ``text``)."""
    none = np.zeros(0, np.uint64)

    def links(group: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(group)
        docs, sets, counts = table.column("doc_id").to_numpy(), [], []
        data, offsets = text_bytes(table.column("text").combine_chunks())
        for i, j in text_slices(offsets):
            codes, edges = _ordered_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size, none, none)
            sets.append(codes)
            counts.append(np.diff(edges))
        pairs = np.array(Trie(np.concatenate(sets), np.concatenate([[0], np.cumsum(np.concatenate(counts))])).links(similarity),
                         np.int64).reshape(-1, 2)
        return docs[pairs[:, 0]], docs[pairs[:, 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, piece = [], None
        for batch in batches:
            pieces = batch.column("piece").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), len(pieces)]
            out = []
            for i, j in zip(edges[:-1], edges[1:]):
                if j > i:
                    if group and pieces[i] != piece:
                        out.append(links(group))
                        group = []
                    piece = pieces[i]
                    group.append(batch.slice(i, j - i))
            if out:
                src, dst = (np.concatenate(side) for side in zip(*out))
                yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})
        if group:
            yield pa.RecordBatch.from_pydict(dict(zip(("src", "dst"), links(group))))

    return texts.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, "src long, dst long")


def similar_texts(documents: DataFrame, size: int = SIZE, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Two texts link when their sets of ``size``-word n-grams (lower-cased A-Z) have a Jaccard similarity
    of ``similarity`` hundredths or more; ``component_id`` is the smallest id reachable by links. A
    text with fewer words is one n-gram; texts without words, and null ones, link with nothing.
    Equal sets are joined once, through their smallest id. Groups too large for one task are cut into
    blocks, and every pair of blocks is joined.
    """
    texts = documents.select("doc_id", "text")
    sets = settle(ngram_sets(texts, size), "overlap")
    classes = settle(sets.where("n_shingles > 0").groupBy("print", "n_shingles").agg(
        F.min("doc_id").alias("first")), "overlap")
    # Of equal sets the first stands for all, so the others are not dealt.
    others = settle(sets.join(classes, F.col("doc_id") == F.col("first"), "left_anti").select("doc_id"), "overlap")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    groups = settle(candidate_groups(leave_out(texts, others, "doc_id"), total, size, similarity)
                    .select(F.col("node").alias("doc_id"), "component"), "overlap")

    members = likely_in(texts, groups, "doc_id").join(groups, "doc_id").withColumn("bytes", F.octet_length("text"))
    sizes = members.groupBy("component").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    pieces = members.join(sizes, "component").withColumn("block", block).withColumn("other", other).where(
        "blocks < 3 or block <> other").select(
        F.xxhash64("component", F.when(F.col("blocks") < 3, 0).otherwise(F.least("block", "other")),
                   F.when(F.col("blocks") < 3, 0).otherwise(F.greatest("block", "other"))).alias("piece"), "doc_id", "text", "blocks", "other")
    links = _join_groups(pieces.where("blocks > 2 or other = 0").select("piece", "doc_id", "text"), size, similarity)
    found = connected_components(links)
    named = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "print", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return sets.join(named, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's n-gram set and the group of similar documents it is in."""
    return similar_texts(read_table(spark, root, "documents"))
