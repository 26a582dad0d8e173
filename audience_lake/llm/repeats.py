"""Removing long repeated passages with a run-length Burrows-Wheeler index.

Texts are cut into segments around minimizers: each window of ``length`` bytes belongs to the
smallest hashed anchor within it, so equal windows, wherever they stand, have equal anchors.
Segments with an anchor of their own repeat nothing, and segments whose whole text recurs repeat
throughout; both are settled by counting hashes. Only segments that share an anchor but differ
are indexed, one text of each kind, and the index never mixes anchors, so it splits over tasks.

In each index the transform is run-length compressed and suffixes are sampled at run ends. Within a
run a match continues the one before it, so matching statistics follow from the match lengths at
the run ends alone. In repetitive text, runs are few against its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from audience_lake.llm.joins import likely_in, surely_not_in
from audience_lake.llm.storage import settle
from audience_lake.llm.text import ranges, rolling, span_hashes, text_bytes, text_slices
from audience_lake.sources.tables import read_table

LENGTH = 200
ANCHOR = 24
# Segment texts of one anchor that are indexed together.
INDEXED = 4000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in two passes over blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(text number, start, end, anchor hash, text hash) of the segments that cover all windows.

    A segment is a run of windows around one anchor in its place, so it spans ``length`` bytes or more.
    """
    sums = rolling(data)
    width = length - anchor + 1
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(data) - anchor + 1)
    codes = span_hashes(sums, at, at + anchor)
    # The smallest hash in each window and its first place there, packed into one number.
    bits = np.uint64(len(codes).bit_length())
    place = _sliding_minimum(codes >> bits << bits | at.astype(np.uint64), width) & ((np.uint64(1) << bits) - np.uint64(1))
    # Windows that lie within one text.
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    windows = ranges(offsets[:-1], sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys = place[windows].astype(np.int64)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    last = np.concatenate([first[1:], [len(keys)]])[:len(first)] - 1
    starts, ends = windows[first], windows[last] + length
    return text[first], starts, ends, codes[keys[first]], span_hashes(sums, starts, ends)


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of concatenated texts in order, each cut at its text's end; equal ones by position."""
    n = len(data)
    room = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    # The first seven bytes, nine bits each, end of text lowest.
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key << np.uint64(9) | np.where(left > k, room[k:n + k], np.uint64(0))
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    ordered = key[order]
    rank[order] = _ranks(ordered)
    depth = 7
    while depth < left.max(initial=0):
        sorted_ranks = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = sorted_ranks[1:] == sorted_ranks[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        among = order[places]
        following = np.where(left[among] > depth, rank[np.minimum(among + depth, n)] + 1, 0)
        again = np.lexsort((following, sorted_ranks[places]))
        order[places] = among = among[again]
        group, following = sorted_ranks[places], following[again]
        fresh = np.ones(len(places), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        renewed = np.maximum.accumulate(np.where(fresh, places, 0))
        rank[among] = renewed
        depth *= 2
    return order


def _ranks(ordered: np.ndarray) -> np.ndarray:
    """For sorted keys, the first place of each key's equals."""
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(fresh, np.arange(len(ordered)), 0))


def repeated_spans(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of spans of at least ``length`` bytes that also start elsewhere in the texts.

    Every such span lies within one of those returned.
    """
    order = suffix_array(data, ends)
    begins = np.zeros(len(data), bool)
    begins[np.concatenate([[0], ends[:-1]])] = True
    before = np.where(begins[order], -1, data[order - 1].astype(np.int64))
    # Ends of the transform's runs; a text's first suffix always ends a run.
    breaks = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    one, two = order[breaks], order[breaks + 1]
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    room = np.minimum(left[one], left[two])
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    match = np.zeros(len(one), np.int64)
    active = np.flatnonzero(room >= length)
    while len(active):
        a, b = words[one[active] + match[active]], words[two[active] + match[active]]
        same = a == b
        match[active] += np.where(same.all(1), 8, np.argmin(same, 1))
        active = active[same.all(1) & (match[active] < room[active])]
    match = np.minimum(match, room)
    long = match >= length
    starts = np.concatenate([one[long], two[long]])
    return starts, starts + np.concatenate([match[long], match[long]])


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans joined, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate([[True], starts[1:] > ends[:-1]])
    first = np.flatnonzero(fresh)
    return starts[first], ends[np.concatenate([first[1:], [len(ends)]]) - 1]


def _cut(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Segments of rows (``key``, ``text``) as (``key``, ``start``, ``end``, ``anchor``, ``kind``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for i, j in text_slices(offsets):
                own = offsets[i:j + 1] - offsets[i]
                text, starts, ends, anchors, kinds = segments(data[offsets[i]:offsets[j]], own, length, anchor)
                yield pa.RecordBatch.from_pydict({
                    "key": keys[i:j][text], "start": (starts - own[text]).astype(np.int32),
                    "end": (ends - own[text]).astype(np.int32), "anchor": anchors.view(np.int64), "kind": kinds.view(np.int64)})

    return texts.mapInArrow(run, "key long, start int, end int, anchor long, kind long")


def _index(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans among rows (``key``, ``start``, ``anchor``, ``kind``, ``text``) with the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(part: pd.DataFrame) -> pa.RecordBatch:
            # A text whose document stands in the table twice arrives twice.
            part = part.drop_duplicates("kind")
            ends = np.cumsum(part["text"].str.len().to_numpy(np.int64))
            starts, stops = repeated_spans(np.frombuffer(b"".join(part["text"]), np.uint8), ends, length)
            starts, stops = _joined(starts, stops) if len(ends) else (starts, stops)
            owner = np.searchsorted(ends, starts, "right")
            # Spans of neighbouring texts may touch; each is cut at its own text's end.
            shift = part["start"].to_numpy(np.int64) - (ends - part["text"].str.len().to_numpy(np.int64))
            rows = []
            for a, b, k in zip(starts, stops, owner):
                while a < b:
                    stop = min(b, ends[k])
                    rows.append((part["key"].iat[k], a + shift[k], stop + shift[k]))
                    a, k = stop, k + 1
            keys, a, b = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "start": pa.array(a, pa.int32()),
                                               "end": pa.array(b, pa.int32())})

        waiting, size = [], 0
        for batch in batches:
            frame = batch.to_pandas()
            for part in np.array_split(np.arange(len(frame)), max(1, batch.nbytes >> 19)):
                waiting.append(frame.iloc[part])
                size += waiting[-1]["text"].str.len().sum()
                if size < 1 << 19:
                    continue
                whole = pd.concat(waiting)
                last = whole["anchor"] == whole["anchor"].iat[-1]
                if not last.all():
                    yield found(whole[~last])
                    whole = whole[last]
                waiting, size = [whole], whole["text"].str.len().sum()
        if waiting:
            yield found(pd.concat(waiting))

    return texts.repartition("anchor").sortWithinPartitions("anchor", "kind").mapInArrow(run, "key long, start int, end int")


def _slices(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the segments ``wanted``, cut from their texts, with the segments' columns."""
    parts = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "end", "anchor", "kind")).alias("parts"))
    return (likely_in(texts, wanted, "key").join(parts, "key").select("key", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part"))
            .select("key", "part.*", F.substring("text", F.col("part.start") + 1, F.col("part.end") - F.col("part.start")).alias("text")))


def repeated_passages(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Spans (``key``, ``start``, ``end``) in bytes that cover every repeated string of ``length`` bytes.

    ``texts`` has ``key`` (long) and ``text`` (string or binary). Rows with equal keys must have equal texts;
    each still counts as a text of its own. Spans may overlap. An anchor met in more than
    ``INDEXED`` different surroundings is cut again around longer anchors, which part them.
    """
    cut = settle(_cut(texts, length, anchor), "repeats")
    anchors = cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = settle(cut.join(anchors, "anchor"), "repeats")
    kinds = shared.groupBy("anchor", "kind").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "end")).alias("at"))
    whole = shared.join(kinds.where("n > 1").select("kind"), "kind", "left_semi").select("key", "start", "end")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unsettled = settle(kinds.join(mixed, "anchor").select("at.*", "anchor", "kind", "kinds"), "repeats")
    spans = whole.unionAll(_index(_slices(texts, unsettled.where(F.col("kinds") <= INDEXED).drop("kinds")), length))
    crowded = unsettled.where(F.col("kinds") > INDEXED).drop("kinds")
    if anchor < length and crowded.head(1):
        pieces = settle(_slices(texts, crowded).dropDuplicates(["kind"]), "repeats")
        again = repeated_passages(pieces.select(F.col("kind").alias("key"), "text"), length, (anchor + length + 1) // 2)
        spans = spans.unionAll(again.withColumnsRenamed({"key": "kind", "start": "a", "end": "b"}).join(pieces, "kind").select(
            "key", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("end")))
    return spans


def _without_spans(batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """The rows with their remaining bytes and counts, the last four of the columns ``names``."""
    data, offsets = text_bytes(batch.column("text"))
    spans = batch.column("spans")
    counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    pairs = spans.flatten()
    starts, ends = (pairs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    base = np.repeat(offsets[:-1], counts)
    # +1 where a removed span starts and -1 after it ends; texts are kept apart by their offsets.
    depth = (np.bincount(starts + base, minlength=len(data) + 1) - np.bincount(ends + base, minlength=len(data) + 1)).cumsum()
    removed = depth[:-1] > 0
    heads = removed.copy()
    heads[1:] &= ~removed[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    heads[inner] = removed[inner]
    gone, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, heads))
    kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
        None, pa.py_buffer((offsets - gone).astype(np.int32)), pa.py_buffer(data[~removed])])
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in names[:-4]), kept, *map(pa.array, (np.diff(offsets), np.diff(gone), np.diff(runs)))], names)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte of ``text`` covered by a ``length``-byte string that also starts elsewhere.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    All occurrences go, within a text or across texts; a string never spans two texts. Needs
    ``doc_id``; a null text is empty, and an identical row counts as a text of its own. Columns
    with these names in the input are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed = documents.drop("key", "spans", *added).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = settle(repeated_passages(keyed.select("key", "text"), length).groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "repeats")
    columns = [*keyed.columns, "spans"]
    found = likely_in(keyed, spans, "key").join(spans, "key", "left").select(columns).unionAll(
        surely_not_in(keyed, spans, "key").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)).select(columns))
    schema = StructType([*keyed.drop("key").schema, StructField("kept", BinaryType()),
                         *(StructField(name, LongType()) for name in added[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for i, j in text_slices(offsets):
                yield _without_spans(batch.slice(i, j - i), schema.names)

    return found.mapInArrow(run, schema)


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is a repeated passage, and a digest of the rest."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
