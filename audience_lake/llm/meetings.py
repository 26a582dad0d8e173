"""Counting how often two items meet in buckets, without ever listing the pairs of a crowded one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items in a bucket up to which every pair is counted.
COUNTED = 64
# Counted pairs that a task holds, so that those that meet in many buckets leave it as one row.
HELD_PAIRS = 1 << 19


def pair_meetings(postings: DataFrame, chained: int) -> DataFrame:
    """(``src``, ``dst``, ``n``) from rows (``code``, ``doc``): in how many buckets each pair of items meets.

    A bucket is the items with one ``code``. Of a bucket with more than ``COUNTED`` items, and of all
    with an odd code, only neighbours in order of id are paired, and such a pair counts ``chained``
    times. The chain still connects all items of the bucket, and its length is that of the bucket.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, doc, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        held = np.zeros((0, 3), np.int64)
        for batch in _then_none(batches):
            if batch is not None:
                code = np.concatenate([code, batch.column("code").to_numpy()])
                doc = np.concatenate([doc, batch.column("doc").to_numpy()])
            if not len(code):
                continue
            heads = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
            runs = np.diff(np.append(heads, len(code)))
            chain = np.repeat((runs > COUNTED) | (code[heads] & 1 == 1) | (code[heads] == crowded), runs)
            # The last bucket may go on in the next batch; of a chain, its last item is enough.
            keep = 0 if batch is None else 1 if chain[-1] else int(runs[-1])
            crowded = code[-1] if chain[-1] else None
            whole = len(code) - (0 if chain[-1] else keep)
            pairs = []
            for step in range(1, COUNTED):
                same = np.flatnonzero(code[step:whole] == code[:max(0, whole - step)])
                if not len(same):
                    break
                same = same[~chain[same]] if step > 1 else same
                pairs.append(np.stack([doc[same + step], doc[same], np.where(chain[same], chained, 1)], 1))
            held = np.concatenate([held, *pairs])
            if len(held) > HELD_PAIRS:
                held = _summed(held)
                if len(held) > HELD_PAIRS // 2:
                    yield _pairs(held)
                    held = held[:0]
            code, doc = code[len(code) - keep:], doc[len(doc) - keep:]
        yield _pairs(_summed(held))

    return (postings.repartition("code").sortWithinPartitions("code", "doc").mapInArrow(meet, "src long, dst long, n long")
            .where("src <> dst").groupBy("src", "dst").agg(F.sum("n").alias("n")))


def _summed(pairs: np.ndarray) -> np.ndarray:
    """Rows (source, target, count) with the counts of equal pairs added up."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:, :2] != pairs[:-1, :2]).any(1)])[:len(pairs)])
    return np.column_stack([pairs[first, :2], np.add.reduceat(pairs[:, 2], first) if len(first) else first])


def _pairs(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("src", "dst", "n"), np.ascontiguousarray(pairs.T))))


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
