"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is split by the vocabulary's pattern into pre-tokens. A minimal perfect hash over the
vocabulary resolves every pre-token that is itself a token with one probe and one comparison.
Only the rest are merged, the best-ranked adjacent pair first. Short ones are merged together, one
pair of each at a time; in a long one a heap yields the pairs. Ids equal those of the reference
tokenizer for the same rank file.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from audience_lake.llm.storage import small_batches
from audience_lake.llm.text import ranges, rolling, span_hashes, text_bytes, text_slices
from audience_lake.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens whose ids a worker remembers between texts; forgetting them only costs time.
REMEMBERED = 250_000
# Bytes of the longest pre-token that is merged together with others.
SHORT = 32


def load_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a rank file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _hashes(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys], dtype=np.int64)
    out = np.zeros(len(keys), np.uint64)
    for i, j in text_slices(np.concatenate([[0], ends])):
        edges = np.concatenate([[0], np.cumsum([len(k) for k in keys[i:j]], dtype=np.int64)])
        out[i:j] = span_hashes(rolling(np.frombuffer(b"".join(keys[i:j]), np.uint8)), edges[:-1], edges[1:])
    return out


class TokenIndex:
    """A minimal perfect hash over the tokens: n tokens take exactly n slots.

    Tokens fall into small buckets by one hash. Each bucket, the fullest first, gets the first
    seed that sends its tokens to free slots; buckets of one token take the slots left over.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        hashes = _hashes(tokens)
        n = len(tokens)
        self.buckets = np.zeros(max(1, n), np.int64)
        self.slots = np.full(n, -1, np.int64)
        bucket = (hashes % np.uint64(len(self.buckets))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        groups.sort(key=len, reverse=True)
        free = None
        for group in groups:
            at = bucket[group[0]]
            if len(group) > 1:
                keys, seed = [int(h) for h in hashes[group]], 1
                while True:
                    places = {self._place(key, seed, n) for key in keys}
                    if len(places) == len(keys) and all(self.slots[p] < 0 for p in places):
                        break
                    seed += 1
                for token, key in zip(group, keys):
                    self.slots[self._place(key, seed, n)] = token
                self.buckets[at] = seed
            else:
                if free is None:
                    free = iter(np.flatnonzero(self.slots < 0))
                place = next(free)
                self.slots[place] = group[0]
                self.buckets[at] = -place - 1

    @staticmethod
    def _place(key: int, seed: int, n: int) -> int:
        return ((key >> 16) ^ (seed * 0x9E3779B1 & 0xFFFFFFFF) * (key >> 40 | 1)) % n

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The rank of each key, -1 where it is no token."""
        if not keys or not self.tokens:
            return np.full(len(keys), -1, np.int64)
        n, hashes = len(self.tokens), _hashes(keys)
        seeds = self.buckets[(hashes % np.uint64(len(self.buckets))).astype(np.int64)]
        spread = (np.maximum(seeds, 0).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        # The product stays under 2**56, so it equals the one in unbounded integers above.
        places = ((hashes >> np.uint64(16)) ^ spread * (hashes >> np.uint64(40) | np.uint64(1))) % np.uint64(n)
        ranks = self.slots[np.where(seeds < 0, -seeds - 1, places.astype(np.int64))]
        same = np.fromiter((self.tokens[r] == k for r, k in zip(ranks.tolist(), keys)), bool, len(keys))
        return np.where(same, ranks, -1)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: repeatedly join the adjacent pair of the lowest rank, the leftmost first."""
    n = len(piece)
    follower, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    dead = bytearray(n)
    while heap:
        _, i, end = heapq.heappop(heap)
        if dead[i] or (middle := follower[i]) == n or follower[middle] != end:
            continue
        dead[middle] = 1
        follower[i] = end
        if end < n:
            previous[end] = i
            if (rank := ranks.get(piece[i:follower[end]])) is not None:
                heapq.heappush(heap, (rank, i, follower[end]))
        if (left := previous[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:follower[i]]])
        i = follower[i]
    return out


class PairRanks:
    """The rank of the token that two adjacent tokens make, for merging many short pre-tokens together."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.bytes = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)], np.int64)
        self.size = len(tokens)
        made = {ranks[token[:i]] * self.size + ranks[token[i:]]: rank for token, rank in ranks.items()
                for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        pairs = np.array(sorted(made), np.int64)
        self.pairs = np.append(pairs, -1)
        self.made = np.array([*(made[pair] for pair in pairs.tolist()), -1], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it makes no token."""
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[at] == pairs, self.made[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pre-tokens of 1 to ``SHORT`` bytes, equal to those of ``merge``, and their number for each."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        follower, previous = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        alive = np.ones(len(tokens), bool)
        # By place in the pre-token: the rank of the pair that starts there, then the place, so that of equal
        # ranks the leftmost is the least.
        none = np.iinfo(np.int64).max
        owner, place = np.repeat(np.arange(len(pieces)), lengths), ranges(np.zeros_like(lengths), lengths)
        queue = np.full((SHORT, len(pieces)), none)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        found = self.find(tokens[inner], tokens[inner + 1])
        queue[place[inner], owner[inner]] = np.where(found < 0, none, found * SHORT + place[inner])
        while True:
            best = queue.min(0)
            going = np.flatnonzero(best < none)
            if not len(going):
                break
            if len(going) < len(best):
                queue, starts, ends, best = queue[:, going], starts[going], ends[going], best[going]
            column = np.arange(len(going))
            at = starts + best % SHORT
            gone = follower[at]
            after = follower[gone]
            tokens[at], follower[at], alive[gone] = best // SHORT, after, False
            queue[at - starts, column] = queue[gone - starts, column] = none
            right, left = np.flatnonzero(after < ends), np.flatnonzero(at > starts)
            previous[after[right]] = at[right]
            for some, first, second in ((right, at[right], after[right]), (left, previous[at[left]], at[left])):
                found, place = self.find(tokens[first], tokens[second]), first - starts[some]
                queue[place, some] = np.where(found < 0, none, found * SHORT + place)
        return tokens[alive], np.bincount(owner[alive], minlength=len(pieces))


class Encoder:
    """Encodes lists of texts, remembering the ids of the pre-tokens it has met."""

    def __init__(self, index: TokenIndex, pairs: PairRanks, pattern: str):
        self.index, self.pairs, self.split = index, pairs, regex.compile(pattern).findall
        self.ranks = {token: rank for rank, token in enumerate(index.tokens)}
        self.short = SHORT if pairs.bytes.min() >= 0 else 0
        self._forget()

    def _forget(self) -> None:
        # Pre-tokens are numbered as they are first looked up.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn(self, keys: list[bytes]) -> None:
        """Add the ids of new pre-tokens to those remembered."""
        ranks = self.index.find(keys)
        lengths = np.ones(len(keys), np.int64)
        rest = np.flatnonzero(ranks < 0).tolist()
        short = [i for i in rest if len(keys[i]) <= self.short]
        merged, lengths[short] = self.pairs.merge([keys[i] for i in short])
        long = {i: merge(keys[i], self.ranks) for i in rest if len(keys[i]) > self.short}
        lengths[list(long)] = [len(ids) for ids in long.values()]
        starts = np.cumsum(lengths) - lengths
        ids = np.zeros(int(lengths.sum()), np.int32)
        ids[starts[ranks >= 0]] = ranks[ranks >= 0]
        ids[ranges(starts[short], lengths[short])] = merged
        for i, found in long.items():
            ids[starts[i]:starts[i] + len(found)] = found
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        pieces = [self.split(text) for text in texts]
        counts = np.array([len(found) for found in pieces], np.int64)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, int(counts.sum()))
        self._learn([piece.encode() for piece in islice(self.known, len(self.lengths), None)])
        lengths = self.lengths
        starts = np.cumsum(lengths) - lengths
        edges = np.concatenate([[0], np.cumsum(lengths[codes])])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[ranges(starts[codes], lengths[codes])], np.diff(edges)


def encode(texts: DataFrame, tokens: list[bytes], column: str = "text", into: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of ``column`` as array ``into``; a null or empty text has no ids.

    ``tokens`` lists the vocabulary by rank and holds every single byte. It is sent to the
    workers once; its size is that of the vocabulary file, whatever the data. Texts are
    encoded whole. A column already named ``into`` is replaced.
    """
    texts = texts.drop(into)
    small_batches(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast((TokenIndex(tokens), PairRanks(tokens)))
    schema = StructType([*texts.schema, StructField(into, ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value, pattern)
        for batch in batches:
            _, offsets = text_bytes(batch.column(column))
            for i, j in text_slices(offsets):
                part = batch.slice(i, j - i)
                ids, counts = encoder.encode([text or "" for text in part.column(column).to_pylist()])
                edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield _with(part, into, pa.ListArray.from_arrays(edges, pa.array(ids, pa.int32())))

    return texts.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: list[bytes], column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``column`` stand for as binary ``into``; null or no ids give no bytes."""
    encoded = encoded.drop(into)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    schema = StructType([*encoded.schema, StructField(into, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.array([len(token) for token in shared.value], np.int64)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            counts = batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for i, j in text_slices(np.concatenate([[0], np.cumsum(4 * counts)])):
                part = batch.slice(i, j - i)
                ids = part.column(column).flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts[i:j])])]
                out = data[ranges(starts[ids], sizes[ids])]
                yield _with(part, into, pa.Array.from_buffers(
                    pa.binary(), j - i, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)]))

    return encoded.mapInArrow(run, schema)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes.

    ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    tokens = load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    ids = encode(documents, tokens).drop("text")
    return decode(ids, tokens).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
