"""Scoring texts by a context-mixing language model learned from the corpus, and by word frequency.

The model predicts a text bit by bit. Each of several predictors looks up the last few bytes and the
bits so far of this one in a hashed table of how often a one followed. Their votes are added in the
logistic domain with weights chosen by a gate, the predictors' experience, and the weights are
refined online, bit after bit, on a share of the texts that the tables have not counted. The sum over
a text is its log-probability; divided by its bytes it gives bits per byte.

A prediction depends on the last bytes alone, so a task predicts a distinct byte sequence once however
often it occurs, as long as it remembers it. Tables grow with the corpus and count all training texts; those that
refine the weights are added when that is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.llm.storage import settle
from audience_lake.llm.text import SLICE_BYTES, lower, mix, ranges, rolling, span_hashes, text_bytes, text_slices, words
from audience_lake.sources.tables import read_table

# Bytes of context of each predictor.
ORDERS = (1, 2, 3, 4, 5)
# Slots of each predictor's table for up to ``SLOT_TOKENS`` training tokens. Distinct contexts grow more slowly
# than text, so beyond that the slots grow with the cube root of the tokens.
SLOTS = 1 << 21
SLOT_TOKENS = 1 << 24
# Text bytes handled at once. The more there are, the more byte sequences repeat and are looked up once.
SLICE = 2 << 20
# Sequences looked up at once, so that memory does not follow their number.
LOOKED_UP = 1 << 16
# Sequences whose scores a task remembers between slices; forgetting them only costs time.
REMEMBERED = 1 << 20
# Distinct sequences, by slice of text, that a task adds up before it counts them in its tables.
ADDED_SEQUENCES = 1 << 20
# Steps of refining for which the tables are looked up at once.
STEPS = 128
# Slots of a counted table that are handed on at once.
HANDED_ON = 1 << 19
# Distinct words, by slice of text, that a task adds up at once.
ADDED_WORDS = 1_000_000
# One in this many training texts refines the mixing weights.
TUNING_SHARE = 32
# Frequent words whose counts every task holds; the counts of the others are joined.
HELD_WORDS = 200_000
SMOOTHING = 0.1

_KEEP = [np.uint64((1 << 8 * (k + 1)) - 1) for k in range(6)]
_END = 10


def normal_form(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words of each text, one space between them and a line feed at the end, and the offsets."""
    starts, ends, bounds = words(data, offsets)
    none = np.flatnonzero(np.diff(bounds) == 0)
    starts = np.insert(starts, bounds[none], offsets[none])
    ends = np.insert(ends, bounds[none], offsets[none])
    counts = np.maximum(np.diff(bounds), 1)
    lengths = ends - starts + 1
    out = np.append(lower(data), np.uint8(0))[ranges(starts, lengths)]
    closes = np.cumsum(lengths)
    out[closes - 1] = 32
    texts = np.concatenate([[0], closes[np.cumsum(counts) - 1]]) if len(counts) else np.zeros(1, np.int64)
    out[texts[1:] - 1] = _END
    return out, texts


def _sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the five before it in its text, zeros before the start, the byte itself lowest."""
    wide = np.concatenate([np.zeros(5, np.uint8), data]).astype(np.uint64)
    out = wide[5:].copy()
    for back in range(1, 6):
        out |= wide[5 - back:len(wide) - back] << np.uint64(8 * back)
    for place in range(5):
        at = offsets[:-1] + place
        at = at[at < offsets[1:]]
        out[at] &= _KEEP[place]
    return out


def table_slots(tokens: int) -> int:
    """Slots of each predictor's table for a corpus of so many tokens."""
    return round(SLOTS * max(1.0, tokens / SLOT_TOKENS) ** (1 / 3))


def _turned(sequences: np.ndarray) -> np.ndarray:
    """The bytes before the last from the latest to the earliest, then the last.

    In this order sequences that are alike before the last byte are neighbours, next to others that share the latest
    of these bytes and so most of their slots.
    """
    turned = sequences.byteswap()
    return turned << np.uint64(8) | turned >> np.uint64(56)


def _turned_back(turned: np.ndarray) -> np.ndarray:
    return (turned >> np.uint64(8) | turned << np.uint64(56)).byteswap()


def _distinct(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences, turned and in order, and the place of each given one among them."""
    found = pa.array(sequences).dictionary_encode()
    turned = _turned(found.dictionary.to_numpy())
    order = np.argsort(turned)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return turned[order], places[found.indices.to_numpy()]


def _slots(sequences: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits: its value, the length of each run of sequences alike before it, and the runs' slots.

    A bit is predicted from what stands before it, so a run has one slot in each predictor's table.
    """
    last = (sequences & np.uint64(255)).astype(np.int64)
    differ = np.append(np.uint64(1 << 63), sequences[1:] ^ sequences[:-1])[:len(sequences)]
    new = differ >> np.uint64(8) > 0
    before, owner = sequences[new], np.cumsum(new) - 1
    contexts = np.stack([mix((before & _KEEP[order]) >> np.uint64(8) | np.uint64(order << 56)) for order in ORDERS])
    tables = np.arange(len(ORDERS))[:, None] * size
    for bit in range(8):
        first = np.flatnonzero(differ >> np.uint64(8 - bit))
        node = (1 << bit | last[first] >> (8 - bit)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = ((contexts.take(owner[first], axis=1) ^ node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        yield (last >> (7 - bit)) & 1, np.diff(first, append=len(last)), slots.astype(np.int64) + tables


class MixingModel:
    """Votes and experience of every table slot, and the weights that mix them."""

    def __init__(self, ones: np.ndarray, totals: np.ndarray):
        self.size = len(totals) // len(ORDERS)
        self.weights = np.full((4 ** 3, len(ORDERS)), 0.25, np.float32)
        self.count(ones, totals)

    def count(self, ones: np.ndarray, totals: np.ndarray) -> None:
        """Set what every slot has counted."""
        self.votes = np.log((ones + np.float32(0.2)) / (totals - ones + np.float32(0.2))).astype(np.float16)
        self.levels = (totals > 0).astype(np.int8) + (totals > 10) + (totals > 200)

    def _inputs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels = self.levels.take(slots[-3:])
        return self.votes.take(slots).astype(np.float32), (levels[0] * 16 + levels[1] * 4 + levels[2]).astype(np.int64)

    def _mixed(self, votes: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return (self.weights.T.take(gate, axis=1) * votes).sum(0)

    def refine(self, sequences: np.ndarray, batch: int = 1024, rate: float = 0.01) -> np.ndarray:
        """Move the weights against the error of each prediction, in small steps along the texts.

        Returns how many bits each row of weights has met.
        """
        met = np.zeros(len(self.weights), np.int64)
        # What the tables say does not depend on the weights, so it is looked up for many steps at once.
        for first in range(0, len(sequences), STEPS * batch):
            found, where = _distinct(sequences[first:first + STEPS * batch])
            bits = [(value, np.repeat(np.arange(len(runs)), runs), *self._inputs(slots))
                    for value, runs, slots in _slots(_turned_back(found), self.size)]
            for step in range(0, len(where), batch):
                some = where[step:step + batch]
                for value, run, all_votes, gates in bits:
                    votes, gate = all_votes.take(run[some], axis=1), gates[run[some]]
                    error = value[some] - 1 / (1 + np.exp(-np.clip(self._mixed(votes, gate), -20, 20)))
                    for k, steps in enumerate(rate / 16 * error * votes):
                        self.weights[:, k] += np.bincount(gate, steps, len(met))
                    met += np.bincount(gate, minlength=len(met))
        return met

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each sequence after those before it."""
        # One over the probability. Each of the eight bits is likelier than e**-17, so the product has room.
        out = np.ones(len(sequences))
        for first in range(0, len(sequences), LOOKED_UP):
            for value, runs, slots in _slots(sequences[first:first + LOOKED_UP], self.size):
                total = np.repeat(np.clip(self._mixed(*self._inputs(slots)), -16, 16), runs)
                out[first:first + LOOKED_UP] *= 1 + np.exp(np.where(value, -total, total)).astype(np.float64)
        return -np.log10(out)


class Remembered:
    """Log-probabilities by a model, each distinct sequence predicted once until too many are remembered."""

    def __init__(self, model: MixingModel):
        self.model, self.turned, self.scores = model, np.zeros(0, np.uint64), np.zeros(0)

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """What ``MixingModel.log10`` gives."""
        found, where = _distinct(sequences)
        if len(self.turned) > REMEMBERED:
            self.turned, self.scores = self.turned[:0], self.scores[:0]
        at = np.searchsorted(self.turned, found)
        new = np.append(self.turned, np.uint64(2**64 - 1))[at] != found
        self.scores = np.insert(self.scores, at[new], self.model.log10(_turned_back(found[new])))
        self.turned = np.insert(self.turned, at[new], found[new])
        return self.scores[at + np.cumsum(new) - new][where]


def _prepared(batch: pa.RecordBatch, limit: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(batch.column("text"))
    for i, j in text_slices(offsets, limit):
        yield i, j, *normal_form(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The byte sequences of all texts, about ``SLICE`` at a time, prepared from smaller slices of text."""
    waiting, held = [], 0
    for batch in batches:
        for _, _, data, offsets in _prepared(batch, SLICE_BYTES):
            waiting.append(_sequences(data, offsets))
            held += len(data)
            if held >= SLICE:
                yield np.concatenate(waiting)
                waiting, held = [], 0
    if waiting:
        yield np.concatenate(waiting)


def learn(training: DataFrame, slots: int = SLOTS) -> MixingModel:
    """Fit a model with tables of ``slots`` on the texts of rows (``doc_id``, ``text``).

    One in ``TUNING_SHARE`` texts, chosen by hash, refines the mixing weights before the tables count it.
    Every task refines weights of its own, which are averaged by how often each was used.
    """
    tuning = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(TUNING_SHARE)) == 0
    context = training.sparkSession.sparkContext
    ones, totals = (np.zeros(len(ORDERS) * slots, np.float32) for _ in range(2))
    _count(training.where(~tuning), ones, totals)
    model = MixingModel(ones, totals)
    shared = context.broadcast(model)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy(shared.value)
        own.weights, met = own.weights.copy(), 0
        for batch in batches:
            for _, _, data, offsets in _prepared(batch):
                met = met + own.refine(_sequences(data, offsets))
        if np.any(met):
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "met": [met], "weights": [own.weights.ravel()]})

    held = training.where(tuning).select("text").coalesce(context.defaultParallelism)
    found = sorted(held.mapInArrow(refine, "part long, met array<long>, weights array<float>").collect())
    if found:
        met = np.array([row.met for row in found], np.float64)[:, :, None]
        weights = np.array([row.weights for row in found]).reshape(len(found), *model.weights.shape)
        model.weights = np.where(met.sum(0) > 0, (met * weights).sum(0) / np.maximum(met.sum(0), 1), model.weights).astype(np.float32)
        _count(held, ones, totals)
        model.count(ones, totals)
    shared.destroy()
    return model


def _count(texts: DataFrame, ones: np.ndarray, totals: np.ndarray) -> None:
    """Add what the texts hold to the tables."""
    slots = len(totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, ones = (np.zeros(slots, np.int32) for _ in range(2))
        waiting, size = [], 0
        for sequences in _gathered(batches):
            waiting.append(np.unique(_turned(sequences), return_counts=True))
            size += len(waiting[-1][0])
            if size > ADDED_SEQUENCES:
                waiting = [_added(waiting)]
                size = len(waiting[0][0])
                if size > ADDED_SEQUENCES // 2:
                    _enter(*waiting[0], ones, totals)
                    waiting, size = [], 0
        if waiting:
            _enter(*_added(waiting), ones, totals)
        yield from _filled(ones, totals)

    # Every task hands on a table of its own, so there are no more of them than run at the same time.
    found = (texts.select("text").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(run, "slot int, ones int, total int")
             .groupBy("slot").agg(F.sum("ones").cast("float").alias("ones"), F.sum("total").cast("float").alias("total")).toArrow())
    at = found.column("slot").to_numpy()
    ones[at] += found.column("ones").to_numpy()
    totals[at] += found.column("total").to_numpy()


def _filled(ones: np.ndarray, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The slots that have counted something, a piece of the table at a time."""
    for first in range(0, len(totals), HANDED_ON):
        part = np.flatnonzero(totals[first:first + HANDED_ON]) + first
        yield pa.RecordBatch.from_pydict({"slot": part.astype(np.int32), "ones": ones[part], "total": totals[part]})


def _add(sequences: np.ndarray, ones: np.ndarray, totals: np.ndarray) -> None:
    """Count every bit of the last bytes in its slots."""
    _enter(*np.unique(_turned(sequences), return_counts=True), ones, totals)


def _enter(turned: np.ndarray, times: np.ndarray, ones: np.ndarray, totals: np.ndarray) -> None:
    """Count every bit of the last bytes of distinct sequences, turned and in order, as often as they were met."""
    times = times.astype(totals.dtype)
    for first in range(0, len(turned), LOOKED_UP):
        some = times[first:first + LOOKED_UP]
        for value, runs, slots in _slots(_turned_back(turned[first:first + LOOKED_UP]), len(totals) // len(ORDERS)):
            starts = np.cumsum(runs) - runs
            met, set_ = (np.add.reduceat(n, starts, dtype=n.dtype) for n in (some, some * value.astype(some.dtype)))
            one = np.flatnonzero(set_)
            for row in slots:
                np.add.at(totals, row, met)
                np.add.at(ones, row[one], set_[one])


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order with the sums of their counts."""
    codes, where = np.unique(np.concatenate([c for c, _ in counts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in counts])).astype(np.int64)


def word_counts(training: DataFrame) -> DataFrame:
    """(``code``, ``n``) of each distinct word, by its hash, over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        for batch in batches:
            for _, codes, _ in _words(batch):
                waiting.append(np.unique(codes, return_counts=True))
                size += len(waiting[-1][0])
                if size > ADDED_WORDS:
                    waiting = [_added(waiting)]
                    size = len(waiting[0][0])
                    if size > ADDED_WORDS // 2:
                        yield pa.RecordBatch.from_pydict({"code": waiting[0][0].view(np.int64), "n": waiting[0][1]})
                        waiting, size = [], 0
        if waiting:
            codes, n = _added(waiting)
            yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "n": n})

    return training.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Range of texts, hashes of their lower-cased words, and each text's offsets among them."""
    data, offsets = text_bytes(batch.column("text"))
    for i, j in text_slices(offsets, SLICE):
        part, own = lower(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i]
        starts, ends, bounds = words(part, own)
        yield (i, j), span_hashes(rolling(part), starts, ends), bounds


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every row (``doc_id``, ``text``), learning from those where ``held_out`` is false.

    Tokens are the words with A-Z in lower case, then one end. Returns ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed token
    frequencies) and ``score`` (the mixing model on the same words, spaces and end), both as log10 of
    the text's probability, and ``bits_per_byte``. A null text is empty and has just the end.
    """
    texts = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = texts.where("not held_out")
    counts = settle(word_counts(training), "likelihood")
    n_words, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    n_texts = training.count()
    total, kinds = (n_words or 0) + n_texts, distinct + (n_texts > 0)
    below = float(np.log10(total + SMOOTHING * (kinds + 1)))
    frequent = counts.orderBy(F.desc("n"), "code").limit(HELD_WORDS).toArrow().sort_by("code")
    codes = frequent.column("code").to_numpy()
    order = np.argsort(codes.view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast(
        (codes.view(np.uint64)[order], np.log10(frequent.column("n").to_numpy()[order] + SMOOTHING),
         learn(training, table_slots(total))))
    end = float(np.log10(n_texts + SMOOTHING))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, logs, model = shared.value
        remembered = Remembered(model)
        for batch in batches:
            for (i, j), found, bounds in _words(batch):
                part = batch.slice(i, j - i)
                (_, _, data, offsets), = _prepared(part)
                scores = np.add.reduceat(remembered.log10(_sequences(data, offsets)), offsets[:-1])
                at = np.minimum(np.searchsorted(held, found), max(0, len(held) - 1))
                known = held[at] == found if len(held) else np.zeros(len(found), bool)
                sums = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at] if len(held) else 0.0, 0.0))])
                seen = np.concatenate([[0], np.cumsum(known)])[bounds]
                rest = (np.diff(bounds) - np.diff(seen)).cumsum()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds) + 1), pa.array(np.diff(seen)),
                     pa.array(np.diff(sums[bounds])), pa.ListArray.from_arrays(np.append(0, rest).astype(np.int32), pa.array(found[~known].view(np.int64))),
                     pa.array(scores), pa.array(np.diff(offsets))],
                    ["doc_id", "held_out", "n_tokens", "known", "logs", "rest", "score", "bytes"])

    scored = settle(texts.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, known long, logs double, "
                                          "rest array<long>, score double, bytes long"), "likelihood")
    others = (scored.select("doc_id", F.explode("rest").alias("code")).join(counts, "code").groupBy("doc_id")
              .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("more_logs")))
    found = F.col("known") + F.coalesce("more", F.lit(0))
    unseen = F.col("n_tokens") - 1 - found
    return scored.join(others, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (found + (1 if n_texts else 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + unseen * float(np.log10(SMOOTHING)) + end
         - F.col("n_tokens") * below).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; the tenth whose id's CRC-32 ends in zero is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, root, "documents"), held_out)
