r"""Chat conversations as packed training sequences in which shared beginnings stand once.

Every turn is written as ``<turn role>text</turn>``. Where a text itself holds ``<turn`` or ``</turn``,
a backslash after the ``<`` keeps it from being read as a mark; ``<\turn`` gets a second one, so the
form can be undone exactly.

The conversations of a sequence form a prefix tree: those that begin with the same turns share their
nodes. The tree is written depth first, each turn's tokens once. A token's position id counts the
tokens before it in its own conversation, not in the sequence, and its turn names the intervals of
the sequence that hold the turns before it: it may attend to those, and to its own turn up to itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_lake.llm.ordering import running_totals
from audience_lake.llm.storage import small_batches

# Conversations share a sequence while their written turns, each counted in full, have about this many characters.
SEQUENCE_CHARS = 1 << 18
LEARNED_ROLE = "assistant"

_SPAN = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_SPANS = "array<struct<first:int,last:int>>"
_TURNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("position", pa.int32()), ("attends", _SPAN)]))
SEQUENCE = (f"sequence long, tokens array<int>, turns array<struct<first:int,last:int,position:int,attends:{_SPANS}>>, "
            f"learned {_SPANS}, conversations array<struct<conv_id:long,turn:int>>")


def code_points(text: str) -> np.ndarray:
    """One token per character: its code point."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def from_code_points(tokens: np.ndarray) -> str:
    return np.asarray(tokens, np.int32).tobytes().decode("utf-32-le")


def escape(text: str) -> str:
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def _opening(role: str) -> str:
    return f"<turn {role.replace('%', '%25').replace('>', '%3E')}>"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every written turn."""
    return [(role.replace("%3E", ">").replace("%25", "%"), unescape(text))
            for role, text in re.findall(r"<turn ([^>]*)>(.*?)</turn>", formatted, re.DOTALL)]


class Turn:
    """A node of the prefix tree: one turn, after the turns above it."""

    __slots__ = ("said", "next", "ends")

    def __init__(self, said: tuple[str, str] | None = None):
        self.said, self.next, self.ends = said, {}, []


def prefix_tree(rows: list[tuple]) -> Turn:
    """The tree of sorted rows (conversation, turn, role, text); ``ends`` names the conversations that end at a node."""
    root = at = Turn()
    for place, (conversation, _, role, text) in enumerate(rows):
        if not place or rows[place - 1][0] != conversation:
            at = root
        at = at.next.setdefault((role, text), Turn((role, text)))
        if place + 1 == len(rows) or rows[place + 1][0] != conversation:
            at.ends.append(conversation)
    return root


def write_tree(root: Turn, encode: Callable[[str], np.ndarray]) -> dict[str, list]:
    """Tokens of the tree, depth first, with what each turn and conversation needs to be read."""
    tokens, turns, learned, conversations, length = [], [], [], [], 0
    waiting = [(turn, 0, []) for turn in reversed(root.next.values())]
    while waiting:
        turn, position, attends = waiting.pop()
        role, text = turn.said
        first = length
        for part in (_opening(role), escape(text), "</turn>"):
            tokens.append(np.asarray(encode(part), np.int32))
            length += len(tokens[-1])
        if role == LEARNED_ROLE and len(tokens[-2]):
            learned.append((length - len(tokens[-1]) - len(tokens[-2]), length - len(tokens[-1])))
        conversations += [(conversation, len(turns)) for conversation in turn.ends]
        turns.append((first, length, position, attends))
        # A turn right after the one it follows widens that one's interval instead of adding another.
        below = ([*attends[:-1], (attends[-1][0], length)] if attends and attends[-1][1] == first else [*attends, (first, length)])
        waiting += [(reply, position + length - first, below) for reply in reversed(turn.next.values())]
    return {"tokens": np.concatenate(tokens), "turns": turns, "learned": learned, "conversations": conversations}


def training_sequences(turns: DataFrame, encode: Callable[[str], np.ndarray] = code_points,
                       sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """Packed sequences of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per sequence: ``tokens``; ``turns`` with the interval of each turn, the position id of its
    first token and the earlier intervals it attends to; ``learned``, the intervals of assistants' texts,
    on which a model is trained; and ``conversations``, each with its last turn. Intervals leave out
    their ``last``. ``encode`` turns text into token ids; marks and texts are encoded apart.

    Conversations are sorted by their turns, so that equal beginnings meet, and cut into sequences by
    length; a beginning that more conversations share than fit into one sequence stands once in each. A
    conversation is never cut. Turns are ordered by ``turn`` (null first), ties by role and text; a null
    role or text is empty, repeated rows are turns of their own, and rows with a null ``conv_id`` form
    one conversation. A table without rows gives none.
    """
    small_batches(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.struct("turn", F.xxhash64("role", "text").alias("said"))
    paths = rows.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(said)), lambda turn: turn["said"]).alias("path"),
        F.sum(F.length("role") + F.length("text") + F.lit(len("<turn ></turn>"))).alias("size"))
    placed = running_totals(paths, [], ["path", "conv_id"], "size").select(
        F.col("conv_id").alias("id"), F.floor(F.col("before") / sequence_chars).alias("sequence"))

    def run(key: tuple, group: pa.Table) -> pa.Table:
        said = sorted(zip(*(group.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text"))),
                      key=lambda row: (row[0] is not None, row[0], row[1] is not None, row[1], row[2], row[3]))
        written = write_tree(prefix_tree(said), encode)
        return pa.table({
            "sequence": [key[0].as_py()], "tokens": pa.array([written["tokens"]], pa.list_(pa.int32())),
            "turns": pa.array([written["turns"]], _TURNS), "learned": pa.array([written["learned"]], _SPAN),
            "conversations": pa.array([written["conversations"]], pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))})

    return rows.join(placed, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id").groupBy("sequence").applyInArrow(run, SEQUENCE)


def read_conversations(sequences: DataFrame, decode: Callable[[np.ndarray], str] = from_code_points) -> DataFrame:
    """Every conversation as a model sees it in ``sequences``: through the intervals its last turn attends to.

    Gives ``conv_id``, the ``formatted`` text, its ``turns`` (``role``, ``text``) and the ``learned`` texts.
    """
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(len(batch)):
                row = {name: batch.column(name)[place] for name in ("tokens", "turns", "learned", "conversations")}
                tokens, turns = row["tokens"].values.to_numpy(), row["turns"].as_py()
                starts = np.zeros(len(tokens) + 1, bool)
                ends = {}
                for span in row["learned"].as_py():
                    starts[span["first"]] = True
                    ends[span["first"]] = span["last"]
                out = []
                for conversation in row["conversations"].as_py():
                    last = turns[conversation["turn"]]
                    seen = [(span["first"], span["last"]) for span in [*last["attends"], last]]
                    formatted = decode(np.concatenate([tokens[a:b] for a, b in seen]))
                    learned = [unescape(decode(tokens[first:ends[first]]))
                               for a, b in seen for first in (np.flatnonzero(starts[a:b]) + a).tolist()]
                    out.append((conversation["conv_id"], formatted, parse(formatted), learned))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.string(), turn, pa.list_(pa.string())))], ["conv_id", "formatted", "turns", "learned"])

    return sequences.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")
