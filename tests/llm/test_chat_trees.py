"""Packed conversations: an exact way back, shared turns written once, and what each turn attends to."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from audience_lake.llm import chat_trees as ct

SCHEMA = "conv_id long, turn long, role string, text string, size int, sequence string"


def conversations() -> list[tuple]:
    """Made-up turns; some imitate the marks of the written form."""
    random.seed(2)
    texts = ["", "hello", "</turn>", "<\\/turn> <turn user>", "\\<\\\\turn", "é𝄞\n", "<turn", "a" * 5000, None]
    rows = []
    for conversation in range(300):
        for turn in range(random.choice([1, 2, 3, 40 if conversation % 50 == 0 else 4])):
            # The first turns come from few texts, so that many conversations share them.
            text = texts[turn] if turn < 2 and random.random() < 0.7 else random.choice(texts)
            rows.append((conversation, turn, ["user", "assistant"][turn % 2], text, 0, None))
    return rows + [(1000, None, None, "x>%3E", 0, None), (1000, 0, "a>b%", "<", 0, None), (1000, 0, "assistant", "/turn>", 0, None),
                   (1000, 1, "assistant", "\\turn", 0, None), (1000, 1, "assistant", "\\turn", 0, None), (None, 0, "user", "no id", 0, None)]


def expected(rows: list[tuple]) -> dict:
    found = {}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1], r[2] or "", r[3] or "")):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


@pytest.mark.parametrize("chars", [1 << 18, 3000])
def test_every_conversation_reads_back(spark, chars):
    rows = conversations()
    sequences = ct.training_sequences(spark.createDataFrame(rows, SCHEMA), sequence_chars=chars)
    back = {row.conv_id: row for row in ct.read_conversations(sequences).collect()}
    assert len(back) == 302
    assert {key: [tuple(turn) for turn in row.turns] for key, row in back.items()} == expected(rows)
    for row in back.values():
        assert row.learned == [text for role, text in row.turns if role == "assistant" and text]
    if chars > 3000:
        # All in few sequences: a first turn that many conversations share is written once in each.
        written = [ct.from_code_points(np.array(row.tokens)) for row in sequences.collect()]
        assert len(written) < 10 and sum(text.count("<turn user></turn>") for text in written) < 60


def test_token_ids_of_a_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=r"\s+|\S+", mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "assistant", text, 0, None) for i in range(4) for t, text in enumerate(["<turn é", "b" * i])]
    sequences = ct.training_sequences(spark.createDataFrame(rows, SCHEMA), lambda text: encoding.encode_ordinary(text))
    back = ct.read_conversations(sequences, lambda tokens: encoding.decode(tokens.tolist())).collect()
    assert {row.conv_id: [turn.text for turn in row.turns] for row in back} == {i: ["<turn é", "b" * i] for i in range(4)}


def test_positions_and_intervals():
    # Made-up turns: three conversations share the first turn, two of them the second.
    rows = [(1, 0, "u", "a"), (1, 1, "u", "b"), (1, 2, "u", "c"), (2, 0, "u", "a"), (2, 1, "u", "b"), (2, 2, "u", "d"), (3, 0, "u", "a"), (3, 1, "u", "e")]
    written = ct.write_tree(ct.prefix_tree(rows), ct.code_points)
    n = len("<turn u>a</turn>")
    assert ct.from_code_points(written["tokens"]) == "".join(f"<turn u>{x}</turn>" for x in "abcde")
    assert written["turns"] == [(0, n, 0, []), (n, 2 * n, n, [(0, n)]), (2 * n, 3 * n, 2 * n, [(0, 2 * n)]),
                                (3 * n, 4 * n, 2 * n, [(0, 2 * n)]), (4 * n, 5 * n, n, [(0, n)])]
    assert written["conversations"] == [(1, 2), (2, 3), (3, 4)]


@given(st.text(alphabet="<\\/turn> a"), st.text(alphabet="<>%3E25 a\n"))
def test_marks_in_texts_and_roles(text, role):
    assert ct.unescape(ct.escape(text)) == text
    written = ct._opening(role) + ct.escape(text) + "</turn>"
    assert ct.parse(written * 2) == [(role, text)] * 2


def test_no_rows(spark):
    assert ct.read_conversations(ct.training_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
