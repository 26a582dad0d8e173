"""Choices that must not lean one way, or differ between runs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from audience_lake.llm import mixing, quality


def test_rounding_keeps_every_chance_over_two_levels():
    """Pairs are rounded, then their undecided documents; each is taken as often as its first chance says."""
    chances, trials = [0.3, 0.15, 0.35, 0.1], 2000
    taken = np.zeros(4)
    for trial in range(trials):
        ids = np.arange(4) + 4 * trial
        block = pd.DataFrame({"doc_id": ids, "size": [4, 3, 2, 1], "chance": chances})
        first = pd.concat([mixing._pivot(block[:2], 0), mixing._pivot(block[2:], 0)])
        open_ = first[(first["chance"] > 0) & (first["chance"] < 1)]
        last = mixing._pivot(open_, 1).set_index("doc_id")["chance"]
        # What is left between 0 and 1 counts with its chance.
        for doc, chance in last.items():
            taken[doc - 4 * trial] += chance
    assert np.abs(taken / trials - chances).max() < 0.04


def test_a_winner_draws_anew_on_the_next_level():
    trials, won = 3000, []
    for trial in range(trials):
        pair = pd.DataFrame({"doc_id": [2 * trial, 2 * trial + 1], "size": [2, 1], "chance": [0.45, 0.05]})
        left = mixing._pivot(pair, 0)
        unlikely = left[(left["chance"] > 0) & (left["doc_id"] == 2 * trial + 1)]
        if len(unlikely):
            rival = pd.DataFrame({"doc_id": [-1 - trial], "size": [9], "chance": [0.5]})
            after = mixing._pivot(pd.concat([rival, unlikely]), 1).set_index("doc_id")["chance"]
            won.append(after[2 * trial + 1])
    assert len(won) > 200 and abs(np.mean(won) - 0.5) < 0.1


def test_rules_keep_their_order(spark):
    rows = spark.createDataFrame([(i, "lorem ipsum " * (i % 9), "x" * 50) for i in range(200)], "doc_id long, text string, note string")
    measured = quality.measure(rows)
    rules = {"dear": "text like '%lorem%'", "cheap": "n_words > 4", "never": "n_words < 0", "also": "n_words < 0"}
    assert quality.order_rules(measured, rules) == ["cheap", "dear", "also", "never"]
    assert len({tuple(quality.order_rules(measured, rules)) for _ in range(3)}) == 1
    assert quality.order_rules(measured.where("false"), rules) == list(rules)
