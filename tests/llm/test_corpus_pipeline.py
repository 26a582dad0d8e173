"""Stages of the corpus pipeline on rows without an id and rows that share one."""

from __future__ import annotations

import base64

import corpus_pipeline
from tests.llm.samples import SCHEMA


def test_rows_without_an_id_of_their_own_stay(spark):
    # Made-up texts of distinct words; row 7 stands for an id that two different documents share.
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("ab", "cd", "ef", "gh", "ij")]
    ids = [None, None, 7, 7, 9]
    rows = [(doc, text, "en", "a", len(text), 0, None) for doc, text in zip(ids, texts)]
    again = [rows[4], (3, texts[4], "en", "a", len(texts[4]), 0, None), (None, texts[2], "en", "a", 0, 0, None)]
    docs = spark.createDataFrame(rows + again, SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    expected = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[4])}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 5 and set(found) == expected
    # One source gets one and a half times its words, so every document is there once or twice.
    mixed = [(r.doc_id, r.text) for r in corpus_pipeline.balanced_sources(spark, kept, "").collect()]
    assert set(mixed) == expected and 7 <= len(mixed) <= 8


def test_a_rejected_text_leaves_others_of_its_id(spark):
    good = "aba abba bab " * 30
    rows = [(1, good, "xa", "a", 0, 0, None), (1, "", "xa", "a", 0, 0, None), (None, good, "xa", "a", 0, 0, None)]
    kept = corpus_pipeline.recognised_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, good), (1, good)]


def test_texts_are_encoded_and_decoded_in_separate_tasks(spark, tmp_path, monkeypatch):
    # A vocabulary of single bytes, made up for the test.
    lines = [f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256)]
    (tmp_path / "byte_bpe_50k.tiktoken").write_text("\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(1, "né ab", "en", "a", 5, 0, None), (None, None, "en", "a", 0, 0, None), (1, "", None, None, 0, 0, None)]
    tokens = corpus_pipeline.tokenized(spark, spark.createDataFrame(rows, SCHEMA), "")
    found = [(r.doc_id, r.lang, r.token_ids, r.n_tokens, r.restored) for r in tokens.collect()]
    assert sorted(found, key=str) == sorted([(1, "en", list("né ab".encode()), 6, True), (None, "en", [], 0, True),
                                             (1, None, [], 0, True)], key=str)
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
