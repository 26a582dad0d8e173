"""Text operators against brute-force versions on small documents with odd rows."""

from __future__ import annotations

import base64
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from audience_lake.llm import byte_pairs, language, mixing, overlap_join, quality, repeats, text_likelihood
from audience_lake.llm.text import text_slices
from tests.llm.samples import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


@pytest.mark.parametrize("block_bytes", [1 << 23, 600])
def test_similar_texts_match_all_pairs(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(overlap_join, "BLOCK_BYTES", block_bytes)
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    expected = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.similar_texts(docs).collect()}
    assert got == {doc: (len(sets[doc]), expected[doc]) for doc in sets}


def test_common_ngrams_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "COMMON", 256)
    monkeypatch.setattr(overlap_join, "COUNTED", 1000)
    # Made-up texts: every tenth has a line of its own kind, and one in 500 a line that is not common.
    texts = [" ".join(f"w{i}x{k}" for k in range(12)) + " this line stands in a tenth" * (i % 10 == 0)
             + " that line stands in few texts" * (i % 500 == 0) for i in range(5000)]
    counts = Counter(gram for text in texts for gram in {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)})
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    codes, levels = overlap_join.common_ngrams(frame, sum(counts.values()))
    often = [" ".join(gram) for gram, n in counts.items() if n * 256 >= sum(counts.values())]
    expected, _ = overlap_join.shingles(*overlap_join.text_bytes(pa.array(often)), 5)
    assert len(often) == 2 and codes.tolist() == sorted((expected >> np.uint64(16)).tolist()) and levels.tolist() == [2, 2]


def test_ngrams_rare_in_every_part_are_common_in_all(spark):
    # Made-up texts: three in each of twelve parts end in the same line.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(8)) + " this line stands in some" * (i % 10 < 3)) for i in range(120)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 12), "doc_id long, text string")
    codes, levels = overlap_join.common_ngrams(frame, 120 * 9)
    expected, _ = overlap_join.shingles(*overlap_join.text_bytes(pa.array(["this line stands in some"])), 5)
    assert codes.tolist() == (expected >> np.uint64(16)).tolist() and levels.tolist() == [1]


def test_texts_are_cut_into_segments_in_little_memory():
    data = np.random.default_rng(3).integers(97, 123, 2 << 20, dtype=np.uint8)
    offsets = np.arange(0, len(data) + 1, 1 << 11)
    tracemalloc.start()
    for i, j in text_slices(offsets):
        repeats.segments(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], repeats.LENGTH, repeats.ANCHOR)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 << 20


@pytest.mark.parametrize("similarity", [50, 80, 95])
def test_similar_sets_share_a_part(similarity):
    random = np.random.default_rng(similarity)
    sets = []
    for size in [*range(1, 40), *random.integers(40, 900, 160).tolist()]:
        # Two sets as different as allowed: some n-grams go, others come; a varying share is common.
        codes = random.integers(0, 1 << 48, 2 * size + 2, dtype=np.uint64)
        codes |= (random.random(len(codes)) < random.choice([0, 0.1, 0.5, 1])).astype(np.uint64) << np.uint64(48)
        changed = size * (100 - similarity) // 100
        gone = int(random.integers(0, changed + 1))
        come = max(0, (size - gone) * 100 // similarity - size)
        sets += [np.sort(codes[:size]), np.sort(codes[gone:size + come])]
        assert 100 * (size - gone) >= similarity * (size + come)
    edges = np.concatenate([[0], np.cumsum([len(codes) for codes in sets])])
    marks, owners, often = overlap_join.shared_parts(np.concatenate(sets), edges, similarity)
    found = [set(marks[owners == text].tolist()) for text in range(len(sets))]
    assert len(often) == len(marks) and all(found[i] & found[i + 1] for i in range(0, len(sets), 2))


@pytest.mark.parametrize("indexed", [4000, 2])
def test_repeats_match_every_window(docs, rows, monkeypatch, indexed):
    monkeypatch.setattr(repeats, "INDEXED", indexed)
    texts = {doc: (text or "").encode() for doc, text, *_ in rows}
    seen = Counter(t[i:i + 40] for t in texts.values() for i in range(len(t) - 39))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length=40).collect()}
    for doc, text in texts.items():
        gone = {j for i in range(len(text) - 39) if seen[text[i:i + 40]] > 1 for j in range(i, i + 40)}
        row = got[doc]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(text), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
    assert len(got) == len(texts) and "slot" in got[0].asDict() and "spans" not in got[0].asDict()


def test_tokens_match_a_reference_encoder_and_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("reference", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_pairs.load_ranks(path)
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens).collect()}
    for doc, text, *_ in rows:
        assert got[doc].token_ids == reference.encode_ordinary(text or "")
        assert bytes(got[doc].decoded) == (text or "").encode()


def test_short_new_words_are_merged_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_pairs.load_ranks(path)
    reference = tiktoken.Encoding("reference", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    random, one_by_one, merge = np.random.default_rng(5), [], byte_pairs.merge
    monkeypatch.setattr(byte_pairs, "merge", lambda piece, ranks: one_by_one.append(piece) or merge(piece, ranks))
    # Invented words: of many lengths, of few and of many letters, and one too long to be merged with others.
    texts = ["", " ".join("".join(random.choice(list(letters), random.integers(1, 32)))
                          for letters in ("aab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "0123456789", "=-_#") * 400),
             "", " ".join("".join(random.choice(list("éßñ語😀a"), random.integers(1, 8))) for _ in range(400)), "ab" * 300, "one"]
    encoder = byte_pairs.Encoder(byte_pairs.TokenIndex(tokens), byte_pairs.PairRanks(tokens), byte_pairs.SPLIT_PATTERN)
    for some in (texts, [""], [], texts[::-1]):
        ids, counts = encoder.encode(some)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == [reference.encode_ordinary(t) for t in some]
    assert one_by_one == [b"ab" * 300]


def test_quality_statistics(docs, rows):
    got = {r.doc_id: r for r in quality.cascade(quality.measure(docs), quality.RULES).collect()}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    rejected = {name: {r.doc_id for r in quality.measure(docs).where(rule).collect()} for name, rule in quality.RULES.items()}
    assert {doc for doc, r in got.items() if r.rejected_by} == set.union(*rejected.values())


def test_mix_meets_targets_and_agrees_on_rerun(docs, rows):
    mixed = mixing.mix_sources(docs, weights=(3.0, 1.0), share=1.2)
    got = {r.doc_id: r for r in mixed.collect()}
    assert got == {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5), weights=(3.0, 1.0), share=1.2).collect()}
    sizes = {doc: len(WORD.findall(text or "")) for doc, text, *_ in rows}
    assert {doc: r.size for doc, r in got.items()} == sizes
    targets = {r.source: r.target for r in got.values()}
    assert math.isclose(sum(targets.values()), 1.2 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in got.values() if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6 and all(0 <= r.copies <= 2 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 2 * max(r.size for r in own)


def test_base_scores_and_a_proper_distribution(docs, rows):
    held_out = F.col("doc_id") % 2 == 0
    got = {r.doc_id: r for r in text_likelihood.score_texts(docs, held_out).collect()}
    tokens = {doc: [*WORD.findall(lower(text)), None] for doc, text, *_ in rows}
    counts = Counter(t for doc in tokens if doc % 2 for t in tokens[doc])
    total = sum(counts.values())
    for doc, found in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        row = got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    # The probabilities of all possible next bytes add up to one.
    model = text_likelihood.learn(docs.where("doc_id % 2 = 1"))
    following = np.uint64(int.from_bytes(b"abca", "big") << 8) + np.arange(256, dtype=np.uint64)
    assert math.isclose((10 ** model.log10(following)).sum(), 1, rel_tol=1e-4)


def test_tables_and_weights_follow_the_corpus(docs, monkeypatch):
    monkeypatch.setattr(text_likelihood, "TUNING_SHARE", 4)
    sizes = [text_likelihood.table_slots(n) for n in (0, 1 << 24, 1 << 27, 1 << 30)]
    assert sizes == [1 << 21, 1 << 21, 1 << 22, 1 << 23]
    # Texts that refine the weights are counted too: each byte stands in every predictor's table once per bit.
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    model = text_likelihood.learn(texts, slots=1 << 16)
    again = text_likelihood.learn(texts, slots=1 << 16)
    assert (model.weights == again.weights).all() and (model.weights != 0.25).any()
    ones, totals = np.zeros((2, 5 << 16), np.float32)
    for row in texts.collect():
        (_, _, data, offsets), = text_likelihood._prepared(pa.RecordBatch.from_pydict({"text": pa.array([row.text], pa.string())}))
        text_likelihood._add(text_likelihood._sequences(data, offsets), ones, totals)
    whole = text_likelihood.MixingModel(ones, totals)
    assert (whole.votes == model.votes).all() and (whole.levels == model.levels).all()


def test_sequences_are_looked_up_in_blocks(monkeypatch):
    random = np.random.default_rng(5)
    sequences, size = random.integers(0, 1 << 48, 1000, dtype=np.uint64), 1 << 10
    ones, totals = np.zeros((2, 5 * size), np.float32)
    text_likelihood._add(sequences, ones, totals)
    whole = text_likelihood.MixingModel(ones, totals).log10(sequences)
    slots, met = text_likelihood._slots, []
    monkeypatch.setattr(text_likelihood, "_slots", lambda some, n: met.append(len(some)) or slots(some, n))
    monkeypatch.setattr(text_likelihood, "LOOKED_UP", 64)
    again = np.zeros((2, 5 * size), np.float32)
    text_likelihood._add(sequences, *again)
    assert (again == [ones, totals]).all()
    assert np.allclose(text_likelihood.MixingModel(*again).log10(sequences), whole, rtol=1e-9) and max(met) == 64


@pytest.mark.parametrize("remembered", [1 << 20, 100])
def test_sequences_met_again_are_not_predicted_again(monkeypatch, remembered):
    monkeypatch.setattr(text_likelihood, "REMEMBERED", remembered)
    random, size = np.random.default_rng(6), 1 << 12
    texts = [random.choice(random.integers(0, 1 << 48, 300, dtype=np.uint64), 2000) for _ in range(2)]
    texts = [texts[0], texts[1], np.concatenate(texts), texts[0][:1]]
    tables = np.zeros((2, 5 * size), np.float32)
    text_likelihood._add(np.concatenate(texts), *tables)
    model, predicted = text_likelihood.MixingModel(*tables), []
    alone = {code: model.log10(np.array([code]))[0] for code in np.unique(np.concatenate(texts))}
    log10 = model.log10
    monkeypatch.setattr(model, "log10", lambda some: predicted.append(len(some)) or log10(some))
    scores = text_likelihood.Remembered(model)
    for text in texts:
        assert np.allclose(scores.log10(text), [alone[code] for code in text], rtol=1e-9)
    assert remembered == 100 or sum(predicted) == len(alone)


def test_sequences_alike_so_far_share_their_slots():
    sequences = np.array([[ord(a) << 8 | ord(b) for b in "abcdefgh"] for a in "xy"], np.uint64).ravel()
    found = [slots.shape[1] for _, _, slots in text_likelihood._slots(sequences, 1 << 10)]
    assert found == [2, 2, 2, 2, 2, 4, 6, 10]


def test_texts_are_counted_alike_however_often_sums_are_entered(docs, monkeypatch):
    whole = text_likelihood.learn(docs, slots=1 << 12)
    monkeypatch.setattr(text_likelihood, "ADDED_SEQUENCES", 1)
    monkeypatch.setattr(text_likelihood, "SLICE", 1 << 10)
    again = text_likelihood.learn(docs, slots=1 << 12)
    assert (again.votes == whole.votes).all() and (again.levels == whole.levels).all()


def test_counted_tables_are_handed_on_in_pieces():
    totals = np.ones(1 << 22, np.int32)
    totals[::3] = 0
    ones, slots = totals * 2, 0
    tracemalloc.start()
    for batch in text_likelihood._filled(ones, totals):
        slots += batch.num_rows
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert slots == np.count_nonzero(totals) and peak < totals.nbytes


def test_language_uses_all_evidence(spark):
    # Made-up training texts in three languages that share no letters but one.
    labelled = spark.createDataFrame([("aba abba bab " * 30, "xa"), ("cdc dcdc ccd " * 30, "xb"), ("efe eff fe " * 30, "xc")],
                                     "text string, language string")
    model = language.fit(labelled)
    records = spark.createDataFrame(
        [(i, "cdc dcd ccd cdc", "xb", "bb", "h.bb") for i in range(40)]
        + [(50, "zaz", "xb", "bb", "h.bb"), (51, "aba abba bab aba", "xb", None, None), (52, None, None, None, None),
           (53, "ωψχφυτσρ ωψχφ", None, None, None)],
        "id long, text string, declared string, suffix string, host string")
    got = {r.id: r for r in language.identify(records, model).collect()}
    assert got[0].language == "xb" and got[0].accepted
    assert got[50].language == "xb"  # No known letters: host, suffix and markup decide.
    assert got[51].language == "xa"  # The text outweighs what the page declares.
    assert got[52].language is None and not got[52].accepted and not got[53].accepted


def test_languages_are_fitted_on_all_texts(spark):
    # Made-up texts of one language, more than 20,000, each with one trigram.
    labelled = spark.range(50_000).select(F.lit("aba").alias("text"), F.lit("xa").alias("language")).unionAll(
        spark.range(50_000).select(F.format_string("%03x", F.col("id") % 4096).alias("text"), F.lit("xa").alias("language")))
    table = np.exp(language.fit(labelled).logs[0])
    bins, _ = language._trigram_bins(*language.text_bytes(pa.array(["aba", *(f"{i % 4096:03x}" for i in range(50_000))])))
    counts = np.bincount(bins, minlength=language.BINS) + 49_999 * (np.arange(language.BINS) == bins[0]) + 0.5
    assert np.allclose(table, counts / counts.sum(), rtol=1e-9)


def test_every_declared_language_has_a_model(spark):
    # Made-up languages: one with many texts, one with many copies of one text, and 80 with one text each.
    rows = [(f"aba abba {i}", "big") for i in range(3000)] + [("cdc dcd", "copied")] * 500
    rows += [(chr(0x3400 + i) * 20, f"rare{i:02}") for i in range(80)]
    model = language.fit(spark.createDataFrame(rows, "text string, language string"), most_texts=20)
    assert set(model.languages) == {name for _, name in rows}
    records = spark.createDataFrame([(text, name, None, None) for text, name in rows[-80:]],
                                    "text string, declared string, suffix string, host string")
    assert all(r.accepted and r.language == r.declared for r in language.identify(records, model).collect())


@pytest.mark.parametrize("operator", [
    overlap_join.similar_texts, repeats.remove_repeats, mixing.mix_sources,
    lambda d: quality.cascade(quality.measure(d), quality.RULES),
    lambda d: text_likelihood.score_texts(d, F.lit(False))])
def test_empty_tables(docs, operator):
    assert operator(docs.where("false")).collect() == []
