"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are added as log-probabilities per language: the text under byte-trigram
models, the language the markup declares, the address suffix, and a prior of the host. How far
declarations and suffixes can be trusted, and what a host publishes, is counted over all records
by grouped aggregation. Host priors are smoothed towards those of the host's domain, and these
towards the whole collection, so a host with one page says little and one with many says much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from audience_lake.llm.storage import settle
from audience_lake.llm.text import lower, text_bytes, text_slices
from audience_lake.llm.url_rules import url_host
from audience_lake.sources.tables import read_table

BINS = 1 << 14
# Neighbouring trigrams overlap, so each counts as a part of an independent observation.
TRIGRAM_WEIGHT = 0.3
PRIOR_STRENGTH = 20.0
# A text fits no language when its trigrams' mean log-probability is beyond this part of the way to
# that of trigrams the language never had. Text full of symbols, numbers and keys stays within it.
LEAST_FIT = 0.85


def _trigram_bins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed bin of every byte trigram, and each text's offsets among them."""
    codes = lower(data).astype(np.uint32)
    packed = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    bins = (packed * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)
    inside = np.ones(max(0, len(data) - 2), bool)
    for back in (1, 2):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    places = np.concatenate([[0], np.cumsum(inside)])
    return bins[inside], places[np.minimum(offsets, len(inside))]


class LanguageModel:
    """Log-probabilities of trigram bins, one row per language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs


def fit(labelled: DataFrame, most_texts: int | None = None) -> LanguageModel:
    """A trigram model of every language in rows (``text``, ``language``), counted over all of its texts.

    Rows without a language are ignored. With ``most_texts``, each language is fitted on at most about
    so many texts. They are chosen by hash, evenly over each language's rows, so a rare language keeps
    all of its texts however large the others are.
    """
    chosen = labelled.where("language is not null and text is not null").select("text", "language")
    if most_texts is not None:
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
        # The text with the lowest hash is always in, so many copies of few texts are never all left out.
        limits = chosen.groupBy("language").agg(F.greatest(
            F.lit(float(most_texts)) / F.count("*") * float(1 << 40), F.min(place) + F.lit(1.0)).alias("limit"))
        chosen = chosen.join(F.broadcast(limits), "language").where(place < F.col("limit"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for (i, j) in text_slices(offsets):
                bins, places = _trigram_bins(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                for k, language in enumerate(batch.column("language")[i:j].to_pylist()):
                    counts.setdefault(language, np.zeros(BINS, np.int64))
                    counts[language] += np.bincount(bins[places[k]:places[k + 1]], minlength=BINS)
        for language, row in counts.items():
            full = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(full), pa.string()), pa.array(full), pa.array(row[full])],
                                             ["language", "bin", "n"])

    counts = chosen.select("text", "language").mapInArrow(count, "language string, bin long, n long")
    totals = counts.groupBy("language", "bin").agg(F.sum("n").alias("n"))
    totals = settle(totals, "language")
    languages = [r[0] for r in totals.groupBy("language").agg(F.sum("n").alias("n"))
                 .orderBy(F.desc("n"), "language").select("language").collect()]
    counted = totals.toArrow()
    rows = pc.index_in(counted.column("language"), pa.array(languages, pa.string())).to_numpy()
    table = np.full((len(languages), BINS), 0.5)
    table[rows, counted.column("bin").to_numpy()] += counted.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)))


def text_evidence(records: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by its log-likelihood per language (``scores``) and its number of trigrams (``trigrams``)."""
    shared = records.sparkSession.sparkContext.broadcast(model)
    rest = records.drop("text", "scores", "trigrams")
    others = rest.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value.logs.astype(np.float32)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out, counts = np.zeros((batch.num_rows, len(logs))), np.zeros(batch.num_rows, np.int64)
            for i, j in text_slices(offsets):
                bins, places = _trigram_bins(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                counts[i:j] = np.diff(places)
                for k, row in enumerate(logs):
                    sums = np.concatenate([[0.0], np.cumsum(row[bins], dtype=np.float64)])
                    out[i:j, k] = np.diff(sums[places])
            edges = np.arange(0, out.size + 1, max(1, len(logs)), dtype=np.int32) if len(logs) else np.zeros(len(out) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.ListArray.from_arrays(edges, pa.array(out.ravel())), pa.array(counts)],
                [*others, "scores", "trigrams"])

    return records.mapInArrow(score, StructType([
        *rest.schema, StructField("scores", ArrayType(DoubleType())), StructField("trigrams", LongType())]))


def _best(scores: Column) -> Column:
    """1-based place of the highest score, the first of equals."""
    return F.array_position(scores, F.array_max(scores))


def _added(*scores: Column) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), scores)


def _counts(records: DataFrame, key: str, languages: int) -> DataFrame:
    """Per value of ``key``, how many texts look like each language."""
    sums = [F.count_if(F.col("looks") == k + 1).cast("double") for k in range(languages)]
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*sums).alias("n"))


def identify(records: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted`` to rows with ``text``, ``declared``, ``suffix`` and ``host``.

    Any of the four may be null and then says nothing. A record is accepted when its text fits
    its language at all; texts under three bytes are not accepted, and have no language. ``text`` is not returned; other columns are.
    """
    n = len(model.languages)
    if not n:
        return records.drop("text").withColumns({
            "language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "accepted": F.lit(False)})
    seen = settle(text_evidence(records, model).withColumn("looks", F.when(F.col("trigrams") > 0, _best(F.col("scores")))), "language")
    domain = F.substring_index("host", ".", -2)
    seen = seen.withColumn("domain", domain)
    everything = seen.agg(F.array(*[F.count_if(F.col("looks") == k + 1) for k in range(n)])).first()[0]
    overall = [(c + 1.0) / (sum(everything) + n) for c in everything]

    def smoothed(counts: Column, parent: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, parent, lambda c, p: (c + PRIOR_STRENGTH * p) / (total + PRIOR_STRENGTH))

    whole = F.array(*[F.lit(p) for p in overall])
    domains = _counts(seen, "domain", n).select("domain", smoothed(F.col("n"), whole).alias("domain_prior"))
    hosts = _counts(seen, "host", n).withColumn("domain", domain).join(domains, "domain").select(
        "host", F.transform(smoothed(F.col("n"), F.col("domain_prior")), lambda p: F.log(p)).alias("host_log"))
    joined = seen.join(hosts, "host", "left")
    flat = F.array(*[F.lit(0.0)] * n)
    # P(declared or suffix | language), up to a factor that all languages share.
    for key in ("declared", "suffix"):
        trust = _counts(seen, key, n).select(key, F.transform(
            smoothed(F.col("n"), whole), lambda p, i: F.log(p) - F.log(F.get(whole, i))).alias(f"{key}_log"))
        joined = joined.join(trust, key, "left")
    text = F.transform("scores", lambda s: s * TRIGRAM_WEIGHT)
    prior = F.coalesce("host_log", F.transform(whole, lambda p: F.log(p)))
    fused = joined.withColumn("fused", _added(text, prior, F.coalesce("declared_log", flat), F.coalesce("suffix_log", flat)))
    best = _best(F.col("fused"))
    weight = F.aggregate(F.transform("fused", lambda s: F.exp(s - F.array_max("fused"))), F.lit(0.0), lambda a, x: a + x)
    names = F.array(*[F.lit(name) for name in model.languages])
    judged = F.col("trigrams") > 0
    limits = F.array(*[F.lit(LEAST_FIT * float(row.min())) for row in model.logs])
    kept = [c for c in records.columns if c != "text"]
    return fused.select(
        *kept, F.when(judged, F.get(names, (best - 1).cast("int"))).alias("language"),
        F.when(judged, 1 / weight).otherwise(0.0).alias("confidence"),
        (judged & (F.get("scores", (best - 1).cast("int")) > F.get(limits, (best - 1).cast("int")) * F.col("trigrams"))).alias("accepted"))


def record_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every page; ``kept`` is false where none is recognised.

    A document declares its ``lang`` and its source stands for the host. A page declares the
    ``lang`` of its markup; host and suffix come from its URL. The models are fitted on documents.
    """
    documents = read_table(spark, root, "documents")
    pages = read_table(spark, root, "pages")
    model = fit(documents.select("text", F.col("lang").alias("language")))
    nothing = F.lit(None).cast("string")
    host = url_host(F.col("url"))
    plain = F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1\\s*>|<[^>]*>", " ")
    declared = F.regexp_extract("html", "(?is)<html\\b[^>]*?\\blang\\s*=\\s*[\"']?([a-z]+)", 1)
    records = documents.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        nothing.alias("suffix"), F.col("source").alias("host")).unionAll(pages.select(
            F.lit(None).cast("long"), "page_id", plain, F.when(declared != "", F.lower(declared)),
            F.when(host.contains("."), F.substring_index(host, ".", -1)), F.when(host != "", host)))
    return identify(records, model).select("doc_id", "page_id", "declared", "language", "confidence",
                                           F.col("accepted").alias("kept"))
