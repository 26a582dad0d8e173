"""From raw documents to a deduplicated, balanced and tokenized training corpus.

Five stages run one after another, each on all rows its predecessor kept. A stage is a function of
(spark, docs, root) and returns a DataFrame; all but the last return the columns of ``docs``. Every
result is written as Parquet to the cluster's shared folder and read back as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_lake.llm import byte_pairs, language, mixing, overlap_join, repeats
from audience_lake.llm.joins import SLOTS, leave_out
from audience_lake.llm.storage import settle
from audience_lake.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the id where no other row has it, else a hash of the whole row.

    Only identical rows share a key. Rows are matched with repeated ids by slots of bounded number,
    so a few rows with an id of their own get a hash too.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    slots = F.broadcast(repeated.select(slot.alias("slot_"), F.lit(True).alias("repeated_")).distinct())
    return docs.withColumn("slot_", slot).join(slots, "slot_", "left").select(*docs.columns, F.when(
        F.col("repeated_") | F.col("doc_id").isNull(), F.xxhash64(*docs.columns)).otherwise(F.col("doc_id")).alias("row_key"))


def one_row_of_each_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without the repeats of identical ones; ``keys`` holds the ``row_key`` of every row."""
    repeated = keys.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key")
    if not repeated.head(1):
        return rows
    return leave_out(rows, repeated, "row_key").unionAll(
        rows.join(repeated, "row_key", "left_semi").select(rows.columns).dropDuplicates(["row_key"]))


def recognised_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in none of the languages the corpus declares, or has no text."""
    # The decision depends on these three alone, so rows that share an id are judged apart.
    key = F.xxhash64("text", "lang", "source")
    model = language.fit(docs.select("text", F.col("lang").alias("language")))
    judged = language.identify(docs.select(
        key.alias("row_key"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("host")), model)
    rejected = settle(judged.where("not accepted").select("row_key").distinct(), "pipeline")
    return leave_out(docs.withColumn("row_key", key), rejected, "row_key").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar documents, and one of identical rows.

    Documents without an id come last in their group.
    """
    rows = with_row_keys(docs)
    groups = settle(overlap_join.similar_texts(rows.select(F.col("row_key").alias("doc_id"), "text"))
                    .select(F.col("doc_id").alias("row_key"), "component_id"), "pipeline")
    dropped = groups.where("component_id <> row_key")
    hashed = settle(rows.where("not row_key <=> doc_id").select("row_key", "doc_id").distinct(), "pipeline")
    if hashed.head(1):
        # A hash says nothing about the order of ids, so the first of each group is found by id.
        named = groups.distinct().join(hashed.withColumn("hashed", F.lit(True)), "row_key", "left").withColumn(
            "id", F.when(F.col("hashed"), F.col("doc_id")).otherwise(F.col("row_key")))
        first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"))
        dropped = settle(named.join(first.select("first.row_key"), "row_key", "left_anti"), "pipeline")
    return one_row_of_each_key(leave_out(rows, dropped, "row_key"), groups).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long passages that stand more than once in the corpus; characters cut in half go with them."""
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = repeats.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    return (cut.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
            .select(docs.columns))


def balanced_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    rows = with_row_keys(docs)
    mixed = settle(mixing.mix_sources(rows.select(F.col("row_key").alias("doc_id"), "source", "text"))
                   .select(F.col("doc_id").alias("row_key"), "copies"), "pipeline")
    # Identical rows share a key: one of them stands for all, with the copies of all.
    copies = mixed.groupBy("row_key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    return (one_row_of_each_key(rows, mixed).join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document; ``restored`` tells whether decoding them gives back the text's bytes."""
    tokens = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    # Stored in between, as a task that encodes and decodes holds two Python workers, which keep their memory when idle.
    encoded = settle(byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), tokens).select(
        "doc_id", "lang", "source", "token_ids", F.sha2(text, 256).alias("digest")), "pipeline")
    return byte_pairs.decode(encoded, tokens).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("restored"))


STAGES = [
    ("language", recognised_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("source_mix", balanced_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), f"corpus/{name}")
    return docs
