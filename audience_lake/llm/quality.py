"""Quality rules in a short-circuit cascade, in Spark's own functions only.

Each rule is a SQL condition that holds for a document to reject. On a bounded sample the
cascade counts how much text each rule reads and how many documents it rejects, then
orders the rules by rejections per cost. One CASE expression applies them in that order, so a
document stops at the first rule that rejects it and dear rules see few documents. The order
changes the cost and the reported reason, never the verdict.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from audience_lake.sources.tables import read_table

SPACES = "[\\x20\\x09-\\x0D]+"
# Rows of the sample that sets the order of the rules.
SAMPLE_ROWS = 500

# Beyond the base rules: a document is rejected when the condition holds.
RULES = {
    "mostly_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "few_letters": "2 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < word_chars",
    "placeholder_text": "lower(text) like '%lorem ipsum%'",
}


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words stand in a window of ``size`` words found twice or more, the first included.

    Windows are compared by 64-bit hash. Texts without a repeated window, nearly all, stop after
    one distinct count; in the others the windows are sorted with their places, and each
    repeated one adds the words up to the next repeated one, ``size`` at most.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(
            F.lit(size), F.coalesce(F.get(places, i + 1) - at, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _bound(placed, lambda all_: _bound(F.array_sort(F.transform(F.filter(
            F.transform(all_, lambda x, i: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(all_, i + 1)["w"] == x["w"], F.lit(False))
                 | F.coalesce(F.get(all_, i - 1)["w"] == x["w"], F.lit(False))).alias("again"))),
            lambda x: x["again"]), lambda x: x["i"])), covered))

    def windows(codes: Column) -> Column:
        return F.transform(F.slice(codes, 1, F.size(codes) - (size - 1)), lambda _, i: F.xxhash64(
            *[F.get(codes, i + k) for k in range(size)]))

    codes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= size, 0).otherwise(_bound(_bound(codes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeats(w))))


def measure(documents: DataFrame) -> DataFrame:
    """Add the base statistics of ``text``; a null text counts as empty and all its counts are 0."""
    kept = documents.drop("words", "lines", "n_words", "word_chars", "n_symbols", "n_lines",
                          "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    split = kept.withColumns({
        "words": F.filter(F.split(text, SPACES), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit("[^\\x20\\x09-\\x0D]")))})
    return split.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")).cast("long"),
    }).drop("words", "lines")


def order_rules(measured: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, the most rejections per cost on a sample first, ties by name.

    The cost of a rule is the characters it reads: all of the text columns it names, and one for each
    document. Unlike seconds it is the same in every run. The sample is the first ``sample_rows`` rows
    that a scan returns. It only decides the order of evaluation.
    """
    sample = measured.limit(sample_rows).collect()
    if not sample or not rules:
        return list(rules)
    texts = {name: [field.name for field in measured.schema if isinstance(field.dataType, StringType)
                    and re.search(rf"\b{re.escape(field.name)}\b", condition)] for name, condition in rules.items()}
    found = measured.sparkSession.createDataFrame(sample, measured.schema).coalesce(1).agg(*[
        (F.count_if(F.expr(condition)) + 0.5).alias(f"rejected {name}") for name, condition in rules.items()], *[
        F.sum(sum((F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)) for text in texts[name]), F.lit(1))).alias(f"cost {name}")
        for name in rules]).first()
    return sorted(rules, key=lambda name: (-found[f"rejected {name}"] / found[f"cost {name}"], name))


def cascade(measured: DataFrame, rules: dict[str, str], into: str = "rejected_by") -> DataFrame:
    """Add the name of the first rule that rejects the document, null where none does.

    A condition that is null does not reject.
    """
    verdict = F
    for name in order_rules(measured, rules):
        verdict = verdict.when(F.expr(rules[name]), name)
    return measured.withColumn(into, verdict if rules else F.lit(None).cast("string"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and the cascade's verdict."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged = cascade(measure(documents), RULES)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")
