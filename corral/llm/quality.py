"""Quality rules: a table of thresholds compiled into one projection of text measures.

All measures are Spark SQL expressions over the row's own text, so a corpus is judged in
one scan without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.text import bind, fresh_names, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für ist mit nicht sich und von zu im "
    "au aux avec dans de des du en est et la le les par pas pour que qui un une "
    "con del el es esta las lo los no para por se su una y o"
).split()

REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """A document passes if the measure lies within the bounds, both included; None is no bound."""

    measure: str
    least: float | None
    most: float | None


# Ratios are per word, or per line that has a word.
RULES = (
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.04, None),
    Rule("duplicate_line_share", None, 0.3),
)


def _window_hashes(word: Column) -> Column:
    """A fingerprint for each eight-word window: those of one word are joined to 2, 4 and 8."""

    def widen(by: int):
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + by)))

    widened = F.transform(word, lambda w: F.xxhash64(w))
    for by in (1, 2, 4):
        widened = bind(widened, widen(by))
    return F.slice(widened, F.lit(1), F.greatest(F.size(word) - (REPEAT_WINDOW - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose fingerprint occurs twice or more in the text."""

    def with_a_twin(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(ranked, i)["hash"], F.lit(False))
        return F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def words_covered(starts: Column) -> Column:
        # Each window adds the words up to the next one's start, eight at most.
        added = F.transform(starts, lambda x, i: F.least(F.get(starts, i + 1) - x, F.lit(REPEAT_WINDOW)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)

    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    starts = F.array_sort(F.transform(bind(ranked, with_a_twin), lambda x: x["start"]))
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, F.lit(0).cast("long")).otherwise(bind(starts, words_covered))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``measures``, a struct of counts and ratios of the whole text.

    A NULL text or one of white space alone has no words: its counts are 0 and its ratios
    NULL. Repeated windows are found by 64-bit fingerprints within one text.
    """
    word_list, line_list, window_list, symbols = fresh_names(docs, "words", "lines", "windows", "n_symbols")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "measures"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    word, line, window = F.col(word_list), F.col(line_list), F.col(window_list)

    # Each list is a column of its own, so Spark computes it once for all measures.
    listed = docs.select(
        *kept,
        words(body).alias(word_list),
        F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias(line_list),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias(symbols),
    ).withColumn(window_list, _window_hashes(word))
    n_words, n_lines = F.size(word).cast("long"), F.size(line).cast("long")
    word_chars = F.length(F.array_join(word, "")).cast("long")
    n_dup_lines = n_lines - F.size(F.array_distinct(line))
    n_stop_words = F.size(F.filter(word, lambda w: w.isin(STOP_WORDS))).cast("long")
    per_word = F.nullif(n_words, F.lit(0))
    return listed.select(
        *kept,
        F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            F.col(symbols).cast("long").alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            _repeated_words(window).alias("n_repeat_words"),
            (word_chars / per_word).alias("mean_word_chars"),
            (F.col(symbols) / per_word).alias("symbols_per_word"),
            (n_stop_words / per_word).alias("stop_word_share"),
            (n_dup_lines / F.nullif(n_lines, F.lit(0))).alias("duplicate_line_share"),
        ).alias("measures"),
    )


def failed_base(measures: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated eight-word windows."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Compile the table of thresholds into one boolean; a measure without a value fails."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(False))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(False))
    return verdict


def keep_good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents that pass the base limits and every rule, with their columns unchanged."""
    m = F.col("measures")
    judged = measure_text(docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text")))
    return judged.where(~failed_base(m) & passes(m, rules)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality verdict of every document, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    return measure_text(docs).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed_base(m).alias("base_failed"),
        (~failed_base(m) & passes(m)).alias("kept"),
    )
