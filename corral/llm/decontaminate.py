"""Benchmark decontamination: find benchmark passages inside documents.

A set join with prefix filtering. The tokens of a passage are its pairs of neighbouring
words. A window of the passage can only occur where its rarest pair occurs, so that pair
alone is joined with the documents; position and length bounds and an exact comparison of
the words follow on the few places found. All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corral.llm.text import PUNCTUATION, bind, fold_ascii, sha256_of_list, words
from corral.session import cut_lineage

WINDOW = 10

# Pairs looked for in one pass over the documents; more take further passes.
PAIRS_PER_PASS = 20_000


def _hashes(word: Column) -> Column:
    """A fingerprint per word. ``lower`` also folds letters that the comparison keeps apart, so none is missed."""
    return F.transform(word, lambda w: F.xxhash64(F.lower(w)))


def _pairs(hashes: Column) -> Column:
    return bind(hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.get(all_, i + 1))))


def _item_pairs(items: DataFrame, window: int) -> DataFrame:
    """One row per window of each item and pair in it; a window of one word has that word's fingerprint."""
    n, size, start = F.size("words"), F.col("size"), F.col("start")
    return (
        items.select("item_id", F.transform(words(F.col("text"), PUNCTUATION), fold_ascii).alias("words"))
        .where(n > 0)
        .select("*", _hashes(F.col("words")).alias("hashes"), F.least(n, F.lit(window)).alias("size"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), n - size)))
        .withColumn("at", F.explode(F.sequence(start, start + F.greatest(size - 2, F.lit(0)))))
        .withColumn("pair", F.when(size > 1, _pairs(F.col("hashes"))[F.col("at")]).otherwise(F.col("hashes")[0]))
        .drop("hashes")
    )


def _rarest_places(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Where to look for each window of the items: at the pair that the documents hold least often."""
    pairs = _item_pairs(items, window)
    in_docs = docs.select(F.explode(_pairs(_hashes(F.col("words")))).alias("pair"))
    counts = in_docs.join(pairs.select("pair").distinct(), "pair").groupBy("pair").count()
    rarest = Window.partitionBy("item_id", "words", "start").orderBy(F.coalesce("count", F.lit(0)), "pair", "at")
    return (
        pairs.join(counts, "pair", "left")
        .withColumn("rank", F.row_number().over(rarest))
        .where("rank = 1")
        .groupBy("item_id", "words", "size", "at", "pair")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select(
            "item_id",
            "pair",
            "size",
            # Only the words that windows around this place reach.
            F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("size")).alias("passage"),
            (F.col("at") - F.col("first")).alias("offset"),
        )
    )


def _search(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Compare the words around each of the places' pairs in the documents."""
    wanted = [r.pair for r in places.select("pair").distinct().collect()]  # PAIRS_PER_PASS or so
    single = not places.where("size = 1").isEmpty()

    def found(keys: Column) -> Column:
        first = lambda i: F.greatest(i - (window - 2), F.lit(0))
        around = lambda i: F.slice("words", first(i) + 1, F.lit(2 * window))
        hit = lambda k, i: F.struct(k.alias("pair"), i.alias("at"), first(i).alias("from"), around(i).alias("around"))
        return F.array_compact(F.transform(keys, lambda k, i: F.when(k.isin(wanted), hit(k, i))))

    hashes = _hashes(F.col("words"))
    hits = F.concat(found(_pairs(hashes)), found(hashes)) if single else found(_pairs(hashes))
    near = (
        docs.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.explode_outer(hits).alias("hit"))
        .select("doc_id", "text_hash", "n_words", "hit.*")
        .join(F.broadcast(places), "pair", "left")
        .withColumn("origin", F.col("at") - F.col("offset"))
    )

    def equal_windows(around: Column) -> Column:
        window_at = lambda of, i: F.slice(of, i + 1, F.col("size"))
        shift = F.col("origin") - F.col("from")
        in_text = F.filter(F.sequence(F.lit(0), F.size("passage") - F.col("size")), lambda s: s + shift >= 0)
        return F.filter(in_text, lambda s: window_at(around, s + shift) == window_at(F.col("passage"), s))

    equal = F.when(F.col("passage").isNotNull(), bind(F.transform("around", fold_ascii), equal_windows))
    return near.withColumn("equal", equal).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.when(F.size("equal") > 0, F.col("item_id")).alias("item_id"),
        (F.col("origin") + F.array_min("equal")).alias("start"),
        (F.col("origin") + F.array_max("equal") + F.col("size")).alias("stop"),
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows of benchmark items occur in documents.

    ``docs`` needs doc_id and text, ``items`` item_id and text. A window is ``window``
    consecutive words of an item, or the whole of a shorter one; only A-Z is folded. Returns
    (doc_id, text_hash, n_words, item_id, start, stop): one row per stretch of words
    [start, stop) that an item covers, and rows without item and stretch, one at least for
    a document where nothing is found. Texts and items that are NULL or without words match
    nothing.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text"), PUNCTUATION).alias("words"))
    places = cut_lineage(_rarest_places(items.select("item_id", "text").distinct(), docs, window), "benchmark-places")
    passes = max(1, -(-places.count() // PAIRS_PER_PASS))
    part = F.pmod(F.xxhash64("pair"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_search(docs, places.where(part == i), window) for i in range(passes)])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and of which items.

    Returns (doc_id, text_hash, n_words, n_hit, item_ids), the ids as sorted strings. Rows
    that repeat both id and text are one document. An item without an id still marks words.
    """
    so_far = Window.partitionBy("doc_id", "text_hash").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.coalesce(F.max("stop").over(so_far), F.lit(0)), "start")
    return (
        find_passages(docs, items, window)
        .withColumn("added", F.greatest(F.col("stop") - covered, F.lit(0)))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum("added"), F.lit(0)).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs."""
    hit = contamination(docs, items, window).where("n_hit > 0").select("doc_id", "text_hash")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(hit["text_hash"])
    return docs.join(hit, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and whose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
