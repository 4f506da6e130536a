"""Source divergence audit: how far the word use of a language's sources lies apart.

Every pair of sources is compared over all words that the language keeps. What a word adds
depends only on how often each of the two uses it. So each word becomes one row of indicators,
one column for each source and number of uses, and the product of this matrix's transpose with
the matrix counts the words for every combination of uses, for all pairs of sources at once.
Each combination is then priced once, whatever the number of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corral.session import cut_lineage

LEAST_DOCS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000  # shares are whole numbers of this
# Bytes of terms: letters of any script, A-Z lower-cased; all else separates them.
_TO_TERMS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
# Entries counted before they are passed on, and indicator columns of one product.
_MOST_ENTRIES = 250_000
_MOST_COLUMNS = 1024


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and documents with it, by language and source; a NULL term stands for the source itself."""
    groups: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
    entries = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in groups.items():
            n = len(uses) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array([*uses, None], pa.binary()).cast(pa.string()),
                    pa.array([*uses.values(), 0], pa.int64()),
                    pa.array([*map(docs.__getitem__, uses), 0], pa.int64()),
                ],
                names=["lang", "source", "term", "uses", "docs"],
            )

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().encode().translate(_TO_TERMS).split()
            entries -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            entries += len(uses)
            if entries > _MOST_ENTRIES:
                yield from counted()
                groups, entries = {}, 0
    yield from counted()


def _pair_sums(uses: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """For sources g and h, the sum over all terms of floor((p - q)**2 / q), p the share in g and q that in h.

    Row i of ``uses`` holds how often each source uses term i; equal uses of a source mean equal shares.
    """
    n, sources = uses.shape
    codes, prices, owners = np.empty((n, sources), np.int64), [], []
    columns = 0
    for source in range(sources):
        _, example, code = np.unique(uses[:, source], return_index=True, return_inverse=True)
        codes[:, source] = code + columns
        prices.append(shares[example, source])
        owners.append(np.full(len(example), source))
        columns += len(example)
    if columns > _MOST_COLUMNS and n > 1:  # rarer terms have few levels, so sorted terms soon fit
        return _pair_sums(uses[: n // 2], shares[: n // 2]) + _pair_sums(uses[n // 2 :], shares[n // 2 :])
    indicators = np.zeros((n, columns), np.float32)  # sums of fewer than 2**24 ones are exact
    indicators[np.arange(n)[:, None], codes] = 1
    joint = indicators.T @ indicators
    price, owner = np.concatenate(prices), np.concatenate(owners)
    row, column = np.nonzero(joint)
    p, q = price[row], price[column]
    sums = np.zeros((sources, sources), np.int64)
    np.add.at(sums, (owner[row], owner[column]), joint[row, column].astype(np.int64) * ((p - q) ** 2 // q))
    return sums


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.asarray(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            names = rows["sources"][0].as_py()
            uses = np.asarray(rows["uses"].flatten()).reshape(-1, len(names))
            shares = np.asarray(rows["shares"].flatten()).reshape(-1, len(names))
            order = np.argsort(-uses.sum(axis=1), kind="stable")
            sums = _pair_sums(uses[order], shares[order])
            source, item = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [[lang] * len(source), [names[i] for i in source], [names[i] for i in item]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in columns), pa.array(sums[source, item])], names=["lang", "source", "item", "value"]
            )


def _kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """One row for each term that a language keeps: its sources, their uses and shares of the term, the language's share.

    A language's last row, with a NULL term, lists its sources alone.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = filled.mapInArrow(_term_counts, "lang string, source string, term string, uses long, docs long")
    # Dealt by term once, for both sums.
    by_source = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"), F.map_from_entries(F.collect_list(F.struct("source", "uses"))).alias("uses_in")
    )
    terms = cut_lineage(terms.where((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"), "kept-terms")

    sources = terms.where("term IS NULL").select("lang", F.explode(F.map_keys("uses_in")).alias("source"))
    totals = terms.where("term IS NOT NULL").select("lang", F.explode("uses_in").alias("source", "uses")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("all_uses").alias("all_total"))
    groups = sources.join(totals, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    groups = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")).join(sizes, "lang")

    # The product may exceed 64 bits, so it is a decimal; the quotient is one UNIT at most.
    share = f"1 + (CAST({{uses}} + 1 AS DECIMAL(19, 0)) * CAST({UNIT} AS DECIMAL(10, 0))) DIV ({{total}} + n_terms)"
    listed = terms.join(cut_lineage(groups, "source-totals"), "lang").select(
        "lang", "term", F.col("groups.source").alias("sources"), F.col("groups.total").alias("totals"), "n_terms", "all_total", "all_uses",
        F.expr("transform(groups, g -> coalesce(uses_in[g.source], 0))").alias("uses"),
    )
    shares = F.expr(f"transform(uses, (n, i) -> {share.format(uses='n', total='totals[i]')})")
    overall = F.expr(share.format(uses="all_uses", total="all_total"))
    return listed.select(
        "lang", "term", "sources", "uses",
        F.when(F.col("term").isNotNull(), shares).alias("shares"), F.when(F.col("term").isNotNull(), overall).alias("overall"),
    )


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other, and list what each one uses more than its language.

    Terms are runs of letters, with A-Z lower-cased; a language keeps those in at least
    ``least_docs`` of its documents. A term's share in a source or a whole language is
    1 + floor(10**9 * (uses + 1) / (uses of all kept terms + number of kept terms)), so it is
    never zero. Returns lang, source, part, item, value, rank:

    * part "pair": item is another source of the language, value the sum over all kept terms of
      floor((p - q)**2 / q), where p is the term's share in source and q its share in item
    * part "term": item is a kept term of the source with a share p above its share q in the
      language, value floor((p - q)**2 / q); the ``top_terms`` highest of each source

    Ranks start at 1 with the highest value, equal values in the order of item. ``docs`` needs
    lang, source and text; NULL counts as empty in all three. A source without terms is compared
    too. The only source of a language has no pairs.
    """
    terms = cut_lineage(_kept_terms(docs, least_docs), "term-shares")
    real = terms.where("term IS NOT NULL")
    columns = ["lang", "source", "item", "value"]
    sums = real.select("lang", "sources", "uses", "shares").mapInArrow(_compare_sources, "lang string, source string, item string, value long")
    # Every pair is listed, also where the language keeps no term.
    pairs = terms.where("term IS NULL").select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.explode("sources").alias("item"))
    pairs = pairs.where("source != item").withColumn("value", F.lit(0).cast("long")).unionByName(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    used = real.select("lang", F.col("term").alias("item"), "overall", F.explode(F.arrays_zip("sources", "uses", "shares")).alias("in"))
    used = used.where("in.uses > 0 AND in.shares > overall")
    terms_above = used.select("lang", F.col("in.sources").alias("source"), "item", F.expr("(in.shares - overall) * (in.shares - overall) DIV overall").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.select(*columns, rank.alias("rank")).withColumn("part", F.lit("pair"))
    top = terms_above.select(*columns, rank.alias("rank")).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return ranked.unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text"))
