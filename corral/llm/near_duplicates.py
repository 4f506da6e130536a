"""N-gram Jaccard join: documents whose sets of word n-grams are nearly equal.

Two sets can only be that similar if they share one of their rarest n-grams, so a short
prefix of each set, rarest first, is joined. Length, position and suffix bounds drop most
candidates; each pair left is verified once on the full sets. Copies are one set from the
start. In a group of near copies, members are first compared with one of them each, and then
only with members of groups they are not connected to yet, so no group is paired in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.fingerprints import Stretches, Words, mix, pieces
from corral.operators.components import smallest_reachable
from corral.session import cut_lineage

# N-gram counts are kept in this many counters, which order n-grams by how common they are.
COUNTERS = 1 << 18
_BLOCKS = 16
# Parts of an n-gram set whose sizes bound how much two sets can share.
PARTS = 16


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct n-grams of each text, sorted; a text of fewer words is one n-gram."""
    words = Words(texts, fold_case=True)
    stretches, sets = Stretches(words.hashes), []
    begin = np.arange(max(0, len(words.hashes) - n + 1))
    grams = stretches.of(begin, begin + n)
    for first, end in zip(words.first[:-1], words.first[1:]):
        if end - first >= n:
            sets.append(np.unique(grams[first : end - n + 1]))
        else:
            whole = slice(0, int(end > first))
            sets.append(stretches.of(np.array([first])[whole], np.array([end])[whole]))
    return sets


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([np.bitwise_xor.reduce(mix(grams)) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _outlines(n: int):
    """Per document its set's key, size and parts; at the end of a task the n-gram counts of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "set_key", "size", "parts", "block", "counts"]
        counts, ids = np.zeros(COUNTERS, np.uint32), None
        for batch in (piece for b in batches for piece in pieces(b)):
            sets, ids = _sets(batch["text"], n), batch["doc_id"]
            parts = [np.bincount(s >> np.uint64(60), minlength=PARTS) for s in sets]
            for s in sets:
                np.add.at(counts, s & np.uint64(COUNTERS - 1), 1)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int32()),
                    pa.array([p.tolist() for p in parts], pa.list_(pa.int32())),
                    pa.nulls(len(batch), pa.int32()),
                    pa.nulls(len(batch), pa.binary()),
                ],
                names=names,
            )
        if ids is not None:
            blocks = [b.tobytes() for b in np.split(counts, _BLOCKS)]
            empty = [pa.nulls(_BLOCKS, t) for t in (ids.type, pa.int64(), pa.int32(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks)], names=names)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            total = totals.setdefault(block, np.zeros(COUNTERS // _BLOCKS, np.int64))
            total += np.frombuffer(counts.as_buffer(), np.uint32)
    if totals:
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals.keys(), pa.int32()), pa.array([t.tobytes() for t in totals.values()])], names=["block", "counts"]
        )


def _prefixes(n: int, percent: int, counts):
    """The rarest n-grams of each set, as many as a similar set must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = counts.value, set()
        for batch in (piece for b in batches for piece in pieces(b)):
            grams, keys, sizes, places = [], [], [], []
            for s in _sets(batch["text"], n):
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)  # copies within the task
                    length = len(s) - math.ceil(len(s) * percent / 100) + 1
                    order = np.lexsort((s, common[s & np.uint64(COUNTERS - 1)]))[:length]
                    grams.append(s[order])
                    keys.append(np.full(length, key))
                    sizes.append(np.full(length, len(s), np.int32))
                    places.append(np.arange(length, dtype=np.int32))
            if grams:
                columns = [np.concatenate(grams).view(np.int64), *map(np.concatenate, (keys, sizes, places))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "set_key", "size", "place"])

    return run


def _full_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for b in batches for piece in pieces(b)):
            sets = _sets(batch["text"], n)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["set_key"], pa.ListArray.from_arrays(pa.array(offsets), values)], names=["set_key", "grams"]
            )

    return run


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _verify(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that are similar. Only sets still in question are built in full."""
    side = lambda table, of, *columns: table.select(F.col("set_key").alias(of), *[F.col(c).alias(f"{c}_{of}") for c in columns])
    shared_at_most = F.aggregate(
        F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x
    )
    possible = (
        pairs.join(side(outlines, "a", "size", "parts"), "a")
        .join(side(outlines, "b", "size", "parts"), "b")
        .where(_similar(shared_at_most, F.col("size_a"), F.col("size_b"), percent))
        .select("a", "b")
    )
    possible = cut_lineage(possible, "possible-pairs")
    ends = possible.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    texts = docs.join(outlines.join(ends, "set_key").select("doc_id", "set_key"), "doc_id").select("set_key", "text")
    sets = cut_lineage(texts.mapInArrow(_full_sets(n), "set_key long, grams array<bigint>"), "full-sets")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    both = possible.join(side(sets, "a", "grams"), "a").join(side(sets, "b", "grams"), "b")
    return both.where(_similar(shared, F.size("grams_a"), F.size("grams_b"), percent)).select("a", "b")


def _may_meet(place: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether a similar pair of these sizes can have its first shared n-gram at this place of a set.

    Sets that share x n-grams share one among the first size - x + 1 of each.
    """
    return (100 + percent) * (size - place) >= percent * (size + other_size)


def _one_each(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each set with one other, the likely centre of its group.

    In a group of near copies what all share comes first in the set that was changed least;
    of those sets a set gets the one that most of its n-grams name.
    """
    heads = prefixes.groupBy("gram").agg(F.min(F.struct("place", "size", "set_key")).alias("head"))
    votes = (
        prefixes.join(heads, "gram")
        .where(F.col("set_key") != F.col("head.set_key"))
        .where(_may_meet(F.col("place"), F.col("size"), F.col("head.size"), percent))
        .groupBy(F.col("set_key").alias("a"), F.col("head.set_key").alias("b"))
        .count()
    )
    return votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _across(prefixes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets that share a prefix n-gram, may be similar, and are in different groups."""
    rows = prefixes.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "label", F.coalesce("label", "set_key")
    )
    mixed = rows.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    rows = cut_lineage(rows.join(mixed.select("gram"), "gram", "left_semi"), "mixed-prefixes")
    side = lambda of: rows.select("gram", *[F.col(c).alias(f"{c}_{of}") for c in ("label", "set_key", "size", "place")])
    size_a, size_b = F.col("size_a"), F.col("size_b")
    # b is the smaller set; its first shared n-gram comes early enough for a partner of its own size.
    smaller = side("b").where(_may_meet(F.col("place_b"), size_b, size_b, percent))
    return (
        side("a")
        .join(smaller, "gram")
        .where("label_a != label_b and (size_b < size_a or size_b = size_a and set_key_b < set_key_a)")
        .where(100 * size_b >= percent * size_a)
        .where(_may_meet(F.col("place_a"), size_a, size_b, percent) & _may_meet(F.col("place_b"), size_b, size_a, percent))
        .select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when their sets of lower-cased (A-Z) word n-grams share at least
    ``percent`` % of their union; component_id is the smallest doc_id reachable by links. A
    text of fewer than n words is one n-gram. A document without words links with nothing
    and is its own component. Sets are compared by 64-bit fingerprints.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    read = cut_lineage(
        docs.mapInArrow(
            _outlines(n), f"doc_id {id_type}, set_key long, size int, parts array<int>, block int, counts binary"
        ),
        "gram-sets",
    )
    totals = read.where("block is not null").select("block", "counts").repartition(_BLOCKS, "block")
    blocks = {r.block: r.counts for r in totals.mapInArrow(_add_counts, "block int, counts binary").collect()}
    common = np.frombuffer(b"".join(bytes(blocks[b]) for b in sorted(blocks)), np.int64)
    members = read.where("block is null").select("doc_id", "set_key", "size", "parts")

    grams = docs.mapInArrow(_prefixes(n, percent, spark.sparkContext.broadcast(common)), "gram long, set_key long, size int, place int")
    shared = grams.groupBy("gram").count().where("count > 1").select("gram")
    prefixes = cut_lineage(grams.join(shared, "gram", "left_semi").distinct(), "shared-prefixes")

    outlines = members.groupBy("set_key").agg(F.first("size").alias("size"), F.first("parts").alias("parts"), F.min("doc_id").alias("doc_id"))
    outlines = cut_lineage(outlines.join(prefixes.select("set_key"), "set_key", "left_semi"), "set-outlines")

    links = cut_lineage(_verify(_one_each(prefixes, percent), outlines, docs, n, percent), "first-links")
    more = _verify(_across(prefixes, smallest_reachable(links), percent), outlines, docs, n, percent)
    labels = smallest_reachable(links.unionByName(cut_lineage(more, "more-links")))

    labelled = members.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "set_key"))
    first = labelled.where("size > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "label", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of near duplicates only the row with the smallest doc_id, all columns unchanged."""
    groups = near_duplicate_groups(docs, n, percent)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
