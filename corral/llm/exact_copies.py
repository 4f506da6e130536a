"""Exact dedup: every distinct text gets one integer name, built up from the names of its blocks.

A text is cut into blocks of a fixed size. The distinct blocks are sorted and numbered, and a
text becomes the sequence of its blocks' numbers. Then adjacent pairs of numbers are sorted and
numbered in the same way, level by level, until each text is down to one number. Texts have the
same number, found on the same level, exactly when they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.text import bind
from corral.session import cut_lineage

BLOCK_BYTES = 2048
# White space other than a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _blocks(text: Column, size: int) -> Column:
    """The UTF-8 bytes in blocks of ``size``, the last one shorter; one empty block for an empty text."""

    def cut(data: Column) -> Column:
        last = F.greatest(F.ceil(F.length(data) / size), F.lit(1)).cast("int") - 1
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))

    return bind(text.cast("binary"), cut)


def _place(block: Column, seed: int) -> Column:
    """Where a block's name is looked up, so that texts need not travel to it; checked to differ for every block."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(~seed), block).alias("b"))


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Distinct rows, sorted within the partitions they lie in, with a unique number each."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """(place, name) of every distinct block, and the seed of the places."""
    for seed in count():
        numbered = _numbered(blocks.distinct(), ["block"])
        names = cut_lineage(numbered.select(_place(F.col("block"), seed).alias("place"), "name"), "block-names")
        if names.groupBy("place").count().where("count > 1").isEmpty():
            return names, seed
    raise AssertionError


def _name_texts(parts: DataFrame, most_parts: int) -> DataFrame:
    """(number, level, name) of every text, from the names of its parts (number, at, parts, name)."""
    done = []
    for level in count():
        done.append(parts.where("parts = 1").select("number", F.lit(level).alias("level"), "name"))
        if most_parts <= 1:
            break
        half = F.floor(F.col("at") / 2).cast("int")
        pairs = parts.where("parts > 1").groupBy("number", half.alias("at"), F.ceil(F.col("parts") / 2).cast("int").alias("parts"))
        pairs = pairs.agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = cut_lineage(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        parts = cut_lineage(pairs.join(names, ["left", "right"]).select("number", "at", "parts", "name"), "named-pairs")
        most_parts = -(-most_parts // 2)
    texts = done[0]
    for more in done[1:]:
        texts = texts.unionByName(more)
    return texts


def find_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the rows whose text equals another one's, white space runs counting as one space.

    ``docs`` needs doc_id and text. All its rows come back, with its columns but the text, and

    * keep_id: the smallest doc_id with this text, NULL only if no copy has an id
    * group_size: rows with this text, this one included
    * kept: true in one row of each group, which is one with keep_id
    * text_sha256: of the text with single spaces

    (they replace columns of these names). A NULL text counts as empty; a text of white space
    alone is a single space, which is not the same as empty.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _UNEVEN_SPACE, " ")
    names, seed = _name_blocks(docs.select(F.explode(_blocks(text, block_bytes)).alias("block")))
    added = ("keep_id", "group_size", "kept", "text_sha256")
    others = [c for c in docs.columns if c not in ("text", *added)]
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
            F.sha2(text, 256).alias("text_sha256"),
            F.transform(_blocks(text, block_bytes), lambda block: _place(block, seed)).alias("places"),
        ),
        "texts-in-blocks",
    )
    most_parts = rows.agg(F.max(F.size("places"))).first()[0] or 0
    parts = rows.select("number", F.size("places").alias("parts"), F.posexplode("places").alias("at", "place"))
    parts = cut_lineage(parts.join(names, "place").select("number", "at", "parts", "name"), "named-blocks")

    identity = ["level", "name"]
    texts = cut_lineage(_name_texts(parts, most_parts).join(rows.drop("places"), "number"), "named-texts")
    groups = texts.groupBy(*identity).agg(
        F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id").alias("doc_id"), "number")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return texts.join(groups, identity).select(
        *[F.col(f"row.`{c}`") for c in others],
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("first.number")).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
