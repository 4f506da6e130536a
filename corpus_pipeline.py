"""From raw documents to token ids: each stage works on what the one before has kept.

Quality rules drop poor documents, line dedup shortens the rest, one document of each group
of near duplicates stays, documents with benchmark passages go, and what is left is encoded.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm import byte_pairs, decontaminate, lines, near_duplicates, quality
from corral.session import cut_lineage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with shorter texts; n_chars, where there is such a column, follows the text."""
    shorter = lines.remove_repeated_lines(docs).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else shorter


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text decoded from them.

    The ids are stored before they are decoded. Otherwise each core would run a Python worker for
    either step at the same time, and executors keep such workers, with their memory, for later stages.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return byte_pairs.decode(cut_lineage(byte_pairs.encode(docs, tokenizer), "encoded-documents"), tokenizer)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
