"""Joins on keys of which one may hold most of the rows, or of which few have a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.operators.keys import bit_of

_MARK_GROUPS = 1 << 20  # of 64 marks each


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which has one row for each ``key``, whatever the keys' shares.

    Keys that may hold more than an even share of a shuffle partition are found in one pass.
    There are at most as many as partitions, so their lookup rows are sent to every task and
    their rows stay where they are; all other rows are shuffled by the key. ``rows`` is read
    three times, so pass stored rows or a cheap plan.
    """
    partitions = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = rows.where(F.col(key).isNotNull()).select(key).freqItems([key], support=max(1 / partitions, 1e-4)).first()
    hot = F.col(key).isin(*(found[0] or ())) if found and found[0] else F.lit(False)
    usual = rows.where(~hot).join(lookup, key)
    return usual.unionByName(rows.where(hot).join(F.broadcast(lookup.where(hot)), key))


def split_by_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose keys may be in ``lookup``, and those whose keys surely are not.

    Only the first part needs a join, so where few keys have a match most rows are never shuffled.
    Each key of the lookup marks one of 67 million places by its hash. The marks are sent to
    every task, at most 1,048,576 rows however large the lookup is. A larger one only moves more rows
    without a match to the first part. Both tables are read twice or more, so pass stored rows.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(_MARK_GROUPS * 64))
    group = F.shiftright(place, 6)
    marks = lookup.groupBy(group.alias("_group")).agg(F.bit_or(bit_of(place)).alias("_marks"))
    marked = rows.join(F.broadcast(marks), group == F.col("_group"), "left")
    found = F.coalesce(F.col("_marks").bitwiseAND(bit_of(place)) != 0, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
