"""Keeping one whole row per key in a stated preference order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pref:
    """One preference: prefer smaller (ascending) or larger values; NULLs always last.

    ``preference_struct`` supports descending order for date columns only.
    """

    column: str
    descending: bool = False


def first_per_key(
    df: DataFrame, keys: Sequence[str], prefs: Sequence[Pref], payload: Sequence[str]
) -> DataFrame:
    """One row per key: the row that is first by ``prefs`` (NULLs last), ``payload`` taken whole.

    Written as ``row_number() = 1`` over the key. Spark plans this with a partial
    group limit before the shuffle: every input partition keeps only its best row
    per key, so a key that holds a large share of all rows sends one row per
    partition across the network instead of all of them into one task.
    """
    order = [F.col(p.column).desc_nulls_last() if p.descending else F.col(p.column).asc_nulls_last() for p in prefs]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*keys, *payload)
    )


def preference_struct(prefs: Sequence[Pref], payload: Sequence[str] = ()) -> Column:
    """A struct whose minimum, over a group's rows, is the row first by ``prefs`` (NULLs last).

    Each preference becomes (is NULL, value), with dates negated for descending
    order, followed by the ``payload`` columns. ``min`` of it is an aggregate Spark
    reduces on the map side, so it also works inside streaming aggregations and
    keeps a key that holds many rows from gathering in one task.
    """
    fields: list[Column] = []
    for i, p in enumerate(prefs):
        c = F.col(p.column)
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append((-F.unix_date(c) if p.descending else c).alias(f"_v{i}"))
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)
