"""Integrity audits that return the offending rows (empty when the table is sound)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.where((F.col("row_count") > 1) | any_null)


def foreign_key_violations(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL child key values with no parent row, with their child row counts."""
    present = child
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of rows where it is NULL (0 if none)."""
    sums = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in columns)
    return sums.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)")


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of the required columns."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


PROFILE: tuple[str, ...] = ("row_count", "null_count", "distinct_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column, listed also for a table without rows.

    Each column is counted on its own, so a task holds the distinct values of one column at a
    time, and stored tables are read one column at a time too.
    """

    def profile(column: str) -> DataFrame:
        values = df.select(F.col(column).cast("string").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return values.agg(
            total("n").alias("row_count"),
            total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(column).alias("column_name"), *PROFILE)

    return reduce(DataFrame.unionByName, map(profile, df.columns))
