"""Stored parquet tables with one folder for each value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_partitions(df: DataFrame, location: str, partition_column: str) -> None:
    """Overwrite only the ``partition_column`` values present in ``df``; other partitions stay.

    Uses Spark's dynamic partition overwrite for this write only. Rows are brought together by
    value first, a value with many rows in several tasks, so that tasks do not each write a
    small file for every value.
    """
    (
        df.hint("rebalance", partition_column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(location)
    )


def write_outcomes_by_year(clean: DataFrame, location: str) -> DataFrame:
    """Store clean outcomes partitioned by outcome year (NULL dates in their own partition)."""
    with_year = clean.withColumn("outcome_year", F.year("outcome_date"))
    replace_partitions(with_year, location, "outcome_year")
    back = clean.sparkSession.read.parquet(location)
    return back.select(*clean.columns, F.col("outcome_year").cast("int"))


def _by_year_sql() -> str:
    from corral.plans.cleaning import CLEAN_OUTCOMES_SQL

    return f"SELECT *, CAST(year(outcome_date) AS INTEGER) AS outcome_year FROM ({CLEAN_OUTCOMES_SQL})"


# Cleaned outcomes with their outcome year, as the partitioned table holds them, in DuckDB SQL.
WRITE_OUTCOMES_BY_YEAR_SQL = _by_year_sql()
