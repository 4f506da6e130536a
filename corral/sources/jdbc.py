"""Replacing a table in an external relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def replace_table_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000
) -> None:
    """Drop and recreate ``table`` at ``url`` and insert every row of ``df``.

    Connection details and credentials come from the caller. Column types are
    Spark's defaults for the target dialect, which keep NULL strings as NULL.
    Each partition inserts in batches over its own connection.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties))
    )


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties))


def replace_outcomes_in_database(
    clean: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    """Store cleaned outcomes in the database table and return the table read back."""
    replace_table_jdbc(clean, url, table, properties)
    return read_table_jdbc(clean.sparkSession, url, table, properties)
