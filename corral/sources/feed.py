"""The raw outcome feed as delivered, and its staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.functions.tokens import null_tokens, sql_null_token_value
from corral.operators.columns import require_columns
from corral.sources.delimited import read_csv_by_header

# The twelve business columns every delivered feed line must carry, in order.
FEED_COLUMNS: tuple[str, ...] = (
    "animal_id", "name", "date_time", "month_year", "birth_date", "outcome_type",
    "outcome_subtype", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
)
# Their names in the header of a delivered file.
FILE_HEADERS: dict[str, str] = {
    "Animal ID": "animal_id", "Name": "name", "DateTime": "date_time", "MonthYear": "month_year", "Date of Birth": "birth_date",
    "Outcome Type": "outcome_type", "Outcome Subtype": "outcome_subtype", "Animal Type": "animal_type",
    "Sex upon Outcome": "sex_upon_outcome", "Age upon Outcome": "age_upon_outcome", "Breed": "breed", "Color": "color",
}
# Delivery bookkeeping carried next to the business columns.
DELIVERY_COLUMNS: tuple[str, ...] = ("batch_id", "received_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ingest_outcome_feed(feed: DataFrame) -> DataFrame:
    """Typed text staging of delivered lines.

    Checks the twelve required columns (naming any that is absent), turns exact
    missing-value tokens into NULL in them, keeps every other value byte for byte,
    copies the delivery columns and ignores extra columns.
    """
    require_columns(feed, FEED_COLUMNS, "outcome feed")
    extra = [c for c in DELIVERY_COLUMNS if c in feed.columns]
    return feed.select(
        *[null_tokens(F.col(c).cast("string")).alias(c) for c in FEED_COLUMNS],
        *[F.col(c) for c in extra],
    )


def read_outcome_files(spark: SparkSession, location: str) -> DataFrame:
    """The lines of all comma-separated outcome files below ``location``, whatever the order of their columns."""
    return read_csv_by_header(spark, location, FILE_HEADERS)


def stage_outcome_feed(feed: DataFrame, location: str) -> DataFrame:
    """Replace the staging table at ``location`` with the ingested feed and return it re-read."""
    staged = ingest_outcome_feed(feed)
    staged.write.mode("overwrite").parquet(location)
    return feed.sparkSession.read.parquet(location)


def _ingest_sql() -> str:
    cols = ", ".join(f"{sql_null_token_value(c)} AS {c}" for c in FEED_COLUMNS)
    return f"SELECT {cols}, batch_id, received_at FROM outcome_feed"


# The staged feed in DuckDB SQL: exact missing tokens as NULL, delivery columns copied.
INGEST_OUTCOME_FEED_SQL = _ingest_sql()
