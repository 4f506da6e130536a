"""Declared column types of the stored tables; every write and read of them goes through here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANIMAL = "animal_id string, name string, birth_date date, animal_type string, breed string, color string"

TABLE_TYPES: dict[str, str] = {
    "outcomes": "animal_id string, name string, outcome_date date, birth_date date, outcome_type string, outcome_subtype string, "
    "animal_type string, sex string, age_years bigint, rp_status string, breed string, color string",
    "dim_animal": _ANIMAL,
    "dim_outcome_type": "outcome_type_id bigint, outcome_type string, outcome_subtype string",
    "dim_outcome_date": "outcome_date_id bigint, outcome_date date, outcome_day int, outcome_month string, outcome_year int, "
    "outcome_weekday string",
    "dim_rp_status": "rp_status_id bigint, rp_status string, sex string",
    "dim_age_at_outcome": "age_id bigint, animal_type string, age_years bigint, age_category string",
    "fct_outcome": "outcome_id bigint, animal_id string, outcome_date_id bigint, outcome_type_id bigint, age_id bigint, rp_status_id bigint",
    "animal_registry": f"{_ANIMAL}, updated_at timestamp_ntz",
}


def declared_types(table: str) -> dict[str, str]:
    """Column names and types of a table, in order."""
    return dict(column.split(" ") for column in TABLE_TYPES[table].split(", "))


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns and types of ``table``."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in declared_types(table).items()])
