"""Column selection, replacement, dropping and filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col(f"`{name.replace('`', '``')}`")


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail, naming the columns, when any required column is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns in schema order (booleans are not numeric)."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns in place and append new ones, in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop`` a missing name is an error."""
    names = list(names)
    require_columns(df, names, "drop_columns")
    return df.drop(*names)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs per column with a constant."""
    require_columns(df, values.keys(), "fill_nulls")
    return df.fillna(dict(values))
