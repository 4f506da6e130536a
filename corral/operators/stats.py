"""Column moments and z-scores.

Statistics are taken over non-NULL, non-NaN values. A column with a zero
deviation or fewer than two values standardizes to NULL everywhere; NaN inputs
come out as NULL, never NaN.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from corral.operators.columns import named, numeric_columns
from corral.session import cut_lineage


def clean_number(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL."""
    c = named(name).cast("double")
    t = df.schema[name].dataType
    if isinstance(t, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def moments_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``<col>__n``, ``<col>__mean``, ``<col>__sd`` for every column, in one pass."""
    aggs = []
    for c in columns:
        x = clean_number(df, c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    return df.agg(*aggs)


def column_moments(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: value_count, mean, sample standard deviation."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    row = moments_row(df, cols)
    listed = [
        F.struct(F.lit(c).alias("column_name"), *[named(f"{c}__{of}").alias(name) for of, name in (("n", "value_count"), ("mean", "mean"), ("sd", "stddev"))])
        for c in cols
    ]
    return row.select(F.inline(F.array(*listed)))


def apply_columns(
    df: DataFrame,
    columns: Sequence[str],
    stats: dict[str, dict[str, float | None]],
    fn: Callable[[Column, dict[str, float | None]], Column],
) -> DataFrame:
    """Replace each listed column in place by ``fn(column, its statistics)``."""
    return df.withColumns({c: fn(clean_number(df, c), stats[c]) for c in columns})


def zscore(x: Column, s: dict[str, float | None]) -> Column:
    mean, sd = s["mean"], s["sd"]
    if mean is None or sd is None or not 0 < sd < math.inf:
        return F.lit(None).cast("double")
    return ((x - F.lit(mean)) / F.lit(sd)).cast("double")


def standardize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace every numeric column (or the listed ones) by its z-score; order kept.

    The moments are one aggregate row with three numbers per column; it is read on
    the driver and the scores are then a single narrow projection.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df
    row = moments_row(df, cols).first().asDict()
    stats = {c: {"mean": row[f"{c}__mean"], "sd": row[f"{c}__sd"]} for c in cols}
    return apply_columns(df, cols, stats, zscore)


def standardize_within(df: DataFrame, group: str, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Z-scores of ``columns`` within each ``group`` value (NULL is its own group).

    Group statistics are aggregated, stored and joined back with a null-safe key,
    so a large group is never gathered into one task.
    """
    aggs = []
    for c in columns:
        x = clean_number(df, c)
        aggs += [F.avg(x).alias(f"_m_{c}"), F.stddev_samp(x).alias(f"_s_{c}")]
    stats = cut_lineage(df.groupBy(F.col(group).alias("_g")).agg(*aggs), "group-statistics")
    joined = df.join(stats, df[group].eqNullSafe(stats["_g"]), "left")
    out = {}
    for c in columns:
        x, m, s = clean_number(df, c), F.col(f"_m_{c}"), F.col(f"_s_{c}")
        out[f"{c}{suffix}"] = F.when((s > 0) & (s < math.inf), (x - m) / s)  # NaN counts as larger than infinity
    return joined.withColumns(out).drop("_g", *[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])
