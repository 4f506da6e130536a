"""Standardizing specimen measurements, typed or read from an untyped sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from corral.functions.tokens import MISSING_TOKENS, null_tokens, sql_null_token_value
from corral.operators.columns import named
from corral.operators.stats import column_moments, standardize, standardize_within
from corral.sources.delimited import read_csv, write_csv

# Shapes of text values that decide a column's type, tried in this order.
INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
BOOLEAN_TEXT = ("True", "False", "TRUE", "FALSE", "true", "false")


def specimen_moments(measures: DataFrame) -> DataFrame:
    return column_moments(measures)


def standardize_measures(measures: DataFrame) -> DataFrame:
    return standardize(measures)


def standardize_within_species(measures: DataFrame) -> DataFrame:
    z = standardize_within(measures, "species", ["mass_g", "body_temp_c"])
    return z.select("specimen_id", "species", F.col("mass_g_z").alias("mass_z"), F.col("body_temp_c_z").alias("body_temp_z"))


def sheet_values(sheet: DataFrame) -> DataFrame:
    """Every column as text with exact missing tokens turned into NULL."""
    return sheet.select(*[null_tokens(named(c).cast("string"), MISSING_TOKENS).alias(c) for c in sheet.columns])


def infer_column_types(sheet: DataFrame) -> DataFrame:
    """One row per column, in sheet order: the type its non-NULL values support.

    bigint if all are integers, else double if all are decimals, else boolean if all
    are true/false spellings, else string; a column with no value is double. One
    aggregate pass computes the four counts for every column.
    """
    values = sheet_values(sheet)
    aggs = []
    for c in values.columns:
        x = named(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.sum(x.rlike(INTEGER_TEXT).cast("long")).alias(f"{c}__int"),
            F.sum(x.rlike(DECIMAL_TEXT).cast("long")).alias(f"{c}__dec"),
            F.sum(x.isin(*BOOLEAN_TEXT).cast("long")).alias(f"{c}__bool"),
        ]
    row = values.agg(*aggs)
    kinds = {"n": "n", "int": "ints", "dec": "decs", "bool": "bools"}
    listed = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), *[F.coalesce(named(f"{c}__{k}"), F.lit(0)).alias(name) for k, name in kinds.items()])
        for i, c in enumerate(values.columns, 1)
    ]
    long = row.select(F.inline(F.array(*listed)))
    kind = (
        F.when(F.col("n") == 0, "double")
        .when(F.col("ints") == F.col("n"), "bigint")
        .when(F.col("decs") == F.col("n"), "double")
        .when(F.col("bools") == F.col("n"), "boolean")
        .otherwise("string")
    )
    return long.select(
        "column_name", F.col("position").cast("int"), kind.alias("inferred_type"), F.col("n").alias("non_null_count")
    )


def typed_sheet(sheet: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each text column of the sheet to its inferred type (booleans by spelling)."""
    values = sheet_values(sheet)
    out = []
    for c in values.columns:
        t = types[c]
        x = named(c)
        if t in ("bigint", "double"):
            out.append(x.cast("double").alias(c))
        elif t == "boolean":
            out.append(F.lower(x).cast("boolean").alias(c))
        else:
            out.append(x.alias(c))
    return values.select(*out)


def standardize_sheet(sheet: DataFrame) -> DataFrame:
    """Infer types, then replace every bigint or double column by its z-score in place."""
    types = {r["column_name"]: r["inferred_type"] for r in infer_column_types(sheet).collect()}
    typed = typed_sheet(sheet, types)
    numeric = [c for c in typed.columns if types[c] in ("bigint", "double")]
    return standardize(typed, numeric)


def output_schema(df: DataFrame) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields])


def standardize_specimen_sheet(spark: SparkSession, sheet: DataFrame, output_path: str) -> DataFrame:
    """Standardize an untyped sheet and replace the delimited folder at ``output_path``.

    Returns the written folder read back with the output schema.
    """
    result = standardize_sheet(sheet)
    write_csv(result, output_path)
    return read_csv(spark, output_path, schema=output_schema(result))


COLUMN_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM specimen_measures)"""
    for c in ("legs", "mass_g", "body_temp_c", "lifespan_years", "constant", "lone")
)

STANDARDIZE_MEASURES_SQL = "WITH " + ", ".join(
    f"""s_{c} AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM
  (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM specimen_measures))"""
    for c in ("legs", "mass_g", "body_temp_c", "lifespan_years", "constant", "lone")
) + """
SELECT specimen_id, species, """ + ", ".join(
    f"""CASE WHEN s_{c}.sd > 0 AND NOT isnan(CAST({c} AS DOUBLE)) THEN (CAST({c} AS DOUBLE) - s_{c}.m) / s_{c}.sd END AS {c}"""
    for c in ("legs", "mass_g", "body_temp_c", "lifespan_years", "constant", "lone")
) + """, nocturnal, habitat
FROM specimen_measures, """ + ", ".join(f"s_{c}" for c in ("legs", "mass_g", "body_temp_c", "lifespan_years", "constant", "lone"))

STANDARDIZE_WITHIN_SPECIES_SQL = """
WITH v AS (
  SELECT specimen_id, species,
         CASE WHEN isnan(mass_g) THEN NULL ELSE mass_g END AS m,
         CASE WHEN isnan(body_temp_c) THEN NULL ELSE body_temp_c END AS t
  FROM specimen_measures),
s AS (SELECT species, avg(m) AS mm, stddev_samp(m) AS ms, avg(t) AS tm, stddev_samp(t) AS ts FROM v GROUP BY species)
SELECT v.specimen_id, v.species,
       CASE WHEN s.ms > 0 THEN (v.m - s.mm) / s.ms END AS mass_z,
       CASE WHEN s.ts > 0 THEN (v.t - s.tm) / s.ts END AS body_temp_z
FROM v JOIN s ON v.species IS NOT DISTINCT FROM s.species"""

SHEET_COLUMNS: tuple[str, ...] = (
    "specimen_id", "species", "legs", "mass_g", "wingspan_cm", "lifespan_years", "constant", "lone",
    "nocturnal", "tag_code", "habitat", "collected_on", "notes",
)


def _sql_infer(c: str, i: int) -> str:
    v = sql_null_token_value(c)
    booleans = ", ".join(f"'{b}'" for b in BOOLEAN_TEXT)
    return f"""SELECT '{c}' AS column_name, {i} AS position,
  CASE WHEN count(v) = 0 THEN 'double'
       WHEN count(v) FILTER (WHERE regexp_full_match(v, '{INTEGER_TEXT}')) = count(v) THEN 'bigint'
       WHEN count(v) FILTER (WHERE regexp_full_match(v, '{DECIMAL_TEXT}')) = count(v) THEN 'double'
       WHEN count(v) FILTER (WHERE v IN ({booleans})) = count(v) THEN 'boolean'
       ELSE 'string' END AS inferred_type,
  count(v) AS non_null_count
FROM (SELECT {v} AS v FROM specimen_sheet)"""


INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(_sql_infer(c, i + 1) for i, c in enumerate(SHEET_COLUMNS))


# The standardized sheet for the specimen table's own column types (numeric: legs through lone;
# boolean: nocturnal; the rest text), in DuckDB SQL.
_SHEET_NUMERIC = ("legs", "mass_g", "wingspan_cm", "lifespan_years", "constant", "lone")


def _standardized_sheet_sql() -> str:
    values = ", ".join(
        f"TRY_CAST({sql_null_token_value(c)} AS DOUBLE) AS {c}" if c in _SHEET_NUMERIC
        else f"CAST(lower({sql_null_token_value(c)}) AS BOOLEAN) AS {c}" if c == "nocturnal"
        else f"{sql_null_token_value(c)} AS {c}"
        for c in SHEET_COLUMNS
    )
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _SHEET_NUMERIC)
    out = ", ".join(
        f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS {c}" if c in _SHEET_NUMERIC else c
        for c in SHEET_COLUMNS
    )
    return f"WITH v AS (SELECT {values} FROM specimen_sheet), s AS (SELECT {stats} FROM v)\nSELECT {out} FROM v, s"


STANDARDIZE_SPECIMEN_SHEET_SQL = _standardized_sheet_sql()
