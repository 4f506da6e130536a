"""Full refresh of the stored warehouse from a raw feed.

Steps: clean and store the staging table once; build the five dimensions and the
fact from the stored staging rows; audit keys, foreign keys and required columns
while everything is still in the checkpoint folder; only then write the six star
tables; compute the five reports from them; publish everything at once. Until then,
readers see the tables of the last finished run, so one that is stopped or fails its
audit changes nothing. Keys are deterministic, so a rerun on the same input writes
identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.operators.audits import PROFILE, null_violations, profile_columns
from corral.operators.keys import bit_of
from corral.plans import reports
from corral.plans.cleaning import clean_outcomes
from corral.plans.warehouse import (
    FACT_REQUIRED,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Warehouse,
    dim_animal,
    fact_rows,
    keyed_dimensions,
    number_facts,
    read_warehouse,
)
from corral.session import cut_lineage, intermediate_tables, run_together
from corral.sources.feed import read_outcome_files
from corral.sources.schemas import declared_types
from corral.sources.versions import Run, VersionedTables

# Natural and surrogate keys each star table must hold unique (and, for surrogate keys, non-NULL).
NATURAL_KEYS = {
    "dim_animal": ["animal_id"],
    "dim_outcome_type": ["outcome_type", "outcome_subtype"],
    "dim_outcome_date": ["outcome_date"],
    "dim_rp_status": ["rp_status", "sex"],
    "dim_age_at_outcome": ["animal_type", "age_years"],
}
SURROGATE_KEYS = {
    "dim_outcome_type": "outcome_type_id",
    "dim_outcome_date": "outcome_date_id",
    "dim_rp_status": "rp_status_id",
    "dim_age_at_outcome": "age_id",
    "fct_outcome": "outcome_id",
}
FACT_FOREIGN_KEYS = {
    "dim_outcome_date": "outcome_date_id",
    "dim_outcome_type": "outcome_type_id",
    "dim_age_at_outcome": "age_id",
    "dim_rp_status": "rp_status_id",
}
FIVE_REPORTS = {
    "animals_by_type": reports.animals_by_type,
    "repeat_animals": reports.repeat_animals,
    "top_months": reports.top_months,
    "adopted_cats_by_age": reports.adopted_cats_by_age,
    "cumulative_outcomes": reports.cumulative_outcomes,
}


class AuditFailure(RuntimeError):
    """Raised when a star table breaks a key rule; the last published tables stay as they are."""


def _key_profile(df: DataFrame, natural: list[str] | None, surrogate: str | None) -> DataFrame:
    """One row of key statistics for a table: rows, distinct keys, NULL keys, key range."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if natural:
        aggs.append(F.count_distinct(F.struct(*natural)).alias("natural_distinct"))
        if natural != ["animal_type", "age_years"]:  # NULL type or age is a value of that dimension
            aggs.append(F.sum(F.greatest(*[F.col(k).isNull().cast("int") for k in natural], F.lit(0))).alias("natural_nulls"))
    if surrogate:
        aggs += [
            F.count_distinct(surrogate).alias("key_distinct"),
            F.sum(F.col(surrogate).isNull().cast("int")).alias("key_nulls"),
            F.min(surrogate).alias("key_min"),
            F.max(surrogate).alias("key_max"),
        ]
    return df.agg(*aggs)


def _number_profile(df: DataFrame, surrogate: str) -> DataFrame:
    """``_key_profile`` of a table with one key for each row: 64 neighbouring numbers are shuffled as one row of bits."""
    key = F.col(surrogate)
    groups = df.groupBy(F.shiftright(key, 6)).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(bit_of(key)).alias("bits"),
        F.min(key).alias("first"), F.max(key).alias("last"),
    )
    return groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("key_distinct"),
        F.sum(F.when(F.col("first").isNull(), F.col("rows"))).alias("key_nulls"),
        F.min("first").alias("key_min"),
        F.max("last").alias("key_max"),
    )


def audit_star(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Violation counts per rule over materialized star tables.

    Every table is profiled by one aggregate. Surrogate keys must be exactly
    1..n without NULLs or repeats; given that, a fact's foreign key is valid
    exactly when it lies in its dimension's range, so no join is needed.
    """

    def profile(name: str) -> DataFrame:
        if name == "fct_outcome":
            return _number_profile(tables[name], SURROGATE_KEYS[name])
        return _key_profile(tables[name], NATURAL_KEYS.get(name), SURROGATE_KEYS.get(name))

    profiles = run_together([(lambda n=name: profile(n).first().asDict()) for name in STAR_TABLES])
    prof = dict(zip(STAR_TABLES, profiles))
    found: dict[str, int] = {}
    for name, p in prof.items():
        if "natural_distinct" in p:
            found[f"{name}.natural_key_repeats"] = p["rows"] - p["natural_distinct"]
            found[f"{name}.natural_key_nulls"] = p.get("natural_nulls") or 0
        if "key_distinct" in p:
            dense = p["rows"] == 0 or (p["key_min"] == 1 and p["key_max"] == p["rows"])
            found[f"{name}.{SURROGATE_KEYS[name]}_repeats"] = p["rows"] - p["key_distinct"]
            found[f"{name}.{SURROGATE_KEYS[name]}_nulls"] = p["key_nulls"] or 0
            found[f"{name}.{SURROGATE_KEYS[name]}_not_dense"] = 0 if dense else 1
    fct = tables["fct_outcome"]
    bounds = fct.agg(
        F.sum(F.col("animal_id").isNull().cast("int")).alias("animal_id"),
        *[
            F.sum((F.col(k).isNull() | (F.col(k) < 1) | (F.col(k) > F.lit(prof[d]["rows"]))).cast("int")).alias(k)
            for d, k in FACT_FOREIGN_KEYS.items()
        ],
    ).first().asDict()
    for k, v in bounds.items():
        found[f"fct_outcome.{k}_unmatched"] = v or 0
    return found


def refresh_warehouse(feed: DataFrame, location: str) -> DataFrame:
    """Rebuild all seven tables under ``location``; returns (table_name, row_count) per table."""
    with intermediate_tables(feed.sparkSession), VersionedTables(feed.sparkSession, location).start_run() as run:
        write_star(clean_outcomes(feed), run)
    return table_counts(feed.sparkSession, location)


def write_star(outcomes: DataFrame, run: Run) -> None:
    """Write the seven tables and the five reports of clean outcomes, audited, as part of a run."""
    staged = run.write("outcomes", outcomes)
    keyed, animals = run_together([
        lambda: keyed_dimensions(staged),
        lambda: cut_lineage(dim_animal(staged), "animals"),
    ])
    star = {"dim_animal": animals, **keyed, "fct_outcome": number_facts(fact_rows(staged, keyed))}
    problems = {k: v for k, v in audit_star(star).items() if v}
    if problems:
        raise AuditFailure(f"star tables not written, audit failures: {problems}")

    written = run_together([(lambda n=name: run.write(n, star[n])) for name in STAR_TABLES])
    write_reports(Warehouse(staged, stored=dict(zip(STAR_TABLES, written))), run)


def write_reports(wh: Warehouse, run: Run) -> None:
    staged = wh.outcomes
    outside = null_violations(staged, FACT_REQUIRED).agg(F.count(F.lit(1)).alias("staged_rows_outside_fact"))
    outputs = {**{n: report(wh) for n, report in FIVE_REPORTS.items()}, "staged_rows_outside_fact": outside}
    run_together([(lambda n=name, df=df: run.write(n, df)) for name, df in outputs.items()])


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """(table_name, row_count) for the seven stored tables, counted by Spark."""
    tables = read_warehouse(spark, location).tables()
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Declared type, rows, NULLs and distinct values of every column of the stored tables."""
    parts = []
    for table, df in read_warehouse(spark, location).tables().items():
        types = F.create_map(*[F.lit(x) for pair in declared_types(table).items() for x in pair])
        parts.append(profile_columns(df).select(F.lit(table).alias("table_name"), "column_name", types[F.col("column_name")].alias("column_type"), *PROFILE))
    return reduce(DataFrame.unionByName, parts)


def load_warehouse_from_files(spark: SparkSession, files: str, location: str) -> DataFrame:
    """Fill the seven tables at ``location`` from the delivered outcome files below ``files``, and profile them."""
    refresh_warehouse(read_outcome_files(spark, files), location)
    return profile_warehouse(spark, location)


def _counts_sql() -> str:
    from corral.plans.warehouse import WAREHOUSE_SQL_CTES

    names = {"outcomes": "clean_rows"}
    parts = "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {names.get(n, n)}" for n in WAREHOUSE_TABLES
    )
    return f"WITH {WAREHOUSE_SQL_CTES}\n{parts}"


# Row counts of the seven warehouse tables, in DuckDB SQL.
REFRESH_WAREHOUSE_SQL = _counts_sql()
