"""Taking delivery files back out of a stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.operators.keys import row_fingerprint
from corral.plans.cleaning import clean_outcomes
from corral.plans.feed_quality import RECONCILE_FEED_BATCHES_SQL
from corral.plans.refresh import SURROGATE_KEYS, write_reports
from corral.plans.warehouse import (
    DIMENSION_KEYS,
    FACT_ORDER,
    STAR_TABLES,
    WAREHOUSE_SQL_CTES,
    WAREHOUSE_TABLES,
    Warehouse,
    dim_animal,
    fact_rows,
    natural_keys,
    read_warehouse,
)
from corral.session import cut_lineage, intermediate_tables
from corral.sources.versions import VersionedTables


def withdraw_feed_files(feed: DataFrame, withdrawn: DataFrame, location: str) -> DataFrame:
    """Rebuild the warehouse at ``location`` as if the files in ``withdrawn`` (batch_id) had not arrived.

    ``feed`` is what the warehouse was loaded from. Rows that stay keep their surrogate keys, so
    keys may have gaps afterwards; of facts that are equal, those with the smallest keys stay. An
    animal whose surviving row goes falls back to the best of its remaining lines. The tables and
    the list ``withdrawn_files`` are published together. Returns per table how many rows it held
    before and after, and how many went and came.
    """
    spark = feed.sparkSession
    before = read_warehouse(spark, location).tables()
    store = VersionedTables(spark, location)
    with intermediate_tables(spark), store.start_run() as run:
        files = withdrawn.select("batch_id").distinct()
        if "withdrawn_files" in store.folders():
            files = files.union(store.read("withdrawn_files")).distinct()
        files = run.write("withdrawn_files", files)
        outcomes = run.write("outcomes", clean_outcomes(feed.join(files, "batch_id", "left_anti")))
        after = {"dim_animal": run.write("dim_animal", dim_animal(outcomes))}
        left = cut_lineage(natural_keys(outcomes), "remaining-keys")
        for dimension, (_, natural) in DIMENSION_KEYS.items():
            keys = left.where(F.col("dimension") == dimension).select(*[F.col(c).alias(f"left_{c}") for c in natural])
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"left_{c}")) for c in natural])
            after[dimension] = run.write(dimension, before[dimension].join(keys, same, "left_semi"))
        after["fct_outcome"] = run.write("fct_outcome", _remaining_facts(before["fct_outcome"], fact_rows(outcomes, after)))
        write_reports(Warehouse(outcomes, stored={name: after[name] for name in STAR_TABLES}), run)
        after["outcomes"] = outcomes
    return reduce(DataFrame.unionByName, [_changes(name, before[name], after[name]) for name in WAREHOUSE_TABLES])


def _remaining_facts(facts: DataFrame, remaining: DataFrame) -> DataFrame:
    """As many of each group of equal facts as ``remaining`` has."""
    counts = remaining.groupBy(*FACT_ORDER).agg(F.count(F.lit(1)).alias("staying"))
    place = F.row_number().over(Window.partitionBy(*FACT_ORDER).orderBy("outcome_id"))
    return facts.withColumn("place", place).join(counts, list(FACT_ORDER)).where("place <= staying").select(*facts.columns)


def _changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of two states of a table and of their differences, repeated rows counted, own keys ignored."""
    values = [c for c in before.columns if c != SURROGATE_KEYS.get(table)]
    count = lambda old, new: [F.lit(old).cast("long").alias("old"), F.lit(new).cast("long").alias("new")]
    row = row_fingerprint(values).alias("row")
    both = before.select(row, *count(1, 0)).unionAll(after.select(row, *count(0, 1)))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return both.groupBy("row").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).agg(
        total("old").alias("rows_before"),
        total("new").alias("rows_after"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"),
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
    ).select(F.lit(table).alias("table_name"), "*")


# --- The same in DuckDB SQL: both warehouses built from their own lines. -----------------------

_VALUES = {
    "outcomes": ("clean_rows", "*"),
    "dim_animal": ("dim_animal", "*"),
    **{d: (d, ", ".join(natural)) for d, (_, natural) in DIMENSION_KEYS.items()},
    "fct_outcome": ("complete_rows", "animal_id, outcome_date, outcome_type, outcome_subtype, animal_type, age_years, rp_status, sex"),
}


def _warehouse_sql(table: str, feed: str) -> str:
    source, columns = _VALUES[table]
    return f"(WITH {WAREHOUSE_SQL_CTES.replace('FROM outcome_feed', f'FROM {feed}')} SELECT {columns} FROM {source})"


def _changes_sql(table: str) -> str:
    old, new = _warehouse_sql(table, "outcome_feed"), _warehouse_sql(table, "kept_lines")
    count = lambda rows: f"(SELECT count(*) FROM ({rows}))"
    return (
        f"SELECT '{table}' AS table_name, {count(old)} AS rows_before, {count(new)} AS rows_after, "
        f"{count(f'{old} EXCEPT ALL {new}')} AS rows_removed, {count(f'{new} EXCEPT ALL {old}')} AS rows_added"
    )


WITHDRAW_FEED_FILES_SQL = f"""WITH kept_lines AS (
  SELECT * FROM outcome_feed WHERE batch_id NOT IN (
    SELECT batch_id FROM ({RECONCILE_FEED_BATCHES_SQL}) WHERE status = 'missing_manifest'))
""" + "\nUNION ALL\n".join(map(_changes_sql, WAREHOUSE_TABLES))
