"""Incremental warehouse loads: only delivery files not yet loaded, keys kept stable.

Storage layout under ``location`` (all parquet):

* ``loaded_batches``  batch ids with the run that loaded them; a run's rows here
  are its commit record, written last
* ``outcomes``, ``fct_outcome`` and the four keyed dimensions: append-only, one
  ``attempt=<id>`` partition per run
* ``dim_animal``: one complete snapshot per run (``attempt=<id>``), because an
  animal's surviving row can change when newer lines arrive; it carries the
  survivor's outcome date so the next run can merge without rereading history

Every attempt at a run writes partitions of its own, and the log names the attempt
that finished. What a stopped attempt has left is never read, whatever the next one
loads, so no batch is lost or loaded twice. Keys already given never
change: new dimension rows and facts are numbered after the current maximum.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.operators.dedup import first_per_key
from corral.operators.keys import number_rows
from corral.plans.cleaning import clean_outcomes
from corral.plans.warehouse import (
    DIMENSION_KEYS,
    FACT_ORDER,
    SURVIVOR_PREFS,
    WAREHOUSE_TABLES,
    Warehouse,
    dimension_table,
    fact_rows,
    natural_keys,
    number_keys,
)
from corral.session import cut_lineage, file_system, intermediate_tables, run_together, table_path
from corral.sources.schemas import TABLE_TYPES

LOG = "loaded_batches"
ANIMAL_COLUMNS = ["animal_id", "name", "birth_date", "animal_type", "breed", "color"]


TABLE_SCHEMAS = TABLE_TYPES | {"dim_animal": TABLE_TYPES["dim_animal"] + ", survivor_outcome_date date"}


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def _write_attempt(df: DataFrame, location: str, name: str, attempt: str) -> None:
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(table_path(location, name))


def committed_runs(spark: SparkSession, location: str) -> DataFrame:
    """The log: batch_id, run, attempt."""
    path, schema = table_path(location, LOG), "batch_id long, run int, attempt string"
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _last_run(spark: SparkSession, location: str) -> int:
    last = committed_runs(spark, location).agg(F.max("run")).first()[0]
    return int(last) if last is not None else 0


def _committed(spark: SparkSession, location: str, name: str, run: int | None = None) -> DataFrame:
    """The table's rows of all committed runs or of one, with its declared columns; empty before the first run."""
    path, schema = table_path(location, name), TABLE_SCHEMAS[name]
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    attempts = committed_runs(spark, location).where(F.lit(run is None) | (F.col("run") == run)).select("attempt").distinct()
    return spark.read.schema(f"{schema}, attempt string").parquet(path).join(attempts, "attempt", "left_semi").drop("attempt")


def read_incremental_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The committed state of an incrementally loaded warehouse."""
    last = _last_run(spark, location)
    t = {n: _committed(spark, location, n) for n in WAREHOUSE_TABLES if n != "dim_animal"}
    t["dim_animal"] = _committed(spark, location, "dim_animal", last).select(*ANIMAL_COLUMNS)
    return Warehouse(t["outcomes"], stored=t)


def _extend_dimensions(existing: dict[str, DataFrame], incoming: DataFrame) -> dict[str, DataFrame]:
    """Rows for natural keys that the dimensions lack, numbered after their highest keys in natural-key order."""
    keys = natural_keys(incoming)
    for dimension, (_, natural) in DIMENSION_KEYS.items():
        # Natural keys may hold NULL values (age dimension), so match them null-safely.
        known = existing[dimension].select(*[F.col(c).alias(f"known_{c}") for c in natural])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in natural], F.col("dimension") == dimension)
        keys = keys.join(known, same, "left_anti")
    keys, added = number_keys(keys), {}
    for dimension, (key, _) in DIMENSION_KEYS.items():
        highest = existing[dimension].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        added[dimension] = dimension_table(keys.withColumn("id", F.col("id") + highest), dimension)
    return added


def load_new_batches(feed: DataFrame, location: str) -> int:
    """Load the feed's batch ids that no committed run has loaded; returns the run number (0 if none)."""
    with intermediate_tables(feed.sparkSession):
        return _load_new_batches(feed, location)


def _load_new_batches(feed: DataFrame, location: str) -> int:
    spark = feed.sparkSession
    last = _last_run(spark, location)
    loaded = committed_runs(spark, location).select("batch_id")
    new_ids = cut_lineage(feed.select("batch_id").distinct().join(loaded, "batch_id", "left_anti"))
    if new_ids.isEmpty():
        return 0
    run, attempt = last + 1, uuid.uuid4().hex
    _write_attempt(clean_outcomes(feed.join(new_ids, "batch_id", "left_semi")), location, "outcomes", attempt)
    fresh = spark.read.schema(TABLE_SCHEMAS["outcomes"]).parquet(f"{table_path(location, 'outcomes')}/attempt={attempt}")

    # The animals depend on no key, so they are written while the dimensions and facts are.
    run_together([lambda: _write_animals(fresh, location, last, attempt), lambda: _write_keyed(fresh, location, attempt)])

    # Commit: recording the batch ids makes everything written for this run visible. They go into
    # one file, which appears as a whole, so that a stop never commits only some of them.
    _write_attempt(new_ids.withColumn("run", F.lit(run)).coalesce(1), location, LOG, attempt)
    return run


def _write_keyed(fresh: DataFrame, location: str, attempt: str) -> None:
    """Add the dimension rows that the fresh outcomes need, and their facts."""
    spark = fresh.sparkSession

    existing = {name: _committed(spark, location, name) for name in DIMENSION_KEYS}
    dims = {}
    for name, added in _extend_dimensions(existing, fresh).items():
        _write_attempt(added, location, name, attempt)
        dims[name] = existing[name].unionByName(added)

    new_facts = fact_rows(fresh, dims)
    existing_facts = _committed(spark, location, "fct_outcome")
    start = existing_facts.agg(F.coalesce(F.max("outcome_id"), F.lit(0))).first()[0] if existing_facts is not None else 0
    numbered = number_rows(new_facts, "outcome_id", FACT_ORDER).withColumn(
        "outcome_id", F.col("outcome_id") + F.lit(start)
    )
    _write_attempt(numbered, location, "fct_outcome", attempt)


def _write_animals(fresh: DataFrame, location: str, last: int, attempt: str) -> None:
    """Write all animals anew: the survivors of the last run and of the fresh outcomes."""
    previous = None
    if last:
        previous = _committed(fresh.sparkSession, location, "dim_animal", last)
    candidates = fresh.where(F.col("animal_id").isNotNull()).select(*ANIMAL_COLUMNS, "outcome_date")
    if previous is not None:
        candidates = candidates.unionByName(
            previous.select(*ANIMAL_COLUMNS, F.col("survivor_outcome_date").alias("outcome_date"))
        )
    survivors = first_per_key(candidates, ["animal_id"], SURVIVOR_PREFS, ANIMAL_COLUMNS[1:] + ["outcome_date"])
    _write_attempt(survivors.withColumnRenamed("outcome_date", "survivor_outcome_date"), location, "dim_animal", attempt)


def incremental_table_counts(spark: SparkSession, location: str) -> DataFrame:
    wh = read_incremental_warehouse(spark, location)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in wh.tables().items()
    ]
    return reduce(DataFrame.unionByName, parts)
