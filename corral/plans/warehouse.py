"""The outcome warehouse: five dimensions and one fact built from cleaned outcomes.

Surrogate keys are dense and repeatable for the same input: every small
dimension is numbered from 1 by its natural key (ascending, NULLs last, strings
in byte order); the fact is numbered by its five keys. Joins to the four keyed
dimensions use plain equality, so a clean row with a NULL join value (for example
an unknown animal type) stays in staging but has no fact row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.functions.dates import month_name_padded, weekday_name_padded
from corral.operators.dedup import Pref, first_per_key
from corral.operators.keys import number_rows
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES
from corral.session import cut_lineage
from corral.sources.schemas import as_declared
from corral.sources.versions import VersionedTables

STAR_TABLES: tuple[str, ...] = (
    "dim_animal", "dim_outcome_type", "dim_outcome_date", "dim_rp_status",
    "dim_age_at_outcome", "fct_outcome",
)
WAREHOUSE_TABLES: tuple[str, ...] = ("outcomes", *STAR_TABLES)

# Cat age bands by whole years at outcome: up to KITTEN_MAX_AGE is a kitten,
# from SENIOR_MIN_AGE a senior, anything between an adult.
KITTEN_MAX_AGE = 1
SENIOR_MIN_AGE = 11
# Columns a clean row needs non-NULL to become a fact.
FACT_REQUIRED: tuple[str, ...] = ("animal_id", "outcome_date", "animal_type", "age_years")


# An animal's surviving row: its latest outcome, ties broken by the attributes ascending.
SURVIVOR_PREFS = [Pref("outcome_date", descending=True)] + [
    Pref(c) for c in ("name", "birth_date", "animal_type", "breed", "color")
]


def dim_animal(outcomes: DataFrame) -> DataFrame:
    """One row per animal: the attributes of its latest outcome row.

    Ties on the date are broken by name, birth date, type, breed and color
    ascending with NULLs last, so the survivor is repeatable.
    """
    return first_per_key(
        outcomes.where(F.col("animal_id").isNotNull()),
        ["animal_id"],
        SURVIVOR_PREFS,
        ["name", "birth_date", "animal_type", "breed", "color"],
    )


def age_category(animal_type: Column, age_years: Column, kitten_max: int = KITTEN_MAX_AGE, senior_min: int = SENIOR_MIN_AGE) -> Column:
    """Kitten / Adult / Senior for cats by whole years; NULL for other animals and unknown ages."""
    is_cat = animal_type == F.lit("Cat")
    return (
        F.when(is_cat & (age_years <= kitten_max), "Kitten")
        .when(is_cat & (age_years >= senior_min), "Senior")
        .when(is_cat & age_years.isNotNull(), "Adult")
    )


# Key column and natural-key columns of the keyed dimensions.
DIMENSION_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_outcome_type": ("outcome_type_id", ("outcome_type", "outcome_subtype")),
    "dim_outcome_date": ("outcome_date_id", ("outcome_date",)),
    "dim_rp_status": ("rp_status_id", ("rp_status", "sex")),
    "dim_age_at_outcome": ("age_id", ("animal_type", "age_years")),
}
_NATURAL_TYPES = {"outcome_date": "date", "age_years": "bigint"}  # all others are text
_NATURAL_COLUMNS = tuple(c for _, natural in DIMENSION_KEYS.values() for c in natural)


def natural_keys(outcomes: DataFrame, dimensions: Iterable[str] = DIMENSION_KEYS) -> DataFrame:
    """The distinct natural keys of several dimensions, found in one pass over the outcomes.

    Each outcome gives one row for each dimension, named in ``dimension``, with the columns of
    the others NULL. Equal rows are dropped before the shuffle, so little more than the keys
    themselves is moved. A row without a date gives no date.
    """

    def row(dimension: str) -> Column:
        own = DIMENSION_KEYS[dimension][1]
        columns = [(F.col(c) if c in own else F.lit(None)).cast(_NATURAL_TYPES.get(c, "string")).alias(c) for c in _NATURAL_COLUMNS]
        return F.struct(F.lit(dimension).alias("dimension"), *columns)

    keys = outcomes.select(F.explode(F.array(*map(row, dimensions))).alias("key")).select("key.*")
    return keys.where("dimension != 'dim_outcome_date' OR outcome_date IS NOT NULL").distinct()


def number_keys(keys: DataFrame) -> DataFrame:
    """``natural_keys`` with ``id`` = 1..n within each dimension, by its natural key."""
    numbered = cut_lineage(number_rows(cut_lineage(keys, "natural-keys"), "id", ["dimension", *_NATURAL_COLUMNS]), "dimension-keys")
    before = {r.dimension: r.first - 1 for r in numbered.groupBy("dimension").agg(F.min("id").alias("first")).collect()}  # one row each
    start = F.coalesce(*[F.when(F.col("dimension") == d, n) for d, n in before.items()], F.lit(0))
    return numbered.withColumn("id", F.col("id") - start)


def dimension_table(keys: DataFrame, dimension: str) -> DataFrame:
    """One dimension from numbered keys, with the attributes that follow from its natural key."""
    d = F.col("outcome_date")
    attributes = {
        "dim_outcome_date": {
            "outcome_day": F.dayofmonth(d), "outcome_month": month_name_padded(d),
            "outcome_year": F.year(d), "outcome_weekday": weekday_name_padded(d),
        },
        "dim_age_at_outcome": {"age_category": age_category(F.col("animal_type"), F.col("age_years"))},
    }
    own = keys.where(F.col("dimension") == dimension).withColumnRenamed("id", DIMENSION_KEYS[dimension][0])
    return as_declared(own.withColumns(attributes.get(dimension, {})), dimension)


def keyed_dimensions(outcomes: DataFrame, dimensions: Iterable[str] = DIMENSION_KEYS) -> dict[str, DataFrame]:
    """The keyed dimensions of the outcomes, all numbered together."""
    keys = number_keys(natural_keys(outcomes, dimensions))
    return {d: dimension_table(keys, d) for d in dimensions}


def fact_rows(outcomes: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Clean rows with all four dimension keys, not yet numbered; repeats stay separate.

    Pass stored dimensions: Spark then knows their size, and sends small ones to every task.
    """
    facts = outcomes.where(" AND ".join(f"{c} IS NOT NULL" for c in FACT_REQUIRED))
    for dimension, (key, natural) in DIMENSION_KEYS.items():
        facts = facts.join(dims[dimension].select(key, *natural), list(natural))
    return facts.select("animal_id", "outcome_date_id", "outcome_type_id", "age_id", "rp_status_id")


FACT_ORDER: tuple[str, ...] = ("outcome_date_id", "animal_id", "outcome_type_id", "age_id", "rp_status_id")


def number_facts(facts: DataFrame) -> DataFrame:
    return number_rows(facts, "outcome_id", FACT_ORDER)


# Natural attributes of a fact row: its animal and the values behind its four keys.
FACT_ATTRIBUTES: tuple[str, ...] = (
    "animal_id", "outcome_date", "outcome_type", "outcome_subtype", "animal_type", "age_years", "rp_status", "sex",
)


class Warehouse:
    """The seven warehouse tables as DataFrames, either stored or derived from cleaned outcomes.

    ``facts`` is the fact without ``outcome_id``; ``fct_outcome`` adds the dense
    key; ``fact_attributes`` is one row per fact with its natural values, which
    is what counting reports need. Every table is computed on first use.
    """

    def __init__(self, outcomes: DataFrame, stored: dict[str, DataFrame] | None = None):
        self.outcomes = outcomes
        self._stored = stored

    @property
    def is_stored(self) -> bool:
        return self._stored is not None

    @cached_property
    def _attributes(self) -> DataFrame:
        """What dimensions and facts need of the outcomes, stored because both read it more than once."""
        return cut_lineage(self.outcomes.select(*FACT_ATTRIBUTES), "fact-attributes")

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        if self._stored is not None:
            return {n: t for n, t in self._stored.items() if n.startswith("dim_")}
        return {"dim_animal": dim_animal(self.outcomes), **keyed_dimensions(self._attributes)}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("dim_"):
            return self.dims[name]
        raise AttributeError(name)

    @cached_property
    def facts(self) -> DataFrame:
        if self._stored is not None:
            return self._stored["fct_outcome"]
        return fact_rows(self._attributes, self.dims)

    @cached_property
    def fct_outcome(self) -> DataFrame:
        if self._stored is not None:
            return self._stored["fct_outcome"]
        return number_facts(self.facts)

    @cached_property
    def fact_attributes(self) -> DataFrame:
        """One row per fact with its natural values.

        Built from cleaned outcomes this is the rows whose required columns are all
        present (each such row matches all four dimensions, which were built from
        the same rows); from stored tables it joins the keys back to the dimensions.
        """
        if self._stored is None:
            rows = self.outcomes.where(" AND ".join(f"{c} IS NOT NULL" for c in FACT_REQUIRED))
            return rows.select(*FACT_ATTRIBUTES)
        facts = self.facts
        for dimension, (key, natural) in DIMENSION_KEYS.items():
            facts = facts.join(self.dims[dimension].select(key, *natural), key)
        return facts.select(*FACT_ATTRIBUTES)

    def tables(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, **self.dims, "fct_outcome": self.fct_outcome}


def build_warehouse(outcomes: DataFrame) -> Warehouse:
    """Warehouse tables derived from cleaned outcomes, without storing them.

    Cleaned rows stay a lazy plan that each report reads with just the columns it
    needs, so a report never copies the feed; dimension and fact keys are computed
    only when a report uses them. ``refresh_warehouse`` is the job that stores all
    seven tables.
    """
    return Warehouse(outcomes)


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The tables that the last finished refresh has published at ``location``."""
    versions = VersionedTables(spark, location)
    t = {n: versions.read(n) for n in WAREHOUSE_TABLES}
    return Warehouse(t["outcomes"], stored=t)


def query(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Answer an analyst's SQL over the tables published at ``location``, visible under their own names.

    It runs in a session of its own with the caller's settings, so the names hide no view of
    the caller and none is left behind. Only tables that the statement names are opened.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    versions = VersionedTables(session, location)
    for name in WAREHOUSE_TABLES:
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
            versions.read(name).createOrReplaceTempView(name)
    return session.sql(sql)


# --- The warehouse stated in DuckDB SQL, used to test the Spark plans. ----------------------

# CTEs for the five dimensions and the fact over ``clean_rows``.
WAREHOUSE_SQL_CTES = CLEAN_ROWS_SQL_CTES + """,
dim_animal AS (
  SELECT animal_id, name, birth_date, animal_type, breed, color FROM (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY outcome_date DESC NULLS LAST,
           name ASC NULLS LAST, birth_date ASC NULLS LAST, animal_type ASC NULLS LAST,
           breed ASC NULLS LAST, color ASC NULLS LAST) AS rn
    FROM clean_rows WHERE animal_id IS NOT NULL) WHERE rn = 1
),
dim_outcome_type AS (
  SELECT CAST(row_number() OVER (ORDER BY outcome_type, outcome_subtype) AS BIGINT) AS outcome_type_id,
         outcome_type, outcome_subtype
  FROM (SELECT DISTINCT outcome_type, outcome_subtype FROM clean_rows)
),
dim_rp_status AS (
  SELECT CAST(row_number() OVER (ORDER BY rp_status, sex) AS BIGINT) AS rp_status_id, rp_status, sex
  FROM (SELECT DISTINCT rp_status, sex FROM clean_rows)
),
dim_outcome_date AS (
  SELECT CAST(row_number() OVER (ORDER BY outcome_date) AS BIGINT) AS outcome_date_id, outcome_date,
         CAST(day(outcome_date) AS INTEGER) AS outcome_day,
         rpad(strftime(outcome_date, '%B'), 9, ' ') AS outcome_month,
         CAST(year(outcome_date) AS INTEGER) AS outcome_year,
         rpad(strftime(outcome_date, '%A'), 9, ' ') AS outcome_weekday
  FROM (SELECT DISTINCT outcome_date FROM clean_rows WHERE outcome_date IS NOT NULL)
),
dim_age_at_outcome AS (
  SELECT CAST(row_number() OVER (ORDER BY animal_type NULLS LAST, age_years NULLS LAST) AS BIGINT) AS age_id,
         animal_type, age_years,
         CASE WHEN animal_type = 'Cat' AND age_years <= 1 THEN 'Kitten'
              WHEN animal_type = 'Cat' AND age_years >= 11 THEN 'Senior'
              WHEN animal_type = 'Cat' AND age_years IS NOT NULL THEN 'Adult' END AS age_category
  FROM (SELECT DISTINCT animal_type, age_years FROM clean_rows)
),
complete_rows AS (
  SELECT * FROM (
    SELECT *,
           dense_rank() OVER (ORDER BY outcome_date NULLS LAST) AS outcome_date_id,
           dense_rank() OVER (ORDER BY outcome_type, outcome_subtype) AS outcome_type_id,
           dense_rank() OVER (ORDER BY animal_type NULLS LAST, age_years NULLS LAST) AS age_id,
           dense_rank() OVER (ORDER BY rp_status, sex) AS rp_status_id
    FROM clean_rows)
  WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL AND animal_type IS NOT NULL AND age_years IS NOT NULL
),
fct_outcome AS (
  SELECT CAST(row_number() OVER (ORDER BY outcome_date_id, animal_id, outcome_type_id, age_id, rp_status_id) AS BIGINT)
           AS outcome_id, animal_id, outcome_date_id, outcome_type_id, age_id, rp_status_id
  FROM complete_rows
)"""

DIM_ANIMAL_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM dim_animal"
DIM_OUTCOME_TYPE_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM dim_outcome_type"
DIM_OUTCOME_DATE_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM dim_outcome_date"
DIM_RP_STATUS_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM dim_rp_status"
DIM_AGE_AT_OUTCOME_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM dim_age_at_outcome"
FCT_OUTCOME_SQL = f"WITH {WAREHOUSE_SQL_CTES}\nSELECT * FROM fct_outcome"

