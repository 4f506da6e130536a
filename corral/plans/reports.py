"""Reports over the outcome warehouse.

Every report takes a ``Warehouse`` (stored or freshly built) and returns a lazy
DataFrame. Facts are pre-aggregated on their narrow keys before they meet a
dimension, so the only row-level shuffle is the one that groups facts; the
dimensions that are joined are small and stored, so Spark knows their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.plans.cleaning import NO_OUTCOME
from corral.functions.dates import month_name_padded
from corral.operators.dedup import preference_struct
from corral.operators.joins import join_lookup
from corral.plans.warehouse import FACT_REQUIRED, SURVIVOR_PREFS, WAREHOUSE_SQL_CTES, Warehouse, age_category
from corral.session import cut_lineage

ADOPTION = "Adoption"


def counted_facts(wh: Warehouse) -> DataFrame:
    """Facts with a real outcome (type other than ``-``), with their natural values."""
    return wh.fact_attributes.where(F.col("outcome_type") != NO_OUTCOME)


def animals_by_type(wh: Warehouse) -> DataFrame:
    """Distinct animals with a real outcome per ``dim_animal`` type; a NULL type shows 0.

    Over stored tables: the animals of counted facts, semi-joined to ``dim_animal``.
    Built from cleaned outcomes: one aggregation per animal carries both its
    surviving row and whether any of its rows is a counted fact, so the feed is
    read once and no two animal-sized tables are joined.
    """
    if not wh.is_stored:
        counted = F.lit(True)
        for c in FACT_REQUIRED:
            counted = counted & F.col(c).isNotNull()
        counted = (counted & (F.col("outcome_type") != NO_OUTCOME)).cast("int")
        per_animal = (
            wh.outcomes.where(F.col("animal_id").isNotNull())
            .groupBy("animal_id")
            .agg(F.min(preference_struct(SURVIVOR_PREFS, ("animal_type",))).alias("best"), F.max(counted).alias("counted"))
        )
        survivors = per_animal.where(F.col("counted") == 1).select(F.col("best.animal_type").alias("animal_type"))
        return survivors.groupBy("animal_type").agg(F.count("animal_type").alias("animal_count"))
    animals = counted_facts(wh).select("animal_id").distinct()
    counted_animals = wh.dim_animal.join(animals, "animal_id", "left_semi")
    return counted_animals.groupBy("animal_type").agg(F.count("animal_type").alias("animal_count"))


def facts_per_animal(wh: Warehouse) -> DataFrame:
    return counted_facts(wh).groupBy("animal_id").agg(F.count(F.lit(1)).alias("n"))


def repeat_animals(wh: Warehouse) -> DataFrame:
    """Number of animals holding two or more real-outcome facts (repeated lines count)."""
    return facts_per_animal(wh).where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("animal_count"))


def outcome_count_histogram(wh: Warehouse) -> DataFrame:
    """How many animals had 1, 2, 3, ... real-outcome facts."""
    return (
        facts_per_animal(wh)
        .groupBy(F.col("n").alias("outcomes_per_animal"))
        .agg(F.count(F.lit(1)).alias("animal_count"))
    )


def facts_per_date(wh: Warehouse) -> DataFrame:
    """Fact counts per outcome date with the date's calendar attributes (one row per date with facts).

    The attributes are the ones the date dimension holds, derived from the date itself.
    """
    per_date = wh.fact_attributes.groupBy("outcome_date").agg(F.count(F.lit(1)).alias("n"))
    d = F.col("outcome_date")
    return per_date.select(
        "outcome_date", "n",
        month_name_padded(d).alias("outcome_month"),
        F.year(d).alias("outcome_year"),
    )


def top_months(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k calendar months (padded names, pooled over years) with the most facts."""
    by_month = facts_per_date(wh).groupBy("outcome_month").agg(F.sum("n").alias("outcome_count"))
    return by_month.orderBy(F.desc("outcome_count"), F.asc("outcome_month")).limit(k)


def _cat_adoptions(wh: Warehouse) -> DataFrame:
    """Adoption facts of cats with their age band."""
    f = wh.fact_attributes
    adopted = f.where((F.col("outcome_type") == ADOPTION) & (F.col("animal_type") == "Cat"))
    return adopted.withColumn("age_category", age_category(F.col("animal_type"), F.col("age_years")))


def adopted_cats_by_age(wh: Warehouse) -> DataFrame:
    """Adoption facts of cats per age band; counts events, not distinct cats."""
    return _cat_adoptions(wh).groupBy("age_category").agg(F.count("age_category").alias("outcome_count"))


def adopted_cat_age_shares(wh: Warehouse) -> DataFrame:
    """Adopted-cat counts per band with each band's share of all adopted cats."""
    counts = adopted_cats_by_age(wh)
    total = Window.partitionBy()
    return counts.select(
        "age_category", "outcome_count",
        (F.col("outcome_count") / F.sum("outcome_count").over(total)).alias("share"),
    )


def adopted_cats_by_age_and_year(wh: Warehouse) -> DataFrame:
    return (
        _cat_adoptions(wh)
        .groupBy(F.year("outcome_date").alias("outcome_year"), "age_category")
        .agg(F.count(F.lit(1)).alias("outcome_count"))
    )


def cumulative_outcomes(wh: Warehouse) -> DataFrame:
    """Running total of facts up to and including each date with facts, in date order.

    The window runs over one row per date, never over fact rows.
    """
    w = Window.orderBy("outcome_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        facts_per_date(wh)
        .select("outcome_date", F.sum("n").over(w).alias("cumulative_count"))
        .orderBy("outcome_date")
    )


def yearly_running_totals(wh: Warehouse) -> DataFrame:
    w = Window.partitionBy("outcome_year").orderBy("outcome_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        facts_per_date(wh)
        .select(
            "outcome_date",
            F.col("n").alias("daily_count"),
            F.sum("n").over(w).alias("year_to_date_count"),
        )
        .orderBy("outcome_date")
    )


def rolling_28_day_outcomes(wh: Warehouse, days: int = 28) -> DataFrame:
    """Facts in the ``days`` calendar days ending on each date with facts."""
    day_number = F.unix_date("outcome_date")
    w = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return (
        facts_per_date(wh)
        .select("outcome_date", F.sum("n").over(w).alias(f"trailing_{days}_day_count"))
        .orderBy("outcome_date")
    )


def quarterly_cumulative_outcomes(wh: Warehouse) -> DataFrame:
    per_quarter = (
        facts_per_date(wh)
        .groupBy("outcome_year", F.quarter("outcome_date").alias("outcome_quarter"))
        .agg(F.sum("n").alias("outcome_count"))
    )
    w = Window.orderBy("outcome_year", "outcome_quarter").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_quarter.select(
        "outcome_year", "outcome_quarter", "outcome_count",
        F.sum("outcome_count").over(w).alias("cumulative_count"),
    ).orderBy("outcome_year", "outcome_quarter")


def denormalized_outcomes(wh: Warehouse) -> DataFrame:
    """One wide row per fact with its dimension attributes joined back in.

    One animal id may stand for a large share of the facts, so the animals, which are stored
    first, are joined in a way that spreads such an id over many tasks.
    """
    animals = wh.dim_animal.select("animal_id", "name", "animal_type")
    f = join_lookup(wh.fct_outcome, animals if wh.is_stored else cut_lineage(animals, "animals"), "animal_id")
    d = wh.dims
    dates = d["dim_outcome_date"].select("outcome_date_id", "outcome_date", "outcome_month", "outcome_weekday")
    types = d["dim_outcome_type"]
    ages = d["dim_age_at_outcome"].select("age_id", "age_years", "age_category")
    status = d["dim_rp_status"]
    return (
        f.join(dates, "outcome_date_id")
        .join(types, "outcome_type_id")
        .join(ages, "age_id")
        .join(status, "rp_status_id")
        .select(
            "outcome_id", "animal_id", "name", "animal_type", "outcome_date", "outcome_month",
            "outcome_weekday", "outcome_type", "outcome_subtype", "age_years", "age_category",
            "rp_status", "sex",
        )
    )


def top_names_by_type(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k most common names per animal type, each animal counted once."""
    named = wh.dim_animal.where(F.col("animal_type").isNotNull() & F.col("name").isNotNull())
    counts = named.groupBy("animal_type", "name").agg(F.count(F.lit(1)).alias("animal_count"))
    w = Window.partitionBy("animal_type").orderBy(F.desc("animal_count"), F.asc("name"))
    return (
        counts.withColumn("name_rank", F.row_number().over(w))
        .where(F.col("name_rank") <= k)
        .select("animal_type", "name_rank", "name", "animal_count")
    )


# --- The same reports in DuckDB SQL over the warehouse CTEs. ---------------------------------

_W = f"WITH {WAREHOUSE_SQL_CTES}"
# Outcomes that count: complete rows whose type is known.
_COUNTED = "counted AS (SELECT animal_id FROM complete_rows WHERE outcome_type != '-')"

ANIMALS_BY_TYPE_SQL = f"""{_W}, {_COUNTED}
SELECT animal_type, count(animal_type) AS animal_count FROM dim_animal
WHERE animal_id IN (FROM counted) GROUP BY ALL"""

REPEAT_ANIMALS_SQL = f"""{_W}, {_COUNTED}
SELECT count(*) AS animal_count FROM (SELECT animal_id FROM counted GROUP BY animal_id HAVING count(*) > 1)"""

OUTCOME_COUNT_HISTOGRAM_SQL = f"""{_W}, {_COUNTED}
SELECT n AS outcomes_per_animal, count(*) AS animal_count
FROM (SELECT animal_id, count(*) AS n FROM counted GROUP BY animal_id) GROUP BY n"""

TOP_MONTHS_SQL = f"""{_W}
SELECT d.outcome_month, count(*) AS outcome_count
FROM fct_outcome f JOIN dim_outcome_date d ON f.outcome_date_id = d.outcome_date_id
GROUP BY d.outcome_month ORDER BY outcome_count DESC, d.outcome_month ASC LIMIT 5"""

_ADOPTED_CATS = """adopted_cats AS (
  SELECT outcome_date_id, CASE WHEN age_years <= 1 THEN 'Kitten' WHEN age_years >= 11 THEN 'Senior' ELSE 'Adult' END AS age_category
  FROM complete_rows WHERE (animal_type, outcome_type) = ('Cat', 'Adoption'))"""

ADOPTED_CATS_BY_AGE_SQL = f"""{_W}, {_ADOPTED_CATS}
SELECT age_category, count(age_category) AS outcome_count FROM adopted_cats GROUP BY age_category"""

ADOPTED_CAT_AGE_SHARES_SQL = f"""{_W}, {_ADOPTED_CATS}
SELECT age_category, count(age_category) AS outcome_count,
       count(age_category) / sum(count(age_category)) OVER () AS share
FROM adopted_cats GROUP BY age_category"""

ADOPTED_CATS_BY_AGE_AND_YEAR_SQL = f"""{_W}, {_ADOPTED_CATS}
SELECT d.outcome_year, c.age_category, count(*) AS outcome_count
FROM adopted_cats c JOIN dim_outcome_date d ON c.outcome_date_id = d.outcome_date_id
GROUP BY d.outcome_year, c.age_category"""

_PER_DATE = """per_date AS (
  SELECT d.outcome_date, d.outcome_year, count(*) AS n FROM fct_outcome f
  JOIN dim_outcome_date d ON f.outcome_date_id = d.outcome_date_id
  GROUP BY d.outcome_date, d.outcome_year)"""

CUMULATIVE_OUTCOMES_SQL = f"""{_W}, {_PER_DATE}
SELECT outcome_date, CAST(sum(n) OVER (ORDER BY outcome_date) AS BIGINT) AS cumulative_count
FROM per_date ORDER BY outcome_date"""

YEARLY_RUNNING_TOTALS_SQL = f"""{_W}, {_PER_DATE}
SELECT outcome_date, n AS daily_count,
       CAST(sum(n) OVER (PARTITION BY outcome_year ORDER BY outcome_date) AS BIGINT) AS year_to_date_count
FROM per_date ORDER BY outcome_date"""

ROLLING_28_DAY_OUTCOMES_SQL = f"""{_W}, {_PER_DATE}
SELECT p.outcome_date, CAST(sum(q.n) AS BIGINT) AS trailing_28_day_count
FROM per_date p JOIN per_date q ON q.outcome_date BETWEEN p.outcome_date - INTERVAL 27 DAY AND p.outcome_date
GROUP BY p.outcome_date ORDER BY p.outcome_date"""

QUARTERLY_CUMULATIVE_OUTCOMES_SQL = f"""{_W}, {_PER_DATE}
SELECT outcome_year, outcome_quarter, outcome_count,
       CAST(sum(outcome_count) OVER (ORDER BY outcome_year, outcome_quarter) AS BIGINT) AS cumulative_count
FROM (SELECT outcome_year, CAST(quarter(outcome_date) AS INTEGER) AS outcome_quarter,
             CAST(sum(n) AS BIGINT) AS outcome_count
      FROM per_date GROUP BY ALL)
ORDER BY outcome_year, outcome_quarter"""

DENORMALIZED_OUTCOMES_SQL = f"""{_W}
SELECT f.outcome_id, f.animal_id, a.name, a.animal_type, d.outcome_date, d.outcome_month,
       d.outcome_weekday, t.outcome_type, t.outcome_subtype, g.age_years, g.age_category,
       s.rp_status, s.sex
FROM fct_outcome f
JOIN dim_outcome_date d ON f.outcome_date_id = d.outcome_date_id
JOIN dim_outcome_type t ON f.outcome_type_id = t.outcome_type_id
JOIN dim_age_at_outcome g ON f.age_id = g.age_id
JOIN dim_rp_status s ON f.rp_status_id = s.rp_status_id
LEFT JOIN dim_animal a ON f.animal_id = a.animal_id"""

TOP_NAMES_BY_TYPE_SQL = f"""{_W}
SELECT animal_type, CAST(name_rank AS INTEGER) AS name_rank, name, animal_count FROM (
  SELECT animal_type, name, count(*) AS animal_count,
         row_number() OVER (PARTITION BY animal_type ORDER BY count(*) DESC, name ASC) AS name_rank
  FROM dim_animal WHERE animal_type IS NOT NULL AND name IS NOT NULL
  GROUP BY animal_type, name)
WHERE name_rank <= 5"""
