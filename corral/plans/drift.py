"""How animals' attributes change over time, within the feed and against the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.operators.dedup import first_per_key, preference_struct
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES, clean_outcomes
from corral.plans.registry import ATTRIBUTES
from corral.plans.warehouse import SURVIVOR_PREFS


def dim_animal_history(outcomes: DataFrame) -> DataFrame:
    """Every version of each animal's attributes with the outcome dates between which it held.

    One row per animal and outcome date survives, chosen as the animal dimension chooses;
    successive dates with equal attributes are one version.
    """
    dated = outcomes.where("animal_id IS NOT NULL AND outcome_date IS NOT NULL")
    days = first_per_key(dated, ["animal_id", "outcome_date"], SURVIVOR_PREFS[1:], ATTRIBUTES)
    in_order = Window.partitionBy("animal_id").orderBy("outcome_date")
    attributes = F.struct(*ATTRIBUTES)
    changed = days.withColumn("before", F.lag(attributes).over(in_order)).where(~attributes.eqNullSafe(F.col("before")))
    return changed.select(
        "animal_id",
        F.row_number().over(in_order).alias("version"),
        *ATTRIBUTES,
        F.col("outcome_date").alias("valid_from"),
        F.lead("outcome_date").over(in_order).alias("valid_to"),
    )


def registry_drift(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Per month of arrival and attribute, how many registry animals the feed so far contradicts.

    An animal counts in a month only by what its latest values change since its month before,
    so every line is read once and the totals are running sums over one row per month.
    """
    month = F.trunc("received_at", "month").alias("month")
    lines = clean_outcomes(feed, keep=("received_at",)).where("animal_id IS NOT NULL")
    best = lines.groupBy("animal_id", month).agg(F.min(preference_struct(SURVIVOR_PREFS, ATTRIBUTES)).alias("best"))
    by_month = Window.partitionBy("animal_id").orderBy("month")
    latest = best.withColumn("best", F.min("best").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stored = registry.select("animal_id", F.struct(*ATTRIBUTES).alias("stored"))
    flags = []
    for a in ATTRIBUTES:
        ours, theirs = F.col(f"stored.{a}"), F.col(f"best.{a}")
        flags.append((ours.isNotNull() & theirs.isNotNull()).cast("long").alias(f"compared_{a}"))
        flags.append(F.coalesce((ours != theirs).cast("long"), F.lit(0)).alias(f"contradicted_{a}"))
    names = [f"{kind}_{a}" for a in ATTRIBUTES for kind in ("compared", "contradicted")]
    states = latest.join(stored, "animal_id").select("animal_id", "month", *flags)
    steps = states.select("month", *[(F.col(n) - F.lag(n, 1, 0).over(by_month)).alias(n) for n in names])
    sums = steps.groupBy("month").agg(*[F.sum(n).alias(n) for n in names])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    totals = feed.select(month).distinct().join(sums, "month", "left").select(
        "month", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    )
    rows = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"compared_{a}").alias("compared_animals"),
            F.col(f"contradicted_{a}").alias("contradicted_animals"),
        )
        for a in ATTRIBUTES
    ]
    return totals.select("month", F.inline(F.array(*rows)))


# --- The same in DuckDB SQL. ------------------------------------------------------------------

DIM_ANIMAL_HISTORY_SQL = f"""WITH {CLEAN_ROWS_SQL_CTES},
days AS (
  SELECT DISTINCT ON (animal_id, outcome_date) animal_id, outcome_date,
         {{'n': name, 'b': birth_date, 't': animal_type, 'r': breed, 'c': color}} AS v
  FROM clean_rows WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL
  ORDER BY animal_id, outcome_date, name NULLS LAST, birth_date NULLS LAST, animal_type NULLS LAST, breed NULLS LAST, color NULLS LAST),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY outcome_date)
          - row_number() OVER (PARTITION BY animal_id, v ORDER BY outcome_date) AS run FROM days),
versions AS (SELECT animal_id, v, min(outcome_date) AS valid_from FROM runs GROUP BY animal_id, v, run)
SELECT animal_id, CAST(row_number() OVER w AS INTEGER) AS version, v.n AS name, v.b AS birth_date, v.t AS animal_type,
       v.r AS breed, v.c AS color, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY animal_id ORDER BY valid_from)"""

REGISTRY_DRIFT_SQL = f"""WITH {CLEAN_ROWS_SQL_CTES},
months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS month FROM outcome_feed),
latest AS (
  SELECT DISTINCT ON (m.month, c.animal_id) m.month, c.* FROM months m
  JOIN clean_rows c ON c.received_at < m.month + INTERVAL 1 MONTH AND c.animal_id IN (SELECT animal_id FROM animal_registry)
  ORDER BY m.month, c.animal_id, outcome_date DESC NULLS LAST, name NULLS LAST, birth_date NULLS LAST,
           animal_type NULLS LAST, breed NULLS LAST, color NULLS LAST),
pairs AS (
""" + "\n  UNION ALL ".join(
    f"SELECT l.month, '{a}' AS attribute, r.{a} = l.{a} AS same FROM latest l JOIN animal_registry r USING (animal_id)"
    for a in ATTRIBUTES
) + f""")
SELECT m.month, a.attribute, count(p.same) AS compared_animals, count(*) FILTER (WHERE NOT p.same) AS contradicted_animals
FROM months m CROSS JOIN (SELECT unnest({list(ATTRIBUTES)}) AS attribute) a
LEFT JOIN pairs p ON p.month = m.month AND p.attribute = a.attribute GROUP BY m.month, a.attribute"""
