"""The stored animal registry: merging feed animals into it and reporting the differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.plans.cleaning import clean_outcomes
from corral.operators.dedup import preference_struct
from corral.plans.warehouse import SURVIVOR_PREFS, WAREHOUSE_SQL_CTES
from corral.sources.versions import VersionedTables

REGISTRY_COLUMNS: tuple[str, ...] = (
    "animal_id", "name", "birth_date", "animal_type", "breed", "color", "updated_at",
)
ATTRIBUTES: tuple[str, ...] = ("name", "birth_date", "animal_type", "breed", "color")


def registry_animals_without_outcomes(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Registry rows whose id equals no raw feed id (exact, untrimmed)."""
    ids = feed.select("animal_id").where(F.col("animal_id").isNotNull()).distinct()
    return registry.join(ids, "animal_id", "left_anti").select(*REGISTRY_COLUMNS)


def feed_animals(feed: DataFrame) -> DataFrame:
    """Each feed animal's surviving attributes with ``updated_at`` = its latest arrival time.

    One aggregation per animal yields both (the survivor as the minimum of a
    preference struct), reduced on the map side before the shuffle.
    """
    clean = clean_outcomes(feed, keep=("received_at",)).where(F.col("animal_id").isNotNull())
    per_animal = clean.groupBy("animal_id").agg(
        F.min(preference_struct(SURVIVOR_PREFS, ATTRIBUTES)).alias("best"),
        F.max("received_at").alias("updated_at"),
    )
    return per_animal.select("animal_id", *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES], "updated_at")


def merge_registry(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: new ids are inserted; a known id takes the incoming row only if it is newer.

    Registry rows are never deleted. Both sides have one row per id, so the join
    is a plain shuffle join on the id with no hot keys.
    """
    r = registry.select(*[F.col(c).alias(f"r_{c}") for c in REGISTRY_COLUMNS])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in REGISTRY_COLUMNS])
    joined = r.join(i, F.col("r_animal_id") == F.col("i_animal_id"), "full_outer")
    take_incoming = F.col("r_animal_id").isNull() | (
        F.col("i_animal_id").isNotNull() & (F.col("i_updated_at") > F.col("r_updated_at"))
    )
    return joined.select(
        *[F.when(take_incoming, F.col(f"i_{c}")).otherwise(F.col(f"r_{c}")).alias(c) for c in REGISTRY_COLUMNS]
    )


def upsert_animal_registry(registry: DataFrame, feed: DataFrame) -> DataFrame:
    return merge_registry(registry, feed_animals(feed))


def merge_delivery(feed: DataFrame, location: str, initial: DataFrame) -> DataFrame:
    """Merge a delivery into the registry stored at ``location`` and return the registry as it now is.

    The first delivery is merged into ``initial``. Each merge is published as a whole, so one that
    is stopped leaves the last registry, and merging the same delivery again changes nothing.
    """
    versions = VersionedTables(feed.sparkSession, location)
    stored = versions.read("animal_registry") if "animal_registry" in versions.folders() else initial
    with versions.start_run() as run:
        return run.write("animal_registry", upsert_animal_registry(stored, feed))


def registry_changes(registry: DataFrame, merged: DataFrame) -> DataFrame:
    """Every (animal, attribute) whose value the merge changed, old and new as text."""
    old = registry.select("animal_id", *[F.col(a).cast("string").alias(f"o_{a}") for a in ATTRIBUTES])
    new = merged.select("animal_id", *[F.col(a).cast("string").alias(f"n_{a}") for a in ATTRIBUTES])
    both = old.join(new, "animal_id")
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), F.col(f"o_{a}").alias("old_value"), F.col(f"n_{a}").alias("new_value"))
            for a in ATTRIBUTES
        ]
    )
    exploded = both.select("animal_id", F.explode(pairs).alias("c"))
    return exploded.select("animal_id", "c.attribute", "c.old_value", "c.new_value").where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )


_FEED_ANIMALS_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
feed_side AS (
  SELECT a.*, t.updated_at FROM dim_animal a JOIN (
    SELECT animal_id, max(received_at) AS updated_at FROM clean_rows WHERE animal_id IS NOT NULL GROUP BY animal_id
  ) t ON a.animal_id = t.animal_id),
merged AS (
  SELECT CASE WHEN take THEN f_animal_id ELSE r_animal_id END AS animal_id,
         CASE WHEN take THEN f_name ELSE r_name END AS name,
         CASE WHEN take THEN f_birth_date ELSE r_birth_date END AS birth_date,
         CASE WHEN take THEN f_animal_type ELSE r_animal_type END AS animal_type,
         CASE WHEN take THEN f_breed ELSE r_breed END AS breed,
         CASE WHEN take THEN f_color ELSE r_color END AS color,
         CASE WHEN take THEN f_updated_at ELSE r_updated_at END AS updated_at
  FROM (
    SELECT r.animal_id AS r_animal_id, r.name AS r_name, r.birth_date AS r_birth_date, r.animal_type AS r_animal_type,
           r.breed AS r_breed, r.color AS r_color, r.updated_at AS r_updated_at,
           f.animal_id AS f_animal_id, f.name AS f_name, f.birth_date AS f_birth_date, f.animal_type AS f_animal_type,
           f.breed AS f_breed, f.color AS f_color, f.updated_at AS f_updated_at,
           (r.animal_id IS NULL OR (f.animal_id IS NOT NULL AND f.updated_at > r.updated_at)) AS take
    FROM animal_registry r FULL OUTER JOIN feed_side f ON r.animal_id = f.animal_id))"""

UPSERT_ANIMAL_REGISTRY_SQL = _FEED_ANIMALS_SQL + "\nSELECT * FROM merged"

REGISTRY_CHANGES_SQL = _FEED_ANIMALS_SQL + """,
pairs AS (
  SELECT r.animal_id, 'name' AS attribute, r.name AS old_value, m.name AS new_value FROM animal_registry r JOIN merged m USING (animal_id)
  UNION ALL SELECT r.animal_id, 'birth_date', CAST(r.birth_date AS VARCHAR), CAST(m.birth_date AS VARCHAR) FROM animal_registry r JOIN merged m USING (animal_id)
  UNION ALL SELECT r.animal_id, 'animal_type', r.animal_type, m.animal_type FROM animal_registry r JOIN merged m USING (animal_id)
  UNION ALL SELECT r.animal_id, 'breed', r.breed, m.breed FROM animal_registry r JOIN merged m USING (animal_id)
  UNION ALL SELECT r.animal_id, 'color', r.color, m.color FROM animal_registry r JOIN merged m USING (animal_id))
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value"""

REGISTRY_ANIMALS_WITHOUT_OUTCOMES_SQL = """
SELECT * FROM animal_registry r
WHERE NOT EXISTS (SELECT 1 FROM outcome_feed f WHERE f.animal_id = r.animal_id)"""
