"""Linking animal ids that are probably the same animal.

Two ids are linked when some clean row of each carries the same signature
(name, birth date, breed), compared exactly; groups are the transitive closure.
Each id is linked to the smallest id of every signature it carries, so no pairs of ids are
ever produced, and the links' connected components are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.operators.components import smallest_reachable
from corral.operators.joins import split_by_lookup
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES
from corral.plans.refresh import write_star
from corral.plans.warehouse import FACT_REQUIRED, read_warehouse
from corral.session import cut_lineage, intermediate_tables
from corral.sources.versions import VersionedTables

SIGNATURE: tuple[str, ...] = ("name", "birth_date", "breed")


def signature_edges(clean: DataFrame) -> DataFrame:
    cond = F.col("animal_id").isNotNull()
    for c in SIGNATURE:
        cond = cond & F.col(c).isNotNull()
    return clean.where(cond).select("animal_id", *SIGNATURE)


def connected_ids(edges: DataFrame) -> DataFrame:
    """(animal_id, label) where label is the smallest id connected to it through shared signatures.

    Most signatures belong to one id. Only rows of the others are looked up. Edges may repeat; they
    are read more than once, so pass stored rows.
    """
    ids = edges.groupBy(*SIGNATURE).agg(F.min("animal_id").alias("b"), F.max("animal_id").alias("last"))
    shared = cut_lineage(ids.where("b != last").drop("last"), "shared-signatures")
    sharing, _ = split_by_lookup(edges, shared, SIGNATURE)
    links = sharing.join(shared, list(SIGNATURE)).select(F.col("animal_id").alias("a"), "b")
    return smallest_reachable(links).withColumnRenamed("node", "animal_id")


def link_reentered_animals(clean: DataFrame) -> DataFrame:
    """One row per id in a group of two or more: the group's smallest id and its size."""
    return linked_groups(cut_lineage(signature_edges(clean), "linkage-edges"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """``link_reentered_animals`` of stored edges."""
    labels = connected_ids(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes.where(F.col("group_size") >= 2), "label")
        .select("animal_id", F.col("label").alias("group_id"), "group_size")
    )


def merge_linked_animals(clean: DataFrame, location: str) -> DataFrame:
    """Give linked animals the smallest id of their group and build the warehouse on it.

    Publishes ``merged_ids`` (animal_id, group_id), which maps each id that was replaced, together
    with the seven tables. Returns every animal with its surviving attributes, the number of
    ids it had and its number of facts. Few ids are replaced, so only rows that may hold one of
    them are looked up; the others stay where they are. The mapping is stored first, so that Spark
    knows its size and can split an id that holds many rows.
    """
    spark = clean.sparkSession
    with intermediate_tables(spark), VersionedTables(spark, location).start_run() as run:
        clean = cut_lineage(clean, "clean-rows")
        links = linked_groups(signature_edges(clean)).where("animal_id != group_id").select("animal_id", "group_id")
        replaced = run.write("merged_ids", links)
        linked, others = split_by_lookup(clean, replaced, ["animal_id"])
        merged = linked.join(replaced, "animal_id", "left").withColumn("animal_id", F.coalesce("group_id", "animal_id"))
        write_star(merged.select(*clean.columns).unionByName(others), run)
    stored = read_warehouse(spark, location)
    others = replaced.groupBy(F.col("group_id").alias("animal_id")).agg(F.count(F.lit(1)).alias("others"))
    facts = stored.fct_outcome.groupBy("animal_id").agg(F.count(F.lit(1)).alias("facts"))
    return stored.dim_animal.join(others, "animal_id", "left").join(facts, "animal_id", "left").select(
        *stored.dim_animal.columns,
        (F.coalesce("others", F.lit(0)) + 1).alias("merged_ids"),
        F.coalesce("facts", F.lit(0)).alias("outcome_count"),
    )


_LINKS_SQL_CTES = f"""{CLEAN_ROWS_SQL_CTES},
edges AS (SELECT DISTINCT animal_id, name, birth_date, breed FROM clean_rows
          WHERE animal_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND breed IS NOT NULL),
pairs AS (SELECT DISTINCT a.animal_id AS a, b.animal_id AS b FROM edges a JOIN edges b
          ON a.name = b.name AND a.birth_date = b.birth_date AND a.breed = b.breed),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
links AS (SELECT a AS animal_id, min(b) AS group_id, count(DISTINCT b) AS group_size
          FROM reach GROUP BY a HAVING count(DISTINCT b) >= 2)"""

LINK_REENTERED_ANIMALS_SQL = f"WITH RECURSIVE {_LINKS_SQL_CTES}\nSELECT * FROM links"

# Each animal's latest merged row, with the number of distinct ids and of complete rows.
MERGE_LINKED_ANIMALS_SQL = f"""WITH RECURSIVE {_LINKS_SQL_CTES},
merged AS (SELECT coalesce(l.group_id, c.animal_id) AS id, c.* FROM clean_rows c LEFT JOIN links l USING (animal_id)
           WHERE c.animal_id IS NOT NULL)
SELECT id AS animal_id, name, birth_date, animal_type, breed, color,
       (SELECT count(DISTINCT m.animal_id) FROM merged m WHERE m.id = s.id) AS merged_ids,
       (SELECT count(*) FROM merged m WHERE m.id = s.id AND {" AND ".join(f"m.{c} IS NOT NULL" for c in FACT_REQUIRED)}) AS outcome_count
FROM merged s
QUALIFY row_number() OVER (PARTITION BY id ORDER BY outcome_date DESC NULLS LAST, name NULLS LAST, birth_date NULLS LAST,
                           animal_type NULLS LAST, breed NULLS LAST, color NULLS LAST) = 1"""
