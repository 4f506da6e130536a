"""Outcome counts with every subtotal, and correlations between measurement columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.operators.keys import number_rows
from corral.plans.warehouse import WAREHOUSE_SQL_CTES, Warehouse
from corral.session import cut_lineage

CUBE: tuple[str, ...] = ("outcome_year", "animal_type", "outcome_type")
ANIMALS_PER_TASK = 1 << 17  # four bitmaps for each cell
MEASURES: tuple[str, ...] = ("legs", "mass_g", "body_temp_c", "lifespan_years", "constant", "lone")


def outcome_cube(wh: Warehouse) -> DataFrame:
    """Facts and distinct animals by year, animal type and outcome type, with all subtotals.

    NULL in one of the three columns means all its values. Animals are numbered, and each finest
    cell marks its own in bitmaps, one for every 32,768 numbers. Subtotals merge those bitmaps,
    so no animal is repeated for them however many cells it is in.
    """
    per_animal = cut_lineage(
        wh.fact_attributes.groupBy(F.year("outcome_date").alias("outcome_year"), "animal_type", "outcome_type", "animal_id")
        .agg(F.count(F.lit(1)).alias("n")),
        "cube-animals",
    )
    ids = cut_lineage(per_animal.select("animal_id").distinct(), "cube-ids")
    numbers = number_rows(ids, "number", ["animal_id"])
    # All bitmaps of a bucket are made and merged in one task. They are mostly zeros, whose compressed
    # size says little of the memory they take, so the number of tasks follows that of the animals.
    tasks = ids.count() // ANIMALS_PER_TASK + 1
    cells = (
        per_animal.join(numbers, "animal_id")
        .select(*CUBE, "n", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("place"))
        .repartition(tasks, "bucket")
        .groupBy("bucket", *CUBE)
        .agg(F.sum("n").alias("n"), F.bitmap_construct_agg("place").alias("animals"))
    )
    subtotals = [columns for size in range(len(CUBE) + 1) for columns in combinations(CUBE, size)]
    kept = [F.struct(*[(F.col(c) if c in columns else F.lit(None)).alias(c) for c in CUBE]) for columns in subtotals]
    merged = (
        cells.select("bucket", "n", "animals", F.explode(F.array(*kept)).alias("cell"))
        .groupBy("bucket", "cell")
        .agg(F.sum("n").alias("n"), F.bitmap_count(F.bitmap_or_agg("animals")).alias("animals"))
    )
    return merged.groupBy("cell").agg(F.sum("n").alias("outcome_count"), F.sum("animals").alias("animal_count")).select("cell.*", "outcome_count", "animal_count")


def measure_correlations(measures: DataFrame) -> DataFrame:
    """Pearson's correlation of each pair of numeric columns over the rows that have both values.

    NULL where it is undefined: fewer than two rows, a single distinct value, or an infinite one.
    All pairs are computed in one pass.
    """
    values = measures.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in MEASURES])
    infinity = F.lit(float("inf"))

    def pair(a: str, b: str):
        x, y = F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))
        defined = F.lit(True)
        for v in (x, y):
            defined = defined & (F.min(v) < F.max(v)) & (F.min(v) > -infinity) & (F.max(v) < infinity)
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count(x).alias("pair_count"),
            F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"),
        )

    return values.agg(F.array(*[pair(a, b) for a, b in combinations(MEASURES, 2)]).alias("pairs")).select(F.inline("pairs"))


# --- The same in DuckDB SQL. ------------------------------------------------------------------

OUTCOME_CUBE_SQL = f"""WITH {WAREHOUSE_SQL_CTES}
SELECT CAST(year(outcome_date) AS INTEGER) AS outcome_year, animal_type, outcome_type,
       count(*) AS outcome_count, count(DISTINCT animal_id) AS animal_count
FROM complete_rows GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0"""

MEASURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
  CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AND NOT bool_or(isinf(x) OR isinf(y))
       THEN corr(CASE WHEN isinf(x) THEN 0 ELSE x END, CASE WHEN isinf(y) THEN 0 ELSE y END) END AS correlation
FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM specimen_measures)
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"""
    for a, b in combinations(MEASURES, 2)
)
