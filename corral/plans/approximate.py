"""Sketch-based reports: approximate distinct counts, quantiles and frequent items.

Each is a single aggregation pass whose per-partition sketches are merged on the
reduce side, so memory per group is bounded no matter how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.plans.feed_quality import arrival_delays

# HyperLogLog++ relative standard deviation; 1% keeps 5% errors several deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: tracked items and the share that makes an item frequent.
TRACKED_ITEMS = 10_000
FREQUENT_SHARE = 0.01


def approx_distinct_animals_by_type(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull())
    return rows.groupBy("animal_type").agg(
        F.approx_count_distinct("animal_id", DISTINCT_RSD).cast("double").alias("animal_count")
    )


def approx_monthly_distinct(clean: DataFrame) -> DataFrame:
    d = F.col("outcome_date")
    rows = clean.where(F.col("animal_id").isNotNull() & d.isNotNull())
    return rows.groupBy(F.year(d).alias("outcome_year"), F.month(d).alias("outcome_month")).agg(
        F.approx_count_distinct("animal_id", DISTINCT_RSD).cast("double").alias("animal_count")
    )


def approx_age_quantiles(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("animal_type").isNotNull() & F.col("age_years").isNotNull())
    q = F.percentile_approx("age_years", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("animal_type").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        "animal_type", "row_count",
        F.col("_q")[0].cast("long").alias("median_age"), F.col("_q")[1].cast("long").alias("p90_age"),
    )


def approx_arrival_delay_quantiles(feed: DataFrame) -> DataFrame:
    d = arrival_delays(feed).where(F.col("outcome_date").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return d.groupBy(F.year("outcome_date").alias("outcome_year")).agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q")
    ).select(
        "outcome_year", "line_count",
        F.col("_q")[0].cast("int").alias("median_delay"), F.col("_q")[1].cast("int").alias("p95_delay"),
    )


def approx_top_breeds(clean: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Breeds holding at least ``share`` of the rows, from one frequent-items sketch.

    The cut is placed at three quarters of ``share`` so that sketch error can
    neither drop a breed at ``share`` nor admit one below half of it.
    """
    rows = clean.where(F.col("breed").isNotNull())
    k = int(1.5 / share) + 1
    sketch = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(breed, {k}, {TRACKED_ITEMS})").alias("items"),
    )
    items = sketch.select("total", F.explode("items").alias("it"))
    return items.where(F.col("it.count") >= F.col("total") * (0.75 * share)).select(
        F.col("it.item").alias("breed"), F.col("it.count").cast("double").alias("outcome_count")
    )
