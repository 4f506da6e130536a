import os

from pyspark.sql import functions as F

from corral import jobs
from corral.plans.cleaning import clean_outcomes
from corral.sources.feed import read_table


def test_sketches_within_their_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    clean = clean_outcomes(read_table(spark, data_dir, "outcome_feed"))

    exact = {
        r.animal_type: r.n
        for r in clean.where("animal_id IS NOT NULL AND animal_type IS NOT NULL")
        .groupBy("animal_type").agg(F.count_distinct("animal_id").alias("n")).collect()
    }
    approx = {r.animal_type: r.animal_count for r in jobs.approx_distinct_animals_by_type(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    for r in jobs.approx_age_quantiles(spark, data_dir).collect():
        ages = sorted(
            x.age_years for x in clean.where(F.col("animal_type") == r.animal_type)
            .where("age_years IS NOT NULL").select("age_years").collect()
        )
        n = len(ages)
        assert n == r.row_count
        for q, v in ((0.5, r.median_age), (0.9, r.p90_age)):
            ranks = [i for i, a in enumerate(ages) if a == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1

    rows = clean.where("breed IS NOT NULL")
    total = rows.count()
    counts = {r.breed: r["count"] for r in rows.groupBy("breed").count().collect()}
    found = {r.breed: r.outcome_count for r in jobs.approx_top_breeds(spark, data_dir).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * total} <= set(found)
    assert all(counts[b] >= 0.005 * total for b in found)
    assert all(abs(found[b] - counts[b]) <= 0.01 * counts[b] for b in found)


def test_monthly_distinct_and_delay_quantiles_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    clean = clean_outcomes(read_table(spark, data_dir, "outcome_feed"), keep=("received_at",))

    months = clean.where("animal_id IS NOT NULL AND outcome_date IS NOT NULL").groupBy(
        F.year("outcome_date").alias("y"), F.month("outcome_date").alias("m")
    ).agg(F.count_distinct("animal_id").alias("n"))
    exact = {(r.y, r.m): r.n for r in months.collect()}
    approx = {(r.outcome_year, r.outcome_month): r.animal_count for r in jobs.approx_monthly_distinct(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    delays = clean.where("outcome_date IS NOT NULL").select(
        F.year("outcome_date").alias("y"), F.datediff(F.to_date("received_at"), "outcome_date").alias("d")
    ).toPandas()
    for r in jobs.approx_arrival_delay_quantiles(spark, data_dir).collect():
        values = sorted(delays[delays.y == r.outcome_year].d)
        n = len(values)
        assert n == r.line_count
        for q, v in ((0.5, r.median_delay), (0.95, r.p95_delay)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
