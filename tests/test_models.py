import datetime as dt
import random

from pyspark.sql import functions as F

from corral.plans.cleaning import clean_outcomes
from corral.plans.models import adoption_classifier, area_under_roc, cluster_specimens
from tests.edge_feed import FEED_SCHEMA


def test_adoption_scores_rank_held_out_outcomes(spark):
    # made-up outcome lines where cats are mostly adopted and dogs mostly not
    rnd = random.Random(11)
    rows = []
    start = dt.date(2015, 1, 1)
    for i in range(4000):
        kind = rnd.choice(["Cat", "Dog"])
        age = rnd.randint(0, 15)
        p = 0.9 if kind == "Cat" else 0.1
        out = "Adoption" if rnd.random() < p else rnd.choice(["Transfer", "Euthanasia"])
        day = start + dt.timedelta(days=i // 4)
        birth = day - dt.timedelta(days=365 * age + 10)
        rows.append((f"A{i}", None, day.strftime("%m/%d/%Y"), "x", birth.isoformat(), out, None, kind,
                     rnd.choice(["Neutered Male", "Spayed Female", "Intact Male"]), "x", rnd.choice(["B1", "B2"]),
                     "Black", 1, dt.datetime(2025, 1, 1)))
    clean = clean_outcomes(spark.createDataFrame(rows, FEED_SCHEMA))
    scored = adoption_classifier(clean)
    assert 700 <= scored.count() <= 900  # the latest fifth of the outcomes is held out
    # the best possible ranking reaches 0.9 here; a model that learned nothing scores 0.5
    assert area_under_roc(scored) > 0.8


def test_area_under_roc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.9, True), (0.5, False), (0.5, True), (0.1, False)], "adoption_probability double, adopted boolean")
    assert area_under_roc(df) == 0.875


def test_clusters_recover_separated_groups(spark):
    # made-up specimens in two well separated groups of measurements
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        big = i % 2 == 0
        rows.append((f"M{i}", "big" if big else "small", 4 if big else 2,
                     rnd.gauss(5000 if big else 20, 50 if big else 2), rnd.gauss(38, 0.2), 15 if big else 2, 5, None,
                     True, "x"))
    schema = ("specimen_id string, species string, legs long, mass_g double, body_temp_c double, "
              "lifespan_years int, constant long, lone long, nocturnal boolean, habitat string")
    got = cluster_specimens(spark.createDataFrame(rows, schema), k=2)
    purity = got.groupBy("cluster").agg(F.count_distinct("species").alias("n")).collect()
    assert len(purity) == 2 and all(r.n == 1 for r in purity)
