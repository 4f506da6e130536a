"""Intake forecasts against the count of the year before, and on small invented rows."""

import os

import pytest
from pyspark.sql import functions as F

from corral.plans.forecast import forecast_intakes, monthly_intakes


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_nearer_than_last_years_count(spark, data_root, folder):
    feed = spark.read.parquet(os.path.join(data_root, folder, "intake_feed.parquet"))
    tested = forecast_intakes(feed).where("intake_count IS NOT NULL")
    year_before = monthly_intakes(feed).select("animal_type", F.add_months("month", 12).alias("month"), F.col("intake_count").alias("before"))
    errors = tested.join(year_before, ["animal_type", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast_count") - F.col("intake_count"))).alias("forecast"),
        F.sum(F.abs(F.coalesce("before", F.lit(0)) - F.col("intake_count"))).alias("year_before"),
    ).first()
    assert errors.forecast < errors.year_before


def test_forecast_of_a_short_history(spark):
    rows = [("A", "2022-03-05", "Dog"), ("A", "2022-03-05", "Dog"), ("B", "03/09/2022", "Dog"), ("C", "2023-04-01", "Cat"), ("D", None, "Cat"), ("E", "2024-01-01", "N/A")]
    feed = spark.createDataFrame(rows, "animal_id string, date_time string, animal_type string")
    got = {(r.animal_type, str(r.month)): (r.intake_count, r.forecast_count) for r in forecast_intakes(feed).collect()}
    assert len(got) == 48
    assert got["Dog", "2023-03-01"] == (0, 2.0) and got["Dog", "2024-03-01"] == (None, 0.0)
    assert got["Cat", "2023-03-01"] == (0, 0.0) and got["Cat", "2023-04-01"] == (None, 0.0)
    assert forecast_intakes(feed.limit(0)).isEmpty()
