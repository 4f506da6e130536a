"""Forecasting monthly intakes from the last twelve months and the seasons of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.functions.dates import parse_written_date
from corral.functions.tokens import null_tokens
from corral.session import cut_lineage

YEARS = 6  # earlier years from which the seasons are learned


def monthly_intakes(intake_feed: DataFrame) -> DataFrame:
    """Intakes per animal type and calendar month. Repeated lines count once; those without a date or type don't."""
    lines = intake_feed.distinct().select(
        F.trunc(parse_written_date(null_tokens("date_time")), "month").alias("month"), null_tokens("animal_type").alias("animal_type")
    )
    return lines.where("month IS NOT NULL AND animal_type IS NOT NULL").groupBy("animal_type", "month").agg(F.count(F.lit(1)).alias("intake_count"))


def forecast_intakes(intake_feed: DataFrame, years: int = YEARS) -> DataFrame:
    """Forecasts for the twelve months before the latest one, with the true counts, and the twelve from it on.

    Each of the two periods rests only on the months before its start. A forecast is the mean of
    two: the type's count in the same month a year earlier, and its intakes in the last twelve
    months times the month's share of a year's intakes. That share is taken over all types and up
    to ``years`` whole years, as single types have few intakes a month. A type without intakes in
    those twelve months is forecast as 0. Beyond the first aggregation there is one row for each
    type and month.
    """
    counts = cut_lineage(monthly_intakes(intake_feed), "monthly-intakes")
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("latest")).first()
    latest, first = F.lit(span.latest).cast("date"), F.lit(span.first).cast("date")
    starts = F.explode(F.array(F.add_months(latest, -12), latest)).alias("start")

    back = F.months_between("start", "month").cast("int")
    past = counts.select("*", starts).where("month < start").withColumn("back", back)
    whole_years = F.greatest(F.lit(1), F.least(F.lit(years), F.floor(F.months_between("start", first) / 12)))
    seasons = past.where(F.col("back") <= 12 * whole_years).groupBy("start", F.pmod(-F.col("back"), F.lit(12)).alias("ahead"))
    share = F.col("intakes") / F.sum("intakes").over(Window.partitionBy("start"))  # twelve rows each
    seasons = seasons.agg(F.sum("intake_count").alias("intakes")).select("start", "ahead", share.alias("share"))
    levels = past.where("back <= 12").groupBy("start", "animal_type").agg(F.sum("intake_count").alias("level"))

    periods = counts.select("animal_type").distinct().select("animal_type", starts)
    wanted = periods.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")).withColumn("month", F.add_months("start", F.col("ahead")))
    found = wanted.join(seasons, ["start", "ahead"], "left").join(levels, ["start", "animal_type"], "left")
    year_before = counts.select("animal_type", F.add_months("month", 12).alias("month"), F.col("intake_count").alias("year_before"))
    found = found.join(year_before, ["animal_type", "month"], "left")
    seasonal = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0))
    return found.join(counts, ["animal_type", "month"], "left").select(
        "month",
        "animal_type",
        F.when(F.col("month") < latest, F.coalesce("intake_count", F.lit(0))).alias("intake_count"),
        ((seasonal + F.coalesce("year_before", F.lit(0))) / 2).alias("forecast_count"),
    )
