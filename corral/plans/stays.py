"""Shelter stays: each intake matched with the outcome that ended it, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.functions.dates import parse_written_date
from corral.functions.tokens import null_tokens, sql_null_token_value
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES, sql_written_date


def clean_intakes(intake_feed: DataFrame) -> DataFrame:
    """(animal_id, intake_date, intake_type) per delivered line, under the token and date rules of outcomes."""
    return intake_feed.select(
        null_tokens("animal_id").alias("animal_id"),
        parse_written_date(null_tokens("date_time")).alias("intake_date"),
        null_tokens("intake_type").alias("intake_type"),
    )


def match_stays(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per (animal_id, intake_date) with its outcome, if any, and the animal's next intake.

    The outcome is the animal's earliest on or after the intake and before its next intake.
    Both sides are first reduced to one row per animal and date, so the sorted window over an
    animal spans at most as many rows as the calendar has days, however many lines it has.
    """
    came = intakes.select(
        "animal_id", F.col("intake_date").alias("day"), F.lit(True).alias("came"), "intake_type",
        F.lit(None).cast("string").alias("outcome_type"),
    )
    left = outcomes.select(
        "animal_id", F.col("outcome_date").alias("day"), F.lit(None).cast("boolean").alias("came"),
        F.lit(None).cast("string").alias("intake_type"), "outcome_type",
    )
    days = (
        came.unionByName(left)
        .where("animal_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("animal_id", "day")
        .agg(F.max("came").alias("came"), F.min("intake_type").alias("intake_type"), F.min("outcome_type").alias("outcome_type"))
    )
    # Latest day first, so that what comes next for an animal has been seen already.
    later = Window.partitionBy("animal_id").orderBy(F.desc("day"))
    from_here = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = later.rowsBetween(Window.unboundedPreceding, -1)
    outcome = F.when(F.col("outcome_type").isNotNull(), F.struct("day", "outcome_type"))
    matched = days.select(
        "animal_id", "day", "came", "intake_type",
        F.last(outcome, ignorenulls=True).over(from_here).alias("outcome"),
        F.last(F.when(F.col("came"), F.col("day")), ignorenulls=True).over(after).alias("next_intake_date"),
    ).where("came")
    ended = F.col("next_intake_date").isNull() | (F.col("outcome.day") < F.col("next_intake_date"))
    return matched.select(
        "animal_id",
        F.col("day").alias("intake_date"),
        "intake_type",
        F.when(ended, F.col("outcome.day")).alias("outcome_date"),
        F.when(ended, F.col("outcome.outcome_type")).alias("outcome_type"),
        "next_intake_date",
    )


def length_of_stay(stays: DataFrame) -> DataFrame:
    """Every stay with its length in days; NULL while the animal has no outcome."""
    return stays.drop("next_intake_date").withColumn("stay_days", F.datediff("outcome_date", "intake_date"))


def daily_shelter_population(stays: DataFrame) -> DataFrame:
    """Animals in care on every calendar date, with the stays that began and ended on it.

    A stay without an outcome lasts until the animal's next intake, or is still open. Stays
    become arrivals and departures, which are summed per date before the running total.
    """
    end = F.coalesce("outcome_date", "next_intake_date")
    change = lambda day, care, came, left: F.struct(
        day.alias("calendar_date"), F.lit(care).alias("care"), F.lit(came).alias("came"), left.cast("int").alias("left")
    )
    changes = stays.select(
        F.inline(F.array(change(F.col("intake_date"), 1, 1, F.lit(0)), change(end, -1, 0, F.col("outcome_date").isNotNull())))
    ).where("calendar_date IS NOT NULL")
    per_day = changes.groupBy("calendar_date").agg(*[F.sum(c).alias(c) for c in ("care", "came", "left")])
    calendar = per_day.agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    )
    so_far = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per date
    return calendar.join(per_day, "calendar_date", "left").select(
        "calendar_date",
        F.coalesce(F.sum("care").over(so_far), F.lit(0)).alias("animals_in_care"),
        F.coalesce("came", F.lit(0)).cast("long").alias("intake_count"),
        F.coalesce("left", F.lit(0)).cast("long").alias("outcome_count"),
    )


def intake_to_outcome_report(stays: DataFrame) -> DataFrame:
    """For each way animals come in, how their stays end: counts, shares and the median length."""
    groups = length_of_stay(stays).groupBy("intake_type", "outcome_type").agg(
        F.count(F.lit(1)).alias("stay_count"), F.median("stay_days").alias("median_days")
    )
    share = F.col("stay_count") / F.sum("stay_count").over(Window.partitionBy("intake_type"))
    return groups.select("intake_type", "outcome_type", "stay_count", share.alias("share"), "median_days")


def stay_survival(stays: DataFrame) -> DataFrame:
    """Share of stays still going on after any number of days, per intake type (Kaplan-Meier).

    A stay without an outcome counts for as long as the animal is known to have been there: until
    its next intake or, without one, the last date of any stay. The running sums and products
    see one row for each type and length, not one for each stay.
    """
    last_date = stays.agg(F.max(F.greatest("intake_date", "outcome_date"))).scalar()
    seen_until = F.coalesce("outcome_date", "next_intake_date", last_date)
    lengths = stays.groupBy("intake_type", F.datediff(seen_until, "intake_date").alias("days")).agg(
        F.count("outcome_date").alias("ended"), F.count(F.lit(1)).alias("seen")
    )
    by_days = Window.partitionBy("intake_type").orderBy("days")
    at_risk = F.sum("seen").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay_on = (F.col("at_risk") - F.col("ended")) / F.col("at_risk")
    so_far = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", at_risk)
        .where("ended > 0")
        .select("intake_type", "days", "ended", "at_risk", F.product(stay_on).over(so_far).alias("share_in_care"))
    )


# --- The same stays in DuckDB SQL, found by comparing every intake with every outcome. -------

STAYS_SQL_CTES = f"""{CLEAN_ROWS_SQL_CTES},
intake_tokens AS (
  SELECT {sql_null_token_value('animal_id')} AS animal_id, {sql_null_token_value('date_time')} AS date_time,
         {sql_null_token_value('intake_type')} AS intake_type FROM intake_feed),
intake_dated AS (SELECT animal_id, {sql_written_date('date_time')} AS intake_date, intake_type FROM intake_tokens),
intake_days AS (
  SELECT animal_id, intake_date, min(intake_type) AS intake_type FROM intake_dated
  WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL GROUP BY animal_id, intake_date),
bounded AS (
  SELECT *, (SELECT min(n.intake_date) FROM intake_days n
             WHERE n.animal_id = i.animal_id AND n.intake_date > i.intake_date) AS next_intake_date
  FROM intake_days i),
stays AS (
  SELECT b.animal_id, b.intake_date, any_value(b.intake_type) AS intake_type, min(o.outcome_date) AS outcome_date,
         arg_min(o.outcome_type, (o.outcome_date, o.outcome_type)) AS outcome_type,
         any_value(b.next_intake_date) AS next_intake_date
  FROM bounded b LEFT JOIN clean_rows o
    ON o.animal_id = b.animal_id AND o.outcome_date >= b.intake_date
   AND (b.next_intake_date IS NULL OR o.outcome_date < b.next_intake_date)
  GROUP BY b.animal_id, b.intake_date)"""

LENGTH_OF_STAY_SQL = f"""WITH {STAYS_SQL_CTES}
SELECT animal_id, intake_date, intake_type, outcome_date, outcome_type,
       CAST(outcome_date - intake_date AS INTEGER) AS stay_days FROM stays"""

DAILY_SHELTER_POPULATION_SQL = f"""WITH {STAYS_SQL_CTES},
calendar AS (
  SELECT CAST(unnest(generate_series(min(intake_date), greatest(max(intake_date), max(outcome_date)), INTERVAL 1 DAY)) AS DATE)
           AS calendar_date FROM stays)
SELECT calendar_date,
       count(*) FILTER (WHERE intake_date <= calendar_date
         AND calendar_date < coalesce(outcome_date, next_intake_date, DATE '9999-12-31')) AS animals_in_care,
       count(*) FILTER (WHERE intake_date = calendar_date) AS intake_count,
       count(*) FILTER (WHERE outcome_date = calendar_date) AS outcome_count
FROM calendar CROSS JOIN stays GROUP BY calendar_date"""

INTAKE_TO_OUTCOME_REPORT_SQL = f"""WITH {STAYS_SQL_CTES}
SELECT s.intake_type, s.outcome_type, count(*) AS stay_count, count(*) / any_value(t.n) AS share,
       median(outcome_date - intake_date) AS median_days
FROM stays s JOIN (SELECT intake_type, count(*) AS n FROM stays GROUP BY ALL) t
  ON s.intake_type IS NOT DISTINCT FROM t.intake_type
GROUP BY s.intake_type, s.outcome_type"""

STAY_SURVIVAL_SQL = f"""WITH {STAYS_SQL_CTES},
lengths AS (
  SELECT intake_type, outcome_date IS NOT NULL AS has_ended,
         CAST(coalesce(outcome_date, next_intake_date, (SELECT greatest(max(intake_date), max(outcome_date)) FROM stays))
              - intake_date AS INTEGER) AS days
  FROM stays),
ends AS (
  SELECT e.intake_type, e.days, count(*) AS ended,
         (SELECT count(*) FROM lengths l WHERE l.intake_type IS NOT DISTINCT FROM e.intake_type AND l.days >= e.days) AS at_risk
  FROM lengths e WHERE has_ended GROUP BY e.intake_type, e.days)
SELECT intake_type, days, ended, at_risk,
       product(1 - ended / at_risk) OVER (PARTITION BY intake_type ORDER BY days) AS share_in_care
FROM ends"""
