"""Reports over cleaned outcome rows (repeats kept): mixes, rates, timelines, rankings.

All of them aggregate on the map side before shuffling. Per-animal sequences
(transitions, returns after adoption) are first collapsed to one row per distinct
(animal, date, ...) so an animal holding a large share of the feed, such as the
placeholder id for unidentified wildlife, costs at most one row per distinct day
and outcome rather than one row per line in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corral.functions.dates import weekday_name
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES, NO_OUTCOME
from corral.session import cut_lineage

ADOPTION = "Adoption"


def _count() -> Column:
    return F.count(F.lit(1))


def _is_adoption() -> Column:
    return F.sum((F.col("outcome_type") == ADOPTION).cast("long"))


def adoption_rate_by_status(clean: DataFrame) -> DataFrame:
    rows = clean.where((F.col("outcome_type") != NO_OUTCOME) & F.col("animal_type").isNotNull())
    return rows.groupBy("animal_type", "rp_status").agg(
        _count().alias("outcome_count"), _is_adoption().alias("adoption_count")
    ).withColumn("adoption_rate", F.col("adoption_count") / F.col("outcome_count"))


def outcomes_by_age(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("animal_type").isNotNull() & F.col("age_years").isNotNull())
    return rows.groupBy("animal_type", "age_years").agg(
        _count().alias("outcome_count"), _is_adoption().alias("adoption_count")
    )


def _share_within(counts: DataFrame, group: str, count: str, name: str) -> DataFrame:
    # The window runs over the aggregated table (one row per group pair), not over outcome rows.
    return counts.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(group)))


def outcome_mix_by_animal_type(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("animal_type", "outcome_type").agg(_count().alias("outcome_count"))
    return _share_within(counts, "animal_type", "outcome_count", "share")


def subtype_breakdown(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("outcome_type", "outcome_subtype").agg(_count().alias("outcome_count"))
    return _share_within(counts, "outcome_type", "outcome_count", "share_of_type")


def monthly_outcomes_by_type(clean: DataFrame) -> DataFrame:
    d = F.col("outcome_date")
    return (
        clean.where(d.isNotNull())
        .groupBy(F.year(d).alias("outcome_year"), F.month(d).alias("outcome_month"), "outcome_type")
        .agg(_count().alias("outcome_count"))
    )


def monthly_outcomes_yoy(clean: DataFrame) -> DataFrame:
    d = F.col("outcome_date")
    months = (
        clean.where(d.isNotNull())
        .groupBy(F.year(d).alias("outcome_year"), F.month(d).alias("outcome_month"))
        .agg(_count().alias("outcome_count"))
    )
    prior = months.select(
        (F.col("outcome_year") + 1).alias("outcome_year"),
        "outcome_month",
        F.col("outcome_count").alias("prior_year_count"),
    )
    joined = months.join(prior, ["outcome_year", "outcome_month"], "left").fillna(0, ["prior_year_count"])
    return joined.select(
        "outcome_year", "outcome_month", "outcome_count", "prior_year_count",
        F.when(F.col("prior_year_count") > 0, F.col("outcome_count") / F.col("prior_year_count") - 1)
        .alias("change_ratio"),
    )


def busiest_weekdays(clean: DataFrame) -> DataFrame:
    """Outcome counts for all seven weekdays (0 where none) with a competition rank."""
    spark = clean.sparkSession
    # 2024-01-01 was a Monday; the seven names are generated, not typed in.
    days = spark.range(7).select(
        weekday_name(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int"))).alias("outcome_weekday")
    )
    counts = (
        clean.where(F.col("outcome_date").isNotNull())
        .groupBy(weekday_name("outcome_date").alias("outcome_weekday"))
        .agg(_count().alias("outcome_count"))
    )
    full = days.join(counts, "outcome_weekday", "left").fillna(0, ["outcome_count"])
    return full.withColumn(
        "weekday_rank", F.rank().over(Window.orderBy(F.desc("outcome_count"))).cast("int")
    )


def top_breeds_by_type(clean: DataFrame, k: int = 5) -> DataFrame:
    rows = clean.where(F.col("animal_type").isNotNull() & F.col("breed").isNotNull())
    counts = rows.groupBy("animal_type", "breed").agg(_count().alias("outcome_count"))
    w = Window.partitionBy("animal_type").orderBy(F.desc("outcome_count"), F.asc("breed"))
    return (
        counts.withColumn("breed_rank", F.row_number().over(w).cast("int"))
        .where(F.col("breed_rank") <= k)
        .select("animal_type", "breed_rank", "breed", "outcome_count")
    )


def negative_age_outcomes(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("birth_date") > F.col("outcome_date")).select(
        "animal_id", "outcome_date", "birth_date",
        F.datediff("birth_date", "outcome_date").alias("days_before_birth"),
        "age_years",
    )


def days_between_outcomes(clean: DataFrame) -> DataFrame:
    dated = clean.where(F.col("animal_id").isNotNull() & F.col("outcome_date").isNotNull())
    days = dated.select("animal_id", "outcome_date").distinct()
    spans = days.groupBy("animal_id").agg(
        F.min("outcome_date").alias("first_date"),
        F.max("outcome_date").alias("last_date"),
        _count().alias("date_count"),
    )
    return spans.where(F.col("date_count") >= 2).withColumn(
        "mean_gap_days",
        F.datediff("last_date", "first_date") / (F.col("date_count") - 1),
    )


def outcome_transitions(clean: DataFrame) -> DataFrame:
    """Counts of consecutive (from, to) outcome types per animal.

    Rows are ordered by date, type and subtype. Rows equal in those three are
    interchangeable, so each such group of ``m`` rows contributes ``m - 1``
    type-to-same-type transitions plus one transition to the next group. The lag
    window therefore runs over distinct (animal, date, type, subtype) groups only.
    """
    dated = clean.where(F.col("animal_id").isNotNull() & F.col("outcome_date").isNotNull())
    groups = dated.groupBy("animal_id", "outcome_date", "outcome_type", "outcome_subtype").agg(
        _count().alias("m")
    )
    w = Window.partitionBy("animal_id").orderBy("outcome_date", "outcome_type", "outcome_subtype")
    with_next = groups.select("outcome_type", "m", F.lead("outcome_type").over(w).alias("next_type"))
    # Each group row yields its repeats (type to itself, m - 1 times) and its step to the next group.
    pairs = with_next.selectExpr(
        "stack(2, outcome_type, outcome_type, m - 1, outcome_type, next_type, "
        "CASE WHEN next_type IS NULL THEN 0L ELSE 1L END) AS (from_type, to_type, k)"
    ).where(F.col("k") > 0)
    return pairs.groupBy("from_type", "to_type").agg(F.sum("k").alias("transition_count"))


def outcome_after_adoption(clean: DataFrame) -> DataFrame:
    """Each (animal, adoption date) followed by that animal's next later outcome."""
    dated = clean.where(F.col("animal_id").isNotNull() & F.col("outcome_date").isNotNull())
    days = dated.groupBy("animal_id", "outcome_date").agg(
        F.max((F.col("outcome_type") == ADOPTION).cast("int")).alias("adopted"),
        # The few outcome types of one day; a set keeps the aggregation hash-based.
        F.array_min(F.collect_set("outcome_type")).alias("first_type"),
    )
    w = Window.partitionBy("animal_id").orderBy("outcome_date")
    nxt = days.select(
        "animal_id", "outcome_date", "adopted",
        F.lead("outcome_date").over(w).alias("next_outcome_date"),
        F.lead("first_type").over(w).alias("next_outcome_type"),
    )
    return nxt.where((F.col("adopted") == 1) & F.col("next_outcome_date").isNotNull()).select(
        "animal_id",
        F.col("outcome_date").alias("adoption_date"),
        "next_outcome_date",
        "next_outcome_type",
        F.datediff("next_outcome_date", "outcome_date").alias("days_until_next"),
    )


def animal_outcome_history(clean: DataFrame) -> DataFrame:
    """One row per animal with all of its outcome rows as an ordered list.

    The list is the result itself, so an animal's whole history is assembled in
    one place; lists are built from partial per-partition lists.
    """
    rows = clean.where(F.col("animal_id").isNotNull())
    entry = F.struct(
        F.col("outcome_date").isNull().alias("k0"),
        F.col("outcome_date"),
        F.col("outcome_type"),
        F.col("outcome_subtype"),
        F.col("age_years"),
    )
    lists = rows.groupBy("animal_id").agg(F.sort_array(F.collect_list(entry)).alias("_h"))
    history = F.transform(
        "_h",
        lambda e: F.struct(
            e["outcome_date"].alias("outcome_date"),
            e["outcome_type"].alias("outcome_type"),
            e["outcome_subtype"].alias("outcome_subtype"),
            e["age_years"].alias("age_years"),
        ),
    )
    return lists.select(
        "animal_id", F.size("_h").cast("long").alias("outcome_rows"), history.alias("history")
    )


ATTRIBUTES: tuple[str, ...] = ("name", "birth_date", "animal_type", "breed", "color")


def conflicting_animal_attributes(clean: DataFrame) -> DataFrame:
    """(animal, attribute) pairs where the animal's rows hold two or more distinct values."""
    rows = clean.where(F.col("animal_id").isNotNull()).select(
        "animal_id", *[F.col(a).cast("string").alias(a) for a in ATTRIBUTES]
    )
    long = rows.unpivot("animal_id", list(ATTRIBUTES), "attribute", "value").where(
        F.col("value").isNotNull()
    )
    values = long.distinct()
    return (
        values.groupBy("animal_id", "attribute")
        .agg(_count().alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )


def standardized_age_by_type(clean: DataFrame) -> DataFrame:
    """Age z-score within each animal type; statistics are joined back, not windowed."""
    rows = clean.where(F.col("animal_type").isNotNull() & F.col("age_years").isNotNull())
    stats = rows.groupBy("animal_type").agg(
        F.avg("age_years").alias("_mean"), F.stddev_samp("age_years").alias("_sd")
    )
    joined = rows.join(cut_lineage(stats, "group-statistics"), "animal_type")
    z = F.when(F.col("_sd") > 0, (F.col("age_years") - F.col("_mean")) / F.col("_sd"))
    return joined.select("animal_id", "outcome_date", "animal_type", "age_years", z.alias("age_z"))


# --- The same reports in DuckDB SQL over the cleaned rows. -----------------------------------

_C = f"WITH {CLEAN_ROWS_SQL_CTES}"

ADOPTION_RATE_BY_STATUS_SQL = f"""{_C}
SELECT animal_type, rp_status, count(*) AS outcome_count,
       CAST(sum(CASE WHEN outcome_type = 'Adoption' THEN 1 ELSE 0 END) AS BIGINT) AS adoption_count,
       sum(CASE WHEN outcome_type = 'Adoption' THEN 1 ELSE 0 END) / count(*) AS adoption_rate
FROM clean_rows WHERE outcome_type <> '-' AND animal_type IS NOT NULL
GROUP BY animal_type, rp_status"""

OUTCOMES_BY_AGE_SQL = f"""{_C}
SELECT animal_type, age_years, count(*) AS outcome_count,
       CAST(sum(CASE WHEN outcome_type = 'Adoption' THEN 1 ELSE 0 END) AS BIGINT) AS adoption_count
FROM clean_rows WHERE animal_type IS NOT NULL AND age_years IS NOT NULL
GROUP BY animal_type, age_years"""

OUTCOME_MIX_BY_ANIMAL_TYPE_SQL = f"""{_C}
SELECT animal_type, outcome_type, count(*) AS outcome_count,
       count(*) / sum(count(*)) OVER (PARTITION BY animal_type) AS share
FROM clean_rows GROUP BY animal_type, outcome_type"""

SUBTYPE_BREAKDOWN_SQL = f"""{_C}
SELECT outcome_type, outcome_subtype, count(*) AS outcome_count,
       count(*) / sum(count(*)) OVER (PARTITION BY outcome_type) AS share_of_type
FROM clean_rows GROUP BY outcome_type, outcome_subtype"""

MONTHLY_OUTCOMES_BY_TYPE_SQL = f"""{_C}
SELECT CAST(year(outcome_date) AS INTEGER) AS outcome_year, CAST(month(outcome_date) AS INTEGER) AS outcome_month,
       outcome_type, count(*) AS outcome_count
FROM clean_rows WHERE outcome_date IS NOT NULL GROUP BY ALL"""

MONTHLY_OUTCOMES_YOY_SQL = f"""{_C}, m AS (
  SELECT CAST(year(outcome_date) AS INTEGER) AS outcome_year, CAST(month(outcome_date) AS INTEGER) AS outcome_month,
         count(*) AS outcome_count
  FROM clean_rows WHERE outcome_date IS NOT NULL GROUP BY ALL)
SELECT a.outcome_year, a.outcome_month, a.outcome_count, coalesce(b.outcome_count, 0) AS prior_year_count,
       CASE WHEN coalesce(b.outcome_count, 0) > 0 THEN a.outcome_count / b.outcome_count - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON b.outcome_year = a.outcome_year - 1 AND b.outcome_month = a.outcome_month"""

BUSIEST_WEEKDAYS_SQL = f"""{_C}, days AS (
  SELECT strftime(DATE '2024-01-01' + CAST(i AS INTEGER), '%A') AS outcome_weekday FROM range(7) t(i)),
c AS (SELECT strftime(outcome_date, '%A') AS outcome_weekday, count(*) AS n
      FROM clean_rows WHERE outcome_date IS NOT NULL GROUP BY 1)
SELECT d.outcome_weekday, coalesce(c.n, 0) AS outcome_count,
       CAST(rank() OVER (ORDER BY coalesce(c.n, 0) DESC) AS INTEGER) AS weekday_rank
FROM days d LEFT JOIN c ON c.outcome_weekday = d.outcome_weekday"""

TOP_BREEDS_BY_TYPE_SQL = f"""{_C}
SELECT animal_type, CAST(breed_rank AS INTEGER) AS breed_rank, breed, outcome_count FROM (
  SELECT animal_type, breed, count(*) AS outcome_count,
         row_number() OVER (PARTITION BY animal_type ORDER BY count(*) DESC, breed) AS breed_rank
  FROM clean_rows WHERE animal_type IS NOT NULL AND breed IS NOT NULL GROUP BY animal_type, breed)
WHERE breed_rank <= 5"""

NEGATIVE_AGE_OUTCOMES_SQL = f"""{_C}
SELECT animal_id, outcome_date, birth_date, CAST(datediff('day', outcome_date, birth_date) AS INTEGER) AS days_before_birth,
       age_years
FROM clean_rows WHERE birth_date > outcome_date"""

DAYS_BETWEEN_OUTCOMES_SQL = f"""{_C}
SELECT animal_id, min(outcome_date) AS first_date, max(outcome_date) AS last_date,
       count(DISTINCT outcome_date) AS date_count,
       datediff('day', min(outcome_date), max(outcome_date)) / (count(DISTINCT outcome_date) - 1) AS mean_gap_days
FROM clean_rows WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL
GROUP BY animal_id HAVING count(DISTINCT outcome_date) >= 2"""

OUTCOME_TRANSITIONS_SQL = f"""{_C}
SELECT from_type, to_type, count(*) AS transition_count FROM (
  SELECT outcome_type AS from_type,
         lead(outcome_type) OVER (PARTITION BY animal_id ORDER BY outcome_date, outcome_type, outcome_subtype) AS to_type
  FROM clean_rows WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL)
WHERE to_type IS NOT NULL GROUP BY from_type, to_type"""

OUTCOME_AFTER_ADOPTION_SQL = f"""{_C}, d AS (
  SELECT DISTINCT animal_id, outcome_date AS adoption_date FROM clean_rows
  WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL AND outcome_type = 'Adoption'),
n AS (
  SELECT d.animal_id, d.adoption_date, min(c.outcome_date) AS next_outcome_date
  FROM d JOIN clean_rows c ON c.animal_id = d.animal_id AND c.outcome_date > d.adoption_date
  GROUP BY d.animal_id, d.adoption_date)
SELECT n.animal_id, n.adoption_date, n.next_outcome_date, min(c.outcome_type) AS next_outcome_type,
       CAST(datediff('day', n.adoption_date, n.next_outcome_date) AS INTEGER) AS days_until_next
FROM n JOIN clean_rows c ON c.animal_id = n.animal_id AND c.outcome_date = n.next_outcome_date
GROUP BY n.animal_id, n.adoption_date, n.next_outcome_date"""

ANIMAL_OUTCOME_HISTORY_SQL = f"""{_C}
SELECT animal_id, CAST(count(*) AS BIGINT) AS outcome_rows,
       list({{'outcome_date': outcome_date, 'outcome_type': outcome_type, 'outcome_subtype': outcome_subtype,
              'age_years': age_years}}
            ORDER BY outcome_date NULLS LAST, outcome_type, outcome_subtype, age_years NULLS FIRST) AS history
FROM clean_rows WHERE animal_id IS NOT NULL GROUP BY animal_id"""

CONFLICTING_ANIMAL_ATTRIBUTES_SQL = f"""{_C}, v AS (
  SELECT animal_id, 'name' AS attribute, name AS value FROM clean_rows
  UNION ALL SELECT animal_id, 'birth_date', CAST(birth_date AS VARCHAR) FROM clean_rows
  UNION ALL SELECT animal_id, 'animal_type', animal_type FROM clean_rows
  UNION ALL SELECT animal_id, 'breed', breed FROM clean_rows
  UNION ALL SELECT animal_id, 'color', color FROM clean_rows)
SELECT animal_id, attribute, count(DISTINCT value) AS distinct_values
FROM v WHERE animal_id IS NOT NULL GROUP BY animal_id, attribute HAVING count(DISTINCT value) >= 2"""

STANDARDIZED_AGE_BY_TYPE_SQL = f"""{_C}, r AS (
  SELECT * FROM clean_rows WHERE animal_type IS NOT NULL AND age_years IS NOT NULL),
s AS (SELECT animal_type, avg(age_years) AS m, stddev_samp(age_years) AS sd FROM r GROUP BY animal_type)
SELECT r.animal_id, r.outcome_date, r.animal_type, r.age_years,
       CASE WHEN s.sd > 0 THEN (r.age_years - s.m) / s.sd END AS age_z
FROM r JOIN s ON r.animal_type = s.animal_type"""
