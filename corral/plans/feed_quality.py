"""Checks on delivered feed lines: audits, duplicates, lateness, profiling, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.functions.dates import parse_written_date
from corral.functions.tokens import null_tokens
from corral.operators.audits import foreign_key_violations, null_counts, primary_key_violations, profile_columns
from corral.operators.keys import row_fingerprint
from corral.plans.cleaning import (
    CLEAN_ROWS_SQL_CTES,
    clean_outcomes,
    sql_null_token_value,
    sql_written_date,
)
from corral.plans.warehouse import FACT_REQUIRED
from corral.sources.feed import FEED_COLUMNS, ingest_outcome_feed

EVENT_KEY: tuple[str, ...] = ("animal_id", "outcome_date", "outcome_type", "outcome_subtype")
LATE_AFTER_DAYS = 7


def audit_primary_key(clean: DataFrame) -> DataFrame:
    """Outcome events whose natural key is missing or repeated."""
    return primary_key_violations(clean, EVENT_KEY)


def audit_foreign_key(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed animals with no registry row, with their clean row counts."""
    found = foreign_key_violations(clean, registry, ["animal_id"])
    return found.withColumnRenamed("row_count", "outcome_rows")


def audit_not_null(clean: DataFrame) -> DataFrame:
    """Clean rows that each required fact column leaves out of the fact table."""
    return null_counts(clean, FACT_REQUIRED)


def duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Groups of two or more raw lines equal in all twelve business columns."""
    return (
        feed.groupBy(*FEED_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
    )


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Clean rows with batch, arrival time and ``delay`` = arrival date - outcome date in days."""
    clean = clean_outcomes(feed, keep=("batch_id", "received_at"))
    return clean.withColumn("delay", F.datediff(F.to_date("received_at"), F.col("outcome_date")))


def late_arrival_report(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    d = arrival_delays(feed)
    return d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("outcome_date").alias("dated_lines"),
        F.sum((F.col("delay") > late_after_days).cast("long")).alias("late_lines"),
        F.max("delay").alias("max_delay_days"),
    ).fillna(0, ["late_lines"])


def column_null_profile(feed: DataFrame) -> DataFrame:
    """Row, NULL and exact distinct counts for every feed column (after missing tokens)."""
    return profile_columns(ingest_outcome_feed(feed))


def reconcile_feed_batches(batches: DataFrame, feed: DataFrame) -> DataFrame:
    received = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_rows"))
    joined = batches.select("batch_id", "declared_rows").join(received, "batch_id", "full_outer")
    status = (
        F.when(F.col("declared_rows").isNull(), "missing_manifest")
        .when(F.col("received_rows").isNull(), "missing_file")
        .when(F.col("declared_rows") != F.col("received_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "batch_id", "declared_rows", F.coalesce("received_rows", F.lit(0)).alias("received_rows"),
        status.alias("status"),
    )


# Problems that keep a feed line out of the warehouse, and the test for each.
PROBLEMS: tuple[str, ...] = ("bad_birth_date", "bad_outcome_date", "missing_animal_id", "missing_animal_type")


def feed_problems(feed: DataFrame) -> DataFrame:
    """Feed lines with a sorted, de-duplicated ``problems`` list (empty when the line is fine)."""
    checks = {
        "missing_animal_id": null_tokens("animal_id").isNull(),
        "bad_outcome_date": parse_written_date(null_tokens("date_time")).isNull(),
        "bad_birth_date": parse_written_date(null_tokens("birth_date")).isNull(),
        "missing_animal_type": null_tokens("animal_type").isNull(),
    }
    found = F.array(*[F.when(checks[p], F.lit(p)) for p in PROBLEMS])
    return feed.withColumn("problems", F.array_sort(F.array_compact(found)))


def validate_outcome_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (lines fit for the warehouse, quarantined lines with problems)."""
    checked = feed_problems(feed)
    has = F.size("problems") > 0
    passed = checked.where(~has).drop("problems")
    quarantined = checked.where(has).select(
        "animal_id", "date_time", "birth_date", "animal_type", "batch_id", "received_at", "problems"
    )
    return passed, quarantined


_C = f"WITH {CLEAN_ROWS_SQL_CTES}"

AUDIT_PRIMARY_KEY_SQL = f"""{_C}
SELECT animal_id, outcome_date, outcome_type, outcome_subtype, count(*) AS row_count
FROM clean_rows GROUP BY ALL
HAVING count(*) > 1 OR animal_id IS NULL OR outcome_date IS NULL"""

AUDIT_FOREIGN_KEY_SQL = f"""{_C}
SELECT animal_id, count(*) AS outcome_rows FROM clean_rows
WHERE animal_id IS NOT NULL AND animal_id NOT IN (SELECT animal_id FROM animal_registry WHERE animal_id IS NOT NULL)
GROUP BY animal_id"""

AUDIT_NOT_NULL_SQL = f"""{_C}
SELECT 'animal_id' AS column_name, count(*) FILTER (WHERE animal_id IS NULL) AS null_rows FROM clean_rows
UNION ALL SELECT 'outcome_date', count(*) FILTER (WHERE outcome_date IS NULL) FROM clean_rows
UNION ALL SELECT 'animal_type', count(*) FILTER (WHERE animal_type IS NULL) FROM clean_rows
UNION ALL SELECT 'age_years', count(*) FILTER (WHERE age_years IS NULL) FROM clean_rows"""

DUPLICATE_FEED_LINES_SQL = """
SELECT animal_id, name, date_time, month_year, birth_date, outcome_type, outcome_subtype, animal_type,
       sex_upon_outcome, age_upon_outcome, breed, color, count(*) AS copies,
       count(DISTINCT batch_id) AS batch_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM outcome_feed GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""{_C}
SELECT batch_id, count(*) AS line_count, count(outcome_date) AS dated_lines,
       count(*) FILTER (WHERE datediff('day', outcome_date, CAST(received_at AS DATE)) > 7) AS late_lines,
       CAST(max(datediff('day', outcome_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM clean_rows GROUP BY batch_id"""

COLUMN_NULL_PROFILE_SQL = (
    f"{_C}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count FROM feed_tokens"
        for c in (*FEED_COLUMNS, "batch_id", "received_at")
    )
)

RECONCILE_FEED_BATCHES_SQL = """
WITH r AS (SELECT batch_id, count(*) AS n FROM outcome_feed GROUP BY batch_id)
SELECT coalesce(b.batch_id, r.batch_id) AS batch_id, b.declared_rows, coalesce(r.n, 0) AS received_rows,
       CASE WHEN b.batch_id IS NULL THEN 'missing_manifest' WHEN r.n IS NULL THEN 'missing_file'
            WHEN b.declared_rows <> r.n THEN 'count_mismatch' ELSE 'ok' END AS status
FROM feed_batches b FULL OUTER JOIN r ON b.batch_id = r.batch_id"""

VALIDATE_OUTCOME_FEED_SQL = f"""
SELECT animal_id, date_time, birth_date, animal_type, batch_id, received_at, problems FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN {sql_written_date('birth_date')} IS NULL THEN 'bad_birth_date' END,
      CASE WHEN {sql_written_date('date_time')} IS NULL THEN 'bad_outcome_date' END,
      CASE WHEN ({sql_null_token_value('animal_id')}) IS NULL THEN 'missing_animal_id' END,
      CASE WHEN ({sql_null_token_value('animal_type')}) IS NULL THEN 'missing_animal_type' END],
      lambda x: x IS NOT NULL)) AS problems
  FROM outcome_feed)
WHERE len(problems) > 0"""


def feed_batch_quality(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery file: lines, and how many are quarantined, repeated or late.

    * quarantined: the line has at least one of the quarantine problems
    * repeated: the line repeats an event (all twelve business columns equal)
      already delivered earlier; the first copy by arrival time, then file id, is
      the original, every other copy counts as repeated in its own file
    * late: the outcome date is known and the line arrived more than
      ``late_after_days`` days after it

    Each measure is reduced per file or per (event, file) on the map side, so a
    file or an event holding many lines never meets in one task.
    """
    checked = feed_problems(feed).select(
        "batch_id", row_fingerprint(FEED_COLUMNS).alias("event"), "received_at",
        (F.size("problems") > 0).cast("long").alias("quarantined"),
        F.datediff(F.to_date("received_at"), parse_written_date(null_tokens("date_time"))).alias("delay"),
    )
    per_file = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quarantined").alias("quarantined_lines"),
        F.sum((F.col("delay") > late_after_days).cast("long")).alias("late_lines"),
    )
    per_event_file = checked.groupBy("event", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_here")
    )
    # One row per (event, file): the window over an event spans only the files that hold it.
    first = Window.partitionBy("event")
    ranked = per_event_file.withColumn(
        "is_first_file",
        F.struct("first_here", "batch_id") == F.min(F.struct("first_here", "batch_id")).over(first),
    )
    repeats = ranked.groupBy("batch_id").agg(
        F.sum(F.col("n") - F.col("is_first_file").cast("long")).alias("repeated_lines")
    )
    return per_file.join(repeats, "batch_id").select(
        "batch_id", "line_count", "quarantined_lines", "repeated_lines",
        F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        (F.col("quarantined_lines") / F.col("line_count")).alias("quarantined_share"),
        (F.col("repeated_lines") / F.col("line_count")).alias("repeated_share"),
    )


_KEY = ", ".join(FEED_COLUMNS)

FEED_BATCH_QUALITY_SQL = f"""
WITH f AS (
  SELECT batch_id,
         CASE WHEN ({sql_null_token_value('animal_id')}) IS NULL OR ({sql_null_token_value('animal_type')}) IS NULL
                   OR {sql_written_date('date_time')} IS NULL OR {sql_written_date('birth_date')} IS NULL
              THEN 1 ELSE 0 END AS quarantined,
         datediff('day', {sql_written_date('date_time')}, CAST(received_at AS DATE)) AS delay
  FROM outcome_feed),
per_file AS (
  SELECT batch_id, count(*) AS line_count, CAST(sum(quarantined) AS BIGINT) AS quarantined_lines,
         count(*) FILTER (WHERE delay > 7) AS late_lines
  FROM f GROUP BY batch_id),
pe AS (SELECT {_KEY}, batch_id, count(*) AS n, min(received_at) AS fh FROM outcome_feed GROUP BY ALL),
flagged AS (
  SELECT batch_id, n,
         CASE WHEN {{'t': fh, 'b': batch_id}} = min({{'t': fh, 'b': batch_id}}) OVER (PARTITION BY {_KEY})
              THEN 1 ELSE 0 END AS is_first
  FROM pe),
r AS (SELECT batch_id, CAST(sum(n - is_first) AS BIGINT) AS repeated_lines FROM flagged GROUP BY batch_id)
SELECT p.batch_id, p.line_count, p.quarantined_lines, r.repeated_lines, p.late_lines,
       p.quarantined_lines / p.line_count AS quarantined_share, r.repeated_lines / p.line_count AS repeated_share
FROM per_file p JOIN r ON p.batch_id = r.batch_id"""
