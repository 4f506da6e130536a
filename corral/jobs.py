"""One entry point per named job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of parquet tables (``outcome_feed.parquet``,
``animal_registry.parquet``, ...). Each job reads the tables it needs from there
and returns a lazy DataFrame. Jobs that store results write below the session's
checkpoint folder (see ``corral.session``) and return what they stored, read
back: jobs that overwrite their output use a folder derived from ``data_dir``,
so a rerun replaces the previous output; streams, incremental loads and
partition-wise writes start from a new, empty folder on every call.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.plans import activity, approximate, cube, deliveries, drift, feed_quality, forecast, linkage, models, registry, reports, specimens, stays
from corral.plans import cleaning, incremental, refresh, warehouse, withdrawal
from corral.session import checkpoint_root, scratch_path
from corral.sources import delimited, feed as feed_source, tables
from corral.sources.versions import VersionedTables
from corral.streaming import feed_stream


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.read_table(spark, data_dir, "outcome_feed")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feed_source.read_table(spark, data_dir, name)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_outcomes(_feed(spark, data_dir))


def _warehouse(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    return warehouse.build_warehouse(_clean(spark, data_dir))


def output_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Where a storing job keeps its output for this input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/corral/{purpose}/{tag}"


# --- cleaning and staging -------------------------------------------------------------------

def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned outcome rows, one per feed line: NULL tokens, parsed dates, age, status and sex, default labels."""
    return _clean(spark, data_dir)


def ingest_outcome_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed as a text staging table with missing tokens as NULL, after checking the required columns."""
    return feed_source.stage_outcome_feed(_feed(spark, data_dir), output_dir(spark, "staging", data_dir))


# --- warehouse tables ---------------------------------------------------------------------

def dim_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per animal with the attributes of its latest outcome row."""
    return warehouse.dim_animal(_clean(spark, data_dir))


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return warehouse.keyed_dimensions(_clean(spark, data_dir), [name])[name]


def dim_outcome_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome type and subtype pairs with dense keys in byte order."""
    return _dimension(spark, data_dir, "dim_outcome_type")


def dim_outcome_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed outcome dates with keys, day, year and padded month and weekday names."""
    return _dimension(spark, data_dir, "dim_outcome_date")


def dim_rp_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproductive status and sex pairs with dense keys."""
    return _dimension(spark, data_dir, "dim_rp_status")


def dim_age_at_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animal type and age pairs with dense keys; cats banded Kitten, Adult or Senior."""
    return _dimension(spark, data_dir, "dim_age_at_outcome")


def fct_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per clean row with all four keyed dimensions, numbered by date, animal and keys."""
    return _warehouse(spark, data_dir).fct_outcome


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the seven warehouse tables and the five reports; returns table row counts."""
    return refresh.refresh_warehouse(_feed(spark, data_dir), output_dir(spark, "warehouse", data_dir))


def refresh_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's delivery files in three runs, as if they arrived over time.

    Each run takes every batch id up to its cutoff that is not loaded yet; the
    last run finds the earlier batches in the batch log and loads only the rest.
    """
    feed = _feed(spark, data_dir)
    location = scratch_path(spark, "incremental_warehouse")
    bounds = feed.agg(F.percentile_approx("batch_id", [1 / 3, 2 / 3, 1.0]).alias("q")).first()["q"]
    for cutoff in bounds:
        incremental.load_new_batches(feed.where(F.col("batch_id") <= cutoff), location)
    return incremental.incremental_table_counts(spark, location)


def withdraw_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then take out the files that the sender's manifest does not list."""
    feed, location = _feed(spark, data_dir), scratch_path(spark, "withdrawn_warehouse")
    refresh.refresh_warehouse(feed, location)
    unannounced = reconcile_feed_batches(spark, data_dir).where("status = 'missing_manifest'")
    return withdrawal.withdraw_feed_files(feed, unannounced, location)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """An analyst's question over the seven stored tables: outcomes per animal type, year and outcome type."""
    location = output_dir(spark, "warehouse", data_dir)
    refresh.refresh_warehouse(_feed(spark, data_dir), location)
    return warehouse.query(
        spark,
        location,
        """
        SELECT d.outcome_year, a.animal_type, t.outcome_type, count(*) AS outcome_count
        FROM fct_outcome f
        JOIN dim_outcome_date d ON f.outcome_date_id = d.outcome_date_id
        JOIN dim_outcome_type t ON f.outcome_type_id = t.outcome_type_id
        JOIN dim_age_at_outcome a ON f.age_id = a.age_id
        GROUP BY d.outcome_year, a.animal_type, t.outcome_type
        """,
    )


# --- reports over the warehouse -------------------------------------------------------------

def animals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct animals with a real outcome, per surviving animal type."""
    return reports.animals_by_type(_warehouse(spark, data_dir))


def repeat_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of animals with two or more real-outcome facts."""
    return reports.repeat_animals(_warehouse(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five calendar months with the most facts, pooled over years."""
    return reports.top_months(_warehouse(spark, data_dir))


def adopted_cats_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cat adoptions per age band, counting events."""
    return reports.adopted_cats_by_age(_warehouse(spark, data_dir))


def cumulative_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of facts for each date with facts."""
    return reports.cumulative_outcomes(_warehouse(spark, data_dir))


def adopted_cat_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cat adoptions per age band with each band's share."""
    return reports.adopted_cat_age_shares(_warehouse(spark, data_dir))


def adopted_cats_by_age_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cat adoptions per calendar year and age band."""
    return reports.adopted_cats_by_age_and_year(_warehouse(spark, data_dir))


def outcome_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many animals had one, two, three or more real outcomes."""
    return reports.outcome_count_histogram(_warehouse(spark, data_dir))


def quarterly_cumulative_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per calendar quarter with the running total across quarters."""
    return reports.quarterly_cumulative_outcomes(_warehouse(spark, data_dir))


def rolling_28_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts in the 28 calendar days ending on each date with facts."""
    return reports.rolling_28_day_outcomes(_warehouse(spark, data_dir))


def yearly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts with a running total that restarts each year."""
    return reports.yearly_running_totals(_warehouse(spark, data_dir))


def denormalized_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per fact with its dimension attributes joined back in."""
    return reports.denormalized_outcomes(_warehouse(spark, data_dir))


def top_names_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common names per animal type, each animal counted once."""
    return reports.top_names_by_type(_warehouse(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes and distinct animals by year, animal type and outcome type, with every subtotal."""
    return cube.outcome_cube(_warehouse(spark, data_dir))


# --- reports over cleaned rows ---------------------------------------------------------------

def adoption_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rate per animal type and reproductive status."""
    return activity.adoption_rate_by_status(_clean(spark, data_dir))


def outcomes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes and adoptions per animal type and whole years of age."""
    return activity.outcomes_by_age(_clean(spark, data_dir))


def outcome_mix_by_animal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each outcome type within each animal type."""
    return activity.outcome_mix_by_animal_type(_clean(spark, data_dir))


def subtype_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each outcome type splits into subtypes."""
    return activity.subtype_breakdown(_clean(spark, data_dir))


def monthly_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per year, month and outcome type."""
    return activity.monthly_outcomes_by_type(_clean(spark, data_dir))


def monthly_outcomes_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly outcomes against the same month a year earlier."""
    return activity.monthly_outcomes_yoy(_clean(spark, data_dir))


def busiest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per weekday, all seven listed, with a competition rank."""
    return activity.busiest_weekdays(_clean(spark, data_dir))


def top_breeds_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common breeds per animal type."""
    return activity.top_breeds_by_type(_clean(spark, data_dir))


def negative_age_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes recorded before the stated birth date."""
    return activity.negative_age_outcomes(_clean(spark, data_dir))


def days_between_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and mean gap between an animal's distinct outcome dates."""
    return activity.days_between_outcomes(_clean(spark, data_dir))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one outcome type followed by another for the same animal."""
    return activity.outcome_transitions(_clean(spark, data_dir))


def outcome_after_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each adoption followed by a later outcome of the same animal, with the days between."""
    return activity.outcome_after_adoption(_clean(spark, data_dir))


def animal_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per animal with its ordered outcome history."""
    return activity.animal_outcome_history(_clean(spark, data_dir))


def conflicting_animal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals whose rows disagree on name, birth date, type, breed or color."""
    return activity.conflicting_animal_attributes(_clean(spark, data_dir))


def standardized_age_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at outcome as a z-score within each animal type."""
    return activity.standardized_age_by_type(_clean(spark, data_dir))


def link_reentered_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that are likely the same animal, grouped through shared name, birth date and breed."""
    return linkage.link_reentered_animals(_clean(spark, data_dir))


def merge_linked_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ids that are likely the same animal, store the warehouse built on the merged ids, and list its animals."""
    return linkage.merge_linked_animals(_clean(spark, data_dir), output_dir(spark, "merged_warehouse", data_dir))


# --- stays -----------------------------------------------------------------------------------

def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.match_stays(stays.clean_intakes(_table(spark, data_dir, "intake_feed")), _clean(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake with the outcome that ended the stay and its length in days."""
    return stays.length_of_stay(_stays(spark, data_dir))


def daily_shelter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals in care, intakes and outcomes on every calendar date."""
    return stays.daily_shelter_population(_stays(spark, data_dir))


def intake_to_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stays end and how long they last, per intake type."""
    return stays.intake_to_outcome_report(_stays(spark, data_dir))


def stay_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake type, the share of animals still in the shelter after any number of days."""
    return stays.stay_survival(_stays(spark, data_dir))


def forecast_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly intakes per animal type: forecasts for a past year beside its counts, and for the year to come."""
    return forecast.forecast_intakes(_table(spark, data_dir, "intake_feed"))


# --- feed checks ------------------------------------------------------------------------------

def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome events whose natural key is missing or repeated."""
    return feed_quality.audit_primary_key(_clean(spark, data_dir))


def audit_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed animals with no row in the stored registry."""
    return feed_quality.audit_foreign_key(_clean(spark, data_dir), _table(spark, data_dir, "animal_registry"))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that each required fact column leaves out of the fact table."""
    return feed_quality.audit_not_null(_clean(spark, data_dir))


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw lines that repeat the same event."""
    return feed_quality.duplicate_feed_lines(_feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, lines that arrived more than a week after the outcome."""
    return feed_quality.late_arrival_report(_feed(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and distinct counts for every feed column."""
    return feed_quality.column_null_profile(_feed(spark, data_dir))


def reconcile_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received line counts per delivery file."""
    return feed_quality.reconcile_feed_batches(_table(spark, data_dir, "feed_batches"), _feed(spark, data_dir))


def validate_outcome_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable lines into their own table and load the warehouse from the rest."""
    passed, quarantined = feed_quality.validate_outcome_feed(_feed(spark, data_dir))
    location = output_dir(spark, "validated", data_dir)
    refresh.refresh_warehouse(passed, location)
    with VersionedTables(spark, location).start_run() as run:
        return run.write("quarantined_lines", quarantined)


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, lines quarantined, repeated or late, to rank senders."""
    return feed_quality.feed_batch_quality(_feed(spark, data_dir))


# --- registry -------------------------------------------------------------------------------

def registry_animals_without_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry animals that never appear in the feed."""
    return registry.registry_animals_without_outcomes(
        _table(spark, data_dir, "animal_registry"), _feed(spark, data_dir)
    )


def upsert_animal_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored registry, which starts as the delivered one; returns the merged registry."""
    delivered = _table(spark, data_dir, "animal_registry")
    return registry.merge_delivery(_feed(spark, data_dir), output_dir(spark, "registry", data_dir), delivered)


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute value the registry merge changes."""
    reg = _table(spark, data_dir, "animal_registry")
    return registry.registry_changes(reg, registry.upsert_animal_registry(reg, _feed(spark, data_dir)))


def dim_animal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each animal's attributes with the dates between which it held."""
    return drift.dim_animal_history(_clean(spark, data_dir))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and attribute, how many registry animals the feed so far contradicts."""
    return drift.registry_drift(_table(spark, data_dir, "animal_registry"), _feed(spark, data_dir))


# --- specimens ------------------------------------------------------------------------------

def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each numeric measurement column."""
    return specimens.specimen_moments(_table(spark, data_dir, "specimen_measures"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each pair of numeric measurement columns."""
    return cube.measure_correlations(_table(spark, data_dir, "specimen_measures"))


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed measurements with every numeric column replaced by its z-score."""
    return specimens.standardize_measures(_table(spark, data_dir, "specimen_measures"))


def standardize_within_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass and body temperature z-scored within each species."""
    return specimens.standardize_within_species(_table(spark, data_dir, "specimen_measures"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type each column of the untyped sheet supports."""
    return specimens.infer_column_types(_table(spark, data_dir, "specimen_sheet"))


def standardize_specimen_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the untyped sheet and write it as delimited text; returns it read back."""
    out = output_dir(spark, "standardized_sheet", data_dir)
    return specimens.standardize_specimen_sheet(spark, _table(spark, data_dir, "specimen_sheet"), out)


def standardize_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each month's specimens against all delivered so far; returns the stored scores.

    The months come in two runs, as if they arrived over time: the second finds the first half
    scored and reads only its stored moments.
    """
    months = deliveries.monthly_deliveries(_table(spark, data_dir, "specimen_sheet"))
    location = scratch_path(spark, "specimen_scores")
    half = months.agg(F.percentile_approx("delivery_month", 0.5)).first()[0]
    deliveries.standardize_new_deliveries(months.where(F.col("delivery_month") <= F.lit(half)), location)
    return deliveries.standardize_new_deliveries(months, location)


def cluster_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of specimens on their standardized measurements."""
    return models.cluster_specimens(_table(spark, data_dir, "specimen_measures"))


def adoption_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption probabilities for later outcomes from a model trained on earlier ones."""
    return models.adoption_classifier(_clean(spark, data_dir))


# --- approximate reports --------------------------------------------------------------------

def approx_distinct_animals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct animals per type from a HyperLogLog sketch."""
    return approximate.approx_distinct_animals_by_type(_clean(spark, data_dir))


def approx_monthly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct animals per calendar month."""
    return approximate.approx_monthly_distinct(_clean(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile age per animal type."""
    return approximate.approx_age_quantiles(_clean(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile arrival delay per outcome year."""
    return approximate.approx_arrival_delay_quantiles(_feed(spark, data_dir))


def approx_top_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds holding at least 1% of outcomes, from a frequent-items sketch."""
    return approximate.approx_top_breeds(_clean(spark, data_dir))


# --- exports --------------------------------------------------------------------------------

def export_outcomes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned outcomes as delimited text; returns the folder read back."""
    clean = _clean(spark, data_dir)
    out = output_dir(spark, "outcomes_csv", data_dir)
    delimited.write_csv(clean, out)
    return delimited.read_csv(spark, out, schema=clean.schema)


def write_outcomes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned outcomes partitioned by outcome year; returns the table read back."""
    out = scratch_path(spark, "outcomes_by_year")
    return tables.write_outcomes_by_year(_clean(spark, data_dir), out)


# --- streaming ------------------------------------------------------------------------------
# Each job streams the feed file through its query until everything available is
# processed, with its checkpoint next to its output in a new folder per call. The
# library functions take explicit locations; given the same checkpoint again they
# resume where they stopped, neither losing nor doubling a line.

def _feed_stream(spark: SparkSession, data_dir: str, table: str = "outcome_feed") -> DataFrame:
    return feed_stream.read_feed_stream(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def stream_clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the staged outcomes table exactly once; returns the table."""
    base = scratch_path(spark, "stream_clean_outcomes")
    feed_stream.run_to_end(
        feed_stream.stream_clean_outcomes(_feed_stream(spark, data_dir), f"{base}/outcomes", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/outcomes")


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily on-time and late counts, closing days 30 days after they end."""
    base = scratch_path(spark, "stream_daily_outcomes")
    paths = (f"{base}/closed_days", f"{base}/late_lines", f"{base}/checkpoint")
    feed_stream.run_to_end(*feed_stream.stream_daily_outcomes(_feed_stream(spark, data_dir), *paths))
    return feed_stream.daily_outcomes_snapshot(spark, *paths[:2])


def stream_first_seen_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each animal's first arrival and line count."""
    base = scratch_path(spark, "stream_first_seen_animals")
    feed_stream.run_to_end(
        feed_stream.stream_first_seen_animals(_feed_stream(spark, data_dir), f"{base}/animals", f"{base}/checkpoint")
    )
    return feed_stream.latest_state(spark, f"{base}/animals", feed_stream.FIRST_SEEN)


def stream_animals_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream intakes and outcomes into the list of animals now in the shelter."""
    base = scratch_path(spark, "stream_animals_in_care")
    feeds = (_feed_stream(spark, data_dir, "intake_feed"), _feed_stream(spark, data_dir))
    feed_stream.run_to_end(feed_stream.stream_animals_in_care(*feeds, f"{base}/animals", f"{base}/checkpoint"))
    return feed_stream.animals_in_care(spark, f"{base}/animals")


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one alert per animal at its second real outcome."""
    base = scratch_path(spark, "stream_repeat_alerts")
    feed_stream.run_to_end(
        feed_stream.stream_repeat_alerts(_feed_stream(spark, data_dir), f"{base}/alerts", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/alerts")


def stream_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the distinct-animals-per-type report."""
    base = scratch_path(spark, "stream_type_counts")
    feed_stream.run_to_end(
        feed_stream.stream_type_counts(_feed_stream(spark, data_dir), f"{base}/counts", f"{base}/checkpoint")
    )
    return feed_stream.type_counts(spark, f"{base}/counts")


def stream_upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registry merged with every animal seen so far."""
    base = scratch_path(spark, "stream_upsert_registry")
    feed_stream.run_to_end(
        feed_stream.stream_upsert_registry(_feed_stream(spark, data_dir), f"{base}/animals", f"{base}/checkpoint")
    )
    return feed_stream.streamed_registry(_table(spark, data_dir, "animal_registry"), f"{base}/animals")
