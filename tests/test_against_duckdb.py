"""Each job compared with a DuckDB statement of its result over the same parquet tables."""

import os

import pytest

from corral import jobs
from corral.plans import activity, cleaning, cube, deliveries, drift, feed_quality, linkage, refresh, registry, reports, specimens, stays, warehouse, withdrawal
from corral.sources import feed as feed_source
from corral.sources import tables
from corral.streaming import feed_stream
from tests.oracle import assert_same

CASES = {
    "clean_outcomes": (jobs.clean_outcomes, cleaning.CLEAN_OUTCOMES_SQL),
    "export_outcomes_csv": (jobs.export_outcomes_csv, cleaning.CLEAN_OUTCOMES_SQL),
    "dim_animal": (jobs.dim_animal, warehouse.DIM_ANIMAL_SQL),
    "dim_outcome_type": (jobs.dim_outcome_type, warehouse.DIM_OUTCOME_TYPE_SQL),
    "dim_outcome_date": (jobs.dim_outcome_date, warehouse.DIM_OUTCOME_DATE_SQL),
    "dim_rp_status": (jobs.dim_rp_status, warehouse.DIM_RP_STATUS_SQL),
    "dim_age_at_outcome": (jobs.dim_age_at_outcome, warehouse.DIM_AGE_AT_OUTCOME_SQL),
    "fct_outcome": (jobs.fct_outcome, warehouse.FCT_OUTCOME_SQL),
    "animals_by_type": (jobs.animals_by_type, reports.ANIMALS_BY_TYPE_SQL),
    "repeat_animals": (jobs.repeat_animals, reports.REPEAT_ANIMALS_SQL),
    "top_months": (jobs.top_months, reports.TOP_MONTHS_SQL),
    "adopted_cats_by_age": (jobs.adopted_cats_by_age, reports.ADOPTED_CATS_BY_AGE_SQL),
    "cumulative_outcomes": (jobs.cumulative_outcomes, reports.CUMULATIVE_OUTCOMES_SQL),
    "adopted_cat_age_shares": (jobs.adopted_cat_age_shares, reports.ADOPTED_CAT_AGE_SHARES_SQL),
    "adopted_cats_by_age_and_year": (jobs.adopted_cats_by_age_and_year, reports.ADOPTED_CATS_BY_AGE_AND_YEAR_SQL),
    "outcome_count_histogram": (jobs.outcome_count_histogram, reports.OUTCOME_COUNT_HISTOGRAM_SQL),
    "quarterly_cumulative_outcomes": (jobs.quarterly_cumulative_outcomes, reports.QUARTERLY_CUMULATIVE_OUTCOMES_SQL),
    "rolling_28_day_outcomes": (jobs.rolling_28_day_outcomes, reports.ROLLING_28_DAY_OUTCOMES_SQL),
    "yearly_running_totals": (jobs.yearly_running_totals, reports.YEARLY_RUNNING_TOTALS_SQL),
    "denormalized_outcomes": (jobs.denormalized_outcomes, reports.DENORMALIZED_OUTCOMES_SQL),
    "top_names_by_type": (jobs.top_names_by_type, reports.TOP_NAMES_BY_TYPE_SQL),
    "adoption_rate_by_status": (jobs.adoption_rate_by_status, activity.ADOPTION_RATE_BY_STATUS_SQL),
    "outcomes_by_age": (jobs.outcomes_by_age, activity.OUTCOMES_BY_AGE_SQL),
    "outcome_mix_by_animal_type": (jobs.outcome_mix_by_animal_type, activity.OUTCOME_MIX_BY_ANIMAL_TYPE_SQL),
    "subtype_breakdown": (jobs.subtype_breakdown, activity.SUBTYPE_BREAKDOWN_SQL),
    "monthly_outcomes_by_type": (jobs.monthly_outcomes_by_type, activity.MONTHLY_OUTCOMES_BY_TYPE_SQL),
    "monthly_outcomes_yoy": (jobs.monthly_outcomes_yoy, activity.MONTHLY_OUTCOMES_YOY_SQL),
    "busiest_weekdays": (jobs.busiest_weekdays, activity.BUSIEST_WEEKDAYS_SQL),
    "top_breeds_by_type": (jobs.top_breeds_by_type, activity.TOP_BREEDS_BY_TYPE_SQL),
    "negative_age_outcomes": (jobs.negative_age_outcomes, activity.NEGATIVE_AGE_OUTCOMES_SQL),
    "days_between_outcomes": (jobs.days_between_outcomes, activity.DAYS_BETWEEN_OUTCOMES_SQL),
    "outcome_transitions": (jobs.outcome_transitions, activity.OUTCOME_TRANSITIONS_SQL),
    "outcome_after_adoption": (jobs.outcome_after_adoption, activity.OUTCOME_AFTER_ADOPTION_SQL),
    "animal_outcome_history": (jobs.animal_outcome_history, activity.ANIMAL_OUTCOME_HISTORY_SQL),
    "conflicting_animal_attributes": (jobs.conflicting_animal_attributes, activity.CONFLICTING_ANIMAL_ATTRIBUTES_SQL),
    "standardized_age_by_type": (jobs.standardized_age_by_type, activity.STANDARDIZED_AGE_BY_TYPE_SQL),
    "audit_primary_key": (jobs.audit_primary_key, feed_quality.AUDIT_PRIMARY_KEY_SQL),
    "audit_foreign_key": (jobs.audit_foreign_key, feed_quality.AUDIT_FOREIGN_KEY_SQL),
    "audit_not_null": (jobs.audit_not_null, feed_quality.AUDIT_NOT_NULL_SQL),
    "duplicate_feed_lines": (jobs.duplicate_feed_lines, feed_quality.DUPLICATE_FEED_LINES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, feed_quality.LATE_ARRIVAL_REPORT_SQL),
    "column_null_profile": (jobs.column_null_profile, feed_quality.COLUMN_NULL_PROFILE_SQL),
    "reconcile_feed_batches": (jobs.reconcile_feed_batches, feed_quality.RECONCILE_FEED_BATCHES_SQL),
    "validate_outcome_feed": (jobs.validate_outcome_feed, feed_quality.VALIDATE_OUTCOME_FEED_SQL),
    "feed_batch_quality": (jobs.feed_batch_quality, feed_quality.FEED_BATCH_QUALITY_SQL),
    "registry_animals_without_outcomes": (
        jobs.registry_animals_without_outcomes, registry.REGISTRY_ANIMALS_WITHOUT_OUTCOMES_SQL),
    "upsert_animal_registry": (jobs.upsert_animal_registry, registry.UPSERT_ANIMAL_REGISTRY_SQL),
    "registry_changes": (jobs.registry_changes, registry.REGISTRY_CHANGES_SQL),
    "column_moments": (jobs.column_moments, specimens.COLUMN_MOMENTS_SQL),
    "standardize_measures": (jobs.standardize_measures, specimens.STANDARDIZE_MEASURES_SQL),
    "standardize_within_species": (jobs.standardize_within_species, specimens.STANDARDIZE_WITHIN_SPECIES_SQL),
    "infer_column_types": (jobs.infer_column_types, specimens.INFER_COLUMN_TYPES_SQL),
    "standardize_specimen_sheet": (jobs.standardize_specimen_sheet, specimens.STANDARDIZE_SPECIMEN_SHEET_SQL),
    "ingest_outcome_feed": (jobs.ingest_outcome_feed, feed_source.INGEST_OUTCOME_FEED_SQL),
    "write_outcomes_by_year": (jobs.write_outcomes_by_year, tables.WRITE_OUTCOMES_BY_YEAR_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, refresh.REFRESH_WAREHOUSE_SQL),
    "link_reentered_animals": (jobs.link_reentered_animals, linkage.LINK_REENTERED_ANIMALS_SQL),
    "stream_animals_in_care": (jobs.stream_animals_in_care, feed_stream.STREAM_ANIMALS_IN_CARE_SQL),
    "stream_clean_outcomes": (jobs.stream_clean_outcomes, feed_stream.STREAM_CLEAN_OUTCOMES_SQL),
    "stream_daily_outcomes": (jobs.stream_daily_outcomes, feed_stream.STREAM_DAILY_OUTCOMES_SQL),
    "stream_first_seen_animals": (jobs.stream_first_seen_animals, feed_stream.STREAM_FIRST_SEEN_ANIMALS_SQL),
    "stream_repeat_alerts": (jobs.stream_repeat_alerts, feed_stream.STREAM_REPEAT_ALERTS_SQL),
    "stream_type_counts": (jobs.stream_type_counts, feed_stream.STREAM_TYPE_COUNTS_SQL),
    "stream_upsert_registry": (jobs.stream_upsert_registry, feed_stream.STREAM_UPSERT_REGISTRY_SQL),
    "length_of_stay": (jobs.length_of_stay, stays.LENGTH_OF_STAY_SQL),
    "daily_shelter_population": (jobs.daily_shelter_population, stays.DAILY_SHELTER_POPULATION_SQL),
    "intake_to_outcome_report": (jobs.intake_to_outcome_report, stays.INTAKE_TO_OUTCOME_REPORT_SQL),
    "stay_survival": (jobs.stay_survival, stays.STAY_SURVIVAL_SQL),
    "standardize_deliveries": (jobs.standardize_deliveries, deliveries.STANDARDIZE_DELIVERIES_SQL),
    "merge_linked_animals": (jobs.merge_linked_animals, linkage.MERGE_LINKED_ANIMALS_SQL),
    "withdraw_feed_files": (jobs.withdraw_feed_files, withdrawal.WITHDRAW_FEED_FILES_SQL),
    "dim_animal_history": (jobs.dim_animal_history, drift.DIM_ANIMAL_HISTORY_SQL),
    "registry_drift": (jobs.registry_drift, drift.REGISTRY_DRIFT_SQL),
    "outcome_cube": (jobs.outcome_cube, cube.OUTCOME_CUBE_SQL),
    "measure_correlations": (jobs.measure_correlations, cube.MEASURE_CORRELATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
