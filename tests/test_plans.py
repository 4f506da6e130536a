"""The physical plans keep to built-in operators and avoid single-task hot spots."""

import os

from corral import jobs
from corral.plans import cube


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_operators(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.clean_outcomes, jobs.top_months, jobs.outcome_transitions, jobs.upsert_animal_registry,
                jobs.standardize_within_species, jobs.column_null_profile):
        text = plan_text(job(spark, data_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_survivor_is_limited_before_the_shuffle(spark, data_root):
    df = jobs.dim_animal(spark, os.path.join(data_root, "sf0.001"))
    df.explain()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.negative_age_outcomes(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema" in df._jdf.queryExecution().toString() or "FileScan" in text
    assert "age_upon_outcome" not in text.split("ReadSchema")[-1]


def test_fact_keys_come_from_broadcast_dimensions(spark, data_root):
    from corral.plans.cleaning import clean_outcomes
    from corral.plans.warehouse import build_warehouse
    from corral.sources.feed import read_table

    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "outcome_feed")
    facts = build_warehouse(clean_outcomes(feed)).facts
    text = facts._jdf.queryExecution().sparkPlan().toString()
    assert text.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in text


def test_reports_read_only_needed_columns(spark, data_root):
    df = jobs.top_months(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and all("breed" not in line and "color" not in line for line in scans)


def test_per_animal_aggregations_reduce_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.animals_by_type, jobs.registry_changes, jobs.outcome_transitions, jobs.days_between_outcomes):
        text = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        lines = text.splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(animal_id" in line]
        assert exchanges, job.__name__
        # rows reach the first exchange on animal_id already reduced: through an aggregate or a group limit
        below = " ".join(lines[exchanges[0] + 1: exchanges[0] + 3])
        assert "Aggregate" in below or "WindowGroupLimit" in below, (job.__name__, below)


def test_bitmaps_are_merged_where_they_are_made(spark, data_root, monkeypatch):
    monkeypatch.setattr(cube, "ANIMALS_PER_TASK", 100)
    text = plan_text(jobs.outcome_cube(spark, os.path.join(data_root, "sf0.001")))
    assert "REPARTITION_BY_NUM" in text and text.count("hashpartitioning(bucket") == 1


def test_profile_counts_one_column_at_a_time(spark, data_root):
    text = plan_text(jobs.column_null_profile(spark, os.path.join(data_root, "sf0.001")))
    assert "Expand" not in text and "ReadSchema: struct<breed:string>" in text


def test_events_are_grouped_by_fingerprint(spark, data_root):
    text = plan_text(jobs.feed_batch_quality(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(event" in text and "hashpartitioning(animal_id" not in text
