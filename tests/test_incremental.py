import pytest

from corral.plans import incremental
from corral.plans.cleaning import clean_outcomes
from corral.plans.warehouse import build_warehouse
from corral.session import cut_lineage
from tests.edge_feed import FEED_SCHEMA, edge_rows


def feed_in_batches(spark):
    rows = edge_rows()
    batched = [r[:12] + (1 if i < 4 else 2 if i < 8 else 3, r[13]) for i, r in enumerate(rows)]
    return spark.createDataFrame(batched, FEED_SCHEMA)


def natural_facts(wh):
    f = wh.fct_outcome
    joined = (
        f.join(wh.dim_outcome_date, "outcome_date_id").join(wh.dim_outcome_type, "outcome_type_id")
        .join(wh.dim_age_at_outcome, "age_id").join(wh.dim_rp_status, "rp_status_id")
    )
    cols = ["animal_id", "outcome_date", "outcome_type", "outcome_subtype", "animal_type", "age_years", "rp_status", "sex"]
    return sorted(map(tuple, joined.select(*cols).collect()), key=str)


def test_runs_equal_full_build_except_keys(spark, scratch):
    feed = feed_in_batches(spark)
    assert incremental.load_new_batches(feed.where("batch_id <= 1"), scratch) == 1
    first = incremental.read_incremental_warehouse(spark, scratch)
    keys_before = {tuple(r) for r in first.dim_outcome_type.collect()}
    assert incremental.load_new_batches(feed, scratch) == 2
    assert incremental.load_new_batches(feed, scratch) == 0
    inc = incremental.read_incremental_warehouse(spark, scratch)
    full = build_warehouse(clean_outcomes(feed))
    assert keys_before <= {tuple(r) for r in inc.dim_outcome_type.collect()}
    assert sorted(map(tuple, inc.dim_animal.collect()), key=str) == sorted(map(tuple, full.dim_animal.collect()), key=str)
    assert natural_facts(inc) == natural_facts(full)
    ids = [r.outcome_id for r in inc.fct_outcome.collect()]
    assert len(ids) == len(set(ids)) == 11
    assert inc.dim_animal.where("animal_id = 'A1'").first().name == "Miso II"


def test_stopped_run_is_repaired(spark, scratch, monkeypatch):
    feed = feed_in_batches(spark)
    incremental.load_new_batches(feed.where("batch_id <= 1"), scratch)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "number_rows", fail)
    with pytest.raises(RuntimeError):
        incremental.load_new_batches(feed, scratch)
    monkeypatch.undo()
    assert incremental.read_incremental_warehouse(spark, scratch).outcomes.count() == 4
    assert incremental.load_new_batches(feed, scratch) == 2
    counts = {r.table_name: r.row_count for r in incremental.incremental_table_counts(spark, scratch).collect()}
    assert counts["outcomes"] == 11 and counts["fct_outcome"] == 11 and counts["dim_animal"] == 8


def test_stopped_run_leaves_no_facts_when_the_next_one_has_none(spark, scratch, monkeypatch):
    feed = feed_in_batches(spark)
    written = incremental._write_attempt

    def stop_before_the_log(df, location, name, attempt):
        if name == incremental.LOG:
            raise RuntimeError("stopped")
        written(df, location, name, attempt)

    monkeypatch.setattr(incremental, "_write_attempt", stop_before_the_log)
    with pytest.raises(RuntimeError):
        incremental.load_new_batches(feed, scratch)
    monkeypatch.undo()
    # A made-up delivery whose lines have no date, so none becomes a fact.
    undated = feed.where("batch_id = 1").selectExpr(
        *[f"cast(null as string) as {c}" if c == "date_time" else c for c in feed.columns]
    )
    incremental.load_new_batches(undated, scratch)
    assert incremental.read_incremental_warehouse(spark, scratch).fct_outcome.count() == 0
    incremental.load_new_batches(feed.where("batch_id > 1"), scratch)
    facts = build_warehouse(clean_outcomes(feed.where("batch_id > 1"))).fct_outcome.count()
    assert incremental.read_incremental_warehouse(spark, scratch).fct_outcome.count() == facts


def test_outcomes_are_written_once(spark, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(incremental, "cut_lineage", lambda df, *name: stored.append(df.columns) or cut_lineage(df, *name))
    incremental.load_new_batches(feed_in_batches(spark), scratch)
    assert stored and not any("breed" in columns for columns in stored)
