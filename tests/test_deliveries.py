"""Deliveries scored from stored moments, and files withdrawn from a stored warehouse. All rows are made up."""

import datetime as dt
import math
import statistics

import pytest

from corral.plans import deliveries
from corral.plans.refresh import refresh_warehouse
from corral.plans.warehouse import read_warehouse
from corral.plans.withdrawal import withdraw_feed_files
from tests.edge_feed import FEED_SCHEMA, edge_rows

COLUMNS = "specimen_id string, legs string, mass_g string, wingspan_cm string, lifespan_years string, collected_on string"


def sheet(spark, *rows):
    return deliveries.monthly_deliveries(spark.createDataFrame(rows, COLUMNS))


def test_later_deliveries_leave_scores_as_they_are(spark, scratch):
    # Large values that differ little, where plain sums of squares would lose the deviation.
    may = [("a", "4", "1000000001", None, "NA", "2024-05-02"), ("b", "4", "1000000002", "1e999", "x", "2024-05-09")]
    june = [("c", "2", "1000000006", None, "3", "2024-06-01"), ("d", "4", None, None, "5", "2024-02-30")]
    first = {r.specimen_id: r for r in deliveries.standardize_new_deliveries(sheet(spark, *may), scratch).collect()}
    again = deliveries.standardize_new_deliveries(sheet(spark, *may, *june), scratch)
    scores = {r.specimen_id: r for r in again.collect()}
    assert {k: scores[k] for k in first} == first and len(scores) == 4
    assert first["a"].legs is None and first["b"].wingspan_cm is None and math.isclose(first["b"].mass_g, 0.5**0.5)
    masses = [1, 2, 6]
    assert math.isclose(scores["c"].mass_g, (6 - 3) / statistics.stdev(masses))
    assert scores["c"].delivery_month == dt.date(2024, 6, 1) and scores["d"].delivery_month is None
    assert scores["c"].lifespan_years is None and math.isclose(scores["d"].lifespan_years, 0.5**0.5)
    assert deliveries.standardize_new_deliveries(sheet(spark, *may, *june), scratch).count() == 4


def test_stopped_delivery_is_scored_by_the_next_run(spark, scratch, monkeypatch):
    rows = sheet(spark, ("a", "1", "1", "1", "1", "2024-05-02"), ("b", "3", "2", "2", "2", "2024-05-02"))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(deliveries, "merged_scales", stop)
    with pytest.raises(RuntimeError):
        deliveries.standardize_new_deliveries(rows, scratch)
    monkeypatch.undo()
    assert deliveries.standardize_new_deliveries(rows, scratch).count() == 2


def test_no_specimens(spark, scratch):
    assert deliveries.standardize_new_deliveries(sheet(spark, ("a",) * 6).limit(0), scratch).count() == 0


def test_withdrawn_files_keep_other_keys(spark, scratch):
    rows = [r[:12] + (1 + i % 2, r[13]) for i, r in enumerate(edge_rows())]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    refresh_warehouse(feed, scratch)
    before = {tuple(r) for r in read_warehouse(spark, scratch).fct_outcome.collect()}
    nothing = spark.createDataFrame([], "batch_id long")
    assert all(r.rows_removed == r.rows_added == 0 for r in withdraw_feed_files(feed, nothing, scratch).collect())
    changes = {r.table_name: r for r in withdraw_feed_files(feed, spark.createDataFrame([(2,)], "batch_id long"), scratch).collect()}
    stored = read_warehouse(spark, scratch)
    after = {tuple(r) for r in stored.fct_outcome.collect()}
    assert after < before and len(after) == changes["fct_outcome"].rows_after
    assert stored.outcomes.count() == sum(r[12] == 1 for r in rows)
    # A file stays withdrawn when others follow it.
    withdraw_feed_files(feed, spark.createDataFrame([(1,)], "batch_id long"), scratch)
    assert read_warehouse(spark, scratch).outcomes.isEmpty()
