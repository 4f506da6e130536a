import datetime as dt
import os

import pandas as pd

from corral.functions.tokens import MISSING_TOKENS
from corral.plans.cleaning import clean_outcomes
from corral.plans.feed_quality import feed_batch_quality
from corral.plans.registry import merge_delivery
from corral.sources.feed import FEED_COLUMNS, read_table
from corral.sources.schemas import TABLE_TYPES
from tests.edge_feed import one_row_feed


def test_batch_quality_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    feed = read_table(spark, data_dir, "outcome_feed")
    got = {r.batch_id: r for r in feed_batch_quality(feed).collect()}

    raw = feed.toPandas()
    clean = clean_outcomes(feed, keep=("batch_id", "received_at")).toPandas()
    raw["od"], raw["bd"] = clean["outcome_date"], clean["birth_date"]
    def missing(s):
        return s.isna() | s.isin(MISSING_TOKENS)

    raw["bad"] = missing(raw["animal_id"]) | missing(raw["animal_type"]) | raw["od"].isna() | raw["bd"].isna()
    arrival = pd.to_datetime(raw["received_at"]).dt.normalize()
    raw["delay"] = (arrival - pd.to_datetime(raw["od"])).dt.days
    key = raw[list(FEED_COLUMNS)].astype(object).where(raw[list(FEED_COLUMNS)].notna(), "\u0000").apply(tuple, axis=1)
    order = raw.assign(k=key).sort_values(["received_at", "batch_id"], kind="stable")
    raw["repeat"] = order.duplicated("k").reindex(raw.index)
    for b, g in raw.groupby("batch_id"):
        r = got[b]
        assert r.line_count == len(g)
        assert r.quarantined_lines == int(g["bad"].sum())
        assert r.late_lines == int((g["delay"] > 7).sum())
        assert r.repeated_lines == int(g["repeat"].sum())


def test_reconcile_statuses(spark):
    import datetime as dt

    from corral.plans.feed_quality import reconcile_feed_batches
    from tests.edge_feed import FEED_SCHEMA, edge_rows

    rows = edge_rows()
    feed = spark.createDataFrame(
        [r[:12] + (1, r[13]) for r in rows[:3]] + [r[:12] + (2, r[13]) for r in rows[3:5]] + [rows[5][:12] + (4, rows[5][13])],
        FEED_SCHEMA,
    )
    when = dt.datetime(2022, 1, 1)
    batches = spark.createDataFrame(
        [(1, "a.csv", when, 3), (2, "b.csv", when, 5), (3, "c.csv", when, 1)],
        "batch_id long, file_name string, delivered_at timestamp_ntz, declared_rows long",
    )
    got = {r.batch_id: (r.declared_rows, r.received_rows, r.status) for r in reconcile_feed_batches(batches, feed).collect()}
    assert got == {1: (3, 3, "ok"), 2: (5, 2, "count_mismatch"), 3: (1, 0, "missing_file"), 4: (None, 1, "missing_manifest")}


def test_late_lines_start_after_seven_days(spark):
    import datetime as dt

    from corral.plans.feed_quality import late_arrival_report
    from tests.edge_feed import FEED_SCHEMA, edge_rows

    base = edge_rows()[0]  # outcome 2021-05-01
    arrivals = [dt.datetime(2021, 5, 8, 23, 59), dt.datetime(2021, 5, 9, 0, 0), dt.datetime(2021, 5, 1, 20, 0)]
    rows = [base[:12] + (7, a) for a in arrivals] + [base[:2] + ("not recorded",) + base[3:12] + (7, arrivals[0])]
    r = late_arrival_report(spark.createDataFrame(rows, FEED_SCHEMA)).first()
    assert (r.line_count, r.dated_lines, r.late_lines, r.max_delay_days) == (4, 3, 1, 8)


def test_not_null_audit_lists_all_four_columns(spark):
    from corral.plans.cleaning import clean_outcomes
    from corral.plans.feed_quality import audit_not_null
    from tests.edge_feed import edge_feed

    got = {r.column_name: r.null_rows for r in audit_not_null(clean_outcomes(edge_feed(spark))).collect()}
    assert got == {"animal_id": 0, "outcome_date": 0, "animal_type": 0, "age_years": 0}


def test_empty_feed_still_lists_every_column(spark):
    from corral.plans.feed_quality import column_null_profile
    from tests.edge_feed import FEED_SCHEMA

    profile = column_null_profile(spark.createDataFrame([], FEED_SCHEMA)).collect()
    assert {tuple(r) for r in profile} == {(c, 0, 0, 0) for c in (*FEED_COLUMNS, "batch_id", "received_at")}


def test_each_delivery_builds_on_the_registry_before(spark, scratch):
    registry_rows = [("R1", "Old", None, "Dog", "Hound", "Tan", dt.datetime(2020, 1, 1))]
    initial = spark.createDataFrame(registry_rows, TABLE_TYPES["animal_registry"])
    first, second = one_row_feed(spark, animal_id="A1"), one_row_feed(spark, animal_id="A2")
    merge_delivery(first, scratch, initial)
    for _ in range(2):  # merging a delivery again changes nothing
        merged = merge_delivery(second, scratch, initial)
        assert {r.animal_id for r in merged.collect()} == {"R1", "A1", "A2"}
