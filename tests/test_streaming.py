"""Streaming jobs fed file by file, stopped and restarted, compared with their batch versions."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from corral.plans import registry as registry_plans
from corral.plans import reports
from corral.plans.cleaning import clean_outcomes
from corral.plans.warehouse import build_warehouse
from corral.streaming import feed_stream as fs
from tests.edge_feed import FEED_SCHEMA, edge_rows


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def shifted(rows, days, batch_id):
    return [r[:12] + (batch_id, r[13] + dt.timedelta(days=days)) for r in rows]


def test_clean_lines_exactly_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = edge_rows()
    land(spark, landing, rows[:4], "f1")
    land(spark, landing, rows[4:8], "f2")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = fs.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1, schema=schema)
        fs.run_to_end(fs.stream_clean_outcomes(stream, sink, ckpt))

    run()
    assert spark.read.parquet(sink).count() == 8
    run()  # a restart with nothing new writes nothing
    assert spark.read.parquet(sink).count() == 8
    land(spark, landing, rows[8:], "f3")
    run()
    got = spark.read.parquet(sink).drop("batch_id", "received_at")
    want = clean_outcomes(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_daily_counts_close_and_set_late_lines_aside(spark, scratch, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _daily_counts_case(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _daily_counts_case(spark, scratch):
    landing = os.path.join(scratch, "landing")
    base = edge_rows()[0]  # outcome 2021-05-01
    day = dt.datetime(2021, 5, 1)
    lines = [
        base[:13] + (day + dt.timedelta(hours=20),),
        base[:13] + (day + dt.timedelta(days=31, seconds=-1),),  # last moment still on time
        base[:13] + (day + dt.timedelta(days=31),),  # first late moment
    ]
    later = edge_rows()[8][:13] + (dt.datetime(2021, 9, 1),)  # a March outcome arriving late, moves the clock on
    land(spark, landing, lines[:1], "f1")
    land(spark, landing, lines[1:], "f2")
    land(spark, landing, [later], "f3")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    stream = fs.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1, schema=schema)
    paths = [os.path.join(scratch, p) for p in ("closed", "late", "ckpt")]
    fs.run_to_end(*fs.stream_daily_outcomes(stream, *paths))
    snap = {r.outcome_date: (r.outcome_count, r.late_count) for r in fs.daily_outcomes_snapshot(spark, *paths[:2]).collect()}
    assert snap == {dt.date(2021, 5, 1): (2, 1), dt.date(2021, 3, 10): (0, 1)}
    closed = [r.outcome_date for r in fs.daily_outcomes(spark, paths[0]).where("closed").collect()]
    assert closed == [dt.date(2021, 5, 1)]  # once a line had arrived after June 1


def test_lines_of_files_read_out_of_order_count(spark, scratch):
    base = edge_rows()[0]  # outcome 2021-05-01
    arrivals = [dt.datetime(2021, 5, 2), dt.datetime(2021, 5, 20), dt.datetime(2021, 9, 1), dt.datetime(2021, 5, 3), dt.datetime(2021, 5, 30)]
    landing = os.path.join(scratch, "landing")
    for i, arrived in enumerate(arrivals):
        land(spark, landing, [base[:13] + (arrived,)], f"f{i}")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    stream = fs.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1, schema=schema)
    paths = [os.path.join(scratch, p) for p in ("closed", "late", "ckpt")]
    assert fs.daily_outcomes_snapshot(spark, *paths[:2]).isEmpty()
    fs.run_to_end(*fs.stream_daily_outcomes(stream, *paths))
    snapshot = fs.daily_outcomes_snapshot(spark, *paths[:2]).collect()
    assert [(r.outcome_date, r.outcome_count, r.late_count) for r in snapshot] == [(dt.date(2021, 5, 1), 4, 1)]


def test_state_jobs_match_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = edge_rows()
    land(spark, landing, shifted(rows[:5], 0, 1), "f1")
    land(spark, landing, shifted(rows[5:], 1, 2), "f2")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    all_rows = spark.read.parquet(landing + "/*")

    def stream():
        return fs.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1, schema=schema)

    counts = os.path.join(scratch, "counts")
    fs.run_to_end(fs.stream_type_counts(stream(), counts, os.path.join(scratch, "c1")))
    batch = reports.animals_by_type(build_warehouse(clean_outcomes(all_rows)))
    assert sorted(map(tuple, fs.type_counts(spark, counts).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)

    alerts = os.path.join(scratch, "alerts")
    fs.run_to_end(fs.stream_repeat_alerts(stream(), alerts, os.path.join(scratch, "c2")))
    got = {r.animal_id for r in spark.read.parquet(alerts).collect()}
    assert got == {"A1", "A7"}

    first = os.path.join(scratch, "first")
    fs.run_to_end(fs.stream_first_seen_animals(stream(), first, os.path.join(scratch, "c3")))
    a5 = fs.latest_state(spark, first, fs.FIRST_SEEN).where("animal_id = 'A5'").first()
    assert (a5.first_batch_id, a5.line_count) == (2, 2)

    reg = spark.createDataFrame(
        [("A1", "Old", None, "Cat", "Manx", "Black", dt.datetime(2030, 1, 1)),
         ("Z9", "Zed", None, "Dog", "Pug", "Tan", dt.datetime(2020, 1, 1)),
         ("A2", "Prev", None, "Cat", "Manx", "Black", dt.datetime(2000, 1, 1))],
        "animal_id string, name string, birth_date date, animal_type string, breed string, color string, updated_at timestamp_ntz",
    )
    merged_path = os.path.join(scratch, "registry")
    fs.run_to_end(fs.stream_upsert_registry(stream(), merged_path, os.path.join(scratch, "c4")))
    want = registry_plans.upsert_animal_registry(reg, all_rows)
    got = fs.streamed_registry(reg, merged_path)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.where("animal_id = 'A1'").first().name == "Old"  # the registry row is newer
    assert got.where(F.col("animal_id") == "A2").first().name is None  # the feed row wins


def test_animals_in_care_whatever_arrives_first(spark, scratch):
    came_in, went_out, result, checkpoint = (os.path.join(scratch, name) for name in ("intakes", "outcomes", "care", "ckpt"))
    intake_schema = "animal_id string, date_time string, intake_type string"
    base = edge_rows()[0]

    def arrive(name, intakes=(), outcomes=()):
        spark.createDataFrame(list(intakes), intake_schema).coalesce(1).write.parquet(os.path.join(came_in, name))
        land(spark, went_out, [(animal, base[1], date, *base[3:]) for animal, date in outcomes], name)
        intake_stream = fs.read_feed_stream(spark, came_in + "/*", 1, spark.createDataFrame([], intake_schema).schema)
        outcome_stream = fs.read_feed_stream(spark, went_out + "/*", 1, spark.createDataFrame([], FEED_SCHEMA).schema)
        fs.run_to_end(fs.stream_animals_in_care(intake_stream, outcome_stream, result, checkpoint))
        return {(r.animal_id, r.intake_date.day, r.intake_type) for r in fs.animals_in_care(spark, result).collect()}

    assert fs.animals_in_care(spark, result).isEmpty()
    first = [("A", "2024-01-05", "Stray"), ("A", "2024-01-05", "Feral"), ("B", "2024-01-03", None), (None, "2024-01-03", "Stray"), ("D", "soon", "Stray")]
    assert arrive("f1", first, [("C", "2024-01-09")]) == {("A", 5, "Feral"), ("B", 3, None)}
    # C's outcome came before its intake; A's older intake changes nothing; B leaves on the day it came.
    assert arrive("f2", [("C", "2024-01-08", "Stray"), ("A", "2024-01-01", "Born")], [("B", "2024-01-03")]) == {("A", 5, "Feral")}
    assert arrive("f3", [("C", "2024-01-10", "Return")], [("A", "2024-01-04"), ("A", "2024-01-07")]) == {("C", 10, "Return")}


def test_alerts_are_raised_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = edge_rows()
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    alerts, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")

    def run():
        stream = fs.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1, schema=schema)
        fs.run_to_end(fs.stream_repeat_alerts(stream, alerts, ckpt))
        return sorted((r.animal_id, r.alert_received_at) for r in spark.read.parquet(alerts).collect())

    land(spark, landing, shifted(rows[:1], 0, 1), "f1")  # A1's first real outcome
    land(spark, landing, shifted(rows[2:9], 0, 1), "f2")  # A7's two lines arrive together
    first = run()
    assert [a for a, _ in first] == ["A7"]
    land(spark, landing, shifted(rows[1:2], 3, 2), "f3")  # A1's second real outcome, later
    land(spark, landing, shifted(rows[8:9], 4, 3), "f4")  # a third A7 line: no new alert
    second = run()
    assert [a for a, _ in second] == ["A1", "A7"]
    assert dict(second)["A1"] == rows[1][13] + dt.timedelta(days=3)


def test_alerts_keep_one_state_for_many_animals(spark, scratch, monkeypatch):
    monkeypatch.setattr(fs, "ALERT_GROUPS", 4)
    rows = [(f"B{i}", *edge_rows()[0][1:]) for i in range(60)]  # ids made up for the test
    landing = os.path.join(scratch, "landing")
    land(spark, landing, rows + rows[:7], "f1")
    stream = fs.read_feed_stream(spark, landing + "/*", schema=spark.createDataFrame([], FEED_SCHEMA).schema)
    query = fs.stream_repeat_alerts(stream, os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt"))
    fs.run_to_end(query)
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4
    assert {r.animal_id for r in spark.read.parquet(os.path.join(scratch, "alerts")).collect()} == {f"B{i}" for i in range(7)}
