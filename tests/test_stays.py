"""Stays, correlations and attribute versions on small invented rows with hand-worked results."""

import datetime as dt

from corral.plans.cube import MEASURES, measure_correlations
from corral.plans.drift import dim_animal_history
from corral.plans.stays import clean_intakes, daily_shelter_population, intake_to_outcome_report, length_of_stay, match_stays

day = lambda d: dt.date(2024, 1, d)


def stays(spark, intakes, outcomes):
    feed = spark.createDataFrame(intakes, "animal_id string, date_time string, intake_type string")
    return match_stays(clean_intakes(feed), spark.createDataFrame(outcomes, "animal_id string, outcome_date date, outcome_type string"))


def test_each_outcome_ends_one_stay(spark):
    intakes = [
        ("A1", "2024-01-01", "Stray"), ("A1", "01/01/2024 10:00:00 AM", "Feral"), ("A1", "2024-01-05", None),
        ("A1", "2024-01-09", "N/A"), ("A2", "2024-01-03", "Stray"), (None, "2024-01-01", "Stray"), ("A3", "soon", "Stray"),
    ]
    outcomes = [("A1", day(7), "Transfer"), ("A1", day(7), "Adoption"), ("A1", day(9), "Died"), ("A2", day(2), "Died"), (None, day(4), "Died")]
    matched = stays(spark, intakes, outcomes)
    assert {tuple(r) for r in length_of_stay(matched).collect()} == {
        ("A1", day(1), "Feral", None, None, None),
        ("A1", day(5), None, day(7), "Adoption", 2),
        ("A1", day(9), None, day(9), "Died", 0),
        ("A2", day(3), "Stray", None, None, None),
    }
    population = [tuple(r)[1:] for r in daily_shelter_population(matched).orderBy("calendar_date").collect()]
    assert population == [(1, 1, 0), (1, 0, 0), (2, 1, 0), (2, 0, 0), (2, 1, 0), (2, 0, 0), (1, 0, 1), (1, 0, 0), (1, 1, 1)]


def test_no_stays(spark):
    matched = stays(spark, [], [])
    for report in (length_of_stay, daily_shelter_population, intake_to_outcome_report):
        assert report(matched).isEmpty()


def test_undefined_correlations_are_null(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1.0, 2.0, 1.0, None, 5.0, nan), (2.0, 4.0, inf, None, 5.0, 1.0), (3.0, 6.0, 2.0, 1.0, 5.0, nan)]
    measures = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in MEASURES))
    found = {(r.column_a, r.column_b): (r.pair_count, r.correlation) for r in measure_correlations(measures).collect()}
    assert len(found) == 15
    count, correlation = found.pop(("legs", "mass_g"))
    assert count == 3 and abs(correlation - 1) < 1e-12
    assert found["legs", "body_temp_c"] == (3, None) and found["lifespan_years", "lone"] == (0, None)
    assert all(correlation is None for _, correlation in found.values())


def test_returning_attributes_start_a_new_version(spark):
    rows = [("A1", "Rex", day(1)), ("A1", "Rex", day(2)), ("A1", None, day(3)), ("A1", "Rex", day(4)), ("A1", "Ace", day(4)), ("A1", "Rex", day(5))]
    outcomes = spark.createDataFrame(rows, "animal_id string, name string, outcome_date date").selectExpr(
        "*", "date'2020-01-01' AS birth_date", "'Dog' AS animal_type", "'Pug' AS breed", "'Tan' AS color"
    )
    versions = dim_animal_history(outcomes).orderBy("version").select("version", "name", "valid_from", "valid_to").collect()
    assert [tuple(v) for v in versions] == [
        (1, "Rex", day(1), day(3)), (2, None, day(3), day(4)), (3, "Ace", day(4), day(5)), (4, "Rex", day(5), None),
    ]
