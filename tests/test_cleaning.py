import datetime as dt

import pytest
from pyspark.sql import functions as F

from corral.functions.dates import parse_written_date
from corral.functions.text import split_token
from corral.plans.cleaning import CLEAN_COLUMNS, clean_outcomes
from corral.sources.feed import ingest_outcome_feed
from tests.edge_feed import edge_feed, one_row_feed

D = dt.date


def test_edge_feed_cleans_row_by_row(spark):
    got = clean_outcomes(edge_feed(spark)).collect()
    assert tuple(clean_outcomes(edge_feed(spark)).columns) == CLEAN_COLUMNS
    expected = [
        ("A1", D(2021, 5, 1), 0, "Spayed", "Female", "Adoption", "-"),
        ("A1", D(2022, 5, 1), 1, "Spayed", "Female", "Adoption", "Foster"),
        ("A2", D(2022, 5, 1), 2, "Neutered", "Male", "Adoption", "-"),
        ("A3", D(2021, 9, 1), 10, "Neutered", "Male", "Adoption", "-"),
        ("A4", D(2021, 9, 1), 11, "Spayed", "Female", "Adoption", "-"),
        ("A5", D(2021, 1, 15), 0, "Unknown", "Unknown", "-", "-"),
        ("A6", D(2021, 1, 15), -1, "Unknown", "Unknown", "Transfer", "Partner"),
        ("A7", D(2021, 3, 10), 3, "Intact", "Male", "Transfer", "Partner"),
        ("A7", D(2021, 3, 10), 3, "Intact", "Male", "Transfer", "Partner"),
        ("A5", D(2021, 7, 4), 0, "Intact", "Male", "Return to Owner", "-"),
        ("A8", D(2021, 12, 25), 0, "Intact", "Female", "-", "-"),
    ]
    projected = [
        (r.animal_id, r.outcome_date, r.age_years, r.rp_status, r.sex, r.outcome_type, r.outcome_subtype) for r in got
    ]
    assert sorted(projected, key=str) == sorted(expected, key=str)
    names = {r.animal_id: r.name for r in got}
    assert names["A2"] is None and names["A6"] is None  # empty text and the N/A token


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/01/2021 06:20:00 PM", D(2021, 5, 1)),
        ("2022-05-01T23:30:00-05:00", D(2022, 5, 1)),
        ("2013-10-02T15:15:00-06:00", D(2013, 10, 2)),
        ("2022-05-01 09:00:00", D(2022, 5, 1)),
        ("2022-05-01", D(2022, 5, 1)),
        ("13/05/2021", D(2021, 5, 13)),
        ("13/05/2021 10:36", D(2021, 5, 13)),
        ("1/1/2014 13:16", D(2014, 1, 1)),
        ("10/4/2017 7:25", D(2017, 10, 4)),
        ("3/1/2018", D(2018, 3, 1)),
        ("2020-02-29", D(2020, 2, 29)),
        ("02/30/2021 10:00:00 AM", None),
        ("2021-02-29", None),
        ("31/04/2021", None),
        ("not recorded", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2021-5-1", None),
        ("05/01/21", None),
    ],
)
def test_written_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_written_date("s")).first()[0] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Tokyo"])
def test_offset_dates_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = clean_outcomes(one_row_feed(spark, date_time="2022-05-01T23:30:00-05:00")).first()
        assert row.outcome_date == D(2022, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_double_space_keeps_empty_sex(spark):
    row = clean_outcomes(one_row_feed(spark, sex_upon_outcome="Intact  Male")).first()
    assert (row.rp_status, row.sex) == ("Intact", "")


def test_split_token_missing_is_null(spark):
    df = spark.createDataFrame([("Unknown",), (None,), ("a b c",)], "s string")
    got = [tuple(r) for r in df.select(split_token("s", 0), split_token("s", 1)).collect()]
    assert got == [("Unknown", None), (None, None), ("a", "b")]


def test_missing_required_column_is_named(spark):
    feed = edge_feed(spark).drop("month_year")
    with pytest.raises(ValueError, match="month_year"):
        ingest_outcome_feed(feed)


def test_missing_dates_give_null_age(spark):
    row = clean_outcomes(one_row_feed(spark, birth_date=None, date_time="02/30/2021 10:00:00 AM")).first()
    assert row.outcome_date is None and row.birth_date is None and row.age_years is None


def test_tokens_are_exact_and_nothing_is_trimmed(spark):
    feed = one_row_feed(spark, name=" NA", breed="na", color="nan")
    row = ingest_outcome_feed(feed).first()
    assert (row.name, row.breed, row.color) == (" NA", "na", None)


def test_ages_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(D(2021, 5, 1), D(2020, 5, 2)), (D(2022, 5, 1), D(2020, 5, 2)), (D(2021, 1, 15), D(2021, 1, 16)),
         (D(2021, 1, 15), D(2022, 1, 16))],
        "o date, b date",
    )
    from corral.functions.dates import age_in_years

    assert [r[0] for r in df.select(age_in_years("o", "b")).collect()] == [0, 1, 0, -1]
    assert df.select(F.datediff("o", "b")).collect()[1][0] == 729
