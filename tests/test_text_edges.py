"""Values at the edge of what a column may hold."""

import datetime as dt

from pyspark.sql import functions as F

from corral.functions.dates import parse_written_date
from corral.operators.stats import standardize, standardize_within
from corral.plans.specimens import infer_column_types


def test_date_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2021-05-01",), ("2021-05-01\n",), ("5/1/2021\n",)], "written string")
    assert [r[0] for r in df.select(parse_written_date("written")).collect()] == [dt.date(2021, 5, 1), None, None]


def test_number_with_a_line_break_is_text(spark):
    df = spark.createDataFrame([("12", "12\n"), ("7", "7")], "`mass.g` string, whole string")
    assert {r.column_name: r[2] for r in infer_column_types(df).collect()} == {"mass.g": "bigint", "whole": "string"}


def test_infinity_standardizes_to_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("inf")), ("b", 1.0), ("b", 3.0)], "kind string, x double")
    assert {r.x for r in standardize(df).collect()} == {None}
    within = standardize_within(df, "kind", ["x"]).where(F.col("kind") == "a")
    assert {r.x_z for r in within.collect()} == {None}
