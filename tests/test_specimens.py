import math

from pyspark.sql import functions as F

from corral.operators.stats import column_moments, standardize
from corral.plans.specimens import infer_column_types, standardize_sheet, standardize_specimen_sheet
from corral.sources.delimited import read_csv, write_csv

# A made-up three-row measurement sheet covering the awkward cases.
SHEET = [
    ('bat, "fruit"', "2", "10.0", "5", "", "True"),
    ("fox", "4", "NA", "5", "7", "False"),
    ("ant", "6", "30.0", "5", None, "False"),
]
SHEET_SCHEMA = "species string, legs string, mass string, constant string, lone string, nocturnal string"


def test_infer_types(spark):
    df = spark.createDataFrame(SHEET + [("owl", "2", "1e3", "5", "", "true")], SHEET_SCHEMA)
    got = {(r.column_name, r.position): (r.inferred_type, r.non_null_count) for r in infer_column_types(df).collect()}
    assert got == {
        ("species", 1): ("string", 4), ("legs", 2): ("bigint", 4), ("mass", 3): ("double", 3),
        ("constant", 4): ("bigint", 4), ("lone", 5): ("bigint", 1), ("nocturnal", 6): ("boolean", 4),
    }


def test_sheet_z_scores(spark):
    rows = {r.species: r for r in standardize_sheet(spark.createDataFrame(SHEET, SHEET_SCHEMA)).collect()}
    assert [rows[s].legs for s in ('bat, "fruit"', "fox", "ant")] == [-1.0, 0.0, 1.0]
    assert math.isclose(rows["ant"].mass, 0.7071067811865476) and rows["fox"].mass is None
    assert all(rows[s].constant is None and rows[s].lone is None for s in rows)
    assert rows['bat, "fruit"'].nocturnal is True and rows["fox"].nocturnal is False


def test_sheet_round_trip_through_csv(spark, scratch):
    df = spark.createDataFrame(SHEET, SHEET_SCHEMA)
    back = standardize_specimen_sheet(spark, df, scratch + "/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, standardize_sheet(df).collect()), key=str)
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(scratch + "/out/part-*")))
    assert text.startswith("species,legs,mass,constant,lone,nocturnal")
    assert '"bat, ""fruit"""' in text


def test_typed_z_scores_have_unit_deviation(spark):
    rows = [(i, float(i * i) if i % 5 else float("nan"), None if i % 7 == 0 else i * 2) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "a long, b double, c long")
    z = standardize(df)
    stats = z.agg(*[f(c) for c in ("a", "b", "c") for f in (F.avg, F.stddev_samp)]).first()
    for i in range(0, 6, 2):
        assert abs(stats[i]) < 1e-9 and abs(stats[i + 1] - 1) < 1e-9
    assert z.where(F.isnan("b")).count() == 0
    m = {r.column_name: r for r in column_moments(df).collect()}
    assert m["b"].value_count == 59 - 11 and m["c"].value_count == 59 - 8


def test_csv_keeps_nulls_quotes_and_padding(spark, scratch):
    # made-up awkward text values
    df = spark.createDataFrame(
        [("a", "", None, 'say "hi", ok', "line1\nline2", "  pad  ")],
        "k string, e string, n string, q string, nl string, p string",
    )
    write_csv(df, scratch + "/t")
    back = read_csv(spark, scratch + "/t", schema=df.schema)
    assert back.collect() == df.collect()


def test_delimited_files_are_bounded(spark, scratch):
    write_csv(spark.range(10).coalesce(1), scratch + "/t", rows_per_file=4)
    rows = read_csv(spark, scratch + "/t", "id long").select("id", "_metadata.file_name")
    assert sorted(r["count"] for r in rows.groupBy("file_name").count().collect()) == [2, 4, 4]
    assert sorted(r.id for r in rows.collect()) == list(range(10))
