from corral.operators.keys import row_fingerprint


def test_fingerprint_tells_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "a"), (None, None), ("aa", ""), ("", "")]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    assert df.select(row_fingerprint(["x", "y"])).distinct().count() == len(rows)
