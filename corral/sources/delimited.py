"""Comma-separated text in and out, with a dialect that round-trips exactly.

Writing: header line, a NULL is an empty field, an empty string is a quoted
empty field, quotes are doubled inside quoted fields, nothing is trimmed.
Reading: every field as text; missing-value tokens are turned into NULL by the
caller, so type inference is a separate aggregate (see ``infer_column_types``).
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corral.session import cut_lineage

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}
ROWS_PER_FILE = 500_000
# On read, an unquoted empty field must become NULL and a quoted one ``""`` the empty
# string. The parser hands unquoted empties over as ``nullValue`` and quoted ones as
# ``emptyValue``, so ``nullValue`` is set to a character that never occurs in text.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def read_csv_by_header(spark: SparkSession, location: str, columns: Mapping[str, str]) -> DataFrame:
    """Read every file below ``location`` as text, its fields assigned by the file's own header.

    ``columns`` maps each required header to the name its column gets; other columns are left
    out. Files may order their columns in different ways: all those with equally many columns are
    read together. A file without a required header is an error that names both. Names
    starting with a dot or underscore are skipped, as Spark does.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(location)
    headers = cut_lineage(_headers(lines, columns), "file-headers")
    found = headers.groupBy("header").agg(F.min("file")).collect()
    files = lines._jdf.inputFiles()
    if len(files) > headers.count():  # some are empty
        not_empty = {urlsplit(r.file).path for r in headers.select("file").collect()}
        found.append((None, next(path for path in files if urlsplit(path).path not in not_empty)))
    orders: dict[int, dict[str, list[str]]] = {}  # by their number of columns
    for line, path in found:
        if line is None:
            first = lines.where(F.col("_metadata.file_path") == path).first()
            line = first.value if first else ""
        header = next(csv.reader([line]), [])
        if missing := [c for c in columns if c not in header]:
            raise ValueError(f"{unquote(path)} lacks required column(s): {', '.join(missing)}")
        orders.setdefault(len(header), {})[line] = header
    parts = [spark.createDataFrame([], StructType([StructField(name, StringType()) for name in columns.values()]))]
    for width, by_line in orders.items():
        # Positions stand for the names, which may repeat in columns that are not asked for.
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
        own = headers.where(F.col("header").isin(*by_line))
        paths = location if len(orders) == 1 else [unquote(r.file) for r in own.select("file").collect()]
        rows = spark.read.options(**READ_OPTIONS, recursiveFileLookup="true", multiLine="true").schema(schema).csv(paths)
        if len(by_line) > 1:
            rows = rows.select("*", F.col("_metadata.file_path").alias("file")).join(own, "file")

        def field(column: str) -> Column:
            places: dict[int, list[str]] = {}
            for line, header in by_line.items():
                places.setdefault(header.index(column), []).append(line)
            if len(places) == 1:
                return F.col(f"c{next(iter(places))}")
            return F.coalesce(*[F.when(F.col("header").isin(*lines), F.col(f"c{i}")) for i, lines in places.items()])

        parts.append(rows.select(*[field(c).alias(name) for c, name in columns.items()]))
    return reduce(DataFrame.unionByName, parts)


def _headers(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """(file, header): the first of the ``lines`` of every file, or NULL if it cannot hold all of ``columns``.

    Such lines only count as places, so that next to nothing of the data is kept in the one pass over it.
    """
    # Quotes inside a name are doubled in the file, so the text between them is looked for.
    complete = reduce(Column.__and__, [F.col("value").contains(max(c.split('"'), key=len)) for c in columns])
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        "value", F.monotonically_increasing_id().alias("place"),
    ).where("block = 0")
    places = lines.groupBy("file", F.when(complete, F.col("value")).alias("header")).agg(F.min("place").alias("place"))
    return places.groupBy("file").agg(F.min_by("header", "place").alias("header"))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the folder at ``path`` with part files holding ``df`` (no row index).

    A file that may hold quoted line breaks is read by one task, so none gets more than ``rows_per_file`` rows.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = True) -> DataFrame:
    """Read a folder or file written with the dialect above.

    Without a schema every column is text. ``multiline`` allows quoted line
    breaks; it reads each file in one task, so turn it off for large inputs
    known to have none.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", "true" if multiline else "false")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "false").csv(path)
