"""A small hand-made outcome feed with one row per edge case (all values are made up)."""

from __future__ import annotations

import datetime as dt

FEED_SCHEMA = (
    "animal_id string, name string, date_time string, month_year string, birth_date string, "
    "outcome_type string, outcome_subtype string, animal_type string, sex_upon_outcome string, "
    "age_upon_outcome string, breed string, color string, batch_id bigint, received_at timestamp_ntz"
)

# animal, name, outcome text, birth text, type, subtype, animal type, sex text, breed, color
_ROWS = [
    ("A1", "Miso", "05/01/2021 06:20:00 PM", "05/02/2020", "Adoption", "", "Cat", "Spayed Female", "Shorthair", "Black"),
    ("A1", "Miso II", "2022-05-01 09:00:00", "05/02/2020", "Adoption", "Foster", "Cat", "Spayed Female", "Shorthair", "Black"),
    ("A2", "", "2022-05-01T23:30:00", "2020-05-01", "Adoption", "", "Cat", "Neutered Male", "Siamese", "Cream"),
    ("A3", "Ten", "09/01/2021 12:00:00 AM", "09/05/2010", "Adoption", "", "Cat", "Neutered Male", "Manx", "Gray"),
    ("A4", "Eleven", "09/01/2021 12:00:00 PM", "09/04/2010", "Adoption", "", "Cat", "Spayed Female", "Manx", "White"),
    ("A5", "Rex", "01/15/2021 08:00:00 AM", "01/16/2021", "", "", "Dog", "Unknown", "Beagle", "Tan"),
    ("A6", "N/A", "01/15/2021 09:00:00 AM", "01/16/2022", "Transfer", "Partner", "Bird", "NULL", "Finch", "Yellow"),
    ("A7", "Twin", "03/10/2021 10:00:00 AM", "3/1/2018", "Transfer", "Partner", "Dog", "Intact Male", "Hound, Mix", "Brown"),
    ("A7", "Twin", "03/10/2021 10:00:00 AM", "3/1/2018", "Transfer", "Partner", "Dog", "Intact Male", "Hound, Mix", "Brown"),
    ("A5", "Rex", "07/04/2021 11:00:00 AM", "01/16/2021", "Return to Owner", "", "Dog", "Intact Male", "Beagle", "Tan"),
    ("A8", "Nix", "12/25/2021 01:00:00 PM", "10/01/2021", "", "", "Cat", "Intact Female", "Shorthair", "Orange"),
]


def edge_rows(batch_id: int = 1):
    arrived = dt.datetime(2022, 6, 1, 12, 0, 0)
    return [
        (a, n, t, "x", b, ot, st, at, sx, "x", br, c, batch_id, arrived + dt.timedelta(minutes=i))
        for i, (a, n, t, b, ot, st, at, sx, br, c) in enumerate(_ROWS)
    ]


def edge_feed(spark, batch_id: int = 1):
    return spark.createDataFrame(edge_rows(batch_id), FEED_SCHEMA)


def one_row_feed(spark, **changes):
    """The first edge row with some raw values replaced."""
    names = [f.split()[0] for f in FEED_SCHEMA.split(", ")]
    row = dict(zip(names, edge_rows()[0]))
    row.update(changes)
    return spark.createDataFrame([tuple(row[n] for n in names)], FEED_SCHEMA)
