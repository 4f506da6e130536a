"""Column helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What stands between words: white space, or every ASCII character but letters and digits.
SPACE = r"[\x20\x09-\x0D]+"
PUNCTUATION = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column, between: str = SPACE) -> Column:
    """The words of the whole text, in order; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between, -1), "")


def fold_ascii(word: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(word, UPPER, UPPER.lower())


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with a suffix where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    return [n if n not in taken else f"{n}_{uuid.uuid4().hex[:8]}" for n in names]


def sha256_of_list(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items), 256)
