"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_token(col: Column | str, index: int, separator: str = " ") -> Column:
    """Token ``index`` (0-based) of the text split on a single literal separator.

    Empty tokens between doubled separators are kept; a missing token is NULL.
    ``F.get`` is used instead of ``[]`` so that ANSI mode does not raise.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.get(F.split(c, pattern), index)
