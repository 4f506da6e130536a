"""Missing-value tokens of delimited text feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV reader with default settings treats as missing, compared
# exactly and case-sensitively. The empty string is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_tokens(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The column with every exact missing token replaced by NULL; other text untouched."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def sql_null_token_value(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """The same rule as an SQL expression (used for DuckDB statements in tests)."""
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"CASE WHEN {col} IN ({listed}) THEN NULL ELSE {col} END"
