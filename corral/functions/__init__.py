"""Column -> Column helpers, all built from Spark's own expressions (no Python UDFs)."""

from corral.functions.dates import (
    age_in_years,
    month_name_padded,
    parse_written_date,
    weekday_name,
    weekday_name_padded,
)
from corral.functions.text import split_token
from corral.functions.tokens import MISSING_TOKENS, null_tokens

__all__ = [
    "MISSING_TOKENS",
    "age_in_years",
    "month_name_padded",
    "null_tokens",
    "parse_written_date",
    "split_token",
    "weekday_name",
    "weekday_name_padded",
]
