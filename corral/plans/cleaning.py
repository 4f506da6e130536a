"""Cleaning the raw outcome feed into typed outcome rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corral.functions.dates import age_in_years, parse_written_date
from corral.functions.text import split_token
from corral.functions.tokens import sql_null_token_value
from corral.operators.columns import drop_columns, fill_nulls, replace_columns
from corral.sources.feed import ingest_outcome_feed

# Column order of cleaned outcome rows (the staged ``outcomes`` table).
CLEAN_COLUMNS: tuple[str, ...] = (
    "animal_id", "name", "outcome_date", "birth_date", "outcome_type", "outcome_subtype",
    "animal_type", "sex", "age_years", "rp_status", "breed", "color",
)
UNKNOWN = "Unknown"
NO_OUTCOME = "-"


def clean_outcomes(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per feed line, repeats kept, in a single narrow projection.

    * exact missing-value tokens become NULL in every text column; nothing is trimmed
    * ``outcome_date`` and ``birth_date``: the calendar date written in mixed formats
    * ``age_years``: days between the two dates / 365, truncated toward zero
    * ``rp_status`` / ``sex``: first and second single-space tokens of
      ``sex_upon_outcome``; a NULL input or a missing token gives ``Unknown``
    * a NULL outcome type or subtype becomes ``-``
    * ``keep`` names extra input columns (e.g. ``batch_id``) to carry along
    """
    t = ingest_outcome_feed(feed)
    sex_text = F.col("sex_upon_outcome")
    derived = replace_columns(t, {
        "outcome_date": parse_written_date("date_time"),
        "birth_date": parse_written_date("birth_date"),
        "rp_status": split_token(sex_text, 0),
        "sex": split_token(sex_text, 1),
    })
    derived = replace_columns(derived, {"age_years": age_in_years("outcome_date", "birth_date")})
    derived = drop_columns(derived, ["date_time", "month_year", "age_upon_outcome", "sex_upon_outcome"])
    filled = fill_nulls(derived, {
        "outcome_type": NO_OUTCOME, "outcome_subtype": NO_OUTCOME, "rp_status": UNKNOWN, "sex": UNKNOWN,
    })
    return filled.select(*CLEAN_COLUMNS, *keep)


# --- The same cleaning stated in DuckDB SQL, used to test the Spark plan. -------------------

def _sql_tokens(col: str) -> str:
    return f"{sql_null_token_value(col)} AS {col}"


def sql_written_date(col: str) -> str:
    """DuckDB expression: the calendar date written in ``col`` (same rules as parse_written_date)."""
    return _sql_date(col)


def _sql_date(col: str) -> str:
    from corral.functions.dates import ISO_DATE, SLASH_DATE

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        def part(g: int) -> str:
            return f"regexp_extract({col}, '{pattern}', {g})"

        return (
            f"try_cast({part(y)} || '-' || lpad({part(m)}, 2, '0') || '-' || lpad({part(d)}, 2, '0') AS DATE)"
        )

    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_DATE}') THEN {ymd(ISO_DATE, 1, 2, 3)} "
        f"WHEN regexp_full_match({col}, '{SLASH_DATE}') THEN coalesce({ymd(SLASH_DATE, 3, 1, 2)}, {ymd(SLASH_DATE, 3, 2, 1)}) "
        f"END"
    )


_FEED_TEXT = (
    "animal_id", "name", "date_time", "month_year", "birth_date", "outcome_type",
    "outcome_subtype", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
)

# CTEs ``feed_tokens`` (feed with missing tokens as NULL) and ``clean_rows``
# (cleaned outcomes plus batch_id and received_at) over a view ``outcome_feed``.
CLEAN_ROWS_SQL_CTES = f"""
feed_tokens AS (
  SELECT {', '.join(_sql_tokens(c) for c in _FEED_TEXT)}, batch_id, received_at
  FROM outcome_feed
),
feed_dated AS (
  SELECT *, {_sql_date('date_time')} AS od, {_sql_date('birth_date')} AS bd FROM feed_tokens
),
clean_rows AS (
  SELECT animal_id, name, od AS outcome_date, bd AS birth_date,
         coalesce(outcome_type, '-') AS outcome_type,
         coalesce(outcome_subtype, '-') AS outcome_subtype,
         animal_type,
         coalesce(string_split(sex_upon_outcome, ' ')[2], 'Unknown') AS sex,
         CAST(trunc(datediff('day', bd, od) / 365) AS BIGINT) AS age_years,
         coalesce(string_split(sex_upon_outcome, ' ')[1], 'Unknown') AS rp_status,
         breed, color, batch_id, received_at
  FROM feed_dated
)"""

CLEAN_OUTCOMES_SQL = f"""WITH {CLEAN_ROWS_SQL_CTES}
SELECT animal_id, name, outcome_date, birth_date, outcome_type, outcome_subtype,
       animal_type, sex, age_years, rp_status, breed, color
FROM clean_rows"""
