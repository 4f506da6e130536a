"""Date parsing and calendar names.

Feeds write dates in several shapes. ``parse_written_date`` keeps the calendar
date as written: the time of day and any UTC offset are ignored, so the result
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_24H = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_TIME_12H = r"(?:0?\d|1[0-2]):[0-5]\d(?::[0-5]\d)? [AaPp][Mm]"
_OFFSET = r"(?:Z|[+-]\d{2}:?\d{2})"

# ISO date, optionally followed by a T- or space-separated time and an offset.
ISO_DATE = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})(?:[T ]{_TIME_24H}{_OFFSET}?)?\z"
# M/D/YYYY or D/M/YYYY with one- or two-digit parts and an optional 12- or 24-hour time.
SLASH_DATE = rf"^(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})(?: (?:{_TIME_12H}|{_TIME_24H}))?\z"


def parse_written_date(col: Column | str) -> Column:
    """Calendar date written in mixed-format text, or NULL.

    Accepted: ISO ``YYYY-MM-DD`` with an optional ``T``/space time and offset;
    ``M/D/YYYY`` with an optional ``h:mm[:ss] AM/PM`` or ``H:mm[:ss]`` time, read
    month first and, when that is no valid date, day first. Anything else is NULL.

    One regular expression checks the shape of the whole text; the date part is
    then parsed on its own, so a time or offset can never move the date.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    day_text = F.substring_index(c, " ", 1)
    slash = F.coalesce(F.try_to_date(day_text, "M/d/yyyy"), F.try_to_date(day_text, "d/M/yyyy"))
    return (
        F.when((F.substring(c, 5, 1) == "-") & c.rlike(ISO_DATE), iso)
        .when(c.rlike(SLASH_DATE), slash)
        .otherwise(F.lit(None).cast("date"))
    )


def age_in_years(end: Column | str, start: Column | str) -> Column:
    """Whole years between two dates: days / 365 truncated toward zero; negative kept."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return (F.datediff(e, s) / F.lit(365)).cast("long")


def month_name_padded(col: Column | str, width: int = 9) -> Column:
    """Full English month name right-padded with spaces, as fixed-width reports print it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, "MMMM"), width, " ")


def weekday_name(col: Column | str) -> Column:
    """Full English weekday name, unpadded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "EEEE")


def weekday_name_padded(col: Column | str, width: int = 9) -> Column:
    return F.rpad(weekday_name(col), width, " ")

