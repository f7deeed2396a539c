"""Date conversion and formatting for epoch seconds and compact date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, lpad

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_to_date(seconds: str, utc_offset_hours: int = 0) -> Column:
    """Convert epoch seconds to a date at a fixed UTC offset, ignoring daylight saving time."""
    local_seconds = f"bigint({seconds}) + {utc_offset_hours * SECONDS_PER_HOUR}"
    return expr(
        f"date_from_unix_date(int(floor(({local_seconds}) / {SECONDS_PER_DAY})))"
    )


def to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return epoch_to_date(f"unix_seconds({timestamp})")


def parse_compact_date(text: str) -> Column:
    """Parse the first eight characters as ``yyyymmdd``, returning null for an invalid date."""
    year, month, day = (
        f"substring({text}, {span})" for span in ("1, 4", "5, 2", "7, 2")
    )
    return expr(f"""CASE WHEN {text} RLIKE '^[0-9]{{8}}'
            THEN try_cast(concat({year}, '-', {month}, '-', {day}) AS date) END""")


def zero_pad(number: Column, width: int) -> Column:
    """Format a non-negative integer as a fixed-width, zero-padded string, such as ``07``."""
    return lpad(number.cast("string"), width, "0")


def format_year_month(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-mm``, returning null if either is null."""
    return concat(zero_pad(year, 4), lit("-"), zero_pad(month, 2))
