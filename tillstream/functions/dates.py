"""Invoice date parsing and conversion to epoch milliseconds and UTC dates, independent of the session time zone."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    get,
    last_day,
    least,
    lit,
    make_date,
    split,
    substring_index,
    try_divide,
    try_multiply,
    unix_date,
)

from tillstream.functions.text import extract_full_match

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Match M/d/yyyy H:mm and validate each component's range. Years of more than four digits need a plus sign.
MONTH_PATTERN = r"0*+(?:1[0-2]|[1-9])"
DAY_PATTERN = r"0*+(?:3[01]|[12][0-9]|[1-9])"
YEAR_PATTERN = r"(?!\+?0+ )(?:[0-9]{4}|\+[0-9]{5,19})"
TIME_PATTERN = r"0*(?:(?:2[0-3]|1?[0-9]):[0-5][0-9]|24:00)"
EXPORT_DATE_PATTERN = rf"{MONTH_PATTERN}/{DAY_PATTERN}/{YEAR_PATTERN} {TIME_PATTERN}"

_DAYS_IN_400_YEARS = 146_097


class _ExportDateParts:
    """Numeric components of an export date string, all null if the string is invalid."""

    def __init__(self, column: str):
        parts = split(
            extract_full_match(column, EXPORT_DATE_PATTERN), "[/ :]"
        ).try_cast("array<int>")
        month, self.day, self.year, self.hour, self.minute = (
            get(parts, index) for index in range(5)
        )
        # The calendar repeats every 400 years, so any year can be mapped into Spark's supported date range.
        self.first_of_month = make_date(self.year % 400 + 2000, month, lit(1))
        self.days_in_month = F.day(last_day(self.first_of_month))


def parse_invoice_date(column: str) -> Column:
    """`M/d/yyyy H:mm` in UTC as epoch milliseconds, or null if the text is blank or invalid.

    A day past the end of its month means the last day, and 24:00 means the following midnight.
    """
    parts = _ExportDateParts(column)
    cycle_offset_days = (floor(parts.year / 400) - 5) * _DAYS_IN_400_YEARS
    epoch_day = (
        cycle_offset_days
        + unix_date(parts.first_of_month)
        + least(parts.day, parts.days_in_month)
        - 1
    )
    return try_multiply(
        (epoch_day * 24 + parts.hour) * 60 + parts.minute, lit(MINUTE_MS)
    )


def is_adjusted_date(column: str) -> Column:
    """Return whether parsing clamps a valid date to the end of the month or rolls 24:00 over to the next day."""
    parts = _ExportDateParts(column)
    return (parts.day > parts.days_in_month) | (parts.hour == 24)


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(try_divide(epoch_ms, lit(DAY_MS))).try_cast("int"))


def year_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring_index(concat(date), "-", 2)


def utc_month(epoch_ms: Column | str) -> Column:
    """Format epoch milliseconds as `yyyy-MM` in UTC."""
    return year_month(utc_day(epoch_ms))


def to_epoch_day(date: datetime.date) -> int:
    """Convert a date to the number of days since 1970-01-01."""
    return (date - datetime.date(1970, 1, 1)).days


def midnight_ms(date: datetime.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return to_epoch_day(date) * DAY_MS


def day_ranges_predicate(epoch_day_sql: str, ranges: Iterable[Sequence[int]]) -> str:
    """Build a SQL predicate matching epoch days in any of the inclusive ranges, suitable for Parquet file skipping."""
    days = sorted({day for first, last in ranges for day in range(first, last + 1)})
    return f"{epoch_day_sql} IN ({', '.join(map(str, days))})" if days else "false"
