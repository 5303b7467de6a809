"""Date expressions that are independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    length,
    regexp_replace,
    unix_seconds,
    when,
)

# Accepted date formats. Spark's cast validates the calendar date, but on its own would also accept padding and times.
_DASH_DATE_PATTERN = r"^\d\d\d\d-\d\d?-\d\d?\z"
_SLASH_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d\d\d\d)\z"

_SECONDS_PER_DAY = 86_400


def parse_year_first_date(text: Column) -> Column:
    """Parse a year-first date such as ``2024-3-5`` or ``2024-03-05``, or return null if invalid."""
    return when(
        text.rlike(_DASH_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def day_first_date(text: Column) -> Column:
    """Parse a day-first date such as ``5/3/2024`` (5 March), or return null if invalid."""
    return _parse_slash_date(text, "$3-$2-$1")


def month_first_date(text: Column) -> Column:
    """Parse a month-first date such as ``3/5/2024`` (5 March), or return null if invalid."""
    return _parse_slash_date(text, "$3-$1-$2")


def _parse_slash_date(text: Column, replacement: str) -> Column:
    return when(
        text.rlike(_SLASH_DATE_PATTERN),
        regexp_replace(text, _SLASH_DATE_PATTERN, replacement).try_cast("date"),
    )


def parse_date(text: Column, month_first: bool = False) -> Column:
    """Parse ``text`` as a year-first date, falling back to the two slash formats. Return null if none is valid."""
    slash_parsers = (
        (month_first_date, day_first_date)
        if month_first
        else (day_first_date, month_first_date)
    )
    return coalesce(
        parse_year_first_date(text), *[parse(text) for parse in slash_parsers]
    )


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid."""
    return when(length(text) == len("yyyy-MM-dd"), parse_year_first_date(text))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
