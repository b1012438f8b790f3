"""Column expressions for registry dates, which have day, month or year precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    lit,
    regexp_count,
    replace,
    unix_seconds,
    when,
)

# A cast alone would also accept padding, a time of day, year 0 and years of more than four digits.
_PARTIAL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{1,2}(-[0-9 ]?[0-9])?)?\z"
_SECONDS_PER_DAY = 86_400


def parse_partial_date(text: Column) -> Column:
    """Parse year-month-day, year-month or year, defaulting missing parts to 1. Return null for anything else."""
    return when(
        text.rlike(_PARTIAL_DATE_PATTERN), replace(text, lit(" ")).try_cast("date")
    )


def date_precision(text: Column) -> Column:
    """Return 'day', 'month' or 'year' for a valid date, 'missing' for null or empty text, else 'invalid'."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parse_partial_date(text).isNull(), "invalid")
        .otherwise(get(lit(["year", "month", "day"]), regexp_count(text, lit("-"))))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
