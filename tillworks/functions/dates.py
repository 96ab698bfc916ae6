"""Date expressions that are independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    regexp_replace,
    try_to_date,
    unix_micros,
    year,
)

# Captures month, day and year from a string that is exactly M/d/yyyy, excluding year zero. Any other string
# also matches, with all three groups empty.
DATE_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})|.*)\z"
MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column) -> Column:
    """Parse an M/d/yyyy string, returning null for other formats and nonexistent dates."""
    # Unlike `try_cast`, this does not throw and catch an exception for each invalid date.
    return try_to_date(regexp_replace(text, DATE_PATTERN, "$3-$1-$2"))


def iso_day(text: Column) -> Column:
    """Reformat an M/d/yyyy string as yyyy-MM-dd, returning null for invalid dates."""
    return parse_date(text).cast("string")


def is_invalid_date(text: Column) -> Column:
    """Return true where `text` is non-null but cannot be parsed as a date."""
    return text.isNotNull() & parse_date(text).isNull()


def year_of(day: Column) -> Column:
    """Extract the year from a date or a yyyy-MM-dd string, which is how staged tables store dates."""
    return year(day.cast("date"))


def month_index(day: Column) -> Column:
    """Return the number of months since year zero, for computing differences between months."""
    return year(day) * 12 + month(day) - 1


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def completed_years(start: Column, end: Column) -> Column:
    """Count full years from `start` to `end`. In non-leap years, the anniversary of 29 February is 1 March."""

    def to_month_day(day: Column) -> Column:
        return month(day) * 100 + dayofmonth(day)

    return (
        year(end) - year(start) - (to_month_day(end) < to_month_day(start)).cast("int")
    )
