"""Date helpers and the three age definitions used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    floor,
    lit,
    rlike,
    timestamp_diff,
    when,
)

from caretrail.functions.columns import ColumnOrName, as_column, first_match

DAYS_PER_YEAR = 365.25
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Dashboard age bands, mapped to their inclusive upper bounds.
AGE_BANDS = {"21–29": 29, "30–39": 39, "40–49": 49, "50–64": 64, "65+": 200}


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid.

    A cast alone would also accept ``2022-03``, padded strings and trailing times.
    """
    return when(rlike(text, lit(ISO_DATE_PATTERN)), as_column(text).try_cast("date"))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(day, "yyyy-MM")


def age_in_years(birth_date: ColumnOrName, on: ColumnOrName) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    start, end = (as_column(day).cast("timestamp_ntz") for day in (birth_date, on))
    return timestamp_diff("YEAR", start, end).cast("int")


def fractional_age(birth_date: ColumnOrName, on: ColumnOrName) -> Column:
    """Return unrounded age in years, using the average year length."""
    return datediff(on, birth_date) / DAYS_PER_YEAR


def rounded_age(birth_date: ColumnOrName, on: ColumnOrName) -> Column:
    """Return ``fractional_age`` rounded to one decimal place.

    Whole days never produce a rounding tie, so ``floor`` can replace the much slower ``round``.
    """
    return floor(fractional_age(birth_date, on) * 10 + 0.5) / 10


def age_group(age: ColumnOrName) -> Column:
    """Return the age band, or null for ages outside (0, 200]. Upper bounds are inclusive."""
    age = as_column(age)
    return when(
        age > 0,
        first_match({band: age <= max_age for band, max_age in AGE_BANDS.items()}),
    )
