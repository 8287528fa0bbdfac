"""Exactly rounded ratios and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    greatest,
    least,
    lit,
    nullif,
    replace,
    signum,
    when,
)

from caretrail.functions.columns import ColumnOrName, as_column

NULL_PLACEHOLDER = "—"


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Apply integer division, avoiding the precision loss of doubles."""
    return call_function("div", numerator, denominator)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    decimals: int,
    *,
    half_even: bool = False
) -> Column:
    """Divide an integer by a count with exact rounding, returning null if the count is zero.

    Ties round away from zero, or to even if ``half_even`` is set. Rounding a double would get ties
    wrong: 2300 / 80 is 28.75, but 23 / 80 * 100 is slightly less.
    """
    scaled = as_column(numerator).cast("decimal(30, 0)") * (2 * 10**decimals)
    count = nullif(denominator, lit(0)).cast("long")
    dividend = F.abs(scaled) + count
    divisor = count * 2
    quotient = integer_divide(dividend, divisor)
    if half_even:
        quotient = when(dividend % divisor == 0, quotient - quotient % 2).otherwise(
            quotient
        )
    return signum(scaled).cast("long") * quotient / 10**decimals


def percent(
    count: ColumnOrName,
    total: ColumnOrName,
    decimals: int = 1,
    *,
    half_even: bool = False
) -> Column:
    """Return ``count`` as an exactly rounded percentage of ``total``."""
    return rounded_ratio(as_column(count) * 100, total, decimals, half_even=half_even)


def percent_text(rate: ColumnOrName) -> Column:
    """Format a fraction as a percentage such as ``12.3%``, or as a dash if it is null."""
    formatted = replace(format_number(as_column(rate) * 100, 1), lit(","))
    return coalesce(concat(formatted, lit("%")), lit(NULL_PLACEHOLDER))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to an inclusive range."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
