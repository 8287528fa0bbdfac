"""Monthly share of registered patients who are up to date with routine screening."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    day,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    year,
)

from caretrail.codes import ABNORMAL_RESULTS, DEFAULT_AS_OF, NEGATIVE
from caretrail.functions.columns import as_flag, holds
from caretrail.plans.screenings import get_routine_screening_types, with_appointment
from caretrail.sources.dataset import Source, open_dataset

FIRST_MONTH = date(2015, 1, 1)
YOUNGEST, OLDEST = 21, 65
MONTHS_PER_WORD = 63

# Cap the guideline interval to avoid overflow; anything longer exceeds the supported date range.
MAX_GUIDELINE_MONTHS = 12 * 10_000


def screening_coverage_trend(
    spark: SparkSession,
    source: Source,
    since: date = FIRST_MONTH,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count patients aged 21 to 65 at each month end, by coverage type and screening status.

    A routine screening with a conclusive result makes a patient ``up_to_date`` for its guideline
    interval, and ``lapsed`` afterwards. The report runs from the month of ``since`` (inclusive) to
    the month of ``as_of`` (exclusive).

    Each patient's screenings are merged into a bitmap with one bit per month, which handles
    overlaps and duplicates at no extra cost and avoids sorting patient histories.
    """

    def to_month_index(date_col: Column) -> Column:
        return (year(date_col) - since.year) * 12 + month(date_col) - since.month

    data = open_dataset(spark, source)
    n_months = (as_of.year - since.year) * 12 + as_of.month - since.month
    conclusive = data["screening"].where(
        col("result").isin(NEGATIVE, *ABNORMAL_RESULTS)
    )
    screenings = with_appointment(
        data,
        conclusive.dropna(subset="screening_date"),
        "patient_id",
        "screening_type_id",
    ).join(get_routine_screening_types(data), "screening_type_id")
    screening_date = col("screening_date")
    lapse_date = (
        add_months(
            screening_date, least("frequency_guideline", lit(MAX_GUIDELINE_MONTHS))
        )
        + 1
    )
    bitmap_words = [
        bit_or(
            _low_bits_mask(to_month_index(lapse_date) - offset)
            - _low_bits_mask(to_month_index(screening_date) - offset)
        )
        for offset in range(0, max(n_months, 1), MONTHS_PER_WORD)
    ]
    histories = screenings.groupBy("patient_id").agg(
        array(bitmap_words).alias("covered"),
        F.min(to_month_index(screening_date)).alias("first_screened"),
    )

    # Patients born on 29 February turn 21 and 66 in non-leap years, so the birthday falls in March.
    birth_date = col("date_of_birth")
    birth_month = to_month_index(birth_date) + as_flag(
        (month(birth_date) == 2) & (day(birth_date) == 29)
    )
    first_month = greatest(birth_month + 12 * YOUNGEST, lit(0))
    last_month = least(birth_month + 12 * (OLDEST + 1), lit(n_months)) - 1
    month_bit = expr(
        f"getbit(covered[int(month div {MONTHS_PER_WORD})], month % {MONTHS_PER_WORD})"
    )
    is_covered = holds(month_bit == 1)
    was_screened = holds(col("first_screened") <= col("month"))
    metrics = {
        "eligible": count("*"),
        "up_to_date": count_if(is_covered),
        "lapsed": count_if(was_screened & ~is_covered),
        "never_screened": count_if(~was_screened),
        "up_to_date_rate": count_if(is_covered) / count("*"),
    }
    month_end = last_day(add_months(lit(since), col("month"))).alias("month_end")
    return (
        data.dimension("patient", "insurance_plan_id", "date_of_birth")
        .where(birth_date.isNotNull() & (first_month <= last_month))
        .join(histories, "patient_id", "left")
        .join(
            data.dimension("insurance_type", "coverage_type"),
            "insurance_plan_id",
            "left",
        )
        .withColumn("month", explode(sequence(first_month, last_month)))
        .groupBy("month", "coverage_type")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(month_end, "coverage_type", *metrics)
    )


def _low_bits_mask(position: Column) -> Column:
    n_bits = greatest(least(position, lit(MONTHS_PER_WORD)), lit(0))
    return bitwise_not(call_function("shiftleft", lit(-1).cast("long"), n_bits))
