"""Clinic operations reports: provider trends, lead times and booking backlog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
)

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.outcomes import is_no_show, is_completed_or_no_show
from caretrail.plans.appointments import filter_by_foreign_key, with_attributes
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.staging import stage

TRAILING_DAYS = 90
CASE_MIX = ("coverage_type", "facility_type", "education_level")
CONTROL_LIMIT_SIGMAS = 3
HISTORY_START = date(2015, 1, 1)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001


def provider_rolling_no_show(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling 90-day volume and no-show rate per provider and day with appointments."""
    data = open_dataset(spark, source)
    daily_counts = (
        data["appointment"]
        .groupBy("provider_id", "scheduled_date")
        .agg(
            count("scheduled_date").alias("appointments"),
            count_if(is_no_show()).alias("no_shows"),
        )
        .where("appointments > 0")
    )
    # Pre-aggregation limits each window partition to one row per day, even for busy providers.
    trailing_window = (
        Window.partitionBy("provider_id")
        .orderBy("day_number")
        .rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    return (
        filter_by_foreign_key(data, daily_counts, "provider")
        .withColumn("day_number", unix_date("scheduled_date"))
        .select(
            "provider_id",
            "scheduled_date",
            "appointments",
            F.sum("appointments").over(trailing_window).alias("appointments_90d"),
            F.sum("no_shows").over(trailing_window).alias("no_shows_90d"),
        )
        .withColumn("no_show_rate_90d", try_divide("no_shows_90d", "appointments_90d"))
    )


def provider_risk_adjusted_no_shows(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each provider's observed no-shows with the number expected from their case mix.

    An appointment's no-show probability is the overall rate in its stratum (coverage, facility
    type and education). ``upper_limit`` is three standard deviations above the expected count.
    """
    data = open_dataset(spark, source)
    appointments = with_attributes(
        data, data.raw("appointment").where(is_completed_or_no_show()), *CASE_MIX
    )
    case_mix = appointments.groupBy(
        "provider_id", struct(*CASE_MIX).alias("stratum")
    ).agg(count("*").alias("n"), count_if(is_no_show()).alias("no_shows"))
    case_mix = stage(filter_by_foreign_key(data, case_mix, "provider"))
    stratum_rates = stage(
        case_mix.groupBy("stratum").agg(expr("sum(no_shows) / sum(n)").alias("p"))
    )
    return (
        case_mix.join(stratum_rates, "stratum")
        .groupBy("provider_id")
        .agg(
            F.sum("n").alias("appointments"),
            F.sum("no_shows").alias("observed"),
            expr("sum(n * p)").alias("expected"),
            expr("sum(n * p * (1 - p))").alias("variance"),
        )
        .withColumn("observed_to_expected", try_divide("observed", "expected"))
        .withColumn(
            "upper_limit", sqrt("variance") * CONTROL_LIMIT_SIGMAS + col("expected")
        )
        .drop("variance")
    )


def booking_backlog(
    spark: SparkSession,
    source: Source,
    since: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute backlog size and days waited per location at each month end before ``as_of``.

    A booking is in the backlog from its booking date (inclusive) to its scheduled date
    (exclusive). Bookings that span the same month ends are pre-aggregated before being exploded
    into one row per month.
    """
    data = open_dataset(spark, source)
    last_month = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)

    # Use epoch days, because subtracting an extreme lead time can overflow the date range.
    booked_day = unix_date("scheduled_date").cast("long") - col("lead_time_days")
    first_day = greatest("booked", unix_date(lit(since))).cast("int")
    month_before_visit = add_months(trunc("scheduled_date", "month"), -1)
    month_ranges = (
        filter_by_foreign_key(data, data["appointment"], "clinic_location")
        .where("lead_time_days > 0")
        .withColumn("booked", booked_day)
        .groupBy(
            "location_id",
            trunc(date_from_unix_date(first_day), "month").alias("first_month"),
            least(month_before_visit, lit(last_month)).alias("last_month"),
        )
        .agg(
            count("booked").alias("n"),
            F.sum("booked").alias("booked_sum"),
            F.min("booked").alias("booked_first"),
        )
        .where("n > 0 AND first_month <= last_month")
    )
    months_spanned = months_between("last_month", "first_month").cast("int")
    return (
        month_ranges.withColumn("step", explode(sequence(lit(0), months_spanned)))
        .withColumn("month_end", last_day(add_months("first_month", "step")))
        .withColumn("end_day", unix_date("month_end"))
        .groupBy("location_id", "month_end")
        .agg(
            F.sum("n").alias("waiting"),
            expr("sum(n * end_day - booked_sum) / sum(n)").alias("mean_days_waited"),
            expr("try_cast(max(end_day - booked_first) AS INT)").alias(
                "max_days_waited"
            ),
        )
    )


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lead time quantiles per provider, plus an overall row with a null ``provider_id``.

    The quantiles come from mergeable sketches and are within 0.1% of the true rank. Negative and
    null lead times are excluded.
    """
    data = open_dataset(spark, source)
    estimates = percentile_approx(
        "lead_time_days", list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    return (
        filter_by_foreign_key(
            data, data.raw("appointment").where("lead_time_days >= 0"), "provider"
        )
        .rollup("provider_id")
        .agg(
            count("*").alias("n"),
            F.min("lead_time_days").alias("min_days"),
            F.max("lead_time_days").alias("max_days"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
