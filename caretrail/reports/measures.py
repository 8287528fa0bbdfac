"""Transformations that build the dashboard's KPI tables from appointment facts.

Each accepts any DataFrame with its grouping columns and the additive ``MEASURES``: either
appointment-level rows or aggregates from ``aggregate_by_groupings``, optionally filtered. Rates
are unrounded fractions, and rows with a null grouping key are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    expr,
    percentile,
    try_divide,
)

from caretrail.functions.numbers import percent_text
from caretrail.operators.summaries import histogram
from caretrail.plans.appointments import aggregate_measures

PROVIDER_COLUMNS = ("provider_name", "specialty")
CHARTED_GENDERS = ("F", "M")
AGE_BINS = 30
DELAY_BINS = 25


def volume_by_month(facts: DataFrame) -> DataFrame:
    """Count appointments, completions and no-shows per month.

    Undated appointments are grouped under a null month, sorted last.
    """
    return (
        aggregate_measures(facts, "year_month")
        .select("year_month", "appointments", "completed", "no_shows")
        .orderBy(asc_nulls_last("year_month"))
    )


def volume_by_status(facts: DataFrame) -> DataFrame:
    return (
        _aggregate_non_null_groups(facts, "status")
        .selectExpr("status", "appointments AS count")
        .orderBy("status")
    )


def no_show_rates(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the no-show rate by ``group_cols``, highest first."""
    return (
        _aggregate_non_null_groups(facts, *group_cols)
        .selectExpr(*group_cols, "appointments AS total", "no_shows")
        .withColumn("no_show_rate", try_divide("no_shows", "total"))
        .orderBy(desc("no_show_rate"), *group_cols)
    )


def completion_rates(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the appointment completion rate by ``group_cols``, highest first."""
    return (
        _aggregate_non_null_groups(facts, *group_cols)
        .selectExpr(*group_cols, "appointments AS total_appts", "completed")
        .withColumn("completion_rate", try_divide("completed", "total_appts"))
        .orderBy(desc("completion_rate"), *group_cols)
    )


def abnormal_rates(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute abnormal results per completed appointment (screened or not) by ``group_cols``."""
    return (
        _aggregate_non_null_groups(facts, *group_cols)
        .where("completed > 0")
        .selectExpr(
            *group_cols, "completed AS screenings", "completed_abnormal AS abnormal"
        )
        .withColumn("abnormal_rate", try_divide("abnormal", "screenings"))
        .orderBy(*group_cols)
    )


def completed_by_age_group(facts: DataFrame) -> DataFrame:
    return abnormal_rates(facts, "age_group").select("age_group", "screenings")


def workload(facts: DataFrame) -> DataFrame:
    """Compute volume and rates by provider name and specialty, busiest first.

    Providers with the same name and specialty are aggregated into one row.
    """
    return (
        _aggregate_non_null_groups(facts, *PROVIDER_COLUMNS)
        .selectExpr(
            *PROVIDER_COLUMNS,
            "appointments AS total_appointments",
            "completed",
            "no_shows",
            "abnormal AS abnormal_screenings",
            "no_shows / appointments AS no_show_rate",
            "try_divide(abnormal, completed) AS abnormal_rate",
        )
        .orderBy(desc("total_appointments"), *PROVIDER_COLUMNS)
    )


def scorecard(facts: DataFrame) -> DataFrame:
    """Return the ``workload`` table with a formatted percentage column for each rate."""
    formatted_rates = {
        f"{name}_text": percent_text(f"{name}_rate") for name in ("no_show", "abnormal")
    }
    return workload(facts).withColumns(formatted_rates)


def volume_by_state(facts: DataFrame) -> DataFrame:
    """Compute volume, distinct patients and no-show rate by state. Also requires ``patient_id``."""
    return (
        facts.dropna(subset="state")
        .groupBy("state")
        .agg(
            F.sum("appointments").alias("appointments"),
            count_distinct("patient_id").alias("patients"),
            try_divide(F.sum("no_shows"), F.sum("appointments")).alias("no_show_rate"),
        )
        .orderBy(desc("appointments"), "state")
    )


def volume_by_facility_type(facts: DataFrame) -> DataFrame:
    return (
        _aggregate_non_null_groups(facts, "facility_type")
        .selectExpr(
            "facility_type", "appointments", "no_shows / appointments AS no_show_rate"
        )
        .orderBy("facility_type")
    )


def age_histogram(totals: DataFrame) -> DataFrame:
    """Count appointments per gender and age bin, from staged totals by ``gender`` and ``age``."""
    charted_totals = totals.where(col("gender").isin(*CHARTED_GENDERS))
    return histogram(
        charted_totals, "age", "appointments", AGE_BINS, by=["gender"], decimals=1
    )


def delay_histogram(delays: DataFrame) -> DataFrame:
    """Count follow-ups per delay bin, from the staged output of ``count_follow_up_delays``."""
    return histogram(delays, "days", "pairs", DELAY_BINS, decimals=0)


def delay_statistics(delays: DataFrame) -> DataFrame:
    """Compute the exact median, mean, minimum and maximum delay from ``count_follow_up_delays``."""
    return delays.agg(
        percentile("days", 0.5, col("pairs")).alias("median_days"),
        expr("sum(double(days) * pairs) / sum(pairs)").alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def _aggregate_non_null_groups(facts: DataFrame, *group_cols: str) -> DataFrame:
    return aggregate_measures(facts, *group_cols).dropna(subset=group_cols)
