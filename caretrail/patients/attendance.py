"""Attendance and no-show metrics for registered patients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.columns import first_match, as_flag
from caretrail.functions.outcomes import (
    is_completed,
    is_no_show,
    is_completed_or_no_show,
)
from caretrail.operators.ordered import group_and_order
from caretrail.plans.appointments import filter_by_foreign_key
from caretrail.sources.dataset import Dataset, Source, open_dataset

RECOVERY_DAYS = 90
HISTORY_DAYS = 730
PRIOR_NO_SHOWS_CAP = 3

# Lead time bucket labels, mapped to their inclusive lower bounds in days.
LEAD_TIME_BUCKETS = {"61+": 61, "31-60": 31, "15-30": 15, "8-14": 8, "0-7": 0}


def patient_attendance_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each patient's visits and no-show streaks to identify repeat no-shows.

    Streaks cover dated appointments that were completed or no-shows; others do not break a streak.
    """
    dataset = open_dataset(spark, source)
    completed = is_completed()
    visit_date = when(completed, col("scheduled_date"))
    totals = (
        dataset["appointment"]
        .groupBy("patient_id")
        .agg(
            count("*").alias("appointments"),
            count_if(completed).alias("completed"),
            count_if(is_no_show()).alias("no_shows"),
            count_distinct(when(completed, col("provider_id"))).alias("providers_seen"),
            F.min(visit_date).alias("first_visit"),
            F.max(visit_date).alias("last_visit"),
        )
    )

    # Gaps and islands: each completed visit starts a new run that includes the no-shows after it.
    streaks = (
        group_and_order(
            _get_due_appointments(dataset),
            by=["patient_id"],
            order=["day", "appointment_id"],
        )
        .running_sum(run=as_flag(~col("missed")))
        .rows.groupBy("patient_id", "run")
        .agg(count_if("missed").alias("length"))
        .groupBy("patient_id")
        .agg(
            F.max("length").alias("longest_no_show_streak"),
            max_by("length", "run").alias("current_no_show_streak"),
        )
    )
    patients = dataset.dimension("patient")
    return (
        patients.join(totals, "patient_id", "left")
        .join(streaks, "patient_id", "left")
        .fillna(0)
    )


def no_show_recovery(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """For each no-show, find the patient's next completed appointment on a later day, if any.

    ``recovery`` is ``within_90_days``, ``later``, ``never``, or ``too_soon_to_tell`` if the
    90-day window is still open.
    """
    dataset = open_dataset(spark, source)
    appointments = filter_by_foreign_key(
        dataset, _get_due_appointments(dataset), "patient"
    )
    completed_visit = when(~col("missed"), struct("appointment_id", "day"))
    recovery_conditions = {
        f"within_{RECOVERY_DAYS}_days": col("days_to_recovery") <= RECOVERY_DAYS,
        "later": isnotnull("next_appointment_id"),
        "too_soon_to_tell": date_add("missed_date", RECOVERY_DAYS) >= as_of,
    }
    return (
        # Completed visits sort before same-day no-shows, so the next one is always on a later day.
        group_and_order(
            appointments, by=["patient_id"], order=["day", "missed", "appointment_id"]
        )
        .following(next_kept=completed_visit)
        .rows.where("missed")
        .selectExpr(
            "appointment_id",
            "patient_id",
            "day AS missed_date",
            "next_kept.appointment_id AS next_appointment_id",
            "datediff(next_kept.day, day) AS days_to_recovery",
        )
        .withColumn("recovery", first_match(recovery_conditions, "never"))
    )


def no_show_by_history_and_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the no-show rate by lead time and number of prior no-shows at booking time.

    ``prior_no_shows`` covers the two years before the booking date, and 3 means three or more.
    """
    dataset = open_dataset(spark, source)
    lead_time = col("lead_time_days")
    appointments = _get_due_appointments(dataset, "lead_time_days").withColumns(
        {
            "day": unix_date("day").cast("long"),
            "lead_band": first_match(
                {
                    bucket: lead_time >= days
                    for bucket, days in LEAD_TIME_BUCKETS.items()
                }
            ),
        }
    )

    # Each appointment emits a booking event with its lead time bucket and, if missed, a no-show
    # event without one. Daily aggregation bounds a timeline's size regardless of appointment count.
    booked_on = greatest(
        col("day") - lead_time, unix_date(lit("0001-01-01").cast("date"))
    )
    booking = when(lead_time >= 0, struct(booked_on.alias("day"), "lead_band"))
    no_show = when(
        col("missed"), struct("day", lit(None).cast("string").alias("lead_band"))
    )
    daily_events = (
        appointments.select("patient_id", "missed", inline(array(booking, no_show)))
        .where("day IS NOT NULL")
        .groupBy("patient_id", "day", "lead_band")
        .agg(count("*").alias("total"), count_if("missed").alias("no_shows"))
    )
    lookback = (
        Window.partitionBy("patient_id").orderBy("day").rangeBetween(-HISTORY_DAYS, -1)
    )
    prior_no_shows = F.sum(when(isnull("lead_band"), col("no_shows"))).over(lookback)
    capped_no_shows = least(coalesce(prior_no_shows, lit(0)), lit(PRIOR_NO_SHOWS_CAP))
    return (
        filter_by_foreign_key(dataset, daily_events, "patient")
        .withColumn("prior_no_shows", capped_no_shows.cast("int"))
        .where("lead_band IS NOT NULL")
        .groupBy("prior_no_shows", "lead_band")
        .agg(F.sum("total").alias("total"), F.sum("no_shows").alias("no_shows"))
        .withColumn("no_show_rate", try_divide("no_shows", "total"))
    )


def _get_due_appointments(dataset: Dataset, *extra_cols: str) -> DataFrame:
    """Return dated completed or no-show appointments, with ``day`` and a ``missed`` flag."""
    return (
        dataset["appointment"]
        .where(is_completed_or_no_show())
        .where("patient_id IS NOT NULL AND scheduled_date IS NOT NULL")
        .select(
            "patient_id",
            "appointment_id",
            col("scheduled_date").alias("day"),
            is_no_show().alias("missed"),
            *extra_cols,
        )
    )
