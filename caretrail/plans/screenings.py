"""Screenings joined to their patients and follow-ups.

Rows of ``screening`` or ``follow_up`` that share an id are exact duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, expr

from caretrail.codes import RESOLVED
from caretrail.functions.outcomes import is_abnormal
from caretrail.plans.appointments import filter_by_foreign_key
from caretrail.sources.dataset import Dataset


def get_abnormal_cases(data: Dataset, *columns: str) -> DataFrame:
    """Return deduplicated abnormal screenings with their appointment id, date and ``columns``.

    ``copies`` is the row count before deduplication. The result is partitioned by
    ``screening_id``, so joining follow-ups does not shuffle it again.
    """
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("appointment_id", "screening_date", *columns)
    ]
    abnormal = data["screening"].where(is_abnormal())
    return abnormal.groupBy("screening_id").agg(*agg_exprs, count("*").alias("copies"))


def with_appointment(
    data: Dataset, screenings: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the requested appointment columns to each screening."""
    return screenings.join(
        data.dimension("appointment", *columns), "appointment_id", how
    )


def get_patient_screenings(data: Dataset) -> DataFrame:
    """Return distinct dated screenings of registered patients, with patient and type ids."""
    columns = ["screening_id", "appointment_id", "screening_date", "result"]
    screenings = (
        data["screening"].where("screening_date IS NOT NULL").select(columns).distinct()
    )
    joined = with_appointment(data, screenings, "patient_id", "screening_type_id")
    return filter_by_foreign_key(data, joined, "patient")


def get_routine_screening_types(data: Dataset, *columns: str) -> DataFrame:
    """Return the screening types that recur every ``frequency_guideline`` months."""
    screening_types = data.dimension("screening_type", "frequency_guideline", *columns)
    return screening_types.where("frequency_guideline > 0")


def count_outcomes_per_appointment(data: Dataset) -> DataFrame:
    """Count each appointment's distinct screenings at each funnel stage.

    ``screenings`` is the total; ``abnormal``, ``followed_up`` and ``resolved`` each count a subset
    of the previous stage.
    """
    screenings = (
        data.raw("screening")
        .groupBy("screening_id")
        .agg(
            F.max("appointment_id").alias("appointment_id"),
            bool_or(is_abnormal()).alias("is_abnormal"),
        )
    )
    follow_ups = (
        data.raw("follow_up")
        .groupBy("screening_id")
        .agg(count_if(col("outcome") == RESOLVED).alias("resolutions"))
    )
    return (
        screenings.join(follow_ups, "screening_id", "left")
        .groupBy("appointment_id")
        .agg(
            count("*").alias("screenings"),
            count_if("is_abnormal").alias("abnormal"),
            expr("count_if(is_abnormal AND resolutions IS NOT NULL)").alias(
                "followed_up"
            ),
            expr("count_if(is_abnormal AND resolutions > 0)").alias("resolved"),
        )
    )


def get_follow_up_pairs(data: Dataset) -> DataFrame:
    """Return one row per abnormal screening and follow-up date, with the delay in ``days``.

    ``pairs`` is the number of matching (screening row, follow-up row) pairs. Duplicates multiply
    this count without causing join fan-out.
    """
    follow_ups = data["follow_up"].groupBy("screening_id", "follow_up_date").count()
    return (
        get_abnormal_cases(data, "result")
        .join(follow_ups, "screening_id")
        .withColumn("days", datediff("follow_up_date", "screening_date"))
        .withColumn("pairs", expr("copies * count"))
    )


def count_follow_up_delays(data: Dataset) -> DataFrame:
    """Sum ``pairs`` per non-null delay in ``days``. The date range bounds the result size."""
    return (
        get_follow_up_pairs(data)
        .groupBy("days")
        .agg(F.sum("pairs").alias("pairs"))
        .dropna()
    )
