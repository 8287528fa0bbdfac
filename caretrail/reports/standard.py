"""The twelve standard reports, and the job that publishes them with the views.

Unlike the dashboard KPIs, these count each appointment once, keep null grouping keys and use
exact half-up rounding for percentages.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, trunc

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.columns import as_flag, coalesce_zero
from caretrail.functions.dates import age_in_years, month_label
from caretrail.functions.numbers import percent, rounded_ratio
from caretrail.functions.outcomes import is_abnormal, is_completed, is_no_show
from caretrail.operators.reshape import union_by_name
from caretrail.operators.summaries import share_of_total
from caretrail.plans.appointments import count_screenings_per_appointment
from caretrail.plans.screenings import count_follow_up_delays, with_appointment
from caretrail.reports.views import (
    AGE_RANGE,
    create_views,
    get_appointments_with_age_range,
)
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.store import Store


def patient_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct registered patients, with or without appointments."""
    patients = open_dataset(spark, source).raw("patient")
    return patients.agg(count_distinct("patient_id").alias("total_patients"))


def status_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the appointment count and share of total per status, largest first."""
    appointments = open_dataset(spark, source).raw("appointment")
    return share_of_total(appointments, "status", "total_appointments")


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count dated appointments, no-shows and completions per month, earliest first."""
    return (
        open_dataset(spark, source)["appointment"]
        .groupBy(trunc("scheduled_date", "month").alias("month"))
        .agg(
            count("scheduled_date").alias("appointments"),
            count_if(is_no_show()).alias("no_shows"),
            count_if(is_completed()).alias("completed"),
        )
        .where("appointments > 0")
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def result_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the screening row count and share of total per result, largest first."""
    return share_of_total(open_dataset(spark, source).raw("screening"), "result", "n")


def follow_up_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct abnormal screenings and their distinct follow-ups, with the follow-up rate."""
    data = open_dataset(spark, source)
    abnormal_ids = (
        data.raw("screening").where(is_abnormal()).select("screening_id").distinct()
    )
    follow_up_counts = (
        data.raw("follow_up")
        .groupBy("screening_id")
        .agg(count_distinct("follow_up_id").alias("follow_ups"))
    )
    return (
        abnormal_ids.join(follow_up_counts, "screening_id", "left")
        .agg(
            count("*").alias("total_abnormal"),
            coalesce_zero(F.sum("follow_ups")).alias("received_follow_up"),
        )
        .withColumn(
            "follow_up_completion_pct", percent("received_follow_up", "total_abnormal")
        )
    )


def no_show_by_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the no-show rate by the coverage type of the plan at booking, highest first."""
    data = open_dataset(spark, source)
    return (
        data.raw("appointment")
        .join(data.dimension("insurance_type", "coverage_type"), "insurance_plan_id")
        .groupBy("coverage_type")
        .agg(count("*").alias("total"), count_if(is_no_show()).alias("no_shows"))
        .withColumn("no_show_rate_pct", percent("no_shows", "total"))
        .orderBy(desc("no_show_rate_pct"), "coverage_type")
    )


def screenings_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Compute screenings per registered patient by education level, highest first.

    Only screenings at completed appointments are counted.
    """
    data = open_dataset(spark, source)
    screening_counts = (
        data.raw("screening")
        .groupBy("appointment_id")
        .agg(count_distinct("screening_id").alias("screenings"))
    )
    per_patient = (
        data.raw("appointment")
        .where(is_completed())
        .join(screening_counts, "appointment_id", "left")
        .groupBy("patient_id")
        .agg(count("*").alias("visits"), F.sum("screenings").alias("screenings"))
    )
    return (
        data.dimension("patient", "education_level")
        .join(per_patient, "patient_id", "left")
        .groupBy("education_level")
        .agg(
            count("*").alias("patients"),
            coalesce_zero(F.sum("visits")).alias("appointments"),
            coalesce_zero(F.sum("screenings")).alias("screenings_completed"),
        )
        .withColumn(
            "screenings_per_patient",
            rounded_ratio("screenings_completed", "patients", 2),
        )
        .orderBy(desc("screenings_per_patient"), "education_level")
    )


def provider_no_show_burden(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each provider's workload and no-show rate, busiest first.

    Groups by ``provider_id``, so providers with the same name stay separate.
    """
    data = open_dataset(spark, source)
    workload = (
        data.raw("appointment")
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_appointments"),
            count_if(is_no_show()).alias("no_shows"),
            count_if(is_completed()).alias("completed"),
        )
    )
    return (
        data.dimension("provider", "provider_name", "specialty")
        .join(workload, "provider_id")
        .withColumn("no_show_rate_pct", percent("no_shows", "total_appointments"))
        .orderBy(desc("total_appointments"), "provider_id")
        .drop("provider_id")
    )


def abnormal_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the abnormal rate of screening rows by provider specialty, highest first."""
    data = open_dataset(spark, source)
    return (
        with_appointment(data, count_screenings_per_appointment(data), "provider_id")
        .groupBy("provider_id")
        .agg(
            F.sum("screenings").alias("screenings"), F.sum("abnormal").alias("abnormal")
        )
        .join(data.dimension("provider", "specialty"), "provider_id")
        .groupBy("specialty")
        .agg(
            F.sum("screenings").alias("total_screenings"),
            F.sum("abnormal").alias("abnormal"),
        )
        .withColumn("abnormal_rate_pct", percent("abnormal", "total_screenings"))
        .orderBy(desc("abnormal_rate_pct"), "specialty")
    )


def state_facility_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count registered patients and their appointments by state and facility type."""
    data = open_dataset(spark, source)
    location_cols = ("state", "facility_type")
    return (
        data.raw("appointment")
        .join(data.dimension("clinic_location", *location_cols), "location_id")
        .groupBy("patient_id", *location_cols)
        .count()
        .join(data.dimension("patient"), "patient_id", "left_semi")
        .groupBy(*location_cols)
        .agg(count("*").alias("unique_patients"), F.sum("count").alias("appointments"))
        .orderBy("state", desc("appointments"), "facility_type")
    )


def guideline_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of screenings within the recommended age range, by screening type.

    A screening with an unknown patient age or age range counts as out of range.
    """
    data = open_dataset(spark, source)
    screening_counts = (
        data["screening"].groupBy("appointment_id", "screening_date").count()
    )
    in_range = age_in_years("date_of_birth", "screening_date").between(
        *map(col, AGE_RANGE)
    )
    return (
        screening_counts.join(get_appointments_with_age_range(data), "appointment_id")
        .groupBy("screening_type_id", "screening_name", *AGE_RANGE)
        .agg(
            F.sum("count").alias("total_screenings"),
            F.sum(col("count") * as_flag(in_range)).alias("in_guideline_range"),
        )
        .withColumn(
            "guideline_compliance_pct",
            percent("in_guideline_range", "total_screenings"),
        )
        .drop("screening_type_id")
    )


def follow_up_delay_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rounded mean, minimum and maximum days from an abnormal result to follow-up."""
    total_days = F.sum(col("pairs").cast("decimal(20, 0)") * col("days"))
    return count_follow_up_delays(open_dataset(spark, source)).agg(
        rounded_ratio(total_days, F.sum("pairs"), 0).alias("avg_days_to_followup"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        coalesce_zero(F.sum("pairs")).alias("follow_ups_with_date"),
    )


STANDARD_REPORTS = (
    patient_census,
    status_share,
    monthly_trend,
    result_share,
    follow_up_completion,
    no_show_by_coverage,
    screenings_per_patient,
    provider_no_show_burden,
    abnormal_by_specialty,
    state_facility_distribution,
    guideline_compliance,
    follow_up_delay_summary,
)


def publish_sql_reports(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Create the five views and write the twelve reports to ``target``.

    Returns a manifest with the row and column counts of each view and report.
    """
    data = open_dataset(spark, source)
    views = {name: spark.table(name) for name in create_views(spark, data, as_of)}
    reports = Store(spark, target).replace_all(
        {report.__name__: report(spark, data) for report in STANDARD_REPORTS}
    )
    return union_by_name(
        output.agg(
            lit(name).alias("output_name"),
            lit(kind).alias("kind"),
            count("*").alias("n_rows"),
            lit(len(output.columns)).alias("n_columns"),
        )
        for kind, outputs in (("view", views), ("report", reports))
        for name, output in outputs.items()
    )
