"""The five reporting views: denormalized tables for ad hoc SQL queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.columns import as_flag, coalesce_zero
from caretrail.functions.dates import age_in_years
from caretrail.functions.numbers import percent
from caretrail.functions.outcomes import is_no_show
from caretrail.functions.text import full_name
from caretrail.operators.joins import join_children
from caretrail.plans.appointments import count_screenings_per_appointment
from caretrail.sources.dataset import Dataset, Source, open_dataset

AGE_RANGE = ("recommended_age_min", "recommended_age_max")


def patient_insurance(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every patient with demographics, age on ``as_of`` and current plan, if known."""
    dataset = open_dataset(spark, source)
    plans = dataset.dimension("insurance_type", "plan_name", "coverage_type")
    patients_with_plan = dataset["patient"].join(plans, "insurance_plan_id", "left")
    return patients_with_plan.select(
        "patient_id",
        full_name().alias("patient_name"),
        "date_of_birth",
        age_in_years("date_of_birth", lit(as_of)).alias("age_years"),
        "gender",
        "ethnicity",
        "zip_code",
        "education_level",
        col("plan_name").alias("insurance_name"),
        "coverage_type",
    )


def appointment_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments inner-joined to their clinic location and hospital."""
    dataset = open_dataset(spark, source)
    locations = dataset.dimension(
        "clinic_location",
        "hospital_id",
        "address",
        "city",
        "state",
        "zip_code",
        "facility_type",
    )
    return (
        dataset["appointment"]
        .join(locations, "location_id")
        .join(dataset.dimension("hospital", "hospital_name"), "hospital_id")
        .select(
            "appointment_id",
            "scheduled_date",
            "status",
            "lead_time_days",
            col("address").alias("location_address"),
            "city",
            "state",
            col("zip_code").alias("facility_zip"),
            "facility_type",
            "hospital_name",
        )
    )


def get_appointments_with_age_range(dataset: Dataset) -> DataFrame:
    """Inner-join appointments to the patient's birth date and the screening type's age range."""
    screening_types = dataset.dimension(
        "screening_type", "screening_name", "screening_modality", *AGE_RANGE
    )
    return (
        dataset.dimension("appointment", "patient_id", "screening_type_id")
        .join(dataset.dimension("patient", "gender", "date_of_birth"), "patient_id")
        .join(screening_types, "screening_type_id")
    )


def screening_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each screening with its type, recommended age range and the patient's age."""
    dataset = open_dataset(spark, source)
    screenings = join_children(
        get_appointments_with_age_range(dataset),
        dataset["screening"],
        "appointment_id",
        "inner",
    )
    return screenings.select(
        "screening_id",
        "appointment_id",
        "screening_date",
        "result",
        "screening_name",
        "screening_modality",
        *AGE_RANGE,
        "patient_id",
        "gender",
        age_in_years("date_of_birth", "screening_date").alias("age_at_screening"),
    )


def provider_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointment and screening counts and rates for each provider with appointments.

    Rows are grouped by ID, so providers with the same name are not merged. An appointment counts
    once per matching screening row, or once if it has none.
    """
    dataset = open_dataset(spark, source)
    appointment_weight = coalesce("screenings", lit(1))
    activity = (
        dataset.raw("appointment")
        .join(count_screenings_per_appointment(dataset), "appointment_id", "left")
        .groupBy("provider_id")
        .agg(
            coalesce_zero(F.sum("screenings")).alias("total_screenings"),
            coalesce_zero(F.sum("abnormal")).alias("abnormal_screenings"),
            F.sum(appointment_weight).alias("total_appointments"),
            F.sum(appointment_weight * as_flag(is_no_show())).alias("no_shows"),
        )
    )
    providers = dataset.dimension("provider", "provider_name", "specialty")
    return activity.join(providers, "provider_id").select(
        *providers.columns,
        "total_screenings",
        "abnormal_screenings",
        percent("abnormal_screenings", "total_screenings", 2).alias(
            "abnormal_rate_pct"
        ),
        "total_appointments",
        "no_shows",
        percent("no_shows", "total_appointments", 2).alias("no_show_rate_pct"),
    )


def appointment_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per appointment with a matching patient, plan, provider and location.

    Coverage comes from the plan at booking time, even if the patient has since changed plans.
    """
    dataset = open_dataset(spark, source)
    patients = dataset.dimension(
        "patient", "first_name", "last_name", "gender", "ethnicity", "education_level"
    )
    return (
        dataset["appointment"]
        .join(
            dataset.dimension("provider", "provider_name", "specialty"), "provider_id"
        )
        .join(patients, "patient_id")
        .join(dataset.dimension("insurance_type", "coverage_type"), "insurance_plan_id")
        .join(
            dataset.dimension("clinic_location", "facility_type", "state"),
            "location_id",
        )
        .select(
            "appointment_id",
            "scheduled_date",
            "status",
            "lead_time_days",
            full_name().alias("patient_name"),
            "gender",
            "ethnicity",
            "education_level",
            col("coverage_type").alias("insurance_type"),
            "provider_name",
            "specialty",
            "facility_type",
            "state",
        )
    )


def create_views(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> list[str]:
    """Register the nine typed tables and five reporting views for SQL; return the view names."""
    dataset = open_dataset(spark, source)
    dataset.expose_to_sql()
    views = {
        "v_patient_insurance": patient_insurance(spark, dataset, as_of),
        "v_appointment_location": appointment_location(spark, dataset),
        "v_screening_detail": screening_detail(spark, dataset),
        "v_provider_activity": provider_activity(spark, dataset),
        "v_appointment_overview": appointment_overview(spark, dataset),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def run_sql(
    spark: SparkSession, source: Source, query: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run a Spark SQL query over the nine typed tables and the five views."""
    create_views(spark, source, as_of)
    return spark.sql(query)
