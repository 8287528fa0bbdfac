"""Programme performance reports: care funnel, hospital scorecard, reach and access equity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    product,
    rank,
    when,
    year,
)

from caretrail.codes import DEFAULT_AS_OF, UNKNOWN
from caretrail.functions.outcomes import is_completed, is_no_show
from caretrail.plans.appointments import with_attributes
from caretrail.plans.screenings import (
    get_abnormal_cases,
    count_outcomes_per_appointment,
    with_appointment,
)
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.store import Store

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def care_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel from booking to resolved follow-up, by year and coverage type.

    Each step counts only appointments that reached the previous step.
    """
    data = open_dataset(spark, source)
    step_cols = {
        "screened": "screenings",
        "abnormal": "abnormal",
        "followed_up": "followed_up",
        "resolved": "resolved",
    }
    appointments = data["appointment"].join(
        count_outcomes_per_appointment(data), "appointment_id", "left"
    )
    completed = is_completed()
    return (
        with_attributes(data, appointments, "year", "coverage_type")
        .groupBy("year", "coverage_type")
        .agg(
            count("*").alias("booked"),
            count_if(completed).alias("completed"),
            *[
                count_if(completed & (col(column) > 0)).alias(step)
                for step, column in step_cols.items()
            ],
        )
    )


def hospital_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute attendance, abnormal result and follow-up metrics per hospital and year.

    Appointments are attributed to the hospital that owns the clinic location. Each row includes
    the previous year's no-show rate and the hospital's rank in the row's year, lowest rate first.
    """
    data = open_dataset(spark, source)
    yearly_metrics = (
        data["appointment"]
        .join(count_outcomes_per_appointment(data), "appointment_id", "left")
        .join(data.dimension("clinic_location", "hospital_id"), "location_id")
        .groupBy("hospital_id", year("scheduled_date").alias("year"))
        .agg(
            count("scheduled_date").alias("appointments"),
            count_if(is_no_show()).alias("no_shows"),
            *[
                F.sum(name).alias(name)
                for name in ("screenings", "abnormal", "followed_up")
            ],
        )
        .where("appointments > 0")
        .join(data.dimension("hospital", "hospital_name"), "hospital_id")
        .selectExpr(
            "hospital_id",
            "year",
            "hospital_name",
            "appointments",
            "no_shows / appointments AS no_show_rate",
            "coalesce(screenings, 0) AS screenings",
            "try_divide(abnormal, screenings) AS abnormal_rate",
            "try_divide(followed_up, abnormal) AS follow_up_rate",
        )
    )
    # The window partitions stay small: the input has one row per hospital and year.
    previous_year_window = (
        Window.partitionBy("hospital_id").orderBy("year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("year").orderBy("no_show_rate")
    return yearly_metrics.select(
        "*",
        F.max("no_show_rate").over(previous_year_window).alias("previous_no_show_rate"),
        rank().over(rank_window).alias("no_show_rank"),
    )


def access_equity_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build an attendance cube over coverage, ethnicity, education and facility type.

    All 16 grouping sets are included, with null marking a rolled-up dimension. A patient has one
    ethnicity and one education level, so exact patient counts are additive across those two. Only
    the other two dimensions need per-patient grouping sets, expanding the rows 4x instead of 16x.
    """
    data = open_dataset(spark, source)
    appointment_dims = ["coverage_type", "facility_type"]
    patient_dims = ["ethnicity", "education_level"]
    count_cols = ["appointments", "no_shows", "completed", "patients"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def build_grouping_sets(
        base_cols: list[str], dim_a: str, dim_b: str
    ) -> list[list[str]]:
        return [
            base_cols,
            [*base_cols, dim_a],
            [*base_cols, dim_b],
            [*base_cols, dim_a, dim_b],
        ]

    per_patient = (
        with_attributes(data, data.raw("appointment"), *appointment_dims)
        .fillna(UNKNOWN, appointment_dims)
        .groupingSets(
            build_grouping_sets(["patient_id"], *appointment_dims),
            "patient_id",
            *appointment_dims,
        )
        .agg(
            count("*").alias("appointments"),
            count_if(is_no_show()).alias("no_shows"),
            count_if(is_completed()).alias("completed"),
        )
    )
    patients = data.dimension("patient", *patient_dims).withColumn("patients", lit(1))
    return (
        per_patient.join(patients, "patient_id", "left")
        .fillna({"patients": 0, **dict.fromkeys(patient_dims, UNKNOWN)})
        .groupBy(*appointment_dims, *patient_dims)
        .agg(*sum_exprs)
        .groupingSets(
            build_grouping_sets(appointment_dims, *patient_dims),
            *appointment_dims,
            *patient_dims,
        )
        .agg(*sum_exprs)
        .selectExpr(
            "coverage_type",
            *patient_dims,
            "facility_type",
            "appointments",
            "patients",
            "no_shows / appointments AS no_show_rate",
            "completed / appointments AS completion_rate",
        )
    )


def follow_up_time_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier curve of abnormal results awaiting follow-up, by coverage type.

    A case with no follow-up between its screening and the day before ``as_of`` is censored on
    that day, so recent results do not count as failures.
    """
    data = open_dataset(spark, source)
    censor_date = lit(as_of - timedelta(days=1))
    cases = get_abnormal_cases(data).where(col("screening_date") <= censor_date)
    follow_ups = data["follow_up"].select("screening_id", "follow_up_date").distinct()
    is_observed = col("follow_up_date").between(col("screening_date"), censor_date)
    durations = (
        cases.join(follow_ups, "screening_id", "left")
        .groupBy("screening_id", "appointment_id", "screening_date")
        .agg(F.min(when(is_observed, col("follow_up_date"))).alias("seen_on"))
        .withColumn(
            "duration_days",
            datediff(coalesce("seen_on", censor_date), "screening_date"),
        )
    )
    durations_with_plan = with_appointment(
        data, durations, "insurance_plan_id", how="left"
    )

    # After aggregation, each window partition has at most one row per duration in days.
    coverage_window = Window.partitionBy("coverage_type")
    survival_factor = expr("1 - followed_up / at_risk")
    return (
        with_attributes(data, durations_with_plan, "coverage_type")
        .groupBy("coverage_type", "duration_days")
        .agg(count("*").alias("cases"), count("seen_on").alias("followed_up"))
        .withColumn(
            "at_risk",
            F.sum("cases").over(coverage_window.orderBy(desc("duration_days"))),
        )
        .where("followed_up > 0")
        .withColumn(
            "still_waiting",
            product(survival_factor).over(coverage_window.orderBy("duration_days")),
        )
        .select(
            "coverage_type", "duration_days", "at_risk", "followed_up", "still_waiting"
        )
    )


def approx_patient_reach(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Estimate distinct patients by state and year, with totals, from stored sketches."""
    data = open_dataset(spark, source)
    sketches = (
        data["appointment"]
        .where("patient_id IS NOT NULL AND scheduled_date IS NOT NULL")
        .join(data.dimension("clinic_location", "state").dropna(), "location_id")
        .groupBy("state", year("scheduled_date").alias("year"))
        .agg(
            count("*").alias("appointments"),
            hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return estimate_reach_from_sketches(
        Store(spark, target).replace("patient_reach_sketches", sketches)
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of stored sketches into a state/year cube of distinct patient estimates."""
    return sketches.cube("state", "year").agg(
        F.sum("appointments").alias("appointments"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    )
