"""The headline KPI report and standalone entry points for each dashboard table.

Except in the headline KPIs, counts follow the grain of the master table: an appointment counts
once per matching screening row, or once if there is none.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
)

from caretrail.functions.numbers import percent_text
from caretrail.functions.outcomes import is_abnormal, is_completed, is_no_show
from caretrail.operators.reshape import repeat_rows, union_by_name
from caretrail.plans.appointments import (
    FLAGS,
    MEASURES,
    SummarisedDataset,
    aggregate_measures,
    build_appointment_facts,
    aggregate_by_groupings,
)
from caretrail.plans.screenings import count_follow_up_delays, get_follow_up_pairs
from caretrail.reports import measures
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import stage
from caretrail.sources.store import Store

HEADLINE_PROVIDERS = 5
DASHBOARD_PROVIDERS = 15
DEFAULT_GROUPS = (
    "gender",
    "education_level",
    "zip_code",
    "plan_name",
    "city",
    "screening_name",
)


def compute_headline_kpis(data: Dataset) -> DataFrame:
    """Compute the programme's headline KPIs as a single row.

    Each table is aggregated independently, including duplicate and orphan rows.
    ``follow_up_completion`` divides all follow-up rows by abnormal screening rows, so it can
    exceed 1.
    """
    if isinstance(data, SummarisedDataset) and data.headline is not None:
        return data.headline
    counts = union_by_name(
        [
            data.raw("patient").agg(count_distinct("patient_id").alias("patients")),
            data.raw("appointment").agg(
                count("*").alias("appointments"),
                count_if(is_completed()).alias("completed"),
                count_if(is_no_show()).alias("no_shows"),
            ),
            data.raw("screening").agg(
                count("*").alias("screenings"),
                count_if(is_abnormal()).alias("abnormal"),
            ),
            data.raw("follow_up").agg(count("*").alias("follow_ups")),
        ]
    )
    return counts.agg(*[F.sum(name).alias(name) for name in counts.columns]).selectExpr(
        "patients AS total_patients",
        "appointments AS total_appointments",
        "completed AS completed_appts",
        "completed / greatest(appointments, 1) AS screening_rate",
        "try_divide(no_shows, appointments) AS no_show_rate",
        "screenings AS total_screenings",
        "abnormal / greatest(screenings, 1) AS abnormal_rate",
        "follow_ups / greatest(abnormal, 1) AS follow_up_completion",
    )


def summary_kpis(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write the headline KPIs, no-show rates by coverage and the top five providers by volume.

    Returns the headline KPI row.
    """
    data = open_dataset(spark, source)
    totals = aggregate_by_groupings(
        data, {"coverage": ["coverage_type"], "provider": measures.PROVIDER_COLUMNS}
    )
    tables = Store(spark, target).replace_all(
        {
            "summary_kpis": compute_headline_kpis(data),
            "summary_coverage": measures.no_show_rates(
                totals["coverage"], "coverage_type"
            ),
            "summary_providers": measures.scorecard(totals["provider"]).limit(
                HEADLINE_PROVIDERS
            ),
        }
    )
    return tables["summary_kpis"]


def monthly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments, completions and no-shows per month, with the null month last."""
    return measures.volume_by_month(_load_facts(spark, source, "year_month"))


def status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments per non-null status."""
    return measures.volume_by_status(_load_facts(spark, source, "status"))


def result_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count screening rows per non-null result, most frequent first."""
    return _value_counts(open_dataset(spark, source).raw("screening"), "result")


def follow_up_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count follow-up rows per non-null outcome, most frequent first."""
    return _value_counts(open_dataset(spark, source).raw("follow_up"), "outcome")


def no_show_by_group(
    spark: SparkSession, source: Source, columns: Sequence[str] = DEFAULT_GROUPS
) -> DataFrame:
    """Compute the no-show rate by each of the given master table columns in a single pass."""
    attributes = {column: FLAGS.get(column, column) for column in columns}
    facts = _load_facts(spark, source, *attributes.values())
    values = array([facts[name].cast("string") for name in attributes.values()])
    groups = explode(map_from_arrays(lit(list(attributes)), values))
    unpivoted = facts.select(*MEASURES, groups.alias("group_column", "group_value"))
    return measures.no_show_rates(unpivoted, "group_column", "group_value")


def no_show_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the no-show rate by provider specialty, highest first."""
    return measures.no_show_rates(_load_facts(spark, source, "specialty"), "specialty")


def screening_rate_by_education(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the appointment completion rate by education level, highest first."""
    return measures.completion_rates(
        _load_facts(spark, source, "education_level"), "education_level"
    )


def age_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed appointments per age group."""
    return measures.completed_by_age_group(_load_facts(spark, source, "age_group"))


def age_gender_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build a histogram of age at appointment for genders F and M, using 30 shared bins."""
    group_cols = ("gender", "age")
    return measures.age_histogram(
        stage(aggregate_measures(_load_facts(spark, source, *group_cols), *group_cols))
    )


def patients_by_ethnicity(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients with at least one appointment, per non-null ethnicity."""
    data = open_dataset(spark, source)
    booked_patient_ids = data.raw("appointment").select("patient_id").distinct()
    patients = data.raw("patient").join(booked_patient_ids, "patient_id", "left_semi")
    return _value_counts(patients, "ethnicity").withColumnRenamed("count", "patients")


def provider_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume, no-show and abnormal rates by provider name and specialty, busiest first."""
    return measures.workload(_load_facts(spark, source, *measures.PROVIDER_COLUMNS))


def top_providers(
    spark: SparkSession, source: Source, top_n: int = DASHBOARD_PROVIDERS
) -> DataFrame:
    """Return the workload of the ``top_n`` providers by appointment volume."""
    return provider_workload(spark, source).limit(top_n)


def provider_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the workload of all providers, with rates as numbers and formatted percentages."""
    return measures.scorecard(_load_facts(spark, source, *measures.PROVIDER_COLUMNS))


def completed_abnormal_by_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """Compute abnormal results per completed appointment, by provider specialty."""
    return measures.abnormal_rates(_load_facts(spark, source, "specialty"), "specialty")


def appointments_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume, distinct patients and no-show rate by clinic state, busiest first."""
    return measures.volume_by_state(_load_facts(spark, source, "state", "patient_id"))


def state_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state table for display, with the no-show rate formatted as a percentage."""
    return appointments_by_state(spark, source).select(
        "state",
        "appointments",
        "patients",
        percent_text("no_show_rate").alias("no_show_text"),
    )


def facility_type_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute appointment volume and no-show rate by facility type."""
    return measures.volume_by_facility_type(_load_facts(spark, source, "facility_type"))


def time_to_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delay in days from each abnormal screening row to each matching follow-up row.

    Negative delays are kept, and a missing date gives a null delay.
    """
    delays = get_follow_up_pairs(open_dataset(spark, source)).select(
        "screening_id",
        "screening_date",
        "result",
        "follow_up_date",
        col("days").alias("days_to_follow_up"),
        "pairs",
    )
    return repeat_rows(stage(delays), "pairs", "screening_id", "follow_up_date")


def follow_up_delay_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, mean, minimum and maximum follow-up delay."""
    return measures.delay_statistics(
        count_follow_up_delays(open_dataset(spark, source))
    )


def follow_up_delay_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build a 25-bin histogram of follow-up delays after an abnormal result."""
    return measures.delay_histogram(
        stage(count_follow_up_delays(open_dataset(spark, source)))
    )


def _load_facts(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    return build_appointment_facts(open_dataset(spark, source), *columns)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(isnotnull(column))
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
    )
