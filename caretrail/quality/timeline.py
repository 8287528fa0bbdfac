"""Cross-table checks for funnel sequence violations that single-table checks cannot detect."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from caretrail.codes import DEFAULT_AS_OF, SCHEDULED
from caretrail.functions.columns import holds
from caretrail.functions.outcomes import has_status, is_abnormal, is_completed
from caretrail.operators.reshape import union_by_name
from caretrail.plans.appointments import (
    count_screenings_per_appointment,
    with_attributes,
)
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.schema import APPOINTMENT, FOLLOW_UP, PATIENT, SCREENING, Table
from caretrail.sources.staging import stage


def timeline_audit(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List records that have an unparseable date or violate the funnel sequence.

    Returns one row per table, record and failed check, even if the record is duplicated.
    """
    data = open_dataset(spark, source)
    screenings = stage(
        _select_with_parsed_date(data, SCREENING, "appointment_id", "result").distinct()
    )

    appointments = _select_with_parsed_date(data, APPOINTMENT, "patient_id", "status")
    appointments_with_counts = appointments.join(
        count_screenings_per_appointment(data), "appointment_id", "left"
    )
    appointment_findings = _build_findings(
        APPOINTMENT,
        with_attributes(data, appointments_with_counts, "date_of_birth"),
        before_birth=col("scheduled_date") < col("date_of_birth"),
        completed_without_screening=is_completed() & isnull("screenings"),
        stale_scheduled=has_status(SCHEDULED) & (col("scheduled_date") < as_of),
    )

    not_completed = appointments.where(~holds(is_completed()))
    not_completed = not_completed.select(
        "appointment_id", lit(True).alias("was_not_completed")
    )
    screening_findings = _build_findings(
        SCREENING,
        screenings.join(not_completed, "appointment_id", "left"),
        appointment_not_completed=col("was_not_completed"),
    )

    results = screenings.select(
        "screening_id", "screening_date", holds(is_abnormal()).alias("was_abnormal")
    )
    follow_up_findings = _build_findings(
        FOLLOW_UP,
        _select_with_parsed_date(data, FOLLOW_UP, "screening_id")
        .distinct()
        .join(results, "screening_id", "left"),
        before_screening=col("follow_up_date") < col("screening_date"),
        screening_not_abnormal=~col("was_abnormal"),
    )
    patient_findings = _build_findings(PATIENT, _select_with_parsed_date(data, PATIENT))
    return union_by_name(
        [patient_findings, appointment_findings, screening_findings, follow_up_findings]
    )


def _select_with_parsed_date(data: Dataset, table: Table, *columns: str) -> DataFrame:
    """Select a table's key, parsed date and ``columns``, plus a flag for a non-null raw date."""
    df = data.raw(table.name).withColumn("has_date_text", isnotnull(table.date_column))
    return table.parse_dates(df).select(
        table.key, table.date_column, "has_date_text", *columns
    )


def _build_findings(table: Table, df: DataFrame, **checks: Column) -> DataFrame:
    checks["unreadable_date"] = col("has_date_text") & isnull(table.date_column)
    failed_checks = array(
        *[when(condition, name) for name, condition in checks.items()]
    )
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_id"),
        explode(failed_checks).alias("check_name"),
    ).where("check_name IS NOT NULL")
