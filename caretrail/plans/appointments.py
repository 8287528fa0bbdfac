"""Appointments enriched with patient, plan, site, provider and screening type attributes.

The dashboards and the model use the grain of the denormalised master table: one row per
appointment and matching screening row, or a single row if it has no screening. Most consumers do
not need the individual rows, so ``build_appointment_facts`` represents the join fan-out as
additive counts and joins only the tables needed for the requested columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    year,
)

from caretrail.functions.columns import as_flag, alias_columns, coalesce_zero
from caretrail.functions.dates import age_group, month_label, rounded_age
from caretrail.functions.outcomes import is_abnormal, is_completed, is_no_show
from caretrail.operators.joins import join_children
from caretrail.sources.dataset import Dataset
from caretrail.sources.schema import APPOINTMENT, TABLES
from caretrail.sources.staging import stage

# Attributes that each dimension table adds to an appointment.
ATTRIBUTES = {
    "patient": ("date_of_birth", "gender", "ethnicity", "education_level", "zip_code"),
    "insurance_type": ("plan_name", "coverage_type"),
    "clinic_location": ("city", "state", "facility_type"),
    "provider": ("provider_name", "specialty"),
    "screening_type": ("screening_name", "screening_modality"),
}

SCREENING_COLUMNS = ("result", "screening_date")

# Join tables that may need a shuffle first, while the rows are still narrow.
JOIN_ORDER = (
    "patient",
    "provider",
    "insurance_type",
    "clinic_location",
    "screening_type",
)

# Derived column name -> (function, input columns).
DERIVED_COLUMNS = {
    "age": (rounded_age, ("date_of_birth", "scheduled_date")),
    "age_group": (age_group, ("age",)),
    "year_month": (month_label, ("scheduled_date",)),
    "year": (year, ("scheduled_date",)),
    "no_show_flag": (lambda _: as_flag(is_no_show()), ("status",)),
    "completed_flag": (lambda _: as_flag(is_completed()), ("status",)),
    "abnormal_flag": (lambda _: as_flag(is_abnormal()), ("result",)),
}

# Attribute aliases for the master table's 0/1 flags, to avoid name collisions with the measures.
FLAGS = {
    "no_show": "no_show_flag",
    "completed": "completed_flag",
    "abnormal": "abnormal_flag",
}

# Additive counts of master table rows: total, by status, abnormal, and both completed and abnormal.
MEASURES = ("appointments", "completed", "no_shows", "abnormal", "completed_abnormal")


@dataclass(frozen=True)
class SummarisedDataset(Dataset):
    """A dataset with a persisted master table and precomputed aggregates shared by consumers.

    ``totals`` come from ``aggregate_by_groupings``, and ``headline`` is the stored summary KPI row.
    """

    totals: Sequence[DataFrame] = ()
    headline: DataFrame | None = None

    def facts(self, *columns: str) -> DataFrame:
        """Return facts from an aggregate with these columns, falling back to the master table."""
        for totals in self.totals:
            if set(columns) <= set(totals.columns):
                return totals.select(*columns, *MEASURES)
        return build_appointment_facts(self, *columns)


def with_attributes(data: Dataset, appointments: DataFrame, *columns: str) -> DataFrame:
    """Add the requested attributes to rows that have an appointment's foreign keys and date.

    The row count is preserved; a null or unmatched key yields null attributes.
    """
    missing_columns = _expand_dependencies(columns) - set(appointments.columns)
    for name in JOIN_ORDER:
        if attributes := [
            column for column in ATTRIBUTES[name] if column in missing_columns
        ]:
            appointments = appointments.join(
                data.dimension(name, *attributes), TABLES[name].key, "left"
            )
    for name, (function, input_columns) in DERIVED_COLUMNS.items():
        if name in missing_columns:
            appointments = appointments.withColumn(name, function(*input_columns))
    return appointments


def filter_by_foreign_key(data: Dataset, df: DataFrame, table: str) -> DataFrame:
    """Keep the rows whose foreign key exists in ``table``."""
    return df.join(data.dimension(table), TABLES[table].key, "left_semi")


def build_master_table(data: Dataset) -> DataFrame:
    """Build the denormalised table of appointments left-joined to screenings and dimensions."""
    attributes = [column for columns in ATTRIBUTES.values() for column in columns]
    appointments = data["appointment"]
    joined = join_children(
        appointments,
        data["screening"].select("appointment_id", *SCREENING_COLUMNS),
        "appointment_id",
        "left",
        describe=lambda df: with_attributes(data, df, *attributes),
    )
    base_columns = [
        column for column in APPOINTMENT.columns if column in appointments.columns
    ]
    return (
        with_attributes(data, joined, *DERIVED_COLUMNS)
        .select(*base_columns, *attributes, *SCREENING_COLUMNS, *DERIVED_COLUMNS)
        .withColumnsRenamed({attribute: name for name, attribute in FLAGS.items()})
    )


def count_screenings_per_appointment(data: Dataset) -> DataFrame:
    """Count total and abnormal screening rows per ``appointment_id``, including duplicates."""
    return (
        data.raw("screening")
        .groupBy("appointment_id")
        .agg(count("*").alias("screenings"), count_if(is_abnormal()).alias("abnormal"))
    )


def build_appointment_facts(data: Dataset, *columns: str) -> DataFrame:
    """Return fact rows of ``columns`` and ``MEASURES`` whose totals match the master table."""
    if data.master is not None or _expand_dependencies(columns).intersection(
        SCREENING_COLUMNS
    ):
        master = build_master_table(data) if data.master is None else data.master
        measures = _build_measure_columns(lit(1), col(FLAGS["abnormal"]))
        return master.withColumnsRenamed(FLAGS).select(*columns, *measures)

    appointments = data["appointment"]
    # One non-abnormal screening counts the same as none, so most rows can be dropped before joining.
    screening_counts = count_screenings_per_appointment(data).where(
        "screenings > 1 OR abnormal > 0"
    )
    joined = appointments.join(screening_counts, "appointment_id", "left")
    base_columns = _get_required_appointment_columns(columns)
    facts = joined.select(
        *base_columns,
        *_build_measure_columns(
            coalesce("screenings", lit(1)), coalesce_zero("abnormal")
        ),
    )
    if len(base_columns) == 1:
        # All attributes depend on one column, so pre-aggregate to look up each value only once.
        facts = aggregate_measures(facts, *base_columns)
    return with_attributes(data, facts, *columns).select(*columns, *MEASURES)


def aggregate_measures(facts: DataFrame, *group_by: str) -> DataFrame:
    """Sum the ``MEASURES`` per group."""
    return facts.groupBy(*group_by).agg(*_build_measure_sums())


def aggregate_by_groupings(
    data: Dataset, groupings: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Aggregate the facts by several grouping sets in one pass over the appointments.

    A ``SummarisedDataset`` is already aggregated, so its facts are reused. It may return several
    rows per group, which sum to the same totals.
    """
    if isinstance(data, SummarisedDataset):
        return {name: data.facts(*group_by) for name, group_by in groupings.items()}
    columns = list(
        dict.fromkeys(column for group_by in groupings.values() for column in group_by)
    )
    totals = stage(
        build_appointment_facts(data, *columns)
        .groupingSets([list(group_by) for group_by in groupings.values()], *columns)
        .agg(array(*map(grouping, columns)).alias("left_out"), *_build_measure_sums())
    )
    return {
        name: totals.where(
            col("left_out") == lit([int(column not in group_by) for column in columns])
        ).select(*group_by, *MEASURES)
        for name, group_by in groupings.items()
    }


def _build_measure_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def _build_measure_columns(row_count: Column, abnormal_count: Column) -> list[Column]:
    completed = as_flag(is_completed())
    return alias_columns(
        {
            "appointments": row_count,
            "completed": row_count * completed,
            "no_shows": row_count * as_flag(is_no_show()),
            "abnormal": abnormal_count,
            "completed_abnormal": abnormal_count * completed,
        }
    )


def _expand_dependencies(columns: Iterable[str]) -> set[str]:
    """Return ``columns`` plus the transitive dependencies of any derived columns."""
    required = set(columns)
    for name, (_, input_columns) in reversed(DERIVED_COLUMNS.items()):
        if name in required:
            required.update(input_columns)
    return required


def _get_required_appointment_columns(columns: Iterable[str]) -> list[str]:
    required = _expand_dependencies(columns)
    required |= {
        TABLES[name].key
        for name, attributes in ATTRIBUTES.items()
        if required.intersection(attributes)
    }
    return [column for column in APPOINTMENT.columns if column in required]
