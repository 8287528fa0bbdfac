"""Appointment change data capture (CDC) logic shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from caretrail.codes import DELETE, INSERT, SCHEDULED

# Changes to an appointment are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("updated_at", "change_id")


def is_insert() -> Column:
    return col("change_type") == INSERT


def is_delete() -> Column:
    return col("change_type") == DELETE


def status_or_default() -> Column:
    """Default a null status to ``SCHEDULED``, since producers omit it in that case."""
    return coalesce("status", lit(SCHEDULED))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each appointment in a batch or streaming DataFrame.

    Partial aggregation runs before the shuffle, so each task emits a single row per appointment,
    even for a hot key.
    """
    value_columns = [
        name
        for name in changes.columns
        if name not in ("appointment_id", *CHANGE_ORDER)
    ]
    latest = F.max(struct(*CHANGE_ORDER, *value_columns)).alias("change")
    return (
        changes.groupBy("appointment_id")
        .agg(latest)
        .select("appointment_id", "change.*")
    )
