"""Streaming data quality checks for the appointment change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    to_date,
    when,
)

from caretrail.codes import STATUSES
from caretrail.operators.increments import BatchKeys, add_to_totals
from caretrail.plans.changes import is_delete
from caretrail.quality.rules import (
    has_negative_lead_time,
    is_invalid_code,
    get_check_status,
)
from caretrail.session import run_concurrently
from caretrail.sources.dataset import open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import APPOINTMENT_FEED
from caretrail.sources.staging import cached
from caretrail.sources.store import Store
from caretrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)


def stream_quality_monitor(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate each change and maintain quality counts and a check status per received date.

    Deletes and valid changes are appended to ``clean_changes``. Invalid changes are appended to
    ``quarantined_changes`` with the names of the failed checks. A missing status is allowed.
    """
    store = Store(spark, target)
    clean_table = store.owned("clean_changes")
    quarantine_table = store.owned("quarantined_changes")
    metrics_table = store.owned("daily_change_quality")
    checks = {
        "bad_status": is_invalid_code("status", STATUSES),
        "missing_date": isnull("scheduled_date"),
        "negative_lead_time": has_negative_lead_time(),
        "unknown_patient": isnull("is_registered"),
    }
    should_validate = ~is_delete()
    failed_checks = array_compact(
        array(*[when(should_validate & c, n) for n, c in checks.items()])
    )
    has_failed = size("failed_checks") > 0

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Reload on every batch so that a long-running stream picks up new registrations.
        patients = open_dataset(spark, source).dimension("patient")
        registered_patients = patients.withColumn("is_registered", lit(True))
        joined_df = BatchKeys(batch_df, "patient_id").with_columns_of(
            registered_patients
        )
        with cached(joined_df.withColumn("failed_checks", failed_checks)) as checked_df:
            counts = (
                checked_df.where(should_validate)
                .groupBy(to_date("received_at").alias("received_date"))
                .agg(
                    count("*").alias("n_rows"),
                    *[
                        count_if(condition).alias(name)
                        for name, condition in checks.items()
                    ],
                    count_if(has_failed).alias("failed_rows"),
                )
            )
            valid_df = checked_df.where(~has_failed).select(batch_df.columns)
            invalid_df = checked_df.where(has_failed).select(
                *batch_df.columns, "failed_checks"
            )
            derived_columns = {"status": get_check_status(col("failed_rows"))}
            writes = {
                "clean": partial(clean_table.append, valid_df, batch_label),
                "quarantine": partial(quarantine_table.append, invalid_df, batch_label),
                "days": partial(
                    add_to_totals,
                    metrics_table,
                    counts,
                    ["received_date"],
                    batch_label,
                    derived_columns,
                ),
            }
            run_concurrently(spark, writes)

    return run_stream(
        read_stream(spark, source, APPOINTMENT_FEED, pace),
        metrics_table,
        apply_batch,
        pace,
    )
