"""Streaming appointment tables, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, negative, struct, to_date, trunc, when

from caretrail.codes import CANCELLED
from caretrail.functions.columns import as_flag
from caretrail.functions.dates import month_label, parse_day
from caretrail.functions.outcomes import has_status, is_completed, is_no_show
from caretrail.operators.increments import BatchKeys, add_to_totals, filter_new_rows
from caretrail.plans.changes import (
    CHANGE_ORDER,
    is_delete,
    is_insert,
    get_latest_changes,
    status_or_default,
)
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

VOLUME_MEASURES = ("appointments", "completed", "no_shows")
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
IS_NEWER_CHANGE = "(new.updated_at, new.change_id) > (old.updated_at, old.change_id)"


def stream_appointment_state(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest change for each appointment into a current-state table.

    Deletes are stored as tombstones so that an older change cannot restore the appointment. The
    table is the stream's only state: each batch scans it and shuffles only the matching rows.
    """
    state_columns = {
        "patient_id": col("patient_id"),
        "provider_id": col("provider_id"),
        "scheduled_date": parse_day("scheduled_date"),
        "status": status_or_default(),
    }
    is_deleted = is_delete()
    changes = read_stream(spark, source, APPOINTMENT_FEED, pace).select(
        "appointment_id",
        "change_id",
        "updated_at",
        is_deleted.alias("is_deleted"),
        *[
            when(~is_deleted, value).alias(name)
            for name, value in state_columns.items()
        ],
    )
    state_table = Store(spark, target).owned("appointment_state")

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.holds(batch_label):
            return
        updates = get_latest_changes(batch_df).select(batch_df.columns)
        if state_table.exists():
            existing = state_table.read(BatchKeys(batch_df, "appointment_id").narrow)
            is_outdated = expr(
                f"new.appointment_id = old.appointment_id AND NOT ({IS_NEWER_CHANGE})"
            )
            updates = updates.alias("new").join(
                existing.alias("old"), is_outdated, "left_anti"
            )
        state_table.upsert(
            updates.sortWithinPartitions("appointment_id"),
            ["appointment_id"],
            batch_label,
        )

    return run_stream(changes, state_table, apply_batch, pace)


def stream_monthly_volume(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly appointment counts, bootstrapped from the source's appointment table.

    A versions table stores each appointment's latest contribution. A newer change retracts that
    contribution and adds its own. Each batch scans the versions table and shuffles only the
    matching rows. The counts table has one row per month, so each batch overwrites it in full.
    """
    store = Store(spark, target)
    volume_table = store.owned("live_monthly_volume")
    versions_table = store.owned("live_monthly_versions")

    def update_monthly_totals(contributions: DataFrame, batch_label: str) -> None:
        if volume_table.holds(batch_label):
            return
        partial_counts = contributions.select(
            month_label("month").alias("year_month"), *VOLUME_MEASURES
        )
        if volume_table.exists():
            partial_counts = partial_counts.unionByName(volume_table.read())
        totals = partial_counts.groupBy("year_month").agg(
            *[F.sum(name).alias(name) for name in VOLUME_MEASURES]
        )
        volume_table.replace(totals.where("appointments != 0"), batch_label)

    if not volume_table.exists():
        # Snapshot rows have a null change_id, so a change with the same timestamp supersedes them.
        change_columns = {
            "change_id": lit(None).cast("long"),
            "change_type": lit("stored"),
        }
        snapshot = open_dataset(spark, source)["appointment"].withColumns(
            change_columns
        )
        initial_versions = _compute_monthly_contributions(
            snapshot
        ).sortWithinPartitions("appointment_id")
        update_monthly_totals(versions_table.replace(initial_versions), "start")

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        if versions_table.holds(batch_label):
            return
        updates = get_latest_changes(
            _compute_monthly_contributions(APPOINTMENT_FEED.parse_dates(batch_df))
        )
        existing = versions_table.read(BatchKeys(batch_df, "appointment_id").narrow)
        is_newer = expr(f"old.appointments IS NULL OR {IS_NEWER_CHANGE}")
        joined_df = (
            updates.alias("new")
            .join(existing.alias("old"), "appointment_id", "left")
            .where(is_newer)
        )
        retraction = struct(
            "old.month", *[negative(f"old.{v}").alias(v) for v in VOLUME_MEASURES]
        )
        with cached(
            joined_df.select("new.*", retraction.alias("taken_back"))
        ) as deltas:
            new_versions = deltas.drop("taken_back")
            retractions = deltas.select("taken_back.*").where(
                "appointments IS NOT NULL"
            )
            # Write the totals first: a retry computes the same deltas until the versions change.
            update_monthly_totals(
                new_versions.select(retractions.columns).unionByName(retractions),
                batch_label,
            )
            versions_table.upsert(new_versions, ["appointment_id"], batch_label)

    return run_stream(
        read_stream(spark, source, APPOINTMENT_FEED, pace),
        volume_table,
        apply_batch,
        pace,
    )


def _compute_monthly_contributions(changes: DataFrame) -> DataFrame:
    """Return each appointment version's contribution to the monthly counts (zero for deletes)."""
    exists = ~is_delete()
    return changes.select(
        "appointment_id",
        *CHANGE_ORDER,
        trunc("scheduled_date", "month").alias("month"),
        as_flag(exists).alias("appointments"),
        as_flag(exists & is_completed()).alias("completed"),
        as_flag(exists & is_no_show()).alias("no_shows"),
    )


def stream_daily_location_activity(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count bookings, cancellations and no-shows per known location and change date.

    Late-arriving changes update the counts for their event date. Processed change IDs are stored
    in a table rather than in executor memory, so duplicates are detected however late they arrive.
    """
    store = Store(spark, target)
    activity_table = store.owned("daily_location_activity")
    processed_ids_table = store.owned("daily_location_changes")
    locations = open_dataset(spark, source).dimension(
        "clinic_location", "facility_type"
    )
    conditions = {
        "changes": lit(True),
        "bookings": is_insert(),
        "cancellations": has_status(CANCELLED),
        "no_shows": is_no_show(),
        "late_changes": expr(f"received_at > updated_at + {LATENESS_THRESHOLD}"),
    }
    changes = (
        read_stream(spark, source, APPOINTMENT_FEED, pace)
        .where(~is_delete())
        .select(
            "change_id",
            "location_id",
            to_date("updated_at").alias("activity_date"),
            *[as_flag(condition).alias(name) for name, condition in conditions.items()],
        )
    )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        group_keys = ["location_id", "activity_date"]
        with cached(
            filter_new_rows(processed_ids_table, batch_df, "change_id")
        ) as new_changes:
            counts = new_changes.groupBy(group_keys).agg(
                *[F.sum(name).alias(name) for name in conditions]
            )
            add_to_totals(
                activity_table,
                counts.join(locations, "location_id"),
                group_keys,
                batch_label,
            )
            processed_ids_table.append(new_changes.select("change_id"), batch_label)

    activity = run_stream(changes, activity_table, apply_batch, pace)
    return activity.select("location_id", "activity_date", "facility_type", *conditions)
