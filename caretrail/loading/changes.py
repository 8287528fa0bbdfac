"""Batch processing of the appointment change feed (CDC) into current-state and history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from caretrail.functions.columns import first_match, holds
from caretrail.operators.ordered import group_and_order
from caretrail.plans.changes import (
    CHANGE_ORDER,
    is_delete,
    get_latest_changes,
    status_or_default,
)
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import APPOINTMENT
from caretrail.sources.store import Store


def merge_changes(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each appointment's latest change, unless the existing row is newer.

    A delete removes the row, and any other change upserts the full row. ``origin`` records
    whether a resulting row was ``kept``, ``updated`` or ``inserted``.
    """
    key, *value_cols = APPOINTMENT.columns
    existing_df = APPOINTMENT.conform(appointments).select(
        key, struct(*value_cols).alias("old")
    )
    incoming_df = (
        get_latest_changes(changes)
        .withColumn("status", status_or_default())
        .select(key, "change_type", struct(*value_cols).alias("new"))
    )
    keep_existing = isnull("new") | holds(col("old.updated_at") > col("new.updated_at"))
    origin = first_match({"kept": keep_existing, "inserted": isnull("old")}, "updated")
    row = when(keep_existing, col("old")).otherwise(col("new"))
    return (
        existing_df.join(incoming_df, key, "full")
        .where(keep_existing | ~is_delete())
        .select(key, row.alias("row"), origin.alias("origin"))
        .select(key, "row.*", "origin")
    )


def appointment_upsert(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    feed: Source | None = None,
) -> DataFrame:
    """Merge the change feed into the appointment table stored in ``target``.

    The first run starts from the source's appointments, which are never modified. Later runs start
    from the stored table, so replaying a feed leaves appointments unchanged. The feed is read from
    ``feed``, defaulting to ``source``. ``appointment_upsert_counts`` holds this run's row counts.

    Deletes are stored as tombstones in ``appointment_deletes``, so an older, late-arriving change
    cannot reinsert a deleted appointment.
    """
    dataset = open_dataset(spark, source)
    store = Store(spark, target)
    changes = (dataset if feed is None else open_dataset(spark, feed)).raw(
        "appointment_feed"
    )
    table = store.table("appointment")
    tombstone_table = store.table("appointment_deletes")
    if tombstone_table.exists():
        changes = changes.unionByName(tombstone_table.read(), allowMissingColumns=True)
    # Write tombstones first: if this run fails before applying them, the next run applies them.
    tombstones = changes.where(is_delete()).select(
        "appointment_id", "change_type", *CHANGE_ORDER
    )
    tombstone_table.replace(get_latest_changes(tombstones))
    existing_df = table.read() if table.exists() else dataset.raw("appointment")
    merged_df = table.replace(merge_changes(existing_df, changes))

    origin = col("origin")
    counts = merged_df.agg(
        *[
            count_if(origin == name).alias(name)
            for name in ("kept", "updated", "inserted")
        ]
    )
    n_deleted = existing_df.agg(count("*")).scalar() - col("kept") - col("updated")
    store.replace("appointment_upsert_counts", counts.withColumn("deleted", n_deleted))
    return merged_df


def appointment_version_history(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Store an SCD Type 2 history of each appointment's status and scheduled date.

    Changes that modify neither field extend the current version. A delete closes it without
    opening a new one. ``valid_to`` is null on the current version.
    """
    feed = open_dataset(spark, source).raw("appointment_feed")
    is_upsert = ~is_delete()
    state = struct(
        when(is_upsert, status_or_default()).alias("status"),
        when(is_upsert, col("scheduled_date")).alias("scheduled_date"),
    )
    changes = feed.select(
        "appointment_id", *CHANGE_ORDER, state.alias("state")
    ).distinct()
    versions = (
        group_and_order(changes, by=["appointment_id"], order=CHANGE_ORDER)
        .previous(state_before=col("state"))
        .where(expr("state IS DISTINCT FROM state_before"))
        .following(valid_to=col("updated_at"))
        .where(isnotnull("state.status"))
        .numbered("version_no")
    )
    history = versions.rows.selectExpr(
        "appointment_id",
        "int(version_no) AS version_no",
        "state.*",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return Store(spark, target).replace("appointment_version_history", history)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each appointment valid at ``as_of``, for point-in-time reporting."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    return history.where(
        (col("valid_from") <= as_of_ts) & ~holds(col("valid_to") <= as_of_ts)
    )
