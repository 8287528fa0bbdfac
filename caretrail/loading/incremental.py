"""Incremental refresh of monthly screening counts from loads of newly entered results."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from caretrail.functions.columns import any_of, coalesce_zero
from caretrail.functions.dates import month_label
from caretrail.functions.outcomes import is_abnormal
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import releases_staged, stage
from caretrail.sources.store import Store, StoredTable

INITIAL_LOAD = "initial"
FIRST_MONTHLY_LOAD = date(2025, 3, 1)

# Fields of one load's contribution to one month. Each month stores its contributions in ``shares``.
CONTRIBUTION_FIELDS = ("load", "delivered_rows", "screenings", "abnormal")


@releases_staged
def incremental_result_refresh(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    since: date = FIRST_MONTHLY_LOAD,
) -> DataFrame:
    """Incrementally refresh the stored monthly counts of screenings and abnormal results.

    Results with a ``created_at`` that is null or before ``since`` form the initial load, and the
    rest form one load per ``created_at`` month. A load rewrites only the months it contributes to,
    so late-arriving results restate earlier months.

    Each month records every load's contribution, and applying a load replaces that contribution.
    A run counts rows per load from ``created_at`` alone, and fully reads only the loads that are
    new or whose row count changed. The job can therefore run at any time or be interrupted, and
    the next run still matches a full recompute.
    """
    table = Store(spark, target).table("monthly_results")
    created_date = col("created_at").cast("date")
    load_id = when(created_date >= since, month_label(created_date)).otherwise(
        INITIAL_LOAD
    )
    screenings = open_dataset(spark, source)["screening"].withColumn("load", load_id)

    # Safe to collect: there is at most one load per calendar month.
    source_counts = dict(screenings.groupBy("load").count().collect())
    stored_counts = {INITIAL_LOAD: None}
    if table.exists():
        stored_counts = dict(
            _read_contributions(table).groupBy("load").sum("delivered_rows").collect()
        )
    pending = {name for name, _ in source_counts.items() ^ stored_counts.items()}

    counts = stage(
        _aggregate_contributions(
            screenings.where(
                any_of(_entry_time_filter(name, since) for name in pending)
            )
        )
    )
    for name in sorted(pending, key=lambda name: (name != INITIAL_LOAD, name)):
        apply_load(table, counts.where(col("load") == name), name)
    return table.read().drop("shares")


def apply_load(table: StoredTable, contributions: DataFrame, load_id: str) -> None:
    """Replace a load's contributions and upsert the months it affects or previously affected."""
    is_this_load = col("load") == load_id
    if table.exists():
        retractions = {
            name: when(~is_this_load, col(name)) for name in CONTRIBUTION_FIELDS[1:]
        }
        contributions = contributions.unionByName(
            _read_contributions(table).withColumns(retractions)
        )
    is_current = isnotnull("delivered_rows")
    is_initial = col("load") == INITIAL_LOAD
    last_monthly_load = F.max(when(is_current & ~is_initial, col("load")))
    monthly_totals = contributions.groupBy("screening_month").agg(
        F.sum("screenings").alias("screenings"),
        F.sum("abnormal").alias("abnormal"),
        try_divide(F.sum("abnormal"), F.sum("screenings")).alias("abnormal_rate"),
        coalesce_zero(F.sum(when(is_initial, col("screenings")))).alias(
            "initial_screenings"
        ),
        coalesce(last_monthly_load, lit(INITIAL_LOAD)).alias("last_load"),
        collect_list(when(is_current, struct(*CONTRIBUTION_FIELDS))).alias("shares"),
        bool_or(is_this_load).alias("is_touched"),
    )
    affected_months = monthly_totals.where("is_touched").drop("is_touched")
    table.upsert(
        affected_months, ["screening_month"], load_id, remove=isnull("screenings")
    )


def _read_contributions(table: StoredTable) -> DataFrame:
    return table.read().select("screening_month", inline("shares"))


def _entry_time_filter(load_id: str, since: date) -> Column:
    """Build a load's ``created_at`` range predicate, so the scan can skip other loads' files."""
    created_at = col("created_at")
    if load_id == INITIAL_LOAD:
        return created_at.isNull() | (created_at < since)
    month_start = lit(f"{load_id}-01").cast("date")
    return (created_at >= month_start) & (created_at < add_months(month_start, 1))


def _aggregate_contributions(screenings: DataFrame) -> DataFrame:
    month = month_label("screening_date").alias("screening_month")
    grouped = screenings.groupBy(
        "load", month, "screening_id", is_abnormal().alias("is_abnormal")
    )
    return (
        grouped.count()
        .groupBy("screening_month", "load")
        .agg(
            F.sum("count").alias("delivered_rows"),
            count("*").alias("screenings"),
            count_if("is_abnormal").alias("abnormal"),
        )
    )
