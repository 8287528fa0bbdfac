"""Patient outreach worklists for abnormal result follow-up and screening recall."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
)

from caretrail.codes import ABNORMAL_RESULTS, DEFAULT_AS_OF, LOST_TO_FOLLOW_UP, NEGATIVE
from caretrail.functions.columns import first_match
from caretrail.functions.dates import age_in_years
from caretrail.functions.outcomes import is_upcoming
from caretrail.operators.joins import join_summary
from caretrail.operators.ordered import group_and_order
from caretrail.plans.screenings import (
    get_abnormal_cases,
    get_routine_screening_types,
    with_appointment,
)
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.store import Store

CONCLUSIVE_RESULTS = (NEGATIVE, *ABNORMAL_RESULTS)


def open_abnormal_worklist(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each provider's queue of unresolved abnormal results.

    A result is open if it has no follow-ups, or all their outcomes are lost to follow-up. Queues
    are sorted oldest first with undated results last, and include the patient's next booking.
    """
    dataset = open_dataset(spark, source)
    follow_ups = (
        dataset.raw("follow_up")
        .groupBy("screening_id")
        .agg(bool_and(col("outcome").eqNullSafe(LOST_TO_FOLLOW_UP)).alias("only_lost"))
    )
    reasons = {
        "no_follow_up": isnull("only_lost"),
        "lost_to_follow_up": col("only_lost"),
    }
    unresolved = (
        get_abnormal_cases(dataset)
        .join(follow_ups, "screening_id", "left")
        .withColumn("reason", first_match(reasons))
        .where("reason IS NOT NULL")
    )
    cases = with_appointment(dataset, unresolved, "patient_id", "provider_id")
    patients = dataset.dimension("patient").join(
        _get_next_bookings(dataset, as_of), "patient_id", "left"
    )
    worklist = join_summary(cases, patients, "patient_id").select(
        "screening_id",
        "patient_id",
        "provider_id",
        "screening_date",
        "reason",
        datediff(lit(as_of), "screening_date").alias("days_open"),
        "next_booking",
        isnull("screening_date").alias("is_undated"),
    )
    sort_cols = ["is_undated", "screening_date", "screening_id"]
    queues = group_and_order(worklist, by=["provider_id"], order=sort_cols).numbered(
        "queue_position"
    )
    return Store(spark, target).replace(
        "open_abnormal_worklist", queues.rows.drop("is_undated")
    )


def screening_recall_list(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each patient's next routine screening due date and recall status.

    The due date is based on the latest conclusive routine screening. ``recall_status`` is the
    first match of ``never_screened``, ``aged_out``, ``up_to_date``, ``booked`` or ``overdue``.
    """
    dataset = open_dataset(spark, source)
    conclusive_screenings = (
        dataset["screening"]
        .where(
            col("result").isin(*CONCLUSIVE_RESULTS) & (col("screening_date") < as_of)
        )
        .groupBy("appointment_id")
        .agg(F.max(struct("screening_date", "screening_id")).alias("latest"))
        .select("appointment_id", "latest.*")
    )
    screening = struct(
        "screening_date",
        "screening_id",
        "recommended_age_max",
        add_months("screening_date", "frequency_guideline").alias("due_date"),
    )
    latest_screenings = (
        with_appointment(
            dataset, conclusive_screenings, "patient_id", "screening_type_id"
        )
        .join(
            get_routine_screening_types(dataset, "recommended_age_max"),
            "screening_type_id",
        )
        .groupBy("patient_id")
        .agg(F.max(screening).alias("latest"))
        .select("patient_id", "latest.*")
    )
    status_conditions = {
        "never_screened": isnull("screening_id"),
        "aged_out": age_in_years("date_of_birth", lit(as_of))
        > col("recommended_age_max"),
        "up_to_date": col("due_date") >= as_of,
        "booked": isnotnull("next_booking"),
    }
    recalls = (
        dataset.dimension("patient", "date_of_birth")
        .join(latest_screenings, "patient_id", "left")
        .join(_get_next_bookings(dataset, as_of), "patient_id", "left")
        .select(
            "patient_id",
            col("screening_id").alias("last_screening_id"),
            "due_date",
            first_match(status_conditions, "overdue").alias("recall_status"),
        )
    )
    return Store(spark, target).replace("screening_recall_list", recalls)


def _get_next_bookings(dataset: Dataset, as_of: date) -> DataFrame:
    upcoming = dataset["appointment"].where(is_upcoming(as_of))
    return upcoming.groupBy("patient_id").agg(
        F.min("scheduled_date").alias("next_booking")
    )
