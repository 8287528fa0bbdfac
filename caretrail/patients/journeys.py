"""Sequence analysis of each registered patient's screenings, ordered by date and then id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    datediff,
    element_at,
    expr,
    lit,
    min_by,
    percentile,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from caretrail.codes import NEGATIVE, RESULTS, UNKNOWN
from caretrail.functions.columns import holds, coalesce_zero
from caretrail.functions.outcomes import is_abnormal
from caretrail.operators.joins import join_summary
from caretrail.operators.ordered import SLICE, group_and_order
from caretrail.plans.appointments import with_attributes
from caretrail.plans.screenings import (
    get_patient_screenings,
    get_routine_screening_types,
)
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.staging import stage

SCREENING_ORDER = ("screening_date", "screening_id")
PATHWAY_SEPARATOR = ">"


def result_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count result transitions between a patient's consecutive screenings, with the median gap."""
    screenings = (
        get_patient_screenings(open_dataset(spark, source))
        .where(col("result").isin(*RESULTS))
        .select("patient_id", *SCREENING_ORDER, "result")
    )
    transitions = (
        group_and_order(screenings, by=["patient_id"], order=SCREENING_ORDER)
        .previous(from_result=col("result"), from_date=col("screening_date"))
        .rows.where("from_result IS NOT NULL")
        .withColumnRenamed("result", "to_result")
        .withColumn("days", datediff("screening_date", "from_date"))
    )
    group_cols = ["from_result", "to_result"]
    transitions = stage(transitions.select(*group_cols, "patient_id", "days"))
    patient_counts = transitions.groupBy(group_cols).agg(
        count_distinct("patient_id").alias("patients")
    )
    gap_stats = (
        transitions.groupBy(*group_cols, "days")
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("transitions"),
            percentile("days", 0.5, col("count")).alias("median_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_result"))
    share = try_divide("transitions", outgoing_total).alias("share")
    metrics = gap_stats.join(patient_counts, group_cols)
    return metrics.select(*group_cols, "transitions", "patients", share, "median_days")


def care_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group each patient's screenings into episodes, from an abnormal result to the next negative.

    ``closed_on`` is null while an episode is open. ``pathway`` lists the modalities in order.
    """
    dataset = open_dataset(spark, source)
    follow_up_counts = (
        dataset.raw("follow_up")
        .groupBy("screening_id")
        .agg(count_distinct("follow_up_id").alias("follow_ups"))
    )
    screenings = get_patient_screenings(dataset).join(
        follow_up_counts, "screening_id", "left"
    )

    # True for an abnormal result, false for a negative one and null for an inconclusive one.
    finding = when(is_abnormal(), True).when(col("result") == NEGATIVE, False)
    screenings = with_attributes(dataset, screenings, "screening_modality").select(
        "patient_id",
        *SCREENING_ORDER,
        finding.alias("finding"),
        coalesce_zero("follow_ups").alias("follow_ups"),
        coalesce("screening_modality", lit(UNKNOWN)).alias("pathway"),
    )
    is_episode_start = holds(col("finding")) & ~holds(col("was_open"))
    episode_rows = (
        group_and_order(screenings, by=["patient_id"], order=SCREENING_ORDER)
        .previous(was_open=col("finding"))
        .where(expr("finding OR was_open"))
        .running_sum(episode=is_episode_start.cast("int"))
        .sliced.withColumns(
            {
                "first_screening_id": when(is_episode_start, col("screening_id")),
                "opened_on": when(is_episode_start, col("screening_date")),
                "closed_on": when(~col("finding"), col("screening_date")),
                "screenings": lit(1),
                "abnormal_screenings": holds(col("finding")).cast("int"),
            }
        )
    )

    # Pre-aggregate per slice, so the final merge collects pathway strings rather than every row.
    partials = _merge_episode_parts(
        episode_rows, by=["patient_id", "episode", SLICE], order=SCREENING_ORDER
    )
    episodes = _merge_episode_parts(
        partials, by=["patient_id", "episode"], order=(SLICE,)
    ).drop("episode")
    return episodes.select(
        "first_screening_id", *episodes.drop("first_screening_id").columns
    )


def _merge_episode_parts(
    parts: DataFrame, by: list[str], order: tuple[str, ...]
) -> DataFrame:
    """Merge consecutive parts of an episode into one row per ``by`` group."""
    sorted_steps = sort_array(collect_list(struct(*order, "pathway")))
    return parts.groupBy(by).agg(
        *[
            F.max(name).alias(name)
            for name in ("first_screening_id", "opened_on", "closed_on")
        ],
        *[
            F.sum(name).alias(name)
            for name in ("screenings", "abnormal_screenings", "follow_ups")
        ],
        array_join(sorted_steps["pathway"], PATHWAY_SEPARATOR).alias("pathway"),
    )


def guideline_interval_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Flag routine screenings performed before the guideline interval has elapsed.

    A patient's first screening counts as due. Each later one is compared with its anchor, the most
    recent due screening; an early screening does not reset the interval.
    """
    dataset = open_dataset(spark, source)
    screenings = stage(
        get_patient_screenings(dataset)
        .join(get_routine_screening_types(dataset), "screening_type_id")
        .withColumn("next_due", add_months("screening_date", "frequency_guideline"))
        .select("patient_id", *SCREENING_ORDER, "next_due")
    )

    # Only a day's first screening can be due, which bounds the collected array to one per date.
    screening = struct(*SCREENING_ORDER, "next_due")
    anchors = (
        screenings.groupBy("patient_id", "screening_date")
        .agg(
            min_by("next_due", "screening_id").alias("next_due"),
            F.min("screening_id").alias("screening_id"),
        )
        .groupBy("patient_id")
        .agg(sort_array(collect_list(screening)).alias("days"))
        .select("patient_id", _select_due_screenings("days").alias("anchors"))
    )
    prior_anchors = F.filter("anchors", lambda anchor: anchor < screening)
    return (
        join_summary(screenings, anchors, "patient_id")
        .withColumn("anchor", try_element_at(prior_anchors, lit(-1)))
        .selectExpr(
            "screening_id",
            "patient_id",
            "screening_date",
            "anchor.screening_id AS anchor_screening_id",
            "anchor.next_due AS due_date",
            "coalesce(screening_date < anchor.next_due, false) AS is_early",
        )
    )


def _select_due_screenings(screenings_col: str) -> Column:
    """Filter a sorted array to its first screening and each one due since the last selected."""

    def append_if_due(acc: Column, screening: Column) -> Column:
        is_due = screening["screening_date"] >= element_at(acc, -1)["next_due"]
        return when(is_due, concat(acc, array(screening))).otherwise(acc)

    return aggregate(screenings_col, F.slice(screenings_col, 1, 1), append_if_due)
