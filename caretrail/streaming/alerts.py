"""Alerts on abnormal results that were not followed up in time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, date_add, expr, isnotnull

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.outcomes import is_abnormal
from caretrail.operators.reshape import union_by_name
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import FOLLOW_UP, SCREENING
from caretrail.sources.store import Store
from caretrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

DEADLINE_DAYS = 90


def stream_follow_up_alerts(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match the screening and follow-up streams, and return the alerts due before ``as_of``.

    An abnormal result requires a follow-up within 90 days. Its alert is ``open`` if there is no
    follow-up, ``closed_late`` if the follow-up is late, and deleted if it is on time, regardless
    of arrival order. The stored table also includes results with future deadlines, so they can
    become overdue without a new event.
    """
    screenings, follow_ups = (
        table.parse_dates(read_stream(spark, source, table, pace))
        for table in (SCREENING, FOLLOW_UP)
    )
    abnormal_screenings = screenings.where(is_abnormal() & isnotnull("screening_date"))
    event_streams = [
        abnormal_screenings.select("screening_id", "appointment_id", "screening_date"),
        follow_ups.select("screening_id", "follow_up_date").dropna(),
    ]

    # Aggregating the union keeps one state row per screening, whereas a stream-stream join would
    # buffer every row of both streams. The collected set is bounded by the number of distinct days.
    first_follow_up = array_min(
        F.filter("days", lambda day: day >= col("screening_date"))
    )
    alert_candidates = (
        union_by_name(event_streams)
        .groupBy("screening_id")
        .agg(
            F.max("appointment_id").alias("appointment_id"),
            F.max("screening_date").alias("screening_date"),
            collect_set("follow_up_date").alias("days"),
        )
        .where("screening_date IS NOT NULL")
        .withColumn("deadline", date_add("screening_date", DEADLINE_DAYS))
        .withColumn("late_follow_up_date", first_follow_up)
        .withColumn(
            "alert_state",
            expr("if(late_follow_up_date IS NULL, 'open', 'closed_late')"),
        )
        .drop("days")
    )
    alerts_table = Store(spark, target).owned("follow_up_alerts")

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        is_on_time = col("late_follow_up_date") <= col("deadline")
        alerts_table.upsert(batch_df, ["screening_id"], label, remove=is_on_time)

    return run_stream(alert_candidates, alerts_table, upsert_batch, pace).where(
        col("deadline") < as_of
    )
