"""Predicates on appointment status and screening result. Null codes evaluate to null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from caretrail.codes import ABNORMAL_RESULTS, COMPLETED, NO_SHOW, SCHEDULED


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_no_show() -> Column:
    return has_status(NO_SHOW)


def is_completed() -> Column:
    return has_status(COMPLETED)


def is_completed_or_no_show() -> Column:
    """Match attended or missed appointments, excluding cancelled and pending ones."""
    return has_status(COMPLETED, NO_SHOW)


def is_upcoming(as_of: date) -> Column:
    """Match appointments that are still scheduled and dated on or after ``as_of``."""
    return has_status(SCHEDULED) & (col("scheduled_date") >= as_of)


def is_abnormal() -> Column:
    return col("result").isin(*ABNORMAL_RESULTS)
