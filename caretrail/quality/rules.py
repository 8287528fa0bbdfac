"""Row-level validation rules for the four funnel tables, and the standard data quality report.

The rules run on the raw tables, so unparseable dates count as neither missing nor out of range
here; ``timeline_audit`` reports them.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from caretrail.codes import DEFAULT_AS_OF, GENDERS, RESULTS, STATUSES
from caretrail.functions.dates import fractional_age, parse_day
from caretrail.operators.reshape import union_by_name
from caretrail.quality.constraints import missingness_report, referential_integrity
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.store import Store

YOUNGEST_AGE = 18
OLDEST_AGE = 100


class Check(NamedTuple):
    """A named rule with an aggregate that counts its violations and a failure description."""

    name: str
    violations: Column
    fault: str


def is_invalid_code(column: str, allowed_codes: Sequence[str]) -> Column:
    """Flag values that are not in ``allowed_codes``. Nulls are not flagged."""
    return ~col(column).isin(*allowed_codes)


def has_negative_lead_time() -> Column:
    return col("lead_time_days") < 0


def get_check_status(violation_count: Column) -> Column:
    return when(violation_count == 0, "PASS").otherwise("WARN")


def validate_patients(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count patients with a missing birth date, an invalid gender code or an out-of-range age."""
    age = fractional_age(parse_day(col("date_of_birth").cast("string")), lit(as_of))
    checks = [
        _rule("missing_birth_date", isnull("date_of_birth"), "no birth date"),
        _rule("bad_gender", is_invalid_code("gender", GENDERS), "an unlisted gender"),
        _rule(
            f"under_{YOUNGEST_AGE}", age < YOUNGEST_AGE, f"an age under {YOUNGEST_AGE}"
        ),
        _rule(f"over_{OLDEST_AGE}", age > OLDEST_AGE, f"an age over {OLDEST_AGE}"),
    ]
    return _run_checks(spark, source, "patient", checks)


def validate_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments with a null or invalid status, a missing date or a negative lead time."""
    is_invalid_status = isnull("status") | is_invalid_code("status", STATUSES)
    checks = [
        _rule("bad_status", is_invalid_status, "no listed status"),
        _rule("missing_date", isnull("scheduled_date"), "no date"),
        _rule("negative_lead_time", has_negative_lead_time(), "a negative lead time"),
    ]
    return _run_checks(spark, source, "appointment", checks)


def validate_screenings(spark: SparkSession, source: Source) -> DataFrame:
    """Count screenings with an invalid result, a missing date or a duplicate ``appointment_id``."""
    checks = [
        _rule("bad_result", is_invalid_code("result", RESULTS), "an unlisted result"),
        _rule("missing_date", isnull("screening_date"), "no date"),
        _build_duplicate_check("appointment_id"),
    ]
    return _run_checks(spark, source, "screening", checks)


def validate_follow_ups(spark: SparkSession, source: Source) -> DataFrame:
    """Count follow-ups with a missing date or a duplicate ``screening_id``."""
    checks = [
        _rule("missing_date", isnull("follow_up_date"), "no date"),
        _build_duplicate_check("screening_id"),
    ]
    return _run_checks(spark, source, "follow_up", checks)


def quality_summary(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per validated table, with its status and a message for each failed rule."""
    return _summarise(_validate_all(spark, source, as_of))


def quality_report(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the standard checks and return each rule's violation count with its table's status.

    Also writes a per-table summary and the referential integrity and missingness reports. Those
    two reports do not affect a table's status, and a ``WARN`` status never fails the run.
    """
    data = open_dataset(spark, source)
    store = Store(spark, target)
    # Each check already scans its tables in parallel. Run the three sequentially, since planning
    # them all at once increases driver heap usage.
    findings = store.replace("quality_findings", _validate_all(spark, data, as_of))
    store.replace("referential_integrity", referential_integrity(spark, data))
    store.replace("missingness_report", missingness_report(spark, data))
    reports = {
        "quality_report": findings.drop("issue"),
        "quality_summary": _summarise(findings),
    }
    return store.replace_all(reports)["quality_report"]


def _rule(name: str, is_violation: Column, description: str) -> Check:
    return Check(name, count_if(is_violation), description)


def _build_duplicate_check(column: str) -> Check:
    """Count duplicates beyond the first row per value. The struct makes null count as a value."""
    duplicate_count = count("*") - count_distinct(struct(column))
    return Check(f"duplicate_{column}", duplicate_count, f"the {column} of another row")


def _run_checks(
    spark: SparkSession, source: Source, table: str, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate all of a table's checks in one scan and return one row per check."""
    check_names = [check.name for check in checks]
    findings = [
        struct(
            lit(name).alias("check_name"),
            "n_rows",
            col(name).alias("n_violations"),
            "status",
            when(col(name) > 0, concat(lit(f"rows with {description}: "), name)).alias(
                "issue"
            ),
        )
        for name, _, description in checks
    ]
    return (
        open_dataset(spark, source)
        .raw(table)
        .agg(count("*").alias("n_rows"), *[c.violations.alias(c.name) for c in checks])
        .withColumn("status", get_check_status(greatest(*check_names)))
        .select(lit(table).alias("table_name"), inline(array(*findings)))
    )


def _validate_all(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    return union_by_name(
        [
            validate_patients(spark, source, as_of),
            validate_appointments(spark, source),
            validate_screenings(spark, source),
            validate_follow_ups(spark, source),
        ]
    )


def _summarise(findings: DataFrame) -> DataFrame:
    issues = sort_array(collect_list("issue")).alias("issues")
    return findings.groupBy("table_name", "n_rows", "status").agg(issues)
