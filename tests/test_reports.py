"""Tests for reports, using a synthetic clinic dataset small enough to verify by hand."""

from datetime import date

import pandas as pd
import pytest

from caretrail import Store
from caretrail.loading.warehouse import appointment_master
from caretrail.quality import rules
from caretrail.reports import kpis, standard, views
from tests.support import make_records, collect_tuples, write_tables


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("clinic"),
        insurance_type=make_records(
            "insurance_plan_id coverage_type", (1, "ACA"), (2, "Medicare")
        ),
        patient=make_records(
            "patient_id insurance_plan_id date_of_birth education_level",
            (10, 1, "1996-02-29", "Associate"),
            (20, 2, "1955-07-04", "Graduate"),
            (30, 1, "1984-10-10", None),
            (40, 1, None, "Graduate"),
        ),
        provider=make_records(
            "provider_id provider_name specialty",
            (1, "Dr Twin", "OB/GYN"),
            (2, "Dr Twin", "OB/GYN"),
            (3, "Dr Solo", "Oncology"),
        ),
        appointment=make_records(
            "appointment_id patient_id insurance_plan_id provider_id scheduled_date status",
            (1, 10, 1, 1, "2024-04-02", "Completed"),
            (2, 10, 2, 2, "2024-04-20", "No-Show"),
            (3, 20, 2, 1, "2024-06-11", "Completed"),
            (4, 30, 1, 3, "2024-06-12", "Cancelled"),
            (5, 30, 1, 2, None, "Completed"),
            (6, 20, 2, 1, "2024-06-30", "No-Show"),
        ),
        screening=make_records(
            "screening_id appointment_id screening_date result",
            (1, 1, "2024-04-02", "Abnormal"),
            (2, 3, "2024-06-11", "Negative"),
            (3, 3, "2024-06-12", "Positive"),
        ),
        follow_up=make_records(
            "follow_up_id screening_id follow_up_date",
            (1, 1, "2024-05-02"),
            (2, 2, "2024-07-01"),
        ),
    )


@pytest.mark.parametrize(
    "report, expected",
    [
        (kpis.summary_kpis, [(4, 6, 3, 0.5, 1 / 3, 3, 2 / 3, 1.0)]),
        (standard.follow_up_completion, [(2, 1, 50.0)]),
        (
            kpis.monthly_volume,
            [("2024-04", 2, 1, 1), ("2024-06", 4, 2, 1), (None, 1, 1, 0)],
        ),
        (standard.monthly_trend, [("2024-04", 2, 1, 1), ("2024-06", 3, 1, 1)]),
        (
            kpis.screening_rate_by_education,
            [("Graduate", 3, 2, 2 / 3), ("Associate", 2, 1, 0.5)],
        ),
        (
            standard.screenings_per_patient,
            [
                ("Associate", 1, 1, 1, 1.0),
                ("Graduate", 2, 1, 2, 1.0),
                (None, 1, 1, 0, 0.0),
            ],
        ),
        (
            kpis.provider_scorecard,
            [
                ("Dr Twin", "OB/GYN", 6, 4, 2, 2, 1 / 3, 0.5, "33.3%", "50.0%"),
                ("Dr Solo", "Oncology", 1, 0, 0, 0, 0.0, None, "0.0%", "—"),
            ],
        ),
        (
            standard.provider_no_show_burden,
            [
                ("Dr Twin", "OB/GYN", 3, 1, 2, 33.3),
                ("Dr Twin", "OB/GYN", 2, 1, 1, 50.0),
                ("Dr Solo", "Oncology", 1, 0, 0, 0.0),
            ],
        ),
        (standard.no_show_by_coverage, [("Medicare", 3, 2, 66.7), ("ACA", 3, 0, 0.0)]),
        (
            standard.status_share,
            [("Completed", 3, 50.0), ("No-Show", 2, 33.3), ("Cancelled", 1, 16.7)],
        ),
        (kpis.age_distribution, [("21–29", 1), ("65+", 2)]),
        (
            kpis.time_to_follow_up,
            [(1, date(2024, 4, 2), "Abnormal", date(2024, 5, 2), 30)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "rows"),
)
def test_report_returns_expected_rows_in_order(spark, clinic, report, expected):
    assert collect_tuples(report(spark, clinic)) == expected


def test_master_table_has_one_row_per_screening(spark, clinic):
    master_df = appointment_master(spark, clinic).orderBy("appointment_id", "abnormal")
    assert collect_tuples(
        master_df, "appointment_id", "age", "year_month", "no_show", "abnormal"
    ) == [
        (1, 28.1, "2024-04", 0, 1),
        (2, 28.1, "2024-04", 1, 0),
        (3, 68.9, "2024-06", 0, 0),
        (3, 68.9, "2024-06", 0, 1),
        (4, 39.7, "2024-06", 0, 0),
        (5, None, None, 0, 0),
        (6, 69.0, "2024-06", 1, 0),
    ]


def test_no_shows_can_be_grouped_by_any_attribute(spark, clinic):
    rates_df = kpis.no_show_by_group(spark, clinic, ["year", "provider_id", "result"])
    totals = {(column, value): total for column, value, total, *_ in rates_df.collect()}
    assert totals["year", "2024"] == 6
    assert totals["provider_id", "1"] == 4
    assert totals["result", "Negative"] == 1


def test_reports_require_only_referenced_columns(spark):
    tables = {
        "appointment": spark.createDataFrame(
            [(1, "No-Show")], "appointment_id int, status string"
        ),
        "screening": spark.createDataFrame([], "appointment_id int, result string"),
    }
    assert collect_tuples(kpis.status_counts(spark, tables)) == [("No-Show", 1)]


def test_sql_views_respect_as_of_date(spark, clinic):
    query = "SELECT age_years FROM v_patient_insurance WHERE patient_id = 10"
    assert collect_tuples(
        views.run_sql(spark, clinic, query, as_of=date(2026, 2, 28))
    ) == [(29,)]
    assert collect_tuples(
        views.run_sql(spark, clinic, query, as_of=date(2026, 3, 1))
    ) == [(30,)]


@pytest.mark.parametrize(
    "validate, violations",
    [
        (
            rules.validate_patients,
            {"missing_birth_date": 1, "bad_gender": 0, "under_18": 0, "over_100": 0},
        ),
        (
            rules.validate_appointments,
            {"bad_status": 0, "missing_date": 1, "negative_lead_time": 0},
        ),
        (
            rules.validate_screenings,
            {"bad_result": 0, "missing_date": 0, "duplicate_appointment_id": 1},
        ),
        (rules.validate_follow_ups, {"missing_date": 0, "duplicate_screening_id": 0}),
    ],
)
def test_each_table_can_be_validated_independently(spark, clinic, validate, violations):
    assert (
        dict(collect_tuples(validate(spark, clinic), "check_name", "n_violations"))
        == violations
    )


def test_quality_summary_explains_each_warning(spark, clinic, tmp_path):
    rules.quality_report(spark, clinic, tmp_path)
    assert sorted(collect_tuples(Store(spark, tmp_path).read("quality_summary"))) == [
        ("appointment", 6, "WARN", ["rows with no date: 1"]),
        ("follow_up", 2, "PASS", []),
        ("patient", 4, "WARN", ["rows with no birth date: 1"]),
        ("screening", 3, "WARN", ["rows with the appointment_id of another row: 1"]),
    ]
