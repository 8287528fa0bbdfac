"""Tests for loading job output and behavior on interruption or rerun."""

from datetime import datetime

import pytest
from caretrail.loading import incremental
from caretrail.loading.changes import (
    appointment_upsert,
    appointment_version_history,
    get_versions_as_of,
)
from caretrail.loading.validated import validated_fact_load
from caretrail.loading.warehouse import load_warehouse
from tests.support import (
    SimulatedCrash,
    make_records,
    collect_tuples,
    write_tables,
)


def simulate_crash(*args, **kwargs):
    raise SimulatedCrash


def test_upsert_restores_deleted_row_only_for_newer_change(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", appointment=make_records("appointment_id", (7,))
    )
    counts = []
    for change_type, month in (("D", 3), ("U", 2), ("I", 4)):
        change = (month, change_type, 7, datetime(2025, month, 1))
        changes = make_records(
            "change_id change_type appointment_id updated_at", change
        )
        feed = write_tables(tmp_path / change_type, appointment_feed=changes)
        counts.append(appointment_upsert(spark, source, tmp_path / "out", feed).count())
    assert counts == [0, 0, 1]


def test_version_history_supports_point_in_time_queries(spark, tmp_path):
    def make_timestamp(day):
        return datetime(2025, 1, day)

    feed = make_records(
        "change_id change_type appointment_id status updated_at",
        (1, "I", 7, None, make_timestamp(2)),
        (2, "U", 7, "Scheduled", make_timestamp(3)),
        (3, "U", 7, "Cancelled", make_timestamp(4)),
        (4, "D", 7, None, make_timestamp(5)),
        (5, "I", 7, "Completed", make_timestamp(6)),
    )
    history_df = appointment_version_history(
        spark, write_tables(tmp_path, appointment_feed=feed)
    )
    timestamps = map(make_timestamp, (1, 3, 4, 5, 9))
    snapshots = [
        collect_tuples(get_versions_as_of(history_df, as_of), "version_no", "status")
        for as_of in timestamps
    ]
    assert snapshots == [
        [],
        [(1, "Scheduled")],
        [(2, "Cancelled")],
        [],
        [(3, "Completed")],
    ]


def test_incremental_refresh_includes_late_arriving_rows_after_mid_month_run(
    spark, tmp_path
):
    columns = "screening_id screening_date result created_at"
    initial_rows = [
        (1, "2025-01-05", "Positive", None),
        (2, "2025-04-02", None, datetime(2025, 4, 3)),
    ]
    initial_rows += [(3, "2025-03-02", None, datetime(2025, 3, 31, 23, 59))]
    deleted_row = (9, "2024-12-01", None, datetime(2025, 3, 1))
    late_rows = [
        (4, "2025-01-09", None, None),
        (5, "2025-04-20", "Abnormal", datetime(2025, 4, 21)),
    ]
    for run_name, rows in (
        ("first", [*initial_rows, deleted_row]),
        ("second", initial_rows + late_rows * 2),
    ):
        source = write_tables(
            tmp_path / run_name, screening=make_records(columns, *rows)
        )
        result_df = incremental.incremental_result_refresh(
            spark, source, tmp_path / "out"
        )
    assert sorted(collect_tuples(result_df)) == [
        ("2025-01", 2, 1, 0.5, 2, "initial"),
        ("2025-03", 1, 0, 0.0, 0, "2025-03"),
        ("2025-04", 2, 1, 0.5, 0, "2025-04"),
    ]
