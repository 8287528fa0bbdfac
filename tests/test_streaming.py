"""Tests that streaming matches batch output regardless of arrival order, batch boundaries or crashes."""

import random
import time
from datetime import date
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from caretrail.sources.dataset import MissingTableError
from caretrail.sources.store import StoredTable
from caretrail.streaming import appointments
from caretrail.streaming.alerts import stream_follow_up_alerts
from caretrail.streaming.quality import stream_quality_monitor
from caretrail.streaming.risk import stream_booking_risk
from caretrail.streaming.runner import TriggerConfig
from tests.support import (
    SimulatedCrash,
    make_records,
    count_shuffled_rows,
    collect_tuples,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
N_FILES = 3


def run_with_crash_and_restart(
    spark, job, deliveries, target, monkeypatch, writes_before_crash=1
):
    """Process the first file, crash right after a write in the next micro-batch, then restart and finish."""
    job(spark, deliveries.folder, target, pace=ONE_FILE_PER_BATCH)
    deliveries.deliver_the_rest()
    original_write = StoredTable._write
    write_counter = count(1)

    def write_then_crash(*args):
        write_number = next(write_counter)
        path = original_write(*args) if write_number <= writes_before_crash else None
        if write_number >= writes_before_crash:
            raise SimulatedCrash
        return path

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_then_crash)
        job(spark, deliveries.folder, target, pace=ONE_FILE_PER_BATCH)
    return job(spark, deliveries.folder, target, pace=ONE_FILE_PER_BATCH)


def test_alert_opens_closes_late_and_is_retracted(spark, tmp_path):
    screening = make_records(
        "screening_id screening_date result", (1, "2025-01-01", "Positive")
    )
    source = write_tables(tmp_path / "in", screening=screening)

    def run_alert_stream(**options):
        alerts_df = stream_follow_up_alerts(spark, source, tmp_path / "out", **options)
        return collect_tuples(alerts_df, "alert_state", "late_follow_up_date")

    def write_follow_up(follow_up_id, follow_up_date):
        rows = make_records(
            "follow_up_id screening_id follow_up_date",
            (follow_up_id, 1, follow_up_date),
        )
        write_rows(
            source / f"follow_up.parquet/{follow_up_id}.parquet", "follow_up", rows
        )

    assert run_alert_stream(as_of=date(2025, 4, 1)) == []
    assert run_alert_stream(as_of=date(2025, 4, 2)) == [("open", None)]
    write_follow_up(1, "2025-04-02")
    assert run_alert_stream() == [("closed_late", date(2025, 4, 2))]
    write_follow_up(2, "2025-04-01")
    assert run_alert_stream() == []


def test_empty_feed_returns_no_rows_and_missing_feed_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="appointment_feed"):
        appointments.stream_appointment_state(spark, tmp_path)
    (tmp_path / "appointment_feed.parquet").mkdir()
    assert appointments.stream_appointment_state(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        appointments.stream_appointment_state,
        appointments.stream_monthly_volume,
        stream_quality_monitor,
        stream_booking_risk,
    ],
)
def test_small_batch_does_not_shuffle_large_tables(
    spark, tmp_path, monkeypatch, no_broadcasts, job
):
    def make_insert_event(change_id, entity_id):
        ids = dict.fromkeys(["appointment_id", "patient_id", "provider_id"], entity_id)
        return ids | {"change_id": change_id, "change_type": "I"}

    large_tables = {
        name: [{f"{name}_id": i} for i in range(5000)]
        for name in ("appointment", "patient", "provider")
    }
    feed = [make_insert_event(i, i) for i in range(1, 4000)]
    source = write_tables(tmp_path / "in", **large_tables, appointment_feed=feed)
    job(spark, source, tmp_path / "out")

    batch = [
        make_insert_event(0, 0),
        make_insert_event(4998, 7) | {"patient_id": None},
        make_insert_event(4999, 4999),
    ]
    write_rows(
        source / "appointment_feed.parquet/next.parquet", "appointment_feed", batch
    )
    original_write = StoredTable._write
    shuffled_row_counts = []

    def measure_then_write(table, df, *args):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", measure_then_write)
    job(spark, source, tmp_path / "out")
    assert 0 < max(shuffled_row_counts) < 50
