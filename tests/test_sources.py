import sqlite3
from contextlib import closing
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, spark_partition_id

from caretrail import Store, open_dataset
from caretrail.quality.fit import source_schema_audit
from caretrail.reports.standard import no_show_by_coverage
from caretrail.session import run_concurrently
from caretrail.sources import databases, store
from caretrail.sources.dataset import MissingTableError
from caretrail.sources.schema import APPOINTMENT, PATIENT, MissingColumnError
from caretrail.sources.staging import releases_staged, get_checkpoint_folder, stage
from tests.support import make_records, collect_tuples, write_tables


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, n long")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Store(spark, tmp_path).table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3

    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert [Path(path).name for path in table.superseded()] == [
        "0000000001-full",
        "0000000002-full",
    ]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Store(spark, tmp_path).table("numbers")
    for label in ("2025-03", "2025-04", "2025-03"):
        table.append(spark.range(2), label)
    assert table.read().count() == 4
    assert [version.label for version in table.versions()] == ["2025-03", "2025-04"]


@pytest.mark.parametrize("check_every, folded", [(16, False), (2, True)])
def test_upsert_updates_inserts_and_deletes_rows(
    spark, tmp_path, monkeypatch, check_every, folded
):
    monkeypatch.setattr(store, "WRITES_BETWEEN_SIZE_CHECKS", check_every)
    table = Store(spark, tmp_path).table("totals")
    batches = [
        [("a", 1), ("b", 1), (None, 1), ("z", 0)],
        [(None, 2), ("a", 0)],
        [("b", 0)],
    ]
    for batch_id, rows in enumerate([*batches, [("b", 4), ("c", 4)]]):
        table.upsert(
            make_key_value_df(spark, *rows),
            ["key"],
            f"batch{batch_id}",
            remove=col("n") == 0,
        )
    assert (
        dict(collect_tuples(table.read())) == {None: 2, "b": 4, "c": 4}
        and table.read().count() == 3
    )
    assert all(table.holds(f"batch{batch_id}") for batch_id in range(4))
    assert bool(table.superseded()) == folded


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_folder(spark)).path
    assert all(
        urlparse(f).path.startswith(checkpoint_dir)
        for f in stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=mock_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (tmp_path, {}):
        with pytest.raises(MissingTableError, match="Table patient is missing"):
            open_dataset(spark, source).raw("patient")


def test_conform_applies_defaults_only_to_missing_columns(spark):
    row = APPOINTMENT.conform(
        spark.createDataFrame([("7",)], "appointment_id string")
    ).first()
    assert (row.appointment_id, row.status, row.patient_id) == (7, "Scheduled", None)
    assert row.created_at == row.updated_at is not None
    null_status_df = spark.createDataFrame(
        [(7, None)], "appointment_id int, status string"
    )
    assert APPOINTMENT.conform(null_status_df).first().status is None
    extra_column_df = spark.createDataFrame([(1, 40)], "patient_id long, _age int")
    assert PATIENT.conform(extra_column_df).columns == list(PATIENT.columns)


def test_sqlite_reads_are_partitioned_by_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(databases, "MIN_ROWS_PER_TASK", 10)
    path = tmp_path / "clinic.db"
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute("CREATE TABLE hospital (hospital_id, hospital_name, type)")
        conn.execute("INSERT INTO hospital VALUES (1, 'Test Hospital', 'Community')")
        conn.execute("CREATE TABLE location (location_id, state)")
        conn.execute(
            "CREATE TABLE appointment (appointment_id, scheduled_date, created_at)"
        )
        rows = [(float(n), "2023-01-15", "2023-01-08") for n in range(95)]
        conn.executemany("INSERT INTO appointment VALUES (?, ?, ?)", rows)

    dataset = open_dataset(spark, path)
    appointments_df = dataset["appointment"]
    assert appointments_df.select(spark_partition_id()).distinct().count() > 1
    assert sorted(
        collect_tuples(
            appointments_df, "appointment_id", "scheduled_date", "created_at"
        )
    ) == [(n, date(2023, 1, 15), datetime(2023, 1, 8)) for n in range(95)]
    assert collect_tuples(dataset["hospital"], "hospital_type") == [("Community",)]
    assert dataset["clinic_location"].isEmpty()


def test_jdbc_reads_are_partitioned_by_key(spark, monkeypatch):
    jdbc_calls = []

    def mock_jdbc(reader, url, table, **options):
        jdbc_calls.append((table, options))
        if "MIN(location_id)" in table:
            return spark.createDataFrame([(3, 90)], "first_id long, last_id long")
        return spark.createDataFrame([(3, "PA")], "location_id int, state string")

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    locations_df = open_dataset(spark, "jdbc:example:clinic")["clinic_location"]
    table, options = jdbc_calls[-1]
    assert collect_tuples(locations_df, "location_id", "state") == [(3, "PA")]
    assert (table, options["column"]) == ("location", "location_id")
    assert (options["lowerBound"], options["upperBound"]) == (3, 91)


def test_renamed_column_raises_unless_schema_is_conformed(spark, tmp_path):
    source = write_tables(
        tmp_path / "with space",
        appointment=make_records("appointment_id status", (1, "No-Show")),
    )
    path = source / "appointment.parquet/first.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"lead_time_days": "wait"}), path)
    with pytest.raises(AnalysisException, match="lead_time_days"):
        open_dataset(spark, source)["appointment"].select("lead_time_days")
    pq.write_table(pq.read_table(path).rename_columns({"status": "state"}), path)
    with pytest.raises(
        MissingColumnError, match="Table appointment has no column status"
    ):
        no_show_by_coverage(spark, source)
    assert (
        open_dataset(spark, source, conform=True)["appointment"].first().status
        == "Scheduled"
    )
    with pytest.raises(MissingColumnError, match="no column status, lead_time_days"):
        source_schema_audit(spark, source)


def test_dataset_includes_partition_columns(spark, tmp_path):
    df = APPOINTMENT.conform(spark.range(1).toDF("appointment_id"))
    df.write.partitionBy("status").parquet(str(tmp_path / "appointment.parquet"))
    assert collect_tuples(open_dataset(spark, tmp_path)["appointment"], "status") == [
        ("Scheduled",)
    ]


def test_schema_audit_finds_violations_across_table_and_column_aliases(spark, tmp_path):
    patient_rows = [
        (2**31 - 1, "é", "2024-02-29"),
        (2**31, "F ", ""),
        (-(2**31) - 1, None, None),
    ]
    source = write_tables(
        tmp_path,
        patient=make_records("patient_id gender date_of_birth", *patient_rows),
        hospital=make_records(
            "hospital_id hospital_type", (1, "x" * 50), (2, "x" * 51)
        ),
        clinic_location=make_records("location_id state", (4, "Pa.")),
        screening=make_records(
            "screening_id notes", (1, "a" * 65_535), *[(2, "é" * 32_768)] * 2
        ),
    )
    findings = {
        row[:2]: row[2:] for row in collect_tuples(source_schema_audit(spark, source))
    }
    assert len(findings) == 59 and findings["provider", "email"] == (0, 0, None, None)
    assert {column: stats for column, stats in findings.items() if stats[1]} == {
        ("patient", "patient_id"): (3, 2, None, -(2**31) - 1),
        ("patient", "gender"): (2, 1, 2, 2**31),
        ("patient", "date_of_birth"): (2, 1, None, 2**31),
        ("hospital", "type"): (2, 1, 51, 2),
        ("location", "state"): (1, 1, 3, 4),
        ("screening", "notes"): (3, 2, 65_536, 2),
    }

    (source / "clinic_location.parquet").rename(source / "location.parquet")
    path = source / "hospital.parquet/first.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"hospital_type": "type"}), path)
    assert {
        row[:2]: row[2:] for row in collect_tuples(source_schema_audit(spark, source))
    } == findings
    dataset = open_dataset(spark, source)
    assert (
        dataset["hospital"].first().hospital_type
        and dataset["clinic_location"].count() == 1
    )


@pytest.mark.parametrize(
    "kind, fitting, misfits",
    [
        ("long", [-(2**31), 2**31 - 1], [-(2**31) - 1, 2**31, 2**63 - 1]),
        ("short", [-(2**15), 2**15 - 1], []),
        ("double", [7.0, 2**31 - 0.5], [2.0**31, float("nan")]),
        ("string", ["7", " 7 "], ["", "seven", "2147483648"]),
    ],
)
def test_schema_audit_validates_integers_from_any_source_type(
    spark, empty, kind, fitting, misfits
):
    rows = [(1, None), *[(2, value) for value in fitting]]
    rows += [(row_id, value) for value in misfits for row_id in (None, 3, 3)]
    providers_df = spark.createDataFrame(rows, f"provider_id long, hospital_id {kind}")
    dataset = open_dataset(spark, empty)
    empty_df = dataset.raw("provider").drop("hospital_id")
    source = dataset.with_tables(
        provider=providers_df.unionByName(empty_df, allowMissingColumns=True)
    )
    findings = {
        row[:2]: row[2:] for row in collect_tuples(source_schema_audit(spark, source))
    }
    first_invalid_id = 3 if misfits else None
    assert findings["provider", "hospital_id"] == (
        len(rows) - 1,
        3 * len(misfits),
        None,
        first_invalid_id,
    )
    assert (
        findings["provider", "email"]
        == findings["patient", "patient_id"]
        == (0, 0, None, None)
    )


def test_unreferenced_staged_files_are_deleted(spark):
    staged_dfs = []

    @releases_staged
    def double_ids(df):
        staged_dfs.extend(
            run_concurrently(spark, {"in a thread": lambda: stage(df)}).values()
        )
        staged_dfs.append(stage(staged_dfs[-1].selectExpr("2 * id AS id")))
        return staged_dfs[-1].where("id > 0")

    input_df = stage(spark.range(3))
    assert sorted(
        collect_tuples(releases_staged(lambda: double_ids(double_ids(input_df)))())
    ) == [(4,), (8,)]
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (input_df, *staged_dfs)
    ]
    assert files_exist == [True, False, False, False, True]
