"""Tests for key constraints with null, duplicate and orphan keys, and IDs reused across tables."""

import pytest

from caretrail import open_dataset
from caretrail.loading.validated import ConstraintError, validate_constraints
from caretrail.quality.constraints import referential_integrity
from caretrail.sources.staging import create_literal_df
from tests.support import make_records, collect_tuples, write_tables


def test_counts_distinct_orphan_keys_per_foreign_key(spark, tmp_path):
    appointments = [(5, 1), (5, 1), (6, 5), (7, 5), (8, None), (None, 2)]
    source = write_tables(
        tmp_path,
        patient=make_records("patient_id", (1,), (1,), (3,), (None,)),
        appointment=make_records("appointment_id patient_id", *appointments),
        screening=make_records(
            "screening_id appointment_id", (2, 1), (3, 5), (4, None)
        ),
    )
    assert collect_tuples(referential_integrity(spark, source)) == [
        ("appointment", "patient", "patient_id", 2),
        ("screening", "appointment", "appointment_id", 1),
        ("follow_up", "screening", "screening_id", 0),
    ]


def test_foreign_keys_are_compared_in_their_native_types(spark):
    large_id = 2**60
    tables = {
        "patient": ([(1.0,)], "patient_id double"),
        "appointment": ([(large_id, 1)], "appointment_id long, patient_id int"),
        "screening": (
            [("S1", large_id + 1)],
            "screening_id string, appointment_id long",
        ),
        "follow_up": ([("S1",), ("S2",), ("",)], "screening_id string"),
    }
    source = {name: create_literal_df(spark, *table) for name, table in tables.items()}
    assert collect_tuples(referential_integrity(spark, source), "orphan_keys") == [
        (0,),
        (1,),
        (2,),
    ]


def test_validation_counts_all_violating_rows_per_constraint(spark, tmp_path):
    appointments = make_records(
        "appointment_id patient_id provider_id insurance_plan_id location_id screening_type_id",
        (1, 1, 2, 3, 4, 5),
        *[(2, 2, 3, 4, 5, 1)] * 2,
        (3, None, 1, 3, 4, 5),
    )
    source = write_tables(
        tmp_path,
        patient=make_records("patient_id insurance_plan_id", (1, 3), (None, 1)),
        provider=make_records("provider_id", (2,), (2,)),
        insurance_type=make_records("insurance_plan_id", (3,)),
        clinic_location=make_records("location_id", (4,)),
        appointment=[{**row, "status": "Completed"} for row in appointments],
        screening=make_records("screening_id appointment_id", (7, 2), (8, 7)),
        follow_up=make_records("follow_up_id screening_id", (1, 2)),
    )
    with pytest.raises(ConstraintError) as exc_info:
        validate_constraints(open_dataset(spark, source))
    assert str(exc_info.value).split("; ") == [
        "patient primary_key patient_id: 1 rows",
        "appointment primary_key appointment_id: 1 rows",
        "appointment required patient_id: 1 rows",
        "patient without insurance_type: 1 rows",
        "appointment without patient: 2 rows",
        "appointment without provider: 3 rows",
        "appointment without insurance_type: 2 rows",
        "appointment without clinic_location: 2 rows",
        "appointment without screening_type: 4 rows",
        "screening without appointment: 1 rows",
        "follow_up without screening: 1 rows",
    ]


def test_validation_scans_tables_once_for_primary_keys_and_once_for_foreign_keys(
    spark, empty, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_and_collect)
    validate_constraints(open_dataset(spark, empty))
    n_funnel_tables, n_other_parent_tables = 4, 4
    assert (
        " ".join(plans).count("FileScan") == 2 * n_funnel_tables + n_other_parent_tables
    )
