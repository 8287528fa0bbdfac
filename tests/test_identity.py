"""Tests for patient record linkage. Names and addresses are synthetic, and typos are deliberate."""

import random
import string
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from caretrail import Store, open_dataset
from caretrail.patients.identity import (
    CONSOLIDATED_TABLE,
    patient_identity_clusters,
    register_consolidation,
)
from tests.support import (
    SimulatedCrash,
    get_broadcast_row_counts,
    make_records,
    collect_tuples,
    write_tables,
)


class PersonGenerator(random.Random):
    def word(self):
        return "".join(self.choices(string.ascii_lowercase, k=7)).title()

    def home(self):
        return {
            "address": f"1 {self.word()} Way",
            "zip_code": f"{self.randrange(300):05d}",
        }

    def people(self, count):
        first_names, last_names = ([self.word() for _ in range(n)] for n in (150, 600))
        return [
            self.home()
            | {
                "patient_id": patient_id,
                "first_name": self.choice(first_names),
                "last_name": self.choice(last_names),
                "date_of_birth": str(
                    date(1950, 1, 1) + timedelta(self.randrange(18000))
                ),
            }
            for patient_id in range(count)
        ]

    def miscopied(self, person):
        person = person | (self.home() if self.random() < 0.3 else {})
        for field in ("first_name", "last_name"):
            if self.random() < 0.15:
                pos = self.randrange(7)
                person[field] = person[field][:pos] + "x" + person[field][pos + 1 :]
        if self.random() < 0.05:
            person["date_of_birth"] = self.choice(
                ["", person["date_of_birth"][:8] + "01"]
            )
        return person


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the row count of every table broadcast for a Parquet write during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        row_counts.extend(get_broadcast_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return row_counts


def test_transitive_matches_resolve_to_one_person(spark, tmp_path):
    chain = [
        {
            "patient_id": 100 - step,
            "first_name": "Ana",
            "last_name": f"Name {step // 3}",
            "date_of_birth": f"{1950 + (step + 1) // 3}-01-01",
            "address": f"{(step + 2) // 3} Test Way",
            "zip_code": "01234",
        }
        for step in range(30)
    ]
    twin_sibling = chain[0] | {"patient_id": 1, "first_name": "Bea"}
    clusters_df = patient_identity_clusters(
        spark, write_tables(tmp_path, patient=[*chain, twin_sibling])
    )
    assert Counter(collect_tuples(clusters_df, "person_id", "registrations")) == {
        (71, 30): 30,
        (1, 1): 1,
    }


def test_consolidation_keeps_latest_valid_values_and_replaces_tables_atomically(
    spark, tmp_path, monkeypatch
):
    patients = make_records(
        "patient_id insurance_plan_id first_name last_name date_of_birth gender address zip_code",
        (3, 1, "Ana", "Fir", "1990-01-01", "F", "1 Test Way", "01234"),
        (5, 99, "ANA", "Fir", "1990-01-01", "", "2 Test Way", " "),
        (8, None, " ana", "fir", "1990-01-01", None, "  ", "09999"),
        (9, None, "Bea", None, "1990-02-30", None, None, "07777"),
    )
    appointments = make_records(
        "appointment_id patient_id", *enumerate([3, 5, 8, 8, None, 77])
    )
    source = write_tables(tmp_path / "in", patient=patients, appointment=appointments)
    assert sorted(
        collect_tuples(register_consolidation(spark, source, tmp_path / "out"))
    ) == [
        (
            3,
            99,
            " ana",
            "fir",
            date(1990, 1, 1),
            "F",
            None,
            "2 Test Way",
            None,
            None,
            3,
            4,
            3,
        ),
        (9, None, "Bea", None, None, None, None, None, "07777", None, 1, 0, 0),
    ]

    def simulate_crash(*args):
        raise SimulatedCrash

    monkeypatch.setattr(Store, "replace_all", simulate_crash)
    with pytest.raises(SimulatedCrash):
        register_consolidation(
            spark, write_tables(tmp_path / "empty"), tmp_path / "out"
        )
    dataset = open_dataset(
        spark,
        published_dir := Store(spark, tmp_path / "out").published(CONSOLIDATED_TABLE),
    )
    remapped_rows = sorted(
        collect_tuples(dataset["appointment"], "appointment_id", "patient_id")
    )
    assert remapped_rows == list(enumerate([3, 3, 3, 3, None, 77]))
    assert dict(collect_tuples(Store(spark, published_dir).read("patient_id_map"))) == {
        3: 3,
        5: 3,
        8: 3,
        9: 9,
    }
