"""Resumable end-to-end pipeline from source tables to dashboards and risk scores."""

import hashlib
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from caretrail.codes import DEFAULT_AS_OF
from caretrail.loading.warehouse import appointment_master, load_warehouse
from caretrail.models.scoring import score_appointments
from caretrail.plans.appointments import SummarisedDataset
from caretrail.quality.rules import quality_report
from caretrail.reports.kpis import summary_kpis
from caretrail.reports.pages import (
    demographics_page,
    geography_page,
    overview_page,
    providers_page,
    with_shared_totals,
)
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import create_literal_df
from caretrail.sources.store import Store, StoredTable

PROGRESS_COLUMNS = (
    "stage_name string, stage_order int, n_rows long, source string, as_of date"
)


def full_refresh(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load, validate, build the master table, refresh the dashboards and score the appointments.

    All output is written to ``target``, and progress is checkpointed there after each stage. An
    interrupted run with the same source and ``as_of`` resumes at its first incomplete stage; after
    a complete run, the next call starts from scratch. Returns the row count written by each stage.
    """
    store = Store(spark, target)
    output_dir = store.folder
    warehouse = open_dataset(spark, output_dir)

    @cache
    def get_master_dataset() -> Dataset:
        return warehouse.with_master(store.read("appointment_master"))

    @cache
    def get_summarised_dataset() -> SummarisedDataset:
        return with_shared_totals(get_master_dataset())

    def get_dataset_with_kpis() -> SummarisedDataset:
        return replace(get_summarised_dataset(), headline=store.read("summary_kpis"))

    stages = {
        "load_warehouse": lambda: load_warehouse(spark, source, output_dir),
        "quality_report": lambda: quality_report(spark, source, output_dir, as_of),
        "appointment_master": lambda: appointment_master(spark, warehouse, output_dir),
        "summary_kpis": lambda: summary_kpis(
            spark, get_summarised_dataset(), output_dir
        ),
        "overview_page": lambda: overview_page(
            spark, get_dataset_with_kpis(), output_dir
        ),
        "demographics_page": lambda: demographics_page(
            spark, get_summarised_dataset(), output_dir
        ),
        "providers_page": lambda: providers_page(
            spark, get_summarised_dataset(), output_dir
        ),
        "geography_page": lambda: geography_page(
            spark, get_summarised_dataset(), output_dir
        ),
        "score_appointments": lambda: score_appointments(
            spark, get_master_dataset(), output_dir
        ),
    }
    progress = store.table("refresh_progress")
    run_key = (_fingerprint(source), as_of)
    completed = _get_completed_stages(progress, run_key)
    if len(completed) == len(stages):
        completed = []
    if not completed:
        progress.replace(create_literal_df(spark, completed, PROGRESS_COLUMNS))
    for name in list(stages)[len(completed) :]:
        completed.append((name, len(completed) + 1, stages[name]().count(), *run_key))
        progress.replace(create_literal_df(spark, completed, PROGRESS_COLUMNS))
    return (
        progress.read()
        .select("stage_name", "stage_order", "n_rows")
        .orderBy("stage_order")
    )


def _fingerprint(source: Source) -> str:
    """Hash the source to identify it without storing its URL, which may contain a password."""
    return hashlib.sha256(str(source).encode()).hexdigest()


def _get_completed_stages(
    progress: StoredTable, run_key: tuple[str, date]
) -> list[tuple]:
    """Return the completed stages recorded for this source fingerprint and ``as_of`` date."""
    rows = progress.read().collect() if progress.exists() else []
    return [tuple(row) for row in rows if (row.source, row.as_of) == run_key]
