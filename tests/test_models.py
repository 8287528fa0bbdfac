"""Tests comparing the models with brute-force reference fits on the same data."""

import operator
import time

import numpy as np
import pandas as pd
import pytest
from caretrail.models import encoding, mllib, scoring, training
from caretrail.models.encoding import FeatureSpec
from caretrail.models.evaluation import (
    confusion_counts,
    compute_ranking_metrics,
    report_by_class,
)
from caretrail.models.features import stratified_folds
from caretrail.models.folds import assign_folds
from caretrail.models.follow_up_loss import follow_up_loss_model
from caretrail.models.monitoring import model_calibration
from tests.brute_force import reference_roc_auc
from tests.support import query_duckdb, collect_tuples

FEATURES_WITH_BOOKING = """
    SELECT f.*, status, location_id, scheduled_date::VARCHAR AS day
    FROM features f JOIN appointments USING (appointment_id)
"""
COMPARISONS = {"<=": operator.le, ">": operator.gt, "=": operator.eq, "!=": operator.ne}
TOY_INPUTS = FeatureSpec(numeric=("x",), categorical=("kind",), label="y")


def test_training_jobs_accept_empty_tables(spark, empty):
    assert mllib.custom_classifier_training(spark, empty).collect() == []
    assert scoring.appointment_risk_reasons(spark, empty).collect() == []
    assert (
        collect_tuples(training.model_performance_panel(spark, empty), "value")
        == [(None,)] * 4
    )


def test_folds_depend_on_seed_but_not_on_partitioning(spark, tiny_tasks):
    input_df = spark.range(300).selectExpr("id", "0 AS y", "1L AS copies")

    def get_folds(df, seed):
        return np.array(
            collect_tuples(assign_folds(df, "id", "y", seed=seed).orderBy("id"), "fold")
        )

    baseline_folds = get_folds(input_df, 42)
    assert (baseline_folds == get_folds(input_df.repartition(7), 42)).all()
    assert (baseline_folds == get_folds(input_df, 43)).mean() < 0.35
    assert all(
        (baseline_folds[lag:] == baseline_folds[:-lag]).mean() < 0.35 for lag in (1, 5)
    )


def test_auc_gives_half_credit_for_tied_scores(spark, tiny_tasks):
    rows = [(0, 0.1, 1), (0, 0.4, 1), (1, 0.4, 1), (1, 0.8, 1)]
    predictions_df = spark.createDataFrame(
        rows, "y int, probability double, copies long"
    )
    metrics = compute_ranking_metrics(predictions_df, "y").first()
    assert (metrics.auc, metrics.average_precision) == pytest.approx((0.875, 5 / 6))
    assert (
        compute_ranking_metrics(predictions_df.where("y = 1"), "y").first().auc is None
    )


def test_classification_report_matches_hand_computed_values(spark):
    rows = [(0, 0.5, 6), (0, 0.9, 2), (1, 0.2, 1), (1, 0.6, 1)]
    predictions_df = spark.createDataFrame(
        rows, "y int, probability double, copies long"
    )
    report = {
        row[0]: row[1:]
        for row in collect_tuples(
            report_by_class(confusion_counts(predictions_df, "y"))
        )
    }
    assert report["0"] == pytest.approx((8, 6, 2, 6 / 7, 0.75, 0.8, 0.7))
    assert report["1"] == pytest.approx((2, 1, 1, 1 / 3, 0.5, 0.4, 0.7))
    assert report["macro avg"] == pytest.approx((10, 7, 3, 25 / 42, 0.625, 0.6, 0.7))
    assert report["weighted avg"] == pytest.approx((10, 7, 3, 79 / 105, 0.7, 0.72, 0.7))
    all_negative_report_df = report_by_class(
        confusion_counts(predictions_df, "y", threshold=1.0)
    )
    assert all_negative_report_df.where("label = '1'").first()[4:7] == (0, 0, 0)


def test_follow_up_loss_is_calibrated_and_comparable_to_coverage_baseline(
    spark, larger_sample
):
    cases = query_duckdb(
        larger_sample,
        """
        SELECT screening_id, coalesce(coverage_type, '') AS coverage,
            screening_date >= '2023-01-01' AS is_later, if(count(follow_up_id) = 0, 1, 0) AS lost
        FROM screenings JOIN visits USING (appointment_id) LEFT JOIN follow_up USING (screening_id)
        WHERE is_abnormal AND screening_date < '2025-03-01'
        GROUP BY ALL
        """,
    ).to_pandas()
    train = cases[~cases.is_later]
    predictions = follow_up_loss_model(spark, larger_sample).toPandas()
    holdout = cases[cases.is_later].merge(predictions, on=["screening_id", "lost"])
    assert len(holdout) == len(predictions) == cases.is_later.sum()
    assert holdout.loss_probability.mean() == pytest.approx(train.lost.mean(), abs=0.02)
    baseline = holdout.coverage.map(train.groupby("coverage").lost.mean())
    assert (
        reference_roc_auc(holdout.lost, holdout.loss_probability)
        > reference_roc_auc(holdout.lost, baseline) - 0.005
    )
