"""Stratified k-fold assignment and model-agnostic cross-validation."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop, when, xxhash64

from caretrail.codes import DEFAULT_SEED
from caretrail.models.encoding import COPIES_COLUMN, FOLD_COLUMN, Encoding, FeatureSpec
from caretrail.models.evaluation import compute_ranking_metrics
from caretrail.models.training_set import NO_FOLD, TrainingSet
from caretrail.operators.ordered import group_and_order
from caretrail.operators.reshape import union_by_name
from caretrail.session import run_concurrently

N_FOLDS = 5


class Model(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of the positive class."""


# Fitted models of one type, keyed by held-out fold.
FoldModels = Mapping[int, Model]
FitFunction = Callable[[TrainingSet, Sequence[int]], FoldModels]


def assign_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign staged rows to stratified folds.

    Each class is ordered by a seeded hash of the unique ``key_col`` and assigned round-robin, so
    its fold sizes differ by at most one. Each copy of a row is assigned separately: the output has
    one row per input row and assigned fold, with ``copies`` set to the count in that fold.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), key_col))
    ordered_rows = group_and_order(
        hashed_df, [label_col], ["_draw", key_col], is_staged=True
    )
    return (
        ordered_rows.running_sum(_dealt=col(COPIES_COLUMN))
        .rows.withColumn(
            "_turn", expr(f"explode(sequence(1, least({COPIES_COLUMN}, {n_folds})))")
        )
        .withColumn(FOLD_COLUMN, expr(f"int((_dealt - _turn) % {n_folds})"))
        .withColumn(COPIES_COLUMN, expr(f"({COPIES_COLUMN} - _turn) div {n_folds} + 1"))
        .drop("_draw", "_dealt", "_turn")
    )


def build_cv_training_set(
    df: DataFrame, key_col: str, feature_spec: FeatureSpec
) -> TrainingSet:
    """Build a training set from staged rows, with fold assignments shared by all models."""
    encoding = Encoding.fit(df, feature_spec)
    return TrainingSet.folded(
        assign_folds(df, key_col, feature_spec.label), encoding, N_FOLDS
    )


def fit_models(
    training_set: TrainingSet, fit_fns: Mapping[str, FitFunction], folds: Sequence[int]
) -> dict[str, FoldModels]:
    """Fit several model types concurrently, each once per held-out fold in ``folds``."""
    tasks = {
        name: partial(fit_fn, training_set, folds) for name, fit_fn in fit_fns.items()
    }
    return run_concurrently(training_set.rows.sparkSession, tasks)


def cross_validate(
    training_set: TrainingSet, models: Mapping[str, FoldModels]
) -> DataFrame:
    """Run ``compute_fold_metrics`` on each model's test rows, sharing one scan across model types."""
    label_col = training_set.encoding.label

    def score_fold(fold: int) -> DataFrame:
        test_df = training_set.test_rows(fold).withColumn(FOLD_COLUMN, lit(fold))
        score_cols = []
        for i, (name, fold_models) in enumerate(models.items()):
            if fold in fold_models:
                test_df = (
                    fold_models[fold]
                    .score(test_df)
                    .withColumnRenamed("probability", f"_score{i}")
                )
                score_cols.append(col(f"_score{i}").alias(name))
        return test_df.unpivot(
            [FOLD_COLUMN, label_col, COPIES_COLUMN],
            score_cols,
            "model_name",
            "probability",
        )

    return compute_fold_metrics(
        union_by_name(map(score_fold, sorted(set().union(*models.values())))), label_col
    )


def compute_fold_metrics(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Run ``compute_ranking_metrics`` on scored rows, grouped by ``model_name`` and ``fold``.

    ``auc_mean`` and ``auc_std`` summarise the AUC across the held-out folds of each model name.
    """
    held_out_auc = when(col(FOLD_COLUMN) != NO_FOLD, col("auc"))
    model_window = Window.partitionBy("model_name")
    return (
        compute_ranking_metrics(scored_df, label_col, ["model_name", FOLD_COLUMN])
        .withColumn("auc_mean", avg(held_out_auc).over(model_window))
        .withColumn("auc_std", stddev_pop(held_out_auc).over(model_window))
    )
