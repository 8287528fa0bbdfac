"""Validate the no-show models across folds, over time and by subgroup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, quarter, year

from caretrail.codes import DEFAULT_AS_OF
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.models.evaluation import (
    confusion_counts,
    compute_ranking_metrics,
    report_by_class,
)
from caretrail.models.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NO_SHOW_FEATURE_SPEC,
    build_feature_rows,
)
from caretrail.models.folds import cross_validate, fit_models, build_cv_training_set
from caretrail.models.logistic import fit_logistic
from caretrail.models.saved import get_features_and_model
from caretrail.models.training import MODEL_TRAINERS
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import releases_staged, stage

TEST_START_DATE = date(2024, 1, 1)
AUDITED_GROUPS = ("gender", "ethnicity", "education_level", "coverage_type")


def roc_auc(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Compute the logistic model's exact ROC AUC and average precision on the source's features."""
    features_df, model = get_features_and_model(spark, source, models)
    metrics_df = compute_ranking_metrics(model.score(features_df), LABEL_COLUMN)
    return metrics_df.selectExpr(
        "n_rows", "n_positives AS n_no_shows", "auc", "average_precision"
    )


def confusion_matrix(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Count feature rows by actual class and the logistic model's predicted class."""
    features_df, model = get_features_and_model(spark, source, models)
    return confusion_counts(model.score(features_df), LABEL_COLUMN)


def classification_report(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Report the logistic model's precision, recall, F1 and accuracy, per class and averaged."""
    return report_by_class(confusion_matrix(spark, source, models))


@releases_staged
def attended_cohort_cross_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-validate both models on attended and no-show appointments, with metrics per fold.

    Cancelled and pending appointments are excluded because they have no attendance outcome.
    """
    features_df = stage(
        build_feature_rows(open_dataset(spark, source)).where("attended_cohort")
    )
    training_set = build_cv_training_set(features_df, KEY_COLUMN, NO_SHOW_FEATURE_SPEC)
    return cross_validate(
        training_set, fit_models(training_set, MODEL_TRAINERS, training_set.folds)
    ).selectExpr(
        "model_name",
        "fold",
        "n_rows AS test_rows",
        "n_positives AS test_no_shows",
        "auc",
        "auc_mean",
        "auc_std",
    )


def temporal_validation(
    spark: SparkSession,
    source: Source,
    since: date = TEST_START_DATE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on appointments before ``since`` and evaluate on each quarter from then to ``as_of``.

    This mirrors production use and shows whether performance degrades over time.
    """
    features_df = stage(
        build_feature_rows(open_dataset(spark, source), "scheduled_date")
    )
    scheduled_date = col("scheduled_date")
    model = fit_logistic(
        features_df.where(scheduled_date < since), NO_SHOW_FEATURE_SPEC
    )
    test_df = model.score(
        features_df.where((scheduled_date >= since) & (scheduled_date < as_of))
    )
    test_df = test_df.withColumn(
        "test_quarter", concat(year(scheduled_date), lit("-Q"), quarter(scheduled_date))
    )
    return compute_ranking_metrics(test_df, LABEL_COLUMN, ["test_quarter"]).select(
        "test_quarter",
        "n_rows",
        col("n_positives").alias("n_no_shows"),
        lit(sum(model.encoding.class_sizes)).cast("long").alias("train_rows"),
        col("mean_score").alias("mean_probability"),
        "auc",
    )


def model_subgroup_audit(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Compute the logistic model's AUC, TPR and FPR for each demographic and coverage subgroup."""
    features_df, model = get_features_and_model(spark, source, models)
    group_cols = ["group_column", "group_value"]
    scored_df = model.score(features_df).unpivot(
        [LABEL_COLUMN, COPIES_COLUMN, "probability"], list(AUDITED_GROUPS), *group_cols
    )
    return compute_ranking_metrics(scored_df, LABEL_COLUMN, group_cols).selectExpr(
        *group_cols,
        "n_rows",
        "n_positives AS n_no_shows",
        "mean_score AS mean_probability",
        "auc",
        "true_positive_rate",
        "false_positive_rate",
    )
