"""Train, evaluate and save both no-show models, and report their metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from caretrail.functions.columns import coalesce_zero
from caretrail.models.evaluation import confusion_counts, report_by_class
from caretrail.models.explain import coefficient_table
from caretrail.models.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NO_SHOW_FEATURE_SPEC,
    build_feature_rows,
)
from caretrail.models.folds import (
    FoldModels,
    cross_validate,
    fit_models,
    build_cv_training_set,
)
from caretrail.models.logistic import fit_logistics
from caretrail.models.saved import MODELS_TABLE, save_models
from caretrail.models.training_set import NO_FOLD, TrainingSet
from caretrail.models.tree import fit_trees
from caretrail.session import run_concurrently
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import releases_staged, stage
from caretrail.sources.store import Store

EVALUATION_TABLE = "evaluation"
MODEL_TRAINERS = {"logistic": fit_logistics, "tree": fit_trees}

# Maps each evaluation column to its (model name, metric).
SUMMARY_METRICS = {
    "lr_cv_auc_mean": ("logistic", "auc_mean"),
    "lr_cv_auc_std": ("logistic", "auc_std"),
    "lr_auc": ("logistic", "auc"),
    "lr_ap": ("logistic", "average_precision"),
    "dt_cv_auc_mean": ("tree", "auc_mean"),
    "dt_cv_auc_std": ("tree", "auc_std"),
    "dt_auc": ("tree", "auc"),
}

# Maps each risk dashboard label to its (value column, standard deviation column).
PANEL_METRICS = {
    "LR CV-AUC (5-fold)": ("lr_cv_auc_mean", "lr_cv_auc_std"),
    "LR Train AUC": ("lr_auc", "NULL"),
    "LR Avg Precision": ("lr_ap", "NULL"),
    "DT CV-AUC (5-fold)": ("dt_cv_auc_mean", "dt_cv_auc_std"),
}


@releases_staged
def no_show_model_training(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Train and cross-validate the logistic and tree models, and save them to ``models``.

    Also writes the labelled coefficients, the confusion matrix and the classification report.
    Returns one row of evaluation metrics. Both models are saved last in a single write, so an
    interrupted run leaves the previous models in place.
    """
    store = Store(spark, models)
    features_df = stage(build_feature_rows(open_dataset(spark, source)))
    training_set = build_cv_training_set(features_df, KEY_COLUMN, NO_SHOW_FEATURE_SPEC)
    fold_models = fit_models(training_set, MODEL_TRAINERS, list(training_set.encodings))
    final_models = {name: by_fold[NO_FOLD] for name, by_fold in fold_models.items()}

    def write_classification_metrics() -> DataFrame:
        confusion_df = confusion_counts(
            final_models["logistic"].score(training_set.rows), LABEL_COLUMN
        )
        report_df = report_by_class(store.replace("confusion_matrix", confusion_df))
        return store.replace("classification_report", report_df)

    coefficients_df = coefficient_table(spark, final_models["logistic"])
    write_tasks = {
        "figures": lambda: store.replace(
            EVALUATION_TABLE, _evaluate_models(training_set, fold_models)
        ),
        "coefficients": partial(store.replace, "coefficients", coefficients_df),
        "classes": write_classification_metrics,
    }
    results = run_concurrently(spark, write_tasks)
    save_models(store, **final_models)
    return results["figures"]


def model_performance_panel(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    models: Folder | None = None,
) -> DataFrame:
    """Write the risk dashboard's four model metrics from the evaluation saved in ``models``.

    Trains the models first only if there is no saved training run.
    """
    panel_df = build_performance_panel(
        get_or_create_evaluation(Store(spark, models), source)
    )
    return Store(spark, target).replace("model_performance_panel", panel_df)


def get_or_create_evaluation(store: Store, source: Source) -> DataFrame:
    """Return the metrics of the store's latest training run, training first if none exists."""
    if not all(store.table(name).exists() for name in (EVALUATION_TABLE, MODELS_TABLE)):
        return no_show_model_training(store.spark, source, store.folder)
    return store.read(EVALUATION_TABLE)


def build_performance_panel(evaluation_df: DataFrame) -> DataFrame:
    """Unpivot an evaluation row into four labelled metrics with values and display text."""
    stack_args = ", ".join(
        f"{position}, '{label}', {value_col}, double({std_col})"
        for position, (label, (value_col, std_col)) in enumerate(
            PANEL_METRICS.items(), start=1
        )
    )
    value_text, std_text = (
        col(name).cast("decimal(4,3)").cast("string") for name in ("value", "spread")
    )
    return evaluation_df.selectExpr(
        f"stack({len(PANEL_METRICS)}, {stack_args}) AS (panel_order, label, value, spread)"
    ).withColumn(
        "display_text", coalesce(concat(value_text, lit(" ± "), std_text), value_text)
    )


def _evaluate_models(
    training_set: TrainingSet, fold_models: dict[str, FoldModels]
) -> DataFrame:
    metric_exprs = [
        expr(f"max({metric}) FILTER (WHERE model_name = '{model_name}')").alias(column)
        for column, (model_name, metric) in SUMMARY_METRICS.items()
    ]
    final_metrics_df = cross_validate(training_set, fold_models).where(
        f"fold = {NO_FOLD}"
    )
    return final_metrics_df.agg(
        coalesce_zero(F.max("n_rows")).alias("n_rows"),
        coalesce_zero(F.max("n_positives")).alias("n_no_shows"),
        *metric_exprs,
    )
