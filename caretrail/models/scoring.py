"""Scoring jobs for the logistic no-show model.

The model is class-balanced, so its probabilities are suitable for ranking but overestimate the
true rate. Only ``expected_no_shows`` needs calibrated probabilities, so it fits an unweighted model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, col, count, lit, negative, struct

from caretrail.codes import DEFAULT_AS_OF
from caretrail.functions.columns import as_flag, alias_columns
from caretrail.functions.outcomes import is_upcoming
from caretrail.functions.risk import risk_tier, tier_color
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.models.evaluation import DECISION_THRESHOLD
from caretrail.models.explain import DEFAULT_TOP_FEATURES, coefficient_table
from caretrail.models.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NO_SHOW_FEATURE_SPEC,
    category_domains,
    build_feature_rows,
    fill_missing_categories,
)
from caretrail.models.logistic import LogisticModel, fit_logistic
from caretrail.models.saved import get_features_and_model, load_or_train_logistic
from caretrail.models.training import build_performance_panel, get_or_create_evaluation
from caretrail.operators.ordered import group_and_order
from caretrail.operators.summaries import histogram
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import releases_staged, stage
from caretrail.sources.store import Store

RISK_BINS = 30
N_TOP_REASONS = 3


def rank_by_risk(features_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Compute ``probability``, ``risk_rank`` and ``risk_decile`` for staged rows, breaking ties by ID."""
    scored_df = model.score(features_df).select(
        KEY_COLUMN, LABEL_COLUMN, negative("probability").alias("descending")
    )
    ordered = group_and_order(
        scored_df, by=[], order=["descending", KEY_COLUMN], is_staged=True
    )
    return ordered.numbered("risk_rank").rows.selectExpr(
        KEY_COLUMN,
        LABEL_COLUMN,
        "-descending AS probability",
        "risk_rank",
        f"int(1 + 10 * (risk_rank - 1) div {max(ordered.n_input_rows, 1)}) AS risk_decile",
    )


@releases_staged
def score_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    models: Folder | None = None,
) -> DataFrame:
    """Write each appointment's no-show risk with its rank and decile, highest risk first.

    Uses the model saved in ``models`` if given, otherwise fits a new one.
    """
    probability = col("probability")
    ranked_df = rank_by_risk(*get_features_and_model(spark, source, models)).select(
        KEY_COLUMN,
        LABEL_COLUMN,
        probability.alias("no_show_probability"),
        (1 - probability).alias("show_up_probability"),
        as_flag(probability > DECISION_THRESHOLD).alias("predicted_no_show"),
        risk_tier(probability).alias("risk_tier"),
        "risk_rank",
        "risk_decile",
    )
    return Store(spark, target).replace("score_appointments", ranked_df)


def appointment_risk_reasons(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Explain each appointment's no-show risk as per-feature contributions to the log odds.

    Effects are centred on the feature's mean over all rows, so ``base_log_odds`` and the effects
    sum to the log odds. ``top_reasons`` lists the features with the largest positive effects. Uses
    the model saved in ``models`` if given, otherwise fits a new one.
    """
    features_df, model = get_features_and_model(spark, source, models)
    contributions = model.contributions()
    mean_exprs = [
        F.sum(expr * col(COPIES_COLUMN)) / F.sum(COPIES_COLUMN)
        for expr in contributions.values()
    ]
    means = [mean or 0.0 for mean in features_df.agg(*mean_exprs).first()]
    effects = {
        f"{name}_effect": contributions[name] - mean
        for name, mean in zip(contributions, means)
    }
    reason_structs = [
        struct((-col(f"{name}_effect")).alias("fall"), lit(name).alias("input"))
        for name in contributions
    ]
    risk_factors = F.filter(
        array_sort(array(reason_structs)), lambda reason: reason["fall"] < 0
    )
    return (
        model.score(features_df)
        .select(
            KEY_COLUMN,
            col("probability").alias("no_show_probability"),
            lit(model.intercept + sum(means)).alias("base_log_odds"),
            *alias_columns(effects),
        )
        .withColumn("top_reasons", F.slice(risk_factors["input"], 1, N_TOP_REASONS))
    )


@releases_staged
def score_risk_requests(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    models: Folder | None = None,
) -> DataFrame:
    """Score every risk calculator request in ``source`` and write the predictions.

    Uses the model saved in ``models``. If none exists, one is first trained on the source's
    appointments and saved there. Requests with a missing age or lead time get null predictions.
    """
    dataset = open_dataset(spark, source)
    model = load_or_train_logistic(Store(spark, models), dataset)
    predictions_df = (
        model.score(fill_missing_categories(dataset.raw("risk_request")))
        .groupBy("request_id")
        .agg(F.max("probability").alias("no_show_probability"))
        .withColumn("show_up_probability", 1 - col("no_show_probability"))
        .withColumn("risk_tier", risk_tier("no_show_probability"))
        .withColumn("tier_color", tier_color("risk_tier"))
    )
    return Store(spark, target).replace("score_risk_requests", predictions_df)


@releases_staged
def predictor_page(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    models: Folder | None = None,
) -> DataFrame:
    """Refresh the risk dashboard from the training run in ``models``, training first if needed.

    Writes both models' metrics, the top coefficients and the calculator's category options, and
    returns the stored histogram of predicted risk by actual status.
    """
    dataset = open_dataset(spark, source)
    model_store = Store(spark, models)
    evaluation_df = get_or_create_evaluation(model_store, dataset)
    features_df, model = get_features_and_model(spark, dataset, model_store.folder)
    scored_df = model.score(features_df.where("status IS NOT NULL"))
    tables = {
        "predictor_figures": evaluation_df,
        "model_performance_panel": build_performance_panel(evaluation_df),
        "top_coefficients": coefficient_table(spark, model, DEFAULT_TOP_FEATURES),
        "category_domains": category_domains(spark, dataset),
        "predictor_page": histogram(
            scored_df, "probability", COPIES_COLUMN, RISK_BINS, by=["status"]
        ),
    }
    return Store(spark, target).replace_all(tables)["predictor_page"]


def expected_no_shows(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast no-shows among upcoming appointments by location and date.

    The model is trained on attended and no-show appointments before ``as_of``, each counted once
    and unweighted, so its probabilities average to the true no-show rate and can be summed.
    """
    features_df = build_feature_rows(
        open_dataset(spark, source), "location_id", "scheduled_date"
    )
    features_df = stage(features_df.withColumn(COPIES_COLUMN, lit(1)))
    train_df = features_df.where(
        col("attended_cohort") & (col("scheduled_date") < as_of)
    )
    return (
        fit_logistic(train_df, NO_SHOW_FEATURE_SPEC, balanced=False)
        .score(features_df.where(is_upcoming(as_of)))
        .groupBy("location_id", "scheduled_date")
        .agg(
            count("*").alias("booked"), F.sum("probability").alias("expected_no_shows")
        )
    )
