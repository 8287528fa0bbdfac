"""Monitor the no-show model for calibration and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, log, when

from caretrail.functions.columns import first_match, coalesce_zero
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.models.features import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    build_feature_rows,
    fill_missing_categories,
)
from caretrail.models.saved import get_features_and_model
from caretrail.models.scoring import rank_by_risk
from caretrail.operators.reshape import union_by_name
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import stage

# Bin widths for comparing numeric features: age by decade and lead time by week.
BAND_WIDTHS = {"age": 10, "lead_time_days": 7}

# Conventional population stability index (PSI) thresholds, as the lower bound of each level.
DRIFT_LEVELS = {"major": 0.25, "moderate": 0.10, "none": 0.0}

# Smoothing pseudo-counts added to the requests per distinct value, distributed like the training data.
PRIOR_REQUESTS_PER_VALUE = 5


def model_calibration(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Compare predicted and observed no-show rates by risk decile, highest risk first.

    ``mean_probability`` is the class-balanced model's output, which overestimates the rate.
    ``mean_adjusted`` corrects for the class weights and should be close to ``no_show_rate``.
    """
    features_df, model = get_features_and_model(spark, source, models)
    n_negatives, n_positives = (max(size, 1) for size in model.encoding.class_sizes)
    weighted_prob = col("probability") * n_positives
    adjusted_prob = weighted_prob / (
        weighted_prob + (1 - col("probability")) * n_negatives
    )
    return (
        rank_by_risk(features_df, model)
        .groupBy("risk_decile")
        .agg(
            count("*").alias("appointments"),
            avg("probability").alias("mean_probability"),
            avg(adjusted_prob).alias("mean_adjusted"),
            avg(LABEL_COLUMN).alias("no_show_rate"),
        )
        .orderBy("risk_decile")
    )


def request_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure per-feature drift between the risk requests and the training data.

    Uses the population stability index (PSI). The request distribution is smoothed towards the
    training distribution, so a small sample cannot show much drift, and values unseen in training
    get a pseudo-count of 0.5. The PSI is null if there are no requests or no training rows.
    """
    dataset = open_dataset(spark, source)
    requests_df = (
        dataset.raw("risk_request").dropna(subset=list(BAND_WIDTHS)).distinct()
    )
    input_dfs = [
        build_feature_rows(dataset).withColumnRenamed(COPIES_COLUMN, "trained"),
        fill_missing_categories(requests_df).withColumn("requested", lit(1)),
    ]
    bin_exprs = {
        c: expr(f"string(floor({c} / {width}))") for c, width in BAND_WIDTHS.items()
    }
    drift_conditions = {
        level: col("stability_index") >= threshold
        for level, threshold in DRIFT_LEVELS.items()
    }
    counts_df = stage(
        union_by_name(input_dfs)
        .withColumns(bin_exprs)
        .unpivot(["trained", "requested"], list(FEATURE_COLUMNS), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            coalesce_zero(F.sum("trained")).alias("trained"),
            count("requested").alias("requested"),
        )
    )
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("trained").alias("n_trained"),
        F.sum("requested").alias("n_requests"),
        count("*").alias("n_values"),
    )
    expected = expr("(trained + 0.5D) / (n_trained + 0.5D * n_values)")
    prior_count = col("n_values") * PRIOR_REQUESTS_PER_VALUE
    actual = (col("requested") + prior_count * expected) / (
        col("n_requests") + prior_count
    )
    has_data = expr("n_requests > 0 AND n_trained > 0")
    psi = F.sum(when(has_data, (actual - expected) * log(actual / expected)))
    return (
        counts_df.join(broadcast(feature_totals_df), "feature")
        .groupBy("feature", "n_requests")
        .agg(
            expr("sum(if(trained = 0, requested, 0))").alias("unseen_requests"),
            psi.alias("stability_index"),
        )
        .withColumn("drift", first_match(drift_conditions))
    )
