"""Rule-based no-show score: a baseline that needs no training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from caretrail.functions.columns import as_flag
from caretrail.functions.dates import age_in_years
from caretrail.functions.outcomes import is_no_show
from caretrail.functions.risk import risk_tier, compute_risk_points, tier_color
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.models.evaluation import ranking_curve, summarise_curve
from caretrail.plans.appointments import with_attributes
from caretrail.sources.dataset import Source, open_dataset


def rule_risk_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score each appointment on coverage, facility, age and education, and assign a risk tier."""
    return (
        _with_risk_points(spark, source)
        .selectExpr("appointment_id", "points", "points / 100 AS risk_score")
        .withColumn("risk_tier", risk_tier("risk_score"))
        .withColumn("tier_color", tier_color("risk_tier"))
    )


def rule_score_ranking_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rule score's confusion counts, precision and recall at every threshold.

    The overall ROC AUC and average precision are repeated on every row.
    """
    scored_df = _with_risk_points(spark, source).select(
        "points", as_flag(is_no_show()).alias("no_show"), lit(1).alias(COPIES_COLUMN)
    )
    curve_df = ranking_curve(scored_df, "no_show", score="points")
    overall_metrics = summarise_curve(curve_df).select(struct("*")).scalar()
    return curve_df.withColumn("whole", overall_metrics).selectExpr(
        "score AS points",
        "true_positives",
        "false_positives",
        "whole.n_positives - true_positives AS false_negatives",
        "whole.n_rows - whole.n_positives - false_positives AS true_negatives",
        "true_positives / (true_positives + false_positives) AS precision_score",
        "true_positives / greatest(whole.n_positives, 1) AS recall_score",
        "whole.auc AS roc_auc",
        "whole.average_precision",
    )


def _with_risk_points(spark: SparkSession, source: Source) -> DataFrame:
    dataset = open_dataset(spark, source)
    required_cols = (
        "date_of_birth",
        "education_level",
        "coverage_type",
        "facility_type",
    )
    return (
        with_attributes(dataset, dataset["appointment"], *required_cols)
        .withColumn("age_years", age_in_years("date_of_birth", "scheduled_date"))
        .withColumn("points", compute_risk_points("age_years"))
    )
