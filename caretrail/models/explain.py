"""Interpretability reports for the trained no-show models.

The logistic reports load the saved model if a ``models`` folder is given, and fit a new one
otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from caretrail.functions.columns import coalesce_zero
from caretrail.models.encoding import COPIES_COLUMN
from caretrail.models.features import (
    LABEL_COLUMN,
    NO_SHOW_FEATURE_SPEC,
    build_feature_rows,
)
from caretrail.models.logistic import LogisticModel
from caretrail.models.saved import get_features_and_model
from caretrail.models.tree import fit_tree
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import create_literal_df, stage

DEFAULT_TOP_FEATURES = 15

# Chart label for each feature. Unlisted features fall back to the feature name.
DISPLAY_NAMES = {
    "age": "Patient Age",
    "lead_time_days": "Lead Time (days)",
    "gender_F": "Gender: Female",
    "gender_M": "Gender: Male",
    "coverage_type_Self-Pay": "Insurance: Self-Pay",
    "coverage_type_Medicaid": "Insurance: Medicaid",
    "coverage_type_ACA": "Insurance: ACA",
    "coverage_type_Private": "Insurance: Private",
    "coverage_type_Medicare": "Insurance: Medicare",
    "education_level_Less than High School": "Edu: < High School",
    "education_level_High School": "Edu: High School",
    "education_level_Some College": "Edu: Some College",
    "education_level_Associate": "Edu: Associate",
    "education_level_Bachelor": "Edu: Bachelor",
    "education_level_Graduate": "Edu: Graduate",
    "facility_type_FQHC": "Facility: FQHC",
    "facility_type_Private Practice": "Facility: Private Practice",
    "facility_type_Community Health Center": "Facility: Community HC",
    "facility_type_Hospital Outpatient": "Facility: Hospital OP",
    "facility_type_Reproductive Health Clinic": "Facility: Repro Health",
    "facility_type_Academic Outpatient": "Facility: Academic",
}


def logistic_model(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Return the class-balanced logistic model's intercept and coefficients, with odds ratios."""
    _, model = get_features_and_model(spark, source, models)
    terms = [(term.name, coefficient) for term, coefficient in model.by_term.items()]
    rows = [*terms, ("intercept", model.intercept)]
    coefficients_df = create_literal_df(
        spark, rows, "feature string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))


def coefficient_table(
    spark: SparkSession, model: LogisticModel, top: int | None = None
) -> DataFrame:
    """Return all labelled coefficients, or the ``top`` ones, ranked by absolute and signed value."""
    terms = [(term.name, coefficient) for term, coefficient in model.by_term.items()]
    top_terms = sorted(terms, key=lambda term: (-abs(term[1]), term[0]))[:top]
    sorted_by_value = sorted((value, name) for name, value in top_terms)
    chart_order = {
        name: position for position, (_, name) in enumerate(sorted_by_value, start=1)
    }
    return create_literal_df(
        spark,
        [
            (
                rank,
                name,
                DISPLAY_NAMES.get(name, name),
                value,
                abs(value),
                chart_order[name],
            )
            for rank, (name, value) in enumerate(top_terms, start=1)
        ],
        "strength_rank int, feature string, display_name string,"
        " coefficient double, abs_coef double, chart_order int",
    )


def coefficients(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> DataFrame:
    """Return all no-show model coefficients with display names, ranked by magnitude."""
    _, model = get_features_and_model(spark, source, models)
    return coefficient_table(spark, model)


def top_coefficients(
    spark: SparkSession,
    source: Source,
    models: Folder | None = None,
    top: int = DEFAULT_TOP_FEATURES,
) -> DataFrame:
    """Return the ``top`` no-show model coefficients by magnitude, with display names."""
    _, model = get_features_and_model(spark, source, models)
    return coefficient_table(spark, model, top)


def tree_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the decision tree and return each leaf's conditions, counts and weighted no-show rate."""
    features_df = stage(build_feature_rows(open_dataset(spark, source)))
    tree = fit_tree(features_df, NO_SHOW_FEATURE_SPEC)
    rules_df = create_literal_df(
        spark,
        tree.rules(),
        "leaf_id int, conditions array<struct<feature:string,comparison:string,operand:string>>,"
        " probability double",
    )
    counts_df = features_df.groupBy(tree.leaf_id().alias("leaf_id")).agg(
        F.sum(COPIES_COLUMN).alias("n_rows"),
        expr(f"sum({COPIES_COLUMN} * {LABEL_COLUMN})").alias("n_no_shows"),
    )
    count_cols = [coalesce_zero(name).alias(name) for name in ("n_rows", "n_no_shows")]
    leaves_df = rules_df.join(counts_df, "leaf_id", "left")
    return leaves_df.select("leaf_id", "conditions", *count_cols, "probability")
