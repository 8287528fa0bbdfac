"""Features and label for the no-show model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from caretrail.codes import DEFAULT_SEED, UNKNOWN
from caretrail.functions.columns import as_flag, holds
from caretrail.functions.outcomes import is_no_show, is_completed_or_no_show
from caretrail.models.encoding import (
    COPIES_COLUMN,
    Encoding,
    FeatureSpec,
    build_category_index,
    with_one_hot_positions,
)
from caretrail.models.folds import N_FOLDS, assign_folds
from caretrail.operators.ordered import group_and_order
from caretrail.operators.reshape import repeat_rows, union_by_name
from caretrail.plans.appointments import (
    aggregate_measures,
    build_appointment_facts,
    with_attributes,
)
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.staging import releases_staged, stage

KEY_COLUMN = "appointment_id"
LABEL_COLUMN = "no_show"
NO_SHOW_FEATURE_SPEC = FeatureSpec(
    numeric=("age", "lead_time_days"),
    categorical=(
        "gender",
        "ethnicity",
        "education_level",
        "coverage_type",
        "facility_type",
        "specialty",
    ),
    label=LABEL_COLUMN,
)
FEATURE_COLUMNS = (*NO_SHOW_FEATURE_SPEC.numeric, *NO_SHOW_FEATURE_SPEC.categorical)

# Categorical columns offered as options in the risk calculator, keyed by source table.
CALCULATOR_CATEGORY_COLUMNS = {
    "insurance_type": ["coverage_type"],
    "patient": ["ethnicity", "education_level"],
    "clinic_location": ["facility_type"],
    "provider": ["specialty"],
}


def fill_missing_categories(df: DataFrame) -> DataFrame:
    return df.fillna(UNKNOWN, NO_SHOW_FEATURE_SPEC.categorical)


def with_features(dataset: Dataset, appointments_df: DataFrame) -> DataFrame:
    """Add the model's features to any DataFrame that has the appointment columns."""
    return fill_missing_categories(
        with_attributes(dataset, appointments_df, *FEATURE_COLUMNS)
    )


def build_feature_rows(dataset: Dataset, *extra_cols: str) -> DataFrame:
    """Return one row per appointment with its features, label and ``extra_cols``.

    Appointments missing either numeric feature are dropped. ``copies`` is the appointment's row
    count in the master table. Every status except No-Show has label 0; ``attended_cohort`` flags
    completed and no-show appointments.
    """
    columns = (KEY_COLUMN, *FEATURE_COLUMNS, "status", *extra_cols)
    facts_df = build_appointment_facts(dataset, *columns)
    if dataset.master is not None:
        facts_df = aggregate_measures(facts_df, *columns)
    return fill_missing_categories(
        facts_df.dropna(subset=NO_SHOW_FEATURE_SPEC.numeric)
    ).select(
        *columns,
        as_flag(is_no_show()).alias(LABEL_COLUMN),
        holds(is_completed_or_no_show()).alias("attended_cohort"),
        col("appointments").alias(COPIES_COLUMN),
    )


def no_show_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features and label for each master table row with an age and a lead time."""
    features_df = stage(build_feature_rows(open_dataset(spark, source)).drop("status"))
    return repeat_rows(features_df, COPIES_COLUMN, KEY_COLUMN)


def no_show_encoded_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return feature rows with standardised numeric values, one-hot indices and class weights."""
    features_df = stage(build_feature_rows(open_dataset(spark, source)))
    encoding = Encoding.fit(features_df, NO_SHOW_FEATURE_SPEC._replace(categorical=()))
    index_df = build_category_index(features_df, NO_SHOW_FEATURE_SPEC)
    repeated_df = repeat_rows(features_df, COPIES_COLUMN, KEY_COLUMN)
    return with_one_hot_positions(
        repeated_df, NO_SHOW_FEATURE_SPEC.categorical, index_df
    ).select(
        KEY_COLUMN,
        LABEL_COLUMN,
        encoding.standardised("age").alias("age_z"),
        encoding.standardised("lead_time_days").alias("lead_time_z"),
        "hot_positions",
        lit(len(encoding.terms) + index_df.count()).alias("n_positions"),
        encoding.class_weight().alias("class_weight"),
    )


@releases_staged
def stratified_folds(
    spark: SparkSession,
    source: Source,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each feature row to a fold, stratified by label and shuffled reproducibly."""
    labels_df = stage(
        build_feature_rows(open_dataset(spark, source)).select(
            KEY_COLUMN, LABEL_COLUMN, COPIES_COLUMN
        )
    )
    return repeat_rows(
        stage(assign_folds(labels_df, KEY_COLUMN, LABEL_COLUMN, n_folds, seed)),
        COPIES_COLUMN,
        KEY_COLUMN,
    )


def category_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the risk calculator's options for each categorical column, numbered in sort order."""
    dataset = open_dataset(spark, source)
    values_df = union_by_name(
        dataset.raw(table).unpivot([], columns, "feature", "feature_value")
        for table, columns in CALCULATOR_CATEGORY_COLUMNS.items()
    )
    ordered_values = group_and_order(
        values_df.dropna().distinct(), by=["feature"], order=["feature_value"]
    )
    return ordered_values.numbered("sort_order").rows.withColumn(
        "sort_order", expr("int(sort_order)")
    )
