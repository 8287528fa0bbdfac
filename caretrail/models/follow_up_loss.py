"""Predict loss to follow-up after an abnormal screening result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from caretrail.codes import DEFAULT_AS_OF, UNKNOWN
from caretrail.functions.dates import age_group, rounded_age
from caretrail.models.encoding import COPIES_COLUMN, FeatureSpec
from caretrail.models.logistic import fit_logistic
from caretrail.plans.appointments import with_attributes
from caretrail.plans.screenings import get_abnormal_cases, with_appointment
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.staging import stage

# All features are known on the screening date. Age is binned to tolerate nulls and outliers.
FOLLOW_UP_LOSS_FEATURE_SPEC = FeatureSpec(
    numeric=(),
    categorical=(
        "age_group",
        "gender",
        "ethnicity",
        "education_level",
        "coverage_type",
        "facility_type",
        "screening_modality",
    ),
    label="lost",
)
SCORING_START_DATE = date(2023, 1, 1)

# More recent results are excluded because their follow-up may still be pending.
LABEL_MATURITY_MONTHS = 3

# Shrinks the coefficient of a category value with about 100 cases to half its unpenalised size.
L2_PENALTY = 20.0


def follow_up_loss_model(
    spark: SparkSession,
    source: Source,
    since: date = SCORING_START_DATE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score each abnormal screening's risk of loss to follow-up, to prioritise navigator outreach.

    A logistic model is trained on the cases before ``since`` and scores the rest. Their actual
    outcome is returned as ``lost`` for evaluation and does not affect their scores.
    """
    dataset = open_dataset(spark, source)
    screening_date = col("screening_date")
    followed_up_df = (
        dataset.raw("follow_up")
        .select("screening_id")
        .distinct()
        .withColumn("lost", lit(0))
    )
    cases_df = (
        get_abnormal_cases(dataset)
        .where(screening_date < add_months(lit(as_of), -LABEL_MATURITY_MONTHS))
        .join(followed_up_df, "screening_id", "left")
    )
    join_keys = ("patient_id", "insurance_plan_id", "location_id", "screening_type_id")
    cases_df = with_attributes(
        dataset,
        with_appointment(dataset, cases_df, *join_keys),
        "date_of_birth",
        *FOLLOW_UP_LOSS_FEATURE_SPEC.categorical[1:]
    )
    features_df = stage(
        cases_df.withColumn("age", rounded_age("date_of_birth", screening_date))
        .withColumns({"age_group": age_group("age"), COPIES_COLUMN: lit(1)})
        .select(
            "screening_id",
            screening_date,
            "lost",
            COPIES_COLUMN,
            *FOLLOW_UP_LOSS_FEATURE_SPEC.categorical
        )
        .fillna(
            {
                "lost": 1,
                **dict.fromkeys(FOLLOW_UP_LOSS_FEATURE_SPEC.categorical, UNKNOWN),
            }
        )
    )
    model = fit_logistic(
        features_df.where(screening_date < since),
        FOLLOW_UP_LOSS_FEATURE_SPEC,
        balanced=False,
        penalty=L2_PENALTY,
    )
    scored_df = model.score(features_df.where(screening_date >= since))
    return scored_df.selectExpr(
        "screening_id", "lost", "probability AS loss_probability"
    )
