"""The training set shared by all models and folds in a job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caretrail.models.encoding import (
    COPIES_COLUMN,
    FOLD_COLUMN,
    Encoding,
    FeatureSpec,
    with_one_hot_positions,
)
from caretrail.sources.staging import stage

# Sentinel fold ID for the model fitted on all rows, with no fold held out.
NO_FOLD = -1


@dataclass(frozen=True)
class TrainingSet:
    """Staged ``rows`` of features, label and fold, with duplicates aggregated into a copy count.

    ``hot_positions`` holds each row's one-hot indices in the encoding fitted on all rows.
    ``encodings`` maps each held-out fold to the encoding fitted without it.
    """

    rows: DataFrame
    encodings: dict[int, Encoding]

    @classmethod
    def of(cls, df: DataFrame, feature_spec: FeatureSpec) -> "TrainingSet":
        """Build a training set for a single fit on all rows of a staged DataFrame."""
        encoding = Encoding.fit(df, feature_spec)
        return cls(
            _encode_features(df.withColumn(FOLD_COLUMN, lit(0)), encoding),
            {NO_FOLD: encoding},
        )

    @classmethod
    def folded(cls, df: DataFrame, encoding: Encoding, n_folds: int) -> "TrainingSet":
        """Build a training set from rows with assigned folds and the encoding fitted on all rows."""
        encoded_df = _encode_features(df, encoding)
        fold_encodings = Encoding.fit_without_each_fold(
            encoded_df, encoding.inputs, n_folds
        )
        return cls(encoded_df, {NO_FOLD: encoding, **dict(enumerate(fold_encodings))})

    @property
    def encoding(self) -> Encoding:
        return self.encodings[NO_FOLD]

    @property
    def folds(self) -> list[int]:
        return [fold for fold in self.encodings if fold != NO_FOLD]

    def without(self, fold: int) -> DataFrame:
        return self.rows.where(col(FOLD_COLUMN) != fold)

    def test_rows(self, fold: int) -> DataFrame:
        """Return the evaluation rows: the held-out fold, or all rows for ``NO_FOLD``."""
        return (
            self.rows if fold == NO_FOLD else self.rows.where(col(FOLD_COLUMN) == fold)
        )


def _encode_features(df: DataFrame, encoding: Encoding) -> DataFrame:
    numeric_cols, categorical_cols, label_col = encoding.inputs
    aggregated_df = df.groupBy(
        FOLD_COLUMN, label_col, *numeric_cols, *categorical_cols
    ).agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
    return stage(
        with_one_hot_positions(
            aggregated_df, categorical_cols, encoding.numbering(df.sparkSession)
        )
    )
