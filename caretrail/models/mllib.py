"""Train a no-show model with any MLlib classifier, using the standard features and shared folds."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, classification
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, when

from caretrail.codes import DEFAULT_SEED, UNKNOWN
from caretrail.models.encoding import (
    COPIES_COLUMN,
    FOLD_COLUMN,
    WEIGHT_COLUMN,
    Encoding,
    Term,
)
from caretrail.models.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NO_SHOW_FEATURE_SPEC,
    build_feature_rows,
)
from caretrail.models.folds import N_FOLDS, assign_folds, compute_fold_metrics
from caretrail.models.training_set import NO_FOLD, TrainingSet
from caretrail.operators.reshape import repeat_rows, union_by_name
from caretrail.session import run_concurrently
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import releases_staged, stage
from caretrail.sources.store import Store

SAVED_MODEL_NAME = "custom_classifier"

# MLlib caches each fit's rows as objects of a few hundred bytes, which are slow to read back once
# they spill to disk. This caps the total rows cached per core across concurrent fits.
CACHED_ROWS_PER_CORE = 1_500_000


@dataclass(frozen=True)
class PipelineClassifier:
    """A fitted pipeline, including encoding, that scores raw features like the built-in models."""

    pipeline: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability``, which is null if any numeric feature is null.

        If the classifier only outputs a margin, the probability is the sigmoid of that margin.
        """
        scored_df = self.pipeline.transform(df)
        if "probability" in scored_df.columns:
            positive_prob = vector_to_array(col("probability"))[1]
        elif "rawPrediction" in scored_df.columns:
            positive_prob = 1 / (1 + exp(-vector_to_array(col("rawPrediction"))[1]))
        else:
            positive_prob = col("prediction")
        probability = when(col("_is_whole"), positive_prob).alias("probability")
        return scored_df.select(*df.columns, probability)


@releases_staged
def custom_classifier_training(
    spark: SparkSession,
    source: Source,
    models: Folder | None = None,
    classifier: Estimator | str = "RandomForestClassifier",
) -> DataFrame:
    """Cross-validate the given classifier, fit it on all rows and save it to ``models``.

    ``classifier`` is an MLlib estimator, or the class name of one to use with default params.
    Returns every feature row with its fold, its out-of-fold probability and the ROC AUC
    metrics. Use ``load_classifier`` to load the saved model.
    """
    if isinstance(classifier, str):
        classifier = _with_params(
            getattr(classification, classifier)(), seed=DEFAULT_SEED
        )
    features_df = stage(build_feature_rows(open_dataset(spark, source)))
    folds_df = stage(assign_folds(features_df, KEY_COLUMN, LABEL_COLUMN))
    training_set = TrainingSet.folded(
        folds_df, Encoding.fit(folds_df, NO_SHOW_FEATURE_SPEC), N_FOLDS
    )
    fold_models = fit_classifiers(
        training_set, list(training_set.encodings), classifier
    )
    with Store(spark, models).publishing(SAVED_MODEL_NAME) as folder:
        fold_models[NO_FOLD].pipeline.save(folder)

    scored_df = union_by_name(
        fold_models[fold].score(folds_df.where(col(FOLD_COLUMN) == fold))
        for fold in training_set.folds
    )
    scored_df = stage(
        scored_df.select(
            KEY_COLUMN, LABEL_COLUMN, FOLD_COLUMN, "probability", COPIES_COLUMN
        )
    )
    metrics_df = compute_fold_metrics(
        scored_df.withColumn("model_name", lit(SAVED_MODEL_NAME)), LABEL_COLUMN
    )
    return (
        repeat_rows(scored_df, COPIES_COLUMN, KEY_COLUMN)
        .join(broadcast(metrics_df), FOLD_COLUMN)
        .selectExpr(
            KEY_COLUMN,
            LABEL_COLUMN,
            FOLD_COLUMN,
            "probability",
            "auc AS fold_auc",
            "auc_mean",
            "auc_std",
        )
    )


def load_classifier(spark: SparkSession, models: Folder) -> PipelineClassifier:
    """Load the latest model that ``custom_classifier_training`` saved to ``models``."""
    return PipelineClassifier(
        PipelineModel.load(Store(spark, models).published(SAVED_MODEL_NAME))
    )


def fit_classifiers(
    training_set: TrainingSet, folds: Sequence[int], classifier: Estimator
) -> dict[int, PipelineClassifier]:
    """Fit one classifier per held-out fold, balancing classes if it supports sample weights."""

    def fit_fold(fold: int) -> PipelineClassifier:
        train_df = training_set.without(fold)
        encoding = training_set.encodings[fold]
        if not all(encoding.class_sizes):
            only_class = int(encoding.class_sizes[1] > 0)
            statement = f"SELECT *, {only_class}D AS prediction FROM __THIS__"
            constant_stages = [
                _build_preprocessor(encoding),
                SQLTransformer(statement=statement),
            ]
            return PipelineClassifier(PipelineModel(constant_stages))
        if classifier.hasParam("weightCol"):
            train_df = train_df.withColumn(
                WEIGHT_COLUMN, col(COPIES_COLUMN) * encoding.class_weight()
            )
        else:
            train_df = repeat_rows(
                train_df, COPIES_COLUMN, *encoding.means, *encoding.values
            )
        *feature_stages, estimator = build_pipeline(encoding, classifier).getStages()
        encoder = Pipeline(stages=feature_stages).fit(train_df)
        # Tree estimators use the metadata to identify one-hot features.
        metadata = encoder.transform(train_df).schema["features"].metadata
        features_col = _training_features(encoding, training_set.encoding).alias(
            "features", metadata=metadata
        )
        encoded_df = train_df.select("*", features_col)
        return PipelineClassifier(
            PipelineModel([*encoder.stages, estimator.fit(encoded_df)])
        )

    spark = training_set.rows.sparkSession
    fold_models = {}
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrent_fits = max(max_cached_rows // max(training_set.rows.count(), 1), 1)
    for start in range(0, len(folds), max_concurrent_fits):
        fit_tasks = {
            fold: partial(fit_fold, fold)
            for fold in folds[start : start + max_concurrent_fits]
        }
        fold_models |= run_concurrently(spark, fit_tasks)
    return fold_models


def build_pipeline(encoding: Encoding, estimator: Estimator) -> Pipeline:
    """Build a pipeline that assembles the estimator's ``features`` in ``encoding.terms`` order."""
    numeric_cols, categorical_cols = (
        [f"_{column}" for column in columns] for columns in encoding.inputs[:2]
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "block")
    )
    labels = [
        [Term(column, v).name for v in values]
        for column, values in encoding.values.items()
    ]
    column_params = {
        f"{name}Col": name for name in ("features", "probability", "rawPrediction")
    }
    return Pipeline(
        stages=[
            _build_preprocessor(encoding),
            *[
                StringIndexerModel.from_labels(*args, "keep")
                for args in zip(labels, categorical_cols, index_cols)
            ],
            # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=numeric_cols + one_hot_cols, outputCol="features"
            ),
            _with_params(
                estimator,
                labelCol=encoding.label,
                weightCol=WEIGHT_COLUMN,
                **column_params,
            ),
        ]
    )


def _training_features(encoding: Encoding, full_encoding: Encoding) -> Column:
    """Build the ``features`` column for training rows from their ``full_encoding`` one-hot indices.

    An estimator makes several passes over the data, and MLlib's encoders would build a vector per
    categorical feature and row on each pass. An Arrow UDF builds the final vectors in batches.
    """
    term_to_index = {term: index for index, term in enumerate(encoding.terms)}
    index_map = np.array(
        [term_to_index.get(term, -1) for term in full_encoding.terms], np.int32
    )
    n_terms = len(term_to_index)
    n_numeric = len(encoding.means)
    n_categorical = len(encoding.values)

    def build_sparse_vectors(
        hot_positions: pa.Array, *numeric_arrays: pa.Array
    ) -> pa.Array:
        n_rows = len(hot_positions)
        width = n_numeric + n_categorical
        one_hot_indices = index_map[hot_positions.flatten().to_numpy()].reshape(
            n_rows, n_categorical
        )
        indices = np.column_stack(
            [
                np.tile(np.arange(n_numeric, dtype=np.int32), (n_rows, 1)),
                one_hot_indices,
            ]
        )
        values = np.column_stack(
            [*map(np.asarray, numeric_arrays), np.ones(one_hot_indices.shape)]
        )
        offsets = pa.array(np.arange(n_rows + 1) * width, pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, matrix.ravel())
            for matrix in (indices, values)
        ]
        fields = [
            np.zeros(n_rows, np.int8),
            np.full(n_rows, n_terms, np.int32),
            *list_arrays,
        ]
        return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)

    vector_udf = arrow_udf(build_sparse_vectors, VectorUDT())
    return vector_udf("hot_positions", *map(encoding.standardised, encoding.means))


def _build_preprocessor(encoding: Encoding) -> SQLTransformer:
    numeric_exprs = [
        f"coalesce({encoding.standardised_sql(c)}, 0) AS _{c}" for c in encoding.means
    ]
    # MLlib names each indicator after its value and rejects empty names, so prefix the column name.
    categorical_exprs = [
        f"concat('{c}_', coalesce({c}, '{UNKNOWN}')) AS _{c}" for c in encoding.values
    ]
    is_complete = " AND ".join(["true", *(f"{c} IS NOT NULL" for c in encoding.means)])
    select_list = ", ".join(
        [*numeric_exprs, *categorical_exprs, f"{is_complete} AS _is_whole"]
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _with_params(estimator: Estimator, **values) -> Estimator:
    """Return a copy of the estimator with the given params, ignoring unsupported ones."""
    supported_params = filter(estimator.hasParam, values)
    return estimator.copy(
        {estimator.getParam(name): values[name] for name in supported_params}
    )
