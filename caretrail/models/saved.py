"""Save and load trained models. They share one table, so each save replaces the whole set."""

import json

from pyspark.sql import DataFrame, SparkSession

from caretrail.models.features import NO_SHOW_FEATURE_SPEC, build_feature_rows
from caretrail.models.logistic import LogisticModel, fit_logistic
from caretrail.models.tree import TreeModel
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import create_literal_df, stage
from caretrail.sources.store import Store

MODELS_TABLE = "no_show_models"
MODEL_TYPES = {"logistic": LogisticModel, "tree": TreeModel}


def save_models(store: Store, **models: LogisticModel | TreeModel) -> None:
    """Save a ``logistic`` model, a ``tree`` or both, including all state needed for scoring."""
    rows = [(name, json.dumps(model.to_dict())) for name, model in models.items()]
    models_df = create_literal_df(
        store.spark, rows, "model_name string, definition string"
    )
    store.replace(MODELS_TABLE, models_df)


def load_models(store: Store) -> dict[str, LogisticModel | TreeModel]:
    rows = store.read(MODELS_TABLE).collect()
    return {
        name: MODEL_TYPES[name].from_dict(json.loads(definition))
        for name, definition in rows
    }


def load_or_train_logistic(store: Store, dataset: Dataset) -> LogisticModel:
    """Load the store's logistic model, training it on ``dataset`` first if none exists."""
    if not store.table(MODELS_TABLE).exists():
        save_models(
            store,
            logistic=fit_logistic(
                stage(build_feature_rows(dataset)), NO_SHOW_FEATURE_SPEC
            ),
        )
    return load_models(store)["logistic"]


def get_features_and_model(
    spark: SparkSession, source: Source, models: Folder | None = None
) -> tuple[DataFrame, LogisticModel]:
    """Return staged features and a logistic model, loaded from ``models`` if given, else fitted."""
    features_df = stage(build_feature_rows(open_dataset(spark, source)))
    if models is None:
        return features_df, fit_logistic(features_df, NO_SHOW_FEATURE_SPEC)
    return features_df, load_models(Store(spark, models))["logistic"]
