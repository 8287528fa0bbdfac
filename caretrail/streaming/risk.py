"""Streaming no-show risk scoring for new bookings."""

from pyspark.sql import DataFrame, SparkSession

from caretrail.functions.risk import risk_tier
from caretrail.models.features import with_features
from caretrail.models.saved import (
    MODELS_TABLE,
    load_models,
    save_models,
    load_or_train_logistic,
)
from caretrail.operators.increments import BatchKeys, filter_new_rows
from caretrail.plans.changes import is_insert
from caretrail.sources.dataset import open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import APPOINTMENT_FEED, PATIENT, PROVIDER
from caretrail.sources.store import Store
from caretrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

GROWING_TABLES = (PATIENT, PROVIDER)


def stream_booking_risk(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    models: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each new booking once with the logistic model and append it to the scores table.

    On the first run, the model is copied from ``models`` if given, or trained otherwise, and saved
    to ``target``. Restarts reuse that copy, so all scores in the table are comparable. Bookings
    with a missing age or lead time get a null score and risk tier.
    """
    store = Store(spark, target)
    if models is not None and not store.table(MODELS_TABLE).exists():
        save_models(store, **load_models(Store(spark, models)))
    model = load_or_train_logistic(store, open_dataset(spark, source))
    scores_table = store.owned("booking_risk")

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Reload on every batch so that a long-running stream picks up new registrations.
        dataset = open_dataset(spark, source)
        batch_dimensions = {
            t.name: BatchKeys(batch_df, t.key).lookup(dataset.raw(t.name))
            for t in GROWING_TABLES
        }
        new_bookings = filter_new_rows(scores_table, batch_df, "change_id")
        scored_df = model.score(
            with_features(dataset.with_tables(**batch_dimensions), new_bookings)
        )
        output_df = scored_df.select(
            "change_id",
            "appointment_id",
            scored_df["probability"].alias("no_show_probability"),
            risk_tier("probability").alias("risk_tier"),
        )
        scores_table.append(output_df, batch_label)

    changes = APPOINTMENT_FEED.parse_dates(
        read_stream(spark, source, APPOINTMENT_FEED, pace)
    )
    return run_stream(changes.where(is_insert()), scores_table, apply_batch, pace)
