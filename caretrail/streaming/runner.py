"""Helpers for reading a table as a file stream and processing its micro-batches.

The jobs set no watermark because changes must be counted no matter how late they arrive. An
interrupted batch is replayed with the same batch label after a restart. Every write is either
idempotent or skipped if that label is already committed, which gives exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources import filesystem
from caretrail.sources.dataset import MissingTableError, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import Table
from caretrail.sources.store import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, the stream processes all available files and then stops.

    With an ``interval`` such as ``"1 minute"``, it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, source: Folder, table: Table, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream raw rows from ``NAME.parquet``, a single file or a folder that receives new files."""
    name = f"{table.name}.parquet"
    if not filesystem.exists(spark, filesystem.child(source, name)):
        raise MissingTableError(table.name, source)
    reader = spark.readStream.schema(open_dataset(spark, source).raw(table.name).schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Spark requires a plain streaming path to be a directory; a glob can also match a single file.
    return reader.parquet(filesystem.child(source, f"{{{name}}}"))


def run_stream(
    stream_df: DataFrame,
    output_table: StoredTable,
    apply_batch: Callable[[DataFrame, str], None],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Call ``apply_batch(batch_df, batch_label)`` on each micro-batch of new or updated rows.

    Return the contents of ``output_table``. The checkpoint is stored inside that table's folder
    so that the two stay together.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(batch_df, f"batch{batch_id}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option(
            "checkpointLocation", filesystem.child(output_table.folder, "_checkpoint")
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        apply_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema), "empty"
        )
    return output_table.read()
