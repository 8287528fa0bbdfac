"""Document schema conventions and helpers shared by the text operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Other
columns are never read, so their names cannot collide: reports omit them and filters pass them
through. Rows are keyed by id and ``version``, a checksum of the text. Exact duplicates are
therefore kept or dropped together, while different texts with the same id are handled separately.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from caretrail.operators.joins import broadcast_if_small
from caretrail.sources import filesystem
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import stage

Batches = Iterator[pa.RecordBatch]
DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]


def read_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.child(source, f"{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def encode_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``version``, the UTF-8 encoded ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_bytes()).alias("version"),
        text_bytes().alias("text"),
        *extra_columns,
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on id and version, preserving all columns."""
    join_key = struct(*DOCUMENT_KEY_COLUMNS).alias("identity")
    rejected = broadcast_if_small(
        stage(rejected.select(*DOCUMENT_KEY_COLUMNS).distinct())
    )
    keyed_docs = encode_documents(docs, struct("*").alias("row")).select(
        join_key, "row"
    )
    return keyed_docs.join(rejected.select(join_key), "identity", "left_anti").select(
        "row.*"
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_column(
    func: Callable[..., pa.Array], return_type: pa.DataType, *inputs: Column
) -> Column:
    """Apply ``func`` to the input columns as a vectorised Arrow UDF."""
    add_library_to_worker_path(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply, from_arrow_type(return_type))(*inputs)


def build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from lists or arrays, filling omitted columns with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [columns.get(name, nulls) for name in schema.names], schema=schema
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Extend ``PYTHONPATH`` so local Python workers can import the library from a source checkout.

    Remote workers need the library installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
