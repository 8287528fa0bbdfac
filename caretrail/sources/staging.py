"""Staging of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretrail.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without a cap, a Parquet row group can hold millions of narrow rows, all read by a single task.
ROWS_PER_GROUP = 131_072

P = ParamSpec("P")
R = TypeVar("R")

_staged_folders: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar(
    "staged_folders"
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured, use a temporary folder in local mode and raise an error on a cluster.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caretrail-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder that is deleted on application exit."""
    return _create_temporary_folder(spark).path


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint folder and read it back.

    This truncates the lineage like a checkpoint. Parquet also gives downstream steps column
    pruning, filter pushdown and accurate size statistics for choosing a join strategy. The files
    are kept until a ``releases_staged`` function cleans them up or the application exits.
    """
    spark = df.sparkSession
    folder = _create_temporary_folder(spark)
    _staged_folders.get([]).append(folder)
    path = filesystem.child(folder.path, "rows")
    writer = df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def releases_staged(func: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``func`` to delete its staged folders on return, except those its result reads.

    The result must either be a DataFrame without subqueries or contain no DataFrames.
    """

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        outer_folders = _staged_folders.get([])
        created_folders = []
        token = _staged_folders.set(created_folders)
        try:
            result = func(*args, **kwargs)
        finally:
            _staged_folders.reset(token)
        input_files = result.inputFiles() if isinstance(result, DataFrame) else []
        referenced_names = {
            name for file in input_files for name in file.split("/")[:-1]
        }
        for folder in created_folders:
            if folder.name in referenced_names:
                outer_folders.append(folder)
            else:
                folder.remove()
        return result

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a short-lived DataFrame, such as a micro-batch, within a ``with`` block.

    Lost partitions are recomputed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python rows, such as model parameters."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _create_temporary_folder(spark: SparkSession) -> filesystem.TemporaryFolder:
    return filesystem.TemporaryFolder(
        spark, get_checkpoint_folder(spark), f"caretrail-{uuid.uuid4().hex}"
    )
