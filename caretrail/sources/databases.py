"""Parallel reads from relational databases, partitioned by key range."""

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import ID, INT, PRODUCTION_NAMES, TABLES

SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")
ROWS_PER_FETCH = 10_000
MIN_ROWS_PER_TASK = 100_000
DEFAULT_CONNECTIONS = 16


def read_sqlite(spark: SparkSession, path: Folder, name: str) -> DataFrame:
    """Read a SQLite table with all columns as strings.

    The file must be accessible at the same path on every executor. Each task opens it read-only
    and streams its own rowid range.
    """
    if not Path(path).is_file():
        raise FileNotFoundError(f"No SQLite file at {path}")
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    db_table = PRODUCTION_NAMES.get(name, name)
    with closing(sqlite3.connect(uri, uri=True)) as driver_conn:
        columns = [
            row[1] for row in driver_conn.execute(f"PRAGMA table_info({db_table})")
        ]
        if not columns:
            raise FileNotFoundError(f"Table {db_table} is missing from {path}")
        min_id, max_id = (
            driver_conn.execute(f"SELECT {agg_func}(rowid) FROM {db_table}").fetchone()[
                0
            ]
            or 0
            for agg_func in ("min", "max")
        )

    # SQLite types are per value, not per column, so read everything as text and cast in Spark.
    int_columns = {
        column for column, dtype in TABLES[name].columns.items() if dtype in (ID, INT)
    }
    column_exprs = [
        f'CAST("{c}" AS INTEGER)' if c in int_columns else f'"{c}"' for c in columns
    ]
    select_list = ", ".join(f"CAST({expr} AS TEXT)" for expr in column_exprs)
    query = f"SELECT {select_list} FROM {db_table} WHERE rowid BETWEEN ? AND ?"
    stride = max(
        MIN_ROWS_PER_TASK,
        (max_id - min_id) // spark.sparkContext.defaultParallelism + 1,
    )

    def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_starts = [start for batch in batches for start in batch["id"].to_pylist()]
        with closing(sqlite3.connect(uri, uri=True)) as task_conn:
            for start in range_starts:
                cursor = task_conn.execute(
                    query, (start, min(start + stride - 1, max_id))
                )
                while rows := cursor.fetchmany(ROWS_PER_FETCH):
                    arrays = [pa.array(column, pa.string()) for column in zip(*rows)]
                    yield pa.record_batch(arrays, names=columns)

    ranges = spark.range(min_id, max_id + 1, stride, (max_id - min_id) // stride + 1)
    string_schema = StructType(
        [StructField(column, StringType()) for column in columns]
    )
    return ranges.mapInArrow(fetch_ranges, string_schema)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` primary key ranges."""
    key = TABLES[name].key
    db_table = PRODUCTION_NAMES.get(name, name)
    properties = {"fetchsize": str(ROWS_PER_FETCH), **(properties or {})}
    bounds_query = (
        f"(SELECT MIN({key}) AS first_id, MAX({key}) AS last_id FROM {db_table}) bounds"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    return spark.read.jdbc(
        url,
        db_table,
        column=key,
        lowerBound=min_id or 0,
        upperBound=(max_id or 0) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
