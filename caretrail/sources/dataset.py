"""Access to the programme's tables by name, from any supported source."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from caretrail.operators.joins import broadcast_if_small
from caretrail.sources import filesystem
from caretrail.sources.databases import SQLITE_SUFFIXES, read_jdbc, read_sqlite
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import (
    CORE_TABLES,
    LOOKUP_TABLES,
    PRODUCTION_NAMES,
    TABLES,
    Table,
)
from caretrail.sources.store import Store


class MissingTableError(FileNotFoundError):
    """Raised when a requested table is missing from the source."""

    def __init__(self, name: str, location: object):
        super().__init__(
            f"Table {name} is missing from {location}. Load or generate the data first."
        )


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables. Each table is resolved only when requested.

    ``data["appointment"]`` parses the date column; ``data.raw("appointment")`` leaves it as is.
    ``master`` is an optional materialized wide appointment table that lets jobs skip joins.
    """

    raw: Callable[[str], DataFrame]
    master: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return TABLES[name].parse_dates(self.raw(name))

    def dimension(self, name: str, *columns: str) -> DataFrame:
        """Select a table's primary key and ``columns`` for use as the right side of a join.

        Lookup tables are broadcast if they pass a size check. For tables that grow with the
        programme, Spark chooses the join strategy from runtime statistics.
        """
        table = TABLES[name]
        df = self[name] if table.date_column in columns else self.raw(name)
        if table in LOOKUP_TABLES:
            df = broadcast_if_small(df)
        return df.select(table.key, *columns)

    def with_master(self, master: DataFrame) -> "Dataset":
        return replace(self, master=master)

    def with_tables(self, **tables: DataFrame) -> "Dataset":
        """Return a new dataset with the given tables overridden."""
        return Dataset(lambda name: tables[name] if name in tables else self.raw(name))

    def expose_to_sql(self) -> None:
        """Register the nine typed tables as temporary views under their own names."""
        for table in CORE_TABLES:
            self[table.name].createOrReplaceTempView(table.name)


Source = Folder | Mapping[str, DataFrame] | Dataset


def open_dataset(
    spark: SparkSession, source: Source, *, conform: bool = False
) -> Dataset:
    """Open ``source`` as a ``Dataset``.

    The source can be a folder of ``NAME.parquet`` tables, a folder written by ``load_warehouse``,
    a SQLite file, a JDBC URL, a mapping of table names to Spark or pandas DataFrames, or an
    existing ``Dataset``.

    By default, missing columns are not filled in: a Parquet table missing a required column is
    rejected, and any other missing column fails the job that reads it. With ``conform``, every
    table is cast to its declared schema and missing columns are filled with defaults.
    """
    if isinstance(source, Dataset) and not conform:
        return source

    def read_table(name: str) -> DataFrame:
        table = TABLES[name]
        if conform:
            return table.conform(read_raw_table(spark, source, name))
        if isinstance(source, Mapping):
            return read_raw_table(spark, source, name)
        if _get_database_reader(source):
            df = read_raw_table(spark, source, name)
            return table.conform(df).drop(*table.columns.keys() - set(df.columns))
        path = _find_parquet_path(spark, source, name)
        return (
            _read_with_declared_schema(spark, path, table)
            if path
            else _read_stored_table(spark, source, name)
        )

    return Dataset(cache(read_table))


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its source schema, renaming columns to their declared names."""
    if isinstance(source, Dataset):
        df = source.raw(name)
    elif isinstance(source, Mapping):
        df = source.get(name, source.get(PRODUCTION_NAMES.get(name)))
        if df is None:
            raise MissingTableError(name, "the given tables")
        if not isinstance(df, DataFrame):
            arrow_table = pa.table(df)
            schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
            df = spark.createDataFrame(arrow_table, schema)
    elif reader := _get_database_reader(source):
        df = reader(spark, str(source), name)
    else:
        path = _find_parquet_path(spark, source, name)
        df = (
            spark.read.parquet(path)
            if path
            else _read_stored_table(spark, source, name)
        )
    return TABLES[name].adopt_names(df)


def _get_database_reader(source: Folder) -> Callable[..., DataFrame] | None:
    if str(source).startswith("jdbc:"):
        return read_jdbc
    return read_sqlite if str(source).endswith(SQLITE_SUFFIXES) else None


def _find_parquet_path(spark: SparkSession, folder: Folder, name: str) -> str | None:
    paths = (
        filesystem.child(folder, f"{alias}.parquet")
        for alias in _get_table_aliases(name)
    )
    return next((path for path in paths if filesystem.exists(spark, path)), None)


def _read_with_declared_schema(
    spark: SparkSession, path: str, table: Table
) -> DataFrame:
    """Read the declared columns present in the Parquet files, using their declared types."""
    df = spark.read.schema(table.schema).parquet(path)
    file_columns = filesystem.read_parquet_columns(df)
    if file_columns is None or file_columns.issuperset(table.columns):
        return df
    schema = StructType()
    for name, dtype in table.columns.items():
        if matches := [
            alias for alias in _get_table_aliases(name) if alias in file_columns
        ]:
            schema.add(matches[0], dtype)
    df = table.adopt_names(spark.read.schema(schema).parquet(path))
    table.require([table.key, *table.required], df.columns)
    return df


def _read_stored_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    stored_table = Store(spark, folder).table(name)
    if not stored_table.exists():
        raise MissingTableError(name, folder)
    return stored_table.read()


def _get_table_aliases(name: str) -> list[str]:
    return [name, PRODUCTION_NAMES[name]] if name in PRODUCTION_NAMES else [name]
