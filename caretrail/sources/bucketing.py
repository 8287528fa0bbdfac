"""Parquet folders bucketed by a key, so joins and aggregations on that key avoid a shuffle.

Spark only tracks bucketing metadata in its catalog. An external table is registered temporarily
to write or open the folder, so the files remain the only persistent state.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Buckets(NamedTuple):
    column: str
    count: int

    @property
    def label(self) -> str:
        """The bucket spec formatted for use in a folder name."""
        return f"{self.count}_buckets_by_{self.column}"

    @classmethod
    def from_label(cls, label: str) -> "Buckets | None":
        match = re.fullmatch(r"(\d+)_buckets_by_(\w+)", label)
        return match and cls(match[2], int(match[1]))

    def write(self, df: DataFrame, path: str, **options: str) -> None:
        """Write one sorted file per bucket."""
        writer = df.repartition(self.count, self.column).write.options(
            path=path, **options
        )
        writer = writer.bucketBy(self.count, self.column).sortBy(self.column)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        schema_ddl = spark.read.parquet(path).schema.toDDL()
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"caretrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
