"""Versioned Parquet tables with atomic writes.

Every write is a plain Parquet write to a new numbered subfolder of the table folder::

    appointment/0000000001-full/
    appointment/0000000002-upsert-batch7/

A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
write, even if the job is interrupted. Nothing is overwritten or deleted: ``superseded`` lists
what a retention policy may remove. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from caretrail.functions.columns import holds
from caretrail.session import run_concurrently
from caretrail.sources import filesystem
from caretrail.sources.bucketing import Buckets
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import create_literal_df, create_scratch_folder

FULL, APPEND, UPSERT = "full", "append", "upsert"
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Increments are compacted into a new full snapshot when they reach this fraction of the previous
# snapshot's size, which keeps rewrite cost proportional to the incoming data, or when there are
# so many that reading them individually costs more than a rewrite.
COMPACTION_RATIO = 0.25
MAX_INCREMENTS = 512
WRITES_BETWEEN_SIZE_CHECKS = 16


class Version(NamedTuple):
    """A single write to a table. The label identifies the batch or load that produced it."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, kind, *label = path.rpartition("/")[2].split("-", 2)
        return cls(int(number), kind, "".join(label), path)


class StoredTable:
    """A table stored as full snapshots, with either appends or upserts between snapshots."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = str(folder)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(filter(self._is_finished, self._attempts()))

    def exists(self) -> bool:
        return any(map(self._is_finished, reversed(self._attempts())))

    def holds(self, label: str) -> bool:
        """Return whether a write with this batch or load label has been committed."""
        return any(self._is_finished(v) for v in self._attempts() if v.label == label)

    def superseded(self) -> list[str]:
        """Return the obsolete version folders that a retention policy may remove."""
        active = self._live()
        return [
            v.path
            for v in self._attempts()
            if active and v < active[-1] and v not in active
        ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table as of its latest committed version.

        ``key_filter`` filters rows by key and is applied before upserts are merged.
        """
        active = self._live()
        if not active:
            raise FileNotFoundError(f"No stored table at {self.folder}")
        if buckets := Buckets.from_label(active[-1].label):
            return key_filter(buckets.read(self.spark, active[-1].path))
        base_df = key_filter(
            self.spark.read.parquet(*[v.path for v in active if v.kind != UPSERT])
        )
        upsert_paths = [v.path for v in active if v.kind == UPSERT]
        return (
            _apply_upserts(base_df, key_filter(self.spark.read.parquet(*upsert_paths)))
            if upsert_paths
            else base_df
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` as a new full snapshot and return the stored copy."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, FULL, label))

    def replace_bucketed(self, df: DataFrame, buckets: Buckets) -> DataFrame:
        """Like ``replace``, but bucketed so that joins on the bucket column avoid a shuffle."""
        buckets.write(df, self._new_path(FULL, buckets.label), **WRITE_OPTIONS)
        return self.read()

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` idempotently, skipping the write if ``label`` is already committed."""
        if not self.holds(label):
            self._write(df, APPEND, label)
            self._compact_if_due()

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str = "",
        remove: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove`` are deletes.

        Only the given rows are written. They are merged with the existing rows on read.
        """
        is_deleted = lit(False) if remove is None else holds(remove)
        if not self.exists():
            self.replace(df.where(~is_deleted), label)
            return
        metadata = {
            "_key": struct(*key),
            "_removed": is_deleted,
            "_version": lit(self._next()),
        }
        self._write(df.withColumns(metadata), UPSERT, label)
        self._compact_if_due()

    def _attempts(self) -> list[Version]:
        """Return all versions, committed or not, oldest first, from one directory listing."""
        return list(
            map(
                Version.at, filesystem.glob_paths(self.spark, f"{self.folder}/[0-9]*-*")
            )
        )

    def _is_finished(self, version: Version) -> bool:
        return filesystem.exists(self.spark, filesystem.child(version.path, "_SUCCESS"))

    def _live(self) -> list[Version]:
        """Return the latest committed full snapshot and the increments committed after it."""
        newest_first = []
        for version in filter(self._is_finished, reversed(self._attempts())):
            newest_first.append(version)
            if version.kind == FULL:
                break
        return newest_first[::-1]

    def _next(self) -> int:
        return max((version.number for version in self._attempts()), default=0) + 1

    def _new_path(self, kind: str, label: str) -> str:
        name = "-".join(filter(None, [f"{self._next():010d}", kind, label]))
        return filesystem.child(self.folder, name)

    def _write(self, df: DataFrame, kind: str, label: str) -> str:
        path = self._new_path(kind, label)
        df.write.options(**WRITE_OPTIONS).parquet(path)
        return path

    def _compact_if_due(self) -> None:
        base, *increments = self._live()
        if not increments or len(increments) % WRITES_BETWEEN_SIZE_CHECKS:
            return
        get_size = partial(filesystem.size_in_bytes, self.spark)
        ratio_reached = sum(
            get_size(v.path) for v in increments
        ) >= COMPACTION_RATIO * get_size(base.path)
        if ratio_reached or len(increments) >= MAX_INCREMENTS:
            self.replace(self.read(), increments[-1].label)


class SingleWriterTable(StoredTable):
    """A table for an exclusive writer. Versions are listed once, then tracked in memory."""

    @cached_property
    def _begun(self) -> list[Version]:
        return super()._attempts()

    def _attempts(self) -> list[Version]:
        return self._begun

    def _new_path(self, kind: str, label: str) -> str:
        path = super()._new_path(kind, label)
        self._begun.append(Version.at(path))
        return path


def _apply_upserts(base_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Merge upserts into the base table. If they are small, the base table is not shuffled."""
    join_key = struct(*upserts_df.schema["_key"].dataType.names)
    latest_df = (
        upserts_df.groupBy("_key")
        .agg(max_by(struct("_removed", *base_df.columns), "_version").alias("row"))
        .select("row.*")
    )
    unchanged_df = base_df.join(
        upserts_df.select("_key"), join_key == col("_key"), "left_anti"
    )
    return unchanged_df.unionByName(latest_df.where("NOT _removed").drop("_removed"))


class Store:
    """A folder of stored tables. Defaults to a temporary folder deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        self.folder = create_scratch_folder(spark) if folder is None else str(folder)

    def path(self, name: str) -> str:
        return filesystem.child(self.folder, name)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))

    def owned(self, name: str) -> SingleWriterTable:
        """Return a table optimized for repeated writes. The caller must be its only writer."""
        return SingleWriterTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and return the stored copy."""
        return self.table(name).replace(df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace independent tables concurrently and return the stored copies."""
        writes = {name: partial(self.replace, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a new output path that becomes ``published(name)`` once the block succeeds.

        Use this to atomically replace several tables or any other multi-file output.
        """
        version_id = uuid.uuid4().hex
        yield filesystem.child(self.path(name), version_id)
        self.replace(
            name, create_literal_df(self.spark, [(version_id,)], "edition string")
        )

    def published(self, name: str) -> str:
        return filesystem.child(self.path(name), self.read(name).first().edition)
