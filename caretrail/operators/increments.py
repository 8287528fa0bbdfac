"""Helpers for merging a load or micro-batch into a stored table exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct
from pyspark.sql.types import NumericType

from caretrail.operators.joins import join_children
from caretrail.sources.store import StoredTable

MAX_BROADCAST_KEYS = 500_000


def add_to_totals(
    table: StoredTable,
    increments: DataFrame,
    key: Sequence[str],
    label: str,
    derived: Mapping[str, Column] | None = None,
    remove: Column | None = None,
) -> None:
    """Add ``increments``, one row per key, to the stored totals.

    Numeric columns are summed; other columns are overwritten with the incoming value. Only the
    affected keys are upserted, with ``derived`` columns recomputed, and rows that then match
    ``remove`` are deleted. Key matching is null-safe. This is a no-op if ``label`` has already
    been committed to the table.
    """
    if table.holds(label):
        return
    totals = increments
    if table.exists():
        sum_cols = [
            field.name
            for field in increments.schema
            if field.name not in key and isinstance(field.dataType, NumericType)
        ]
        stored = table.read().select(
            struct(*key).alias("_at"), struct(*sum_cols).alias("_sum")
        )
        totals = (
            increments.join(stored, struct(*key) == col("_at"), "left")
            .withColumns(
                {name: expr(f"{name} + coalesce(_sum.{name}, 0)") for name in sum_cols}
            )
            .drop("_at", "_sum")
        )
    table.upsert(totals.withColumns(dict(derived or {})), key, label, remove)


class BatchKeys:
    """The join keys of a batch, used to prune a large table to the relevant rows.

    The table is scanned without a shuffle: a key range filter enables file skipping, and a
    broadcast semi-join selects the matching rows. Above ``MAX_BROADCAST_KEYS`` keys a shuffle is
    worth its cost, so only the range filter is applied.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._batch, self._key = batch, key
        key_stats = batch.agg(count(key), F.min(key), F.max(key))
        n_keys, self._lowest, self._highest = key_stats.first()
        self._are_few = n_keys <= MAX_BROADCAST_KEYS

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that may match a key in the batch."""
        in_range = df.where(
            col(self._key).between(lit(self._lowest), lit(self._highest))
        )
        if not self._are_few:
            return in_range
        return in_range.join(
            broadcast(self._batch.select(self._key)), self._key, "left_semi"
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Prune a lookup table with unique keys, adding a broadcast hint if the batch is small."""
        return broadcast(self.narrow(df)) if self._are_few else self.narrow(df)

    def with_columns_of(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the batch to a table with unique keys, without shuffling null or hot keys."""
        if self._are_few:
            return self._batch.join(self.lookup(lookup_df), self._key, "left")
        return join_children(self.narrow(lookup_df), self._batch, self._key, "right")


def filter_new_rows(table: StoredTable, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct batch rows whose ``key`` is not already in the table."""
    if not table.exists():
        return batch.distinct()
    return batch.distinct().join(
        table.read(BatchKeys(batch, key).narrow), key, "left_anti"
    )
