"""Sampling-based detection of hot keys, which have too many rows for a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The target task size (a share) is a quarter of a shuffle partition, so the load stays balanced
# when shares hash to the same partition. The minimum size keeps splitting worth its overhead.
SHARES_PER_PARTITION = 4
MAX_SHARES = 32_768
MIN_TASK_ROWS = 250_000
SAMPLED_ROWS_PER_TASK = 32


class Sample(NamedTuple):
    """A random sample in which ``rows_per_task`` rows represent one task's share of the table."""

    rows: DataFrame
    rows_per_task: int


def sample_per_task(df: DataFrame, n_rows: int) -> Sample | None:
    """Sample a stored table, or return ``None`` if it is too small for skew to matter.

    The sample size scales with shuffle partitions, not data size, up to about a million rows.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_size = max(
        MIN_TASK_ROWS, n_rows // min(n_partitions * SHARES_PER_PARTITION, MAX_SHARES)
    )
    if n_rows <= 2 * task_size:
        return None
    rows_per_task = min(SAMPLED_ROWS_PER_TASK, task_size)
    return Sample(df.sample(rows_per_task / task_size, seed=0), rows_per_task)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return non-null keys estimated to exceed the task size (at most a few per partition)."""
    sample = sample_per_task(df.select(key), df.count())
    if sample is None:
        return []
    key_counts = sample.rows.dropna().groupBy(key).count()
    return [
        row[key]
        for row in key_counts.where(col("count") > sample.rows_per_task).collect()
    ]
