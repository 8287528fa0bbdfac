"""Skew-aware joins that keep a hot key from overloading a single task.

Adaptive query execution (AQE) splits skewed join partitions automatically, and plain lookups rely
on that. It cannot when one input is aggregated in the same stage as the join, when the skew is on
the nullable side of an outer join, or when duplicate rows compress so well that their partition
looks small. These joins cover those cases.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from caretrail.functions.columns import holds
from caretrail.operators.skew import find_hot_keys
from caretrail.sources.staging import stage

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``limit_bytes``."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return broadcast(df) if size_bytes <= limit_bytes else df


def join_summary(
    detail: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a table that was aggregated by the join key.

    Without staging, Spark runs the final aggregation in the join's stage, which prevents AQE from
    splitting a hot key in ``detail``. A staged summary is broadcast if small and reshuffled if not.
    """
    return detail.join(stage(summary), on if isinstance(on, str) else list(on), how)


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    how: str,
    describe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join parents, unique by ``key``, to their stored children (inner, left or right join).

    Child rows with a null or hot key are not shuffled. They stay in their input partitions, and
    the few hot-key parents are broadcast.

    ``describe`` adds columns derived from the parent. It runs after the join to keep shuffled rows
    narrow and preserve bucketing. For hot keys it runs before the join, once per parent.
    """
    hot_keys = find_hot_keys(children, key)
    is_hot = col(key).isin(hot_keys)
    is_not_hot = ~holds(is_hot) if hot_keys else lit(True)
    unskewed_children = children.where(isnotnull(key) & is_not_hot)
    unskewed_joined = describe(
        parents.where(is_not_hot).join(unskewed_children, key, how)
    )
    if not hot_keys and how != "right":
        return unskewed_joined
    hot_parents = broadcast(describe(parents.where(is_hot)))
    skewed_children = children.where(isnull(key) | is_hot)
    skewed_joined = skewed_children.join(
        hot_parents, key, "left" if how == "right" else "inner"
    )
    return unskewed_joined.unionByName(skewed_joined)
