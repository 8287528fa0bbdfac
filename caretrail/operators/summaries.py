"""Percent-of-total and histogram aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, isnotnull, least, lit, rint

from caretrail.functions.numbers import percent, integer_divide


def share_of_total(df: DataFrame, by: str, count_col: str) -> DataFrame:
    """Count rows per ``by`` value, including null, with ``pct`` of the total, largest first."""
    counts = df.groupBy(by).agg(count("*").alias(count_col))
    with_total = counts.withColumn("_total", counts.agg(F.sum(count_col)).scalar())
    shares = with_total.select(by, count_col, percent(count_col, "_total").alias("pct"))
    return shares.orderBy(desc(count_col), by)


def histogram(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    n_bins: int,
    by: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Sum ``weight_col`` over equal-width bins of ``value_col``.

    Returns ``bin``, ``lo``, ``hi`` and ``n`` per ``by`` group. Bins are shared by all groups and
    numbered from 1. Each includes its lower edge; the last also includes its upper edge. Nulls are
    skipped and empty bins are omitted. For values with a known number of ``decimals``, bins are
    assigned using exact integer arithmetic.

    ``df`` is read twice, so it should be small or staged.
    """
    df = df.where(isnotnull(value_col))
    min_value, max_value = (
        float(x or 0) for x in df.agg(F.min(value_col), F.max(value_col)).first()
    )
    value_range = max_value - min_value
    if value_range == 0:
        bin_index = lit(0)
    elif decimals is None:
        bin_index = floor((col(value_col) - min_value) * n_bins / value_range)
    else:
        scaled_offset = rint((col(value_col) - min_value) * 10**decimals).cast("long")
        bin_index = integer_divide(
            scaled_offset * n_bins, lit(round(value_range * 10**decimals))
        )
    binned = df.withColumn("bin", least(bin_index + 1, lit(n_bins)).cast("int"))
    bin_number = col("bin")
    return (
        binned.groupBy(*by, "bin")
        .agg(F.sum(weight_col).alias("n"))
        .select(
            *by,
            "bin",
            ((bin_number - 1) * value_range / n_bins + min_value).alias("lo"),
            (bin_number * value_range / n_bins + min_value).alias("hi"),
            "n",
        )
    )
