"""Pair each document with the next one in ID order, using one shuffle and built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from caretrail.functions.columns import as_flag
from caretrail.llm.documents import text_or_empty

RANGES_PER_PARTITION = 16
MAX_RANGES = 1 << 20
_MIN_ID = -(2**63)


def with_next_document(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text``, ``derived_cols`` and a ``next`` struct of the next row's values.

    Rows are ordered by ID (nulls first), then by text. The last row wraps around to the first, so a
    single row is paired with itself. Null text is treated as empty. Derived columns are computed
    after the shuffle.

    IDs are bucketed into ranges. Rows on a range's lower bound are replicated into the previous
    range so that ``lead`` works across range boundaries.
    """
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = df.withColumn("key", coalesce(col("doc_id").cast("long"), lit(_MIN_ID)))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _sample_range_boundaries(
        df, min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    )

    def get_lower_bound(candidates: list[int]) -> Column:
        return get(from_json(lit(str(candidates)), "array<long>"), "range")

    # Binary search for the range index, one bit per step. Each step embeds only the bounds it
    # could compare against.
    df = df.withColumn("range", lit(0))
    for bit in reversed(range((len(bounds) - 1).bit_length())):
        in_upper_half = get_lower_bound(bounds[2**bit :: 2 ** (bit + 1)]) <= col("key")
        df = df.withColumn("range", shiftleft("range", 1) + as_flag(in_upper_half))
    replica_flags = sequence(lit(0), as_flag(get_lower_bound(bounds) == col("key")))
    df = df.withColumn("is_visitor", explode(replica_flags))
    df = df.withColumn("range", pmod(col("range") - col("is_visitor"), len(bounds)))

    sort_cols = ["is_visitor", "doc_id", "text"]
    output_cols = ["doc_id", "text", *derived_cols]
    df = df.repartition(n_partitions, "range").sortWithinPartitions("range", *sort_cols)
    next_row = lead(struct(*output_cols)).over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    paired_df = df.withColumns(derived_cols).withColumn("next", next_row)
    return paired_df.where("is_visitor = 0").select(*output_cols, "next")


def _sample_range_boundaries(df: DataFrame, n_ranges: int) -> list[int]:
    """Return the minimum key and about ``n_ranges`` hash-sampled keys, in ascending order."""
    n_rows, min_key = df.agg(count("*"), F.min("key")).first()
    is_sampled = (
        pmod(xxhash64("key"), max(n_rows // n_ranges, RANGES_PER_PARTITION)) == 0
    )
    sampled_rows = df.where(is_sampled).select("key").distinct().collect()
    return sorted({min_key or 0, *(row.key for row in sampled_rows)})
