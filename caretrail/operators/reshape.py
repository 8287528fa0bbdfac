"""Helpers for unioning DataFrames and replicating rows by a count column."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_CHUNK = 16_384


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, *key: str) -> DataFrame:
    """Replicate each staged row by its positive ``count_col`` value, then drop that column.

    Most rows are exploded without a shuffle. Large counts are first split into chunks and
    repartitioned by ``key`` and chunk, so a row with a billion copies is written by many tasks.
    """
    is_large = col(count_col) > COPIES_PER_CHUNK
    chunk_start = explode(sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK)))
    chunks = (
        df.where(is_large)
        .withColumn("_start", chunk_start)
        .repartition(*key, "_start")
        .withColumn(
            count_col, least(col(count_col) - col("_start"), lit(COPIES_PER_CHUNK))
        )
        .drop("_start")
    )
    unioned = df.where(~is_large).unionByName(chunks)
    return unioned.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )
