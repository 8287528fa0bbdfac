import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from caretrail.operators import raking, reshape, skew
from caretrail.operators.components import connected_components
from caretrail.operators.joins import broadcast_if_small, join_children
from caretrail.operators.ordered import SLICE, group_and_order
from caretrail.operators.summaries import histogram
from tests.support import assert_same_rows, count_shuffled_rows, collect_tuples


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_sliced_windows_match_native_windows(spark, tiny_tasks, by):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"cold {n % 40}"]),
            rng.choice([None, datetime(2025, 1, 1, microsecond=n % 3)]),
            n,
            rng.choice([None] * 25 + [n]),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(
        rows, "key string, at timestamp_ntz, id long, value long"
    )
    value = col("value")
    predicate = col("id") % 7 != 0
    groups = group_and_order(df, by, ["at", "id"])
    result = (
        groups.previous(before=value).following(after=value).running_sum(total=value)
    )

    window = Window.partitionBy(*by).orderBy("at", "id")
    expected_df = df.select(
        "*",
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        coalesce(F.sum(value).over(window), lit(0)),
    )
    assert groups.has_cuts
    assert_same_rows(
        collect_tuples(result.where(predicate).numbered("n").rows),
        collect_tuples(
            expected_df.where(predicate).withColumn("n", row_number().over(window))
        ),
    )


def test_skewed_group_is_split_when_all_rows_share_one_day(spark, tiny_tasks):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", "0 AS day", "id"
    )
    slice_sizes_df = (
        group_and_order(df, ["key"], ["day", "id"]).sliced.groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 10
    assert slice_sizes_df.where("key >= 0").count() == 666


def test_detects_hot_keys(spark, tiny_tasks):
    df = spark.range(30_000).selectExpr("decode(id % 3, 0, -1, 1, NULL, id) AS key")
    assert skew.find_hot_keys(df, "key") == [-1]


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_join_children_keeps_hot_key_distributed_across_partitions(
    spark, tiny_tasks, no_broadcasts, how
):
    parents_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS name")
    children_df = spark.range(0, 9000, 1, 10).selectExpr(
        "if(id % 3 = 0, 4, nullif(id, 7)) AS key"
    )
    joined_df = join_children(parents_df, children_df, "key", how)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(parents_df.join(children_df, "key", how)),
    )
    assert max_partition_size(joined_df.where("key = 4")) < 310


def test_broadcasts_only_small_tables(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_repeat_rows_counts_are_exact_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 4)
    counts = [(n, n) for n in (1, 3, 4, 5, 8, 1001)]
    df = spark.createDataFrame(counts, "key long, copies long")
    repeated_df = reshape.repeat_rows(df, "copies", "key")
    assert sorted(collect_tuples(repeated_df.groupBy("key").count())) == counts


def test_repeat_rows_shuffles_only_rows_with_large_counts(spark):
    df = spark.range(1000).selectExpr("id", "if(id = 0, 40000, 1) AS copies")
    repeated_df = reshape.repeat_rows(df, "copies", "id")
    assert (
        len(repeated_df.collect()) == 40_999 and count_shuffled_rows(repeated_df) == 3
    )


def test_histogram_edges_are_exact(spark):
    def get_bin_counts(*values):
        df = spark.createDataFrame([(value, 2) for value in values], "x double, n long")
        return sorted(
            collect_tuples(histogram(df, "x", "n", 3, decimals=1), "bin", "n")
        )

    assert get_bin_counts(0.1, 0.2, 0.3, 0.4, None) == [(1, 2), (2, 2), (3, 4)]
    assert get_bin_counts(5.0, 5.0) == [(1, 4)]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1000, n) for n in range(1001, 3000)]
    other_edges = [(5000, 5001), (5001, 5000), (6000, 6000)]
    labels_df = connected_components(
        spark.createDataFrame(chain_edges + star_edges + other_edges, "a long, b long")
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    expected = [(0, 200, 201), (1000, 2999, 2000), (5000, 5001, 2)]
    assert sorted(collect_tuples(components_df.drop("component"))) == expected


def test_single_raking_iteration_matches_hand_computed_weights(spark):
    rows = [
        ("a", "x", 3, 10),
        ("a", None, 1, 30),
        (None, "x", 4, 13),
        (None, None, 0, 3),
    ]
    cells_df = spark.createDataFrame(
        [*rows, ("b", "x", 0, 99)], "p string, q string, s long, n long"
    )
    weights = collect_tuples(raking.rake(cells_df, ["p", "q"], "s", "n", sweeps=1))
    assert_same_rows(
        weights, [(*row, w) for row, w in zip(rows, [5.0, 33.0, 2.0, 13.2])]
    )
