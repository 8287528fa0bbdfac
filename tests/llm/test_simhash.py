"""Tests for SimHash grouping, using brute-force pairwise comparison as reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from caretrail.llm import simhash
from caretrail.llm.bk_trees import Forest, hamming_distance
from caretrail.llm.queries import simhash_components
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + 4]).encode(), 42) for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    members = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in members[a]:
            members |= dict.fromkeys(members[a] | members[b], members[a] | members[b])
    return members


def find_pairs_within_distance(max_distance: int, values) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows) -> Counter:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in hashed_rows]
    members = reference_components(values, find_pairs_within_distance(4, values))
    rows_with_id = [
        (doc_id, value) for doc_id, value in hashed_rows if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in members[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    )


def generate_nearby_fingerprints(count: int, seed: int) -> list[int]:
    """Generate chains and clusters of signed 64-bit values at Hamming distances of 1 to 6."""
    rng = random.Random(seed)
    values = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(5))]
    while len(values) < count:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(((rng.choice(values) ^ flipped_bits) + 2**63) % 2**64 - 2**63)
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_forest_search_returns_exactly_the_nodes_within_radius(radius):
    values = np.array(generate_nearby_fingerprints(300, radius))
    keys = values % 3
    forest = Forest.grow(keys[keys < 2], values[keys < 2])
    query_indices, nodes = forest.search(keys, values, radius)
    is_match = (
        (hamming_distance(values[:, None], values) <= radius)
        & (keys[:, None] == keys)
        & (keys < 2)
    )
    expected = [
        (query_idx, values[match_idx]) for query_idx, match_idx in np.argwhere(is_match)
    ]
    assert sorted(zip(query_indices, forest.nodes[nodes])) == expected


@pytest.mark.parametrize("n_fingerprints, n_masks", [(0, 5), (10**8, 15), (10**10, 35)])
def test_four_bit_flips_leave_at_least_one_blocking_key_unchanged(
    n_fingerprints, n_masks
):
    masks = simhash.build_block_masks(n_fingerprints, 4)
    rng = random.Random(1)
    assert len(masks) == n_masks
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("shard_size, broadcast_bytes", [(4096, 1 << 22), (16, 0)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, no_broadcasts, shard_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(simhash, "BROADCAST_TREE_BYTES", broadcast_bytes)
    values = generate_nearby_fingerprints(500, 7)
    df = spark.createDataFrame(zip(values), "fingerprint long").coalesce(2)
    edges = collect_tuples(simhash.find_fingerprint_edges(df, 4))
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_distance(4, values)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert simhash.find_fingerprint_edges(cluster_df, 4).count() < 5 * 1024


def test_edge_case_grouping_and_deduplication_match_brute_force(spark):
    generator = TextGenerator(3)
    words = generator.words(300)
    rows = make_edge_case_rows()
    for doc_id in generator.sample(range(100, 999), 40):
        words[generator.randrange(300)] = generator.text(1)
        rows.append((doc_id, " ".join(words)))
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_groups(rows)
    groups = collect_tuples(simhash.near_duplicate_groups(docs_df))
    assert (
        Counter((doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups)
        == expected
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    canonical_ids = Counter(
        (doc_id,) for doc_id, _, group_id in expected.elements() if doc_id == group_id
    )
    assert (
        Counter(collect_tuples(deduped_df, "doc_id")) == canonical_ids
        and len(canonical_ids) < len(rows) - 25
    )


def test_sample_report_matches_brute_force(spark, sample):
    table = pq.read_table(sample / "documents.parquet").to_pydict()
    expected = brute_force_groups(zip(table["doc_id"], table["text"]))
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert sorted(collect_tuples(simhash_components(spark, sample))) == sorted(
        expected_hex
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
