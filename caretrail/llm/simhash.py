"""Near-duplicate detection with SimHash fingerprints (Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated before the search. Two fingerprints at Hamming distance ``d`` differ
in at most ``d`` bit blocks, so each is indexed under every combination of all but ``d`` blocks,
with one BK-tree per key. Trees are stored in shards of bounded size. An oversized shard, e.g. from
a large cluster of near-duplicates, is split into parts, and each part probes its own trees and
those of all earlier parts, so the search is exact. It emits a spanning forest of the matches
rather than every matching pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from caretrail.llm.bk_trees import Forest
from caretrail.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    Batches,
    encode_documents,
    map_batches,
    map_column,
    without,
)
from caretrail.operators.components import connected_components
from caretrail.operators.joins import broadcast_if_small, join_summary
from caretrail.sources.staging import releases_staged, stage

SEED = 42
SHINGLES_PER_STEP = 1 << 15
SHARD_SIZE = 4096
PROBES_PER_STEP = 512
TREE_SIZE = 256
MAX_EXTRA_BLOCKS = 4
BROADCAST_TREE_BYTES = 1 << 22

_FOREST_TYPE = pa.struct([(name, pa.list_(pa.int64())) for name in Forest._fields])
_SHARD_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("part", pa.int64()), ("forest", _FOREST_TYPE)]
)
_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@releases_staged
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are
    hashed in full. Every row is returned, including duplicates. Null ids are ignored when choosing
    ``component_id``, so it is null only if all ids in the component are null. Extra columns are
    ignored. Empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("version")


@releases_staged
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``.

    All rows in the group with that id count as one document and are kept, with all their columns.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return without(docs, groups.where(~col("doc_id").eqNullSafe(col("component_id"))))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined
    with spaces. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, bool(words))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_STEP):
        chunk = words[start : start + SHINGLES_PER_STEP + shingle_words - 1]
        shifted = (chunk[shift:] for shift in range(min(shingle_words, len(chunk))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each connected component of distinct ``fingerprint`` values."""
    n_fingerprints = fingerprints.count()
    masks = build_block_masks(n_fingerprints, max_distance)
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    n_shards = 2 * n_fingerprints * len(masks) // SHARD_SIZE + 1
    entries = fingerprints.select("fingerprint", explode(array(keys)).alias("key"))
    entries = entries.withColumn("shard", pmod("key", lit(n_shards)))

    part_counts = entries.groupBy("shard").agg(
        ceil(count("*") / SHARD_SIZE).alias("n_parts")
    )
    entries = entries.join(
        broadcast_if_small(stage(part_counts.where("n_parts > 1"))), "shard", "left"
    )
    part = pmod(xxhash64("fingerprint"), coalesce("n_parts", lit(1)))
    parts = entries.select("shard", part.alias("part"), "key", "fingerprint")
    shards = stage(
        parts.groupBy("shard", "part").applyInArrow(
            _build_shard_forest, from_arrow_schema(_SHARD_SCHEMA)
        )
    )

    target_parts = explode(sequence(lit(0), "part")).alias("part")
    probes = shards.select("shard", target_parts, col("forest").alias("probes"))
    pairs = probes.join(
        broadcast_if_small(shards, BROADCAST_TREE_BYTES), ["shard", "part"]
    )
    # Searching a skewed shard costs far more than its size suggests, so spread its pairs across tasks.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = pairs.repartition(n_partitions, "shard", "part", col("probes.nodes")[0])
    search = partial(_search_forests, max_distance=max_distance)
    return map_batches(pairs.select("probes", "forest"), search, _EDGE_SCHEMA)


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``max_distance`` match on at least one.

    More blocks produce more masks, each with more bits set. Uses the fewest blocks that keep trees
    of unrelated fingerprints near ``TREE_SIZE``.
    """
    if not 0 <= max_distance < 64 - MAX_EXTRA_BLOCKS:
        raise ValueError(f"max_distance must lie between 0 and {63 - MAX_EXTRA_BLOCKS}")
    target_bits = math.log2(n_fingerprints / TREE_SIZE + 1)
    n_key_blocks = 1
    while (
        n_key_blocks < MAX_EXTRA_BLOCKS
        and 64 * n_key_blocks / (n_key_blocks + max_distance) < target_bits
    ):
        n_key_blocks += 1
    bits = np.int64(1) << np.arange(64)
    blocks = [
        int(block.sum()) for block in np.array_split(bits, n_key_blocks + max_distance)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    hashed_docs = stage(
        encode_documents(docs).select(
            *DOCUMENT_KEY_COLUMNS, _compute_fingerprint(shingle_words)
        )
    )
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(find_fingerprint_edges(fingerprints, max_distance))
    labelled = stage(
        fingerprints.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )

    connected = labelled.where(isnotnull("component"))
    min_doc_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = join_summary(connected, min_doc_ids, "component").select(
        "fingerprint", "component_id"
    )
    component_ids = component_ids.union(
        labelled.where(isnull("component")).select("fingerprint", "first_id")
    )
    return hashed_docs.join(component_ids, "fingerprint").select(
        *DOCUMENT_KEY_COLUMNS, "fingerprint", "component_id"
    )


def _compute_fingerprint(shingle_words: int) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return map_column(hash_texts, pa.int64(), col("text")).alias("fingerprint")


def _build_shard_forest(entries: pa.Table) -> pa.Table:
    forest = Forest.grow(entries["key"].to_numpy(), entries["fingerprint"].to_numpy())
    return pa.table(
        [entries["shard"][:1], entries["part"][:1], [forest._asdict()]], _SHARD_SCHEMA
    )


def _search_forests(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        for probes, forest in zip(*map(_iter_forests, batch.columns)):
            nodes, node_idx = np.unique(
                np.append(probes.nodes, forest.nodes), return_inverse=True
            )
            roots = np.arange(len(nodes))
            keys = probes.keys[probes.trees]
            for start in range(0, len(keys), PROBES_PER_STEP):
                chunk = slice(start, start + PROBES_PER_STEP)
                probe_idx, match_idx = forest.search(
                    keys[chunk], probes.nodes[chunk], max_distance
                )
                roots = _union_components(
                    roots, node_idx[start + probe_idx], node_idx[len(keys) + match_idx]
                )
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                [nodes[is_non_root], nodes[roots[is_non_root]]], _EDGE_SCHEMA
            )


def _iter_forests(column: pa.StructArray) -> Iterator[Forest]:
    for row in column:
        yield Forest(*(row[name].values.to_numpy() for name in Forest._fields))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply new edges to the union-find ``roots``, where each root is its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
