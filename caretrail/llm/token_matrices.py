"""Token id matrices for training, packed with best-fit decreasing (Ding et al., ICML 2024)."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretrail.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from caretrail.llm.sequences import Piece, Window, pack_partitions
from caretrail.sources.filesystem import Folder

POOL_TOKENS = 1 << 23
ROW_GROUP_BYTES = 1 << 25

_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("capacity", pa.int32()),
        ("n_tokens", pa.int32()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)


class MatrixBatch(NamedTuple):
    """A training batch: two matrices with one row per sequence, and each row's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def packed_matrices(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
    id_type: str = "uint16",
    tokenizer: str | PathLike | None = None,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into rows of exactly ``capacity`` ids.

    Only documents longer than a row are split, at multiples of ``capacity``; no tokens are dropped.
    ``input_ids`` and ``position_ids`` are little-endian ``id_type`` values, and overflow raises an
    error. Positions restart at 0 in each segment and are 0 for the padding after the first
    ``n_tokens``. Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and contains the
    tokens of ``doc_ids[i]`` starting at offset ``doc_starts[i]``.

    A null or empty text produces only ``end_id``. Ties in length are broken by ``doc_id``, and rows
    with null or duplicate ids are packed like any other. Extra columns are ignored. Empty input
    returns no rows.
    """
    pack = partial(_pack_pools, capacity=capacity)
    stored_as = np.dtype(id_type).newbyteorder("<")
    build_batch = partial(
        _build_sequence_batch, capacity=capacity, pad_id=pad_id, stored_as=stored_as
    )
    return pack_partitions(
        docs,
        pack,
        build_batch,
        _SEQUENCE_SCHEMA,
        capacity=capacity,
        end_id=end_id,
        tokenizer=tokenizer,
    )


def write_matrices(sequences: DataFrame, folder: Folder) -> DataFrame:
    """Write packed rows as Parquet and read them back. ``folder`` must not already exist.

    Spark commits each file exactly once, even if tasks are retried. A data loader can pass one row
    group at a time to ``as_matrices``.
    """
    sequences.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(str(folder))
    return sequences.sparkSession.read.schema(sequences.schema).parquet(str(folder))


def as_matrices(table: pa.Table) -> MatrixBatch:
    """View one or more packed rows as matrices."""
    capacity = table["capacity"][0].as_py()

    def to_matrix(column: str) -> np.ndarray:
        data, offsets = flatten_bytes(table[column].combine_chunks())
        return data.view(f"<u{offsets[1] // capacity}").reshape(-1, capacity)

    return MatrixBatch(
        to_matrix("input_ids"),
        to_matrix("position_ids"),
        table["cu_seqlens"].to_pylist(),
    )


class CapacityTree:
    """A max segment tree that indexes windows by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def put(self, window: Window, free_space: int) -> None:
        self._windows[free_space].append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[Window, int] | None:
        """Pop the best-fit window for ``length`` tokens with its free space, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._first_leaf
        window = self._windows[free_space].pop()
        self._refresh(free_space)
        return window, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free_space = free_space if self._windows[free_space] else 0
        while node and self._greatest[node] != max_free_space:
            self._greatest[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._greatest[node ^ 1]
            )


def best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[Window]:
    """Bin-pack pieces longest first, placing each where it leaves the least free space."""
    tree, windows = CapacityTree(capacity), []
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        window, free_space = tree.take_tightest(len(piece.ids)) or ([], capacity)
        if not window:
            windows.append(window)
        window.append(piece)
        tree.put(window, free_space - len(piece.ids))
    return windows


def _pack_pools(pieces: Iterator[Piece], capacity: int) -> Iterator[Window]:
    """Yield full-length pieces directly, and pack the rest in pools of ``POOL_TOKENS`` to bound memory."""
    pool, n_pooled_tokens = [], 0
    for piece in pieces:
        if len(piece.ids) == capacity:
            yield [piece]
            continue
        pool.append(piece)
        n_pooled_tokens += len(piece.ids)
        if n_pooled_tokens >= POOL_TOKENS:
            yield from best_fit_decreasing(pool, capacity)
            pool, n_pooled_tokens = [], 0
    yield from best_fit_decreasing(pool, capacity)


def _build_sequence_batch(
    windows: dict[int, Window], capacity: int, pad_id: int, stored_as: np.dtype
) -> pa.RecordBatch:
    dtype_max = np.iinfo(stored_as).max

    def pad_and_serialize(values: np.ndarray, pad_value: int) -> bytes:
        if values.max() > dtype_max:
            raise OverflowError(
                f"{values.max()} does not fit {stored_as}; pass a wider id_type"
            )
        row = np.full(capacity, pad_value, stored_as)
        row[: len(values)] = values
        return row.tobytes()

    rows = []
    for sequence_id, window in windows.items():
        doc_ids, _, doc_starts, segments = zip(*window)
        lengths = list(map(len, segments))
        cu_seqlens = lengths_to_offsets(lengths).tolist()
        input_ids = pad_and_serialize(np.concatenate(segments), pad_id)
        position_ids = pad_and_serialize(concat_ranges(0, lengths), 0)
        rows.append(
            (
                sequence_id,
                capacity,
                cu_seqlens[-1],
                input_ids,
                position_ids,
                cu_seqlens,
                doc_ids,
                doc_starts,
            )
        )
    return pa.record_batch(list(map(list, zip(*rows))), schema=_SEQUENCE_SCHEMA)
