"""NumPy and Arrow idioms for working on many texts at once inside a task."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def block_slices(texts: pa.Array, n_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts, each of about ``n_bytes`` plus at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    firsts = group_starts(lengths_to_offsets(lengths)[:-1] // n_bytes).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches by the size of their ``text``, which bounds a task's working memory."""
    for batch in batches:
        for rows in block_slices(batch["text"], n_bytes):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, end to end, and the offsets that delimit its values."""
    _, bounds, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each slice of ``items`` between consecutive offsets, without a copy."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    buffers = [None, bounds, pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, end to end."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def opens_group(keys: np.ndarray) -> np.ndarray:
    """Whether each key differs from the one before it."""
    opens = np.ones(len(keys), bool)
    opens[1:] = keys[1:] != keys[:-1]
    return opens


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(opens_group(keys))


def find_slice_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which of the slices between ``offsets`` each position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    for mixer in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 31)) * mixer
    return hashes ^ (hashes >> 31)


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Polynomial hashes of any spans of a sequence, each in constant time from prefix sums."""
    powers, inverses = _compute_base_powers(max(len(values), BLOCK_BYTES).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


@lru_cache(maxsize=1)
def _compute_base_powers(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the powers 2, 3, ... and -1, -2, ..., modulo 2 ** 64."""
    rising, falling = (
        np.cumprod(np.full(1 << n_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return rising * np.uint64(_HASH_BASE), falling
