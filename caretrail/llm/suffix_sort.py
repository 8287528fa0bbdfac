"""Depth-limited suffix sorting, and minimizer-based grouping of the suffixes to sort together."""

from typing import NamedTuple

import numpy as np

from caretrail.llm.arrays import (
    BLOCK_BYTES,
    lengths_to_offsets,
    opens_group,
    find_slice_indices,
    concat_ranges,
    mix_hashes,
    hash_spans,
)

# Few groups split beyond this many bytes, so the keys are nearly sorted and merge sort is cheap.
_NEARLY_SORTED_DEPTH = 16


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows sharing an ``anchor``, at offset ``start`` in a ``text``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def max_windows_per_run(length: int) -> int:
    """Return the maximum number of windows in a run."""
    return length // 2 + 1


def split_anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Group each text's sliding windows of ``length`` bytes into runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its half-length substrings. It depends
    only on the window's bytes, so identical windows have the same anchor regardless of position,
    and adjacent windows usually share one.
    """
    max_windows = max_windows_per_run(length)
    chunks = (
        data[offset:][: BLOCK_BYTES + length - 1]
        for offset in range(0, len(data) + 1, BLOCK_BYTES)
    )
    minimizers = np.concatenate(
        [_compute_minimizers(chunk, length) for chunk in chunks]
    )
    is_run_start = opens_group(minimizers)
    is_run_start[offsets[offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = find_slice_indices(offsets, starts)
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)), offsets[text_idx + 1] - length + 1
    )
    # Periodic text keeps the same anchor throughout, so split it into runs of bounded size.
    n_runs = (np.maximum(ends - starts, 0) + max_windows - 1) // max_windows
    starts = np.repeat(starts, n_runs) + max_windows * concat_ranges(0, n_runs)
    text_idx = np.repeat(text_idx, n_runs)
    counts = np.minimum(np.repeat(ends, n_runs) - starts, max_windows)
    return Runs(
        text_idx, starts - offsets[text_idx], counts, mix_hashes(minimizers[starts])
    )


def find_equal_prefix_groups(
    data: np.ndarray, suffixes: np.ndarray, depth_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find groups of suffixes with the same first ``depth_limit`` bytes using an MSD radix sort.

    Returns indices into ``suffixes`` in lexicographic order, and the offsets that delimit each
    group. Each pass splits the groups by the next digit and drops singletons. A digit is as many
    bytes as fit in a 64-bit sort key alongside the group id.
    """
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    active_idx = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while depth < depth_limit and len(active_idx):
        n_bytes = min(depth_limit - depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        digits = uint64_view[depth:][suffixes[active_idx]] >> (64 - 8 * n_bytes)
        keys = group_ids << (8 * n_bytes) | digits
        order = np.argsort(
            keys, kind="stable" if depth >= _NEARLY_SORTED_DEPTH else None
        )
        is_group_start = opens_group(keys[order])
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        active_idx = active_idx[order[has_match]]
        group_ids = np.cumsum(is_group_start[has_match], dtype=np.uint64)
        depth += n_bytes
    return active_idx, lengths_to_offsets(np.bincount(group_ids.view(np.int64))[1:])


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's minimizer with a sliding minimum whose range doubles on each pass."""
    n_substrings = max_windows_per_run(length)
    substring_length = length - n_substrings + 1
    min_hashes = hash_spans(
        data,
        slice(max(len(data) - substring_length + 1, 0)),
        slice(substring_length, None),
    )
    n_covered = 1
    while step := min(n_covered, n_substrings - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes
