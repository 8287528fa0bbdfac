"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates
word substitutions. Benchmark seeds are joined to the seeds at every corpus position, and each hit
is then verified by comparing the surrounding words.

The benchmark is broadcast in size-bounded blocks with one corpus scan per block. The corpus is
never shuffled, so even a passage shared by a third of the documents causes no partition skew.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, sha2

from caretrail.llm.arrays import (
    group_starts,
    lengths_to_offsets,
    opens_group,
    find_slice_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from caretrail.llm.documents import (
    Batches,
    build_record_batch,
    encode_documents,
    map_batches,
    text_bytes,
    without,
)
from caretrail.llm.words import HashIndex, Words, masked_hashes, split_words
from caretrail.operators.ordered import group_and_order
from caretrail.operators.reshape import union_by_name
from caretrail.sources.staging import releases_staged, stage

BENCHMARK_BLOCK_BYTES = 1 << 23
HITS_PER_STEP = 1 << 15

_OVERLAP_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("version", pa.int32()),
        *[
            (name, pa.int64())
            for name in ("item_id", "start", "end", "doc_word", "item_word")
        ],
        *[(name, pa.int64()) for name in ("n_words", "n_substituted")],
    ]
)
_ITEM_LENGTH_SCHEMA = pa.schema([("item_id", pa.int64()), ("n_words", pa.int64())])


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match in full, with at most ``short_substitutions``
    mismatches, and are seeded with ``short_masks``. Items with fewer than ``min_item_words`` words
    are skipped, since common phrases are not evidence of leakage. To match those verbatim too, use
    ``OverlapRule(min_item_words=1, short_substitutions=0, short_masks=("1",))``.

    Masks are validated as lossless: for any set of substituted positions, some mask still matches.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("11101111", "1100110111", "11101001011")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1011111", "1110111", "1111101")

    def __post_init__(self):
        if not min(map(len, self.short_masks)) <= self.min_item_words <= self.window:
            raise ValueError(
                "min_item_words must lie between the shortest mask and the window"
            )
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        _validate_lossless_masks(
            self.short_masks, self.min_item_words, self.short_substitutions
        )


class ShortItemsWarning(UserWarning):
    """Some benchmark items were skipped because they are too short."""


def _validate_lossless_masks(
    masks: tuple[str, ...], width: int, substitutions: int
) -> None:
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    for positions in combinations(range(width), substitutions):
        if all(
            shifted_mask & sum(1 << pos for pos in positions)
            for shifted_mask in shifted_masks
        ):
            raise ValueError(
                f"The masks miss an overlap whose words {positions} differ"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find all passages in ``docs`` that overlap a ``benchmark`` item (``item_id``, ``text``).

    Overlapping windows with the same alignment are merged into one row: ``doc_id``, ``item_id``,
    the ``start`` and ``end`` offsets in code points, the 0-based starting word offsets ``doc_word``
    and ``item_word``, the length ``n_words`` and the mismatch count ``n_substituted``. Matching
    ignores case, whitespace and punctuation, and covers the full text.

    Uncontaminated documents, null or empty texts and empty inputs produce no rows. Null ids are
    preserved. Duplicate documents are each reported, while duplicate items are deduplicated. Extra
    columns are ignored. A ``ShortItemsWarning`` reports how many items were too short to search
    for; use ``unsearched_items`` to list them.
    """
    return _scan_overlaps(docs, benchmark, rule).drop("version")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_overlaps``, preserving all columns."""
    return without(docs, _scan_overlaps(docs, benchmark, rule))


def unsearched_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for each distinct item that is too short for the rule."""

    def count_words(batches: Batches) -> Batches:
        for items in rebatch_by_text_size(batches):
            n_words = np.diff(split_words(items["text"]).offsets)
            yield build_record_batch(
                _ITEM_LENGTH_SCHEMA, item_id=items["item_id"], n_words=n_words
            )

    word_counts = map_batches(
        _deduplicate_items(benchmark), count_words, _ITEM_LENGTH_SCHEMA
    )
    return word_counts.where(col("n_words") < rule.min_item_words)


@releases_staged
def _scan_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    def scan_corpus(broadcast_index: Broadcast) -> DataFrame:
        def search_batches(batches: Batches) -> Batches:
            return map(broadcast_index.value.search, rebatch_by_text_size(batches))

        return map_batches(encode_documents(docs), search_batches, _OVERLAP_SCHEMA)

    broadcast = docs.sparkSession.sparkContext.broadcast
    scans, n_unsearched = [], 0
    for items in _iter_item_blocks(benchmark):
        index = _SeedIndex(items, rule)
        scans.append(scan_corpus(broadcast(index)))
        n_unsearched += index.n_unsearched
    if n_unsearched:
        warnings.warn(
            f"{n_unsearched} benchmark item(s) have fewer than {rule.min_item_words} words and are "
            "not searched for; unsearched_items lists them",
            ShortItemsWarning,
        )
    return union_by_name(scans)


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield distinct items in one or more blocks of up to ``BENCHMARK_BLOCK_BYTES`` plus one item."""
    items = _deduplicate_items(benchmark)
    ordered = group_and_order(
        items.withColumn("digest", sha2("text", 256)), [], ["item_id", "digest"]
    )
    with_cumulative_bytes = ordered.running_sum(through=length("text")).rows
    blocks = stage(
        with_cumulative_bytes.withColumn(
            "block", floor(col("through") / BENCHMARK_BLOCK_BYTES)
        )
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield blocks.where(col("block") == block_id).select("item_id", "text").toArrow()


class _SeedIndex:
    """Word hashes for a block of benchmark items, with a per-mask index of all their seeds."""

    def __init__(self, items: pa.Table, rule: OverlapRule):
        words = split_words(items["text"].combine_chunks())
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._offsets = words.offsets
        self._hashes = words.hashes()
        self._seeds = {
            mask: HashIndex(masked_hashes(self._hashes, mask)) for mask in rule.masks
        }

        n_words = np.diff(words.offsets)
        self.n_unsearched = np.count_nonzero(n_words < rule.min_item_words)
        # Short masks produce more false positives, so apply them only to short items.
        is_short = (rule.min_item_words <= n_words) & (n_words < rule.window)
        self._short_words = np.flatnonzero(np.repeat(is_short, n_words))
        self._short_seeds = {
            mask: HashIndex(masked_hashes(self._hashes[self._short_words], mask))
            for mask in (rule.short_masks if is_short.any() else ())
        }

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(docs["text"])
        hashes = words.hashes()
        matches = [np.empty((0, 5), np.int64)]
        matches += [
            self._verify(words, hashes, *hits)
            for hits in self._hits(hashes, self._seeds)
        ]
        for doc_pos, item_pos in self._hits(hashes, self._short_seeds):
            matches.append(
                self._verify(words, hashes, doc_pos, self._short_words[item_pos])
            )
        doc, item, shift, start, end = _merge_windows(np.concatenate(matches)).T
        positions = concat_ranges(start, end - start)
        lengths = end - start
        is_mismatch = (
            hashes[positions] != self._hashes[positions + np.repeat(shift, lengths)]
        )
        start_char, end_char = words.char_spans(doc, start, end)
        return build_record_batch(
            _OVERLAP_SCHEMA,
            doc_id=docs["doc_id"].take(doc),
            version=docs["version"].take(doc),
            item_id=self._item_ids.take(item),
            start=start_char,
            end=end_char,
            doc_word=start - words.offsets[doc],
            item_word=start + shift - self._offsets[item],
            n_words=lengths,
            n_substituted=np.diff(
                lengths_to_offsets(is_mismatch)[lengths_to_offsets(lengths)]
            ),
        )

    def _hits(
        self, hashes: np.ndarray, seeds: dict[str, HashIndex]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the (document, item) word positions at which matching seeds start."""
        for mask, index in seeds.items():
            doc_pos, slots, counts = index.probe(masked_hashes(hashes, mask))
            batch_starts = group_starts(
                lengths_to_offsets(counts)[:-1] // HITS_PER_STEP
            ).tolist()
            for batch_slice in map(slice, batch_starts, [*batch_starts[1:], None]):
                item_pos = index.entries(
                    concat_ranges(slots[batch_slice], counts[batch_slice])
                )
                yield np.repeat(doc_pos[batch_slice], counts[batch_slice]), item_pos

    def _verify(
        self,
        words: Words,
        hashes: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Return the windows around the hits that meet the rule, as (doc, item, shift, start, end)."""
        rule = self._rule
        doc = find_slice_indices(words.offsets, doc_pos)
        item = find_slice_indices(self._offsets, item_pos)
        shift = item_pos - doc_pos
        item_start = self._offsets[item]
        item_end = self._offsets[item + 1]
        min_start = np.maximum(words.offsets[doc], item_start - shift)[:, None]
        max_end = np.minimum(words.offsets[doc + 1], item_end - shift)[:, None]
        width = np.clip(item_end - item_start, rule.min_item_words, rule.window)[
            :, None
        ]

        relative_pos = np.arange(1 - rule.window, rule.window)
        doc_hashes = hashes.take(doc_pos[:, None] + relative_pos, mode="clip")
        item_hashes = self._hashes.take(item_pos[:, None] + relative_pos, mode="clip")
        cumulative_mismatches = np.pad(
            np.cumsum(doc_hashes != item_hashes, axis=1), ((0, 0), (1, 0))
        )
        mismatches_at_end = np.take_along_axis(
            cumulative_mismatches, np.arange(rule.window) + width, axis=1
        )
        max_mismatches = np.where(
            width == rule.window, rule.substitutions, rule.short_substitutions
        )
        start = doc_pos[:, None] + relative_pos[: rule.window]
        is_match = (
            mismatches_at_end - cumulative_mismatches[:, : rule.window]
            <= max_mismatches
        )
        hit_idx, window_idx = np.nonzero(
            is_match & (start >= min_start) & (start + width <= max_end)
        )
        start = start[hit_idx, window_idx]
        windows = [
            doc[hit_idx],
            item[hit_idx],
            shift[hit_idx],
            start,
            start + width[hit_idx, 0],
        ]
        return _merge_windows(np.column_stack(windows))


def _merge_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (doc, item, shift, start, end) rows with the same alignment."""
    if not len(windows):
        return windows
    windows = windows[np.lexsort(windows.T[::-1])]
    doc, item, shift, start, end = windows.T
    group_offset = (
        np.cumsum(opens_group(doc) | opens_group(item) | opens_group(shift)) << 32
    )
    running_max_end = np.maximum.accumulate(group_offset + end)
    run_starts = np.flatnonzero(
        group_offset + start > np.concatenate([[0], running_max_end[:-1]])
    )
    return np.column_stack(
        [windows[run_starts, :4], np.maximum.reduceat(end, run_starts)]
    )
