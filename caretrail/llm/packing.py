"""Online bin packing with the Sum-of-Squares algorithm (Csirik et al., JACM 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretrail.llm.sequences import Piece, Window, fill_level, pack_partitions

MAX_OPEN_TOKENS = 1 << 23

_PIECE_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")],
        *[(name, pa.int64()) for name in ("sequence_id", "offset")],
        ("ids", pa.binary()),
    ]
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer: str | PathLike | None = None,
    fill_gaps: bool = True,
) -> DataFrame:
    """Pack each document's token IDs, plus ``end_id``, into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` in the document, the
    document's token count ``doc_tokens``, the ``sequence_id``, the ``offset`` in that sequence, and
    the token ``ids`` as little-endian uint32. Every token belongs to exactly one piece, and pieces
    are contiguous within a sequence.

    Long documents are split into full sequences first. Each document's remainder is placed,
    unsplit, at the fill level that minimizes the sum of squared open-window counts per level, with
    ties going to the highest level. With ``fill_gaps``, windows still open at the end of a
    partition are filled by splitting the emptiest ones, leaving at most one of them padded.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate IDs are packed
    normally, extra columns are ignored, and empty input produces an empty DataFrame.
    """
    pack = partial(pack_online, capacity=capacity, fill_gaps=fill_gaps)
    return pack_partitions(
        docs,
        pack,
        _build_piece_batch,
        _PIECE_SCHEMA,
        capacity=capacity,
        end_id=end_id,
        tokenizer=tokenizer,
    )


def pack_online(
    pieces: Iterator[Piece], capacity: int, fill_gaps: bool
) -> Iterator[Window]:
    """Yield each window as soon as it is full, and flush the remaining windows at the end.

    Piece lengths that never add up to ``capacity`` would let open windows accumulate without bound,
    so all are flushed whenever their total capacity exceeds ``MAX_OPEN_TOKENS``.
    """
    level_counts = np.zeros(capacity + 1, np.int64)
    windows_by_level: dict[int, list[Window]] = defaultdict(list)

    def flush_windows() -> Iterator[Window]:
        levels = sorted(windows_by_level, reverse=True)
        fullest_first = deque(
            window for level in levels for window in windows_by_level.pop(level)
        )
        level_counts[:] = 0
        return (
            _fill_from_emptiest(fullest_first, capacity)
            if fill_gaps
            else iter(fullest_first)
        )

    for piece in pieces:
        level = find_best_fill_level(level_counts, len(piece.ids))
        window = windows_by_level[level].pop() if level else []
        level_counts[level] -= level > 0
        window.append(piece)
        level += len(piece.ids)
        if level == capacity:
            yield window
            continue
        windows_by_level[level].append(window)
        level_counts[level] += 1
        if len(window) == 1 and level_counts.sum() * capacity > MAX_OPEN_TOKENS:
            yield from flush_windows()
    yield from flush_windows()


def find_best_fill_level(level_counts: np.ndarray, length: int) -> int:
    """Return the fill level at which adding ``length`` tokens minimizes the sum of squares.

    ``level_counts`` holds the number of open windows per level. A result of 0 means a new window.
    """
    source_counts = level_counts[:-length]
    target_counts = level_counts[length:]
    cost_delta = 2 * target_counts + 1
    cost_delta[-1] = 0
    cost_delta[1:] -= 2 * source_counts[1:] - 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _fill_from_emptiest(
    fullest_first: deque[Window], capacity: int
) -> Iterator[Window]:
    while fullest_first:
        window = fullest_first.popleft()
        gap = capacity - fill_level(window)
        while gap and fullest_first:
            source_window = fullest_first[-1]
            head, remainder = source_window.pop().split(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                source_window.append(remainder)
            elif not source_window:
                fullest_first.pop()
        yield window


def _build_piece_batch(windows: dict[int, Window]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows.items():
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)
