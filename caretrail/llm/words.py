"""Vectorized splitting of a block of texts into case-folded words, with no per-word Python loop."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from caretrail.llm.arrays import lengths_to_offsets, mix_hashes, hash_spans

WORDS_PER_STEP = 1 << 15

# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]+"
_SINGLE_CHAR_WORD_FLAG = 1 << 31


@dataclass(frozen=True)
class Words:
    """Flattened words of several texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.

    A word is a run of letters, marks and digits. Case, whitespace and punctuation are ignored.
    """

    offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _text_starts: np.ndarray
    _folded: np.ndarray

    def hashes(self, n_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``n_chars`` characters."""
        ends = (
            self._ends
            if n_chars is None
            else np.minimum(self._ends, self._starts + n_chars)
        )
        hashes = np.full(len(ends), n_chars or 0, np.uint64)
        for start in range(0, len(ends), WORDS_PER_STEP):
            chunk = slice(start, start + WORDS_PER_STEP)
            offset = self._starts[start]
            chars = self._folded[offset : ends[chunk][-1]]
            hashes[chunk] += hash_spans(
                chars, self._starts[chunk] - offset, ends[chunk] - offset
            )
        return mix_hashes(hashes)

    def char_spans(
        self, text_indices, start_words, end_words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end code point offsets within their texts."""
        text_starts = self._text_starts[text_indices]
        return (
            self._starts[start_words] - text_starts,
            self._ends[end_words - 1] - text_starts,
        )


def split_words(texts: pa.Array) -> Words:
    """Split an array of UTF-8 encoded texts into words."""
    decoded = [f"\n{text.decode(errors='replace')}\n" for text in texts.to_pylist()]
    text_starts = lengths_to_offsets(list(map(len, decoded))) + 1
    folded = _build_case_folding_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    in_word = folded != 0
    is_joinable = in_word & (folded < _SINGLE_CHAR_WORD_FLAG)
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    offsets = np.searchsorted(starts, text_starts)
    return Words(offsets, starts, ends, text_starts, folded)


def masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Slide ``mask`` over the word hashes, combining those selected by its 1 bits per window."""
    n_windows = max(len(hashes) - len(mask) + 1, 0)
    combined = np.full(n_windows, int(mask, 2), np.uint64)
    for shift, bit in enumerate(mask):
        if bit == "1":
            combined += hashes[shift : shift + n_windows]
            combined *= np.uint64(0x9E3779B97F4A7C15)
    return combined


class HashIndex:
    """Lookup index over a fixed array of 64-bit hashes. A prefix bitmap filters out most misses."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable").astype(np.int32)
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 6, 24)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input position, first slot and slot count of each hash found in the index."""
        positions = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        first_slots = np.searchsorted(self._sorted, hashes[positions], "left")
        counts = np.searchsorted(self._sorted, hashes[positions], "right") - first_slots
        return positions[counts > 0], first_slots[counts > 0], counts[counts > 0]

    def entries(self, slots: np.ndarray) -> np.ndarray:
        """Map sorted slots back to positions in the original hash array."""
        return self._order[slots]


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a table that maps word characters to lowercase and all other code points to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(code_points)
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", characters):
        table[slice(*match.span())] = code_points[slice(*match.span())]
    for uppercase_match in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
        table[uppercase_match.start()] = ord(uppercase_match[0].lower()[0])
    for match in regex.finditer(_UNSPACED_SCRIPT_PATTERN, characters):
        table[slice(*match.span())] |= _SINGLE_CHAR_WORD_FLAG
    return table
