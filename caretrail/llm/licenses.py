"""Detect license statements using prioritized regex rules.

Each text is tokenized into words, and a rule runs only if one of its keywords is present, so most
texts skip regex matching entirely. Texts are scanned in the task that reads them, with no shuffle.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from caretrail.llm.arrays import rebatch_by_text_size
from caretrail.llm.documents import Batches, encode_documents, map_batches
from caretrail.llm.license_rules import RULES, Rule

# Lowercase A-Z and map non-alphanumeric ASCII to spaces. Non-ASCII bytes count as word characters.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)

_DETECTION_TYPE = pa.struct(
    [
        ("first_word", pa.int64()),
        ("end_word", pa.int64()),
        ("label", pa.string()),
        ("confidence", pa.float64()),
        ("is_base", pa.bool_()),
    ]
)
_SCAN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("detections", pa.list_(_DETECTION_TYPE)),
    ]
)


class Match(NamedTuple):
    """A matched word span ``[first, end)``. ``rank`` is the rule's index in priority order."""

    first: int
    end: int
    rank: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``detections`` sorted by position.

    Each detection has zero-based ``first_word`` and ``end_word`` offsets, a ``label``, a
    ``confidence`` from 0 to 1, and ``is_base``. Base rules report every match. Overlaps between
    matches of other rules are handled by ``resolve``.

    Texts are scanned in full. Null and empty texts have no words or detections. Rows with null or
    duplicate IDs are preserved, extra columns are ignored, and empty input produces an empty
    DataFrame.
    """
    rules = tuple(rules)

    def scan_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            columns = zip(*map(_get_scanner(rules).scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], *map(list, columns)], schema=_SCAN_SCHEMA
            )

    return map_batches(
        encode_documents(docs).drop("version"), scan_batches, _SCAN_SCHEMA
    )


def resolve(matches: Iterable[Match]) -> list[Match]:
    """Resolve overlapping matches by containment, then by rule priority.

    A match contained in a longer one is dropped, such as "General Public License" within "Lesser
    General Public License". For remaining overlaps, the higher-priority match is kept, with ties
    going to the rule listed first.
    """
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.first, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered_positions = [], set()
    for match in sorted(outermost, key=lambda match: match.rank):
        if covered_positions.isdisjoint(span := range(match.first, match.end)):
            covered_positions.update(span)
            selected.append(match)
    return selected


class Scanner:
    """License scanner with rules sorted by priority and indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = sorted(rules, key=lambda rule: -rule.priority)
        self._patterns = [
            re.compile(f" (?=({rule.pattern}) )".encode()) for rule in self._rules
        ]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rank, rule in enumerate(self._rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rank)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for a UTF-8 text."""
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        matches = list(self._matches(words))
        base_matches = [match for match in matches if self._rules[match.rank].is_base]
        other_matches = resolve(
            match for match in matches if not self._rules[match.rank].is_base
        )
        return len(words), [
            (first, end, rule.label, rule.priority / 100, rule.is_base)
            for first, end, rank in sorted(base_matches + other_matches)
            if (rule := self._rules[rank]).label
        ]

    def _matches(self, words: list[bytes]) -> Iterator[Match]:
        ranks = {
            rank
            for word in self._keywords.intersection(words)
            for rank in self._gated[word]
        }
        if not ranks:
            return
        padded_text = b" ".join([b"", *words, b""])
        hits = [
            (rank, hit)
            for rank in ranks
            for hit in self._patterns[rank].finditer(padded_text)
        ]
        word_ends = list(accumulate(len(word) + 1 for word in words)) if hits else []
        for rank, hit in hits:
            first, last = (bisect_left(word_ends, offset) for offset in hit.span(1))
            yield Match(first, last + 1, rank)


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
