"""Tests for repeated passage detection, using a brute-force index of all windows as reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from caretrail.llm import repeats
from caretrail.llm.arrays import lengths_to_offsets
from caretrail.llm.queries import repeated_bytes
from caretrail.llm.repeats import find_repeats, remove_repeats
from caretrail.llm.suffix_sort import split_anchored_runs, find_equal_prefix_groups
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples


def brute_force_repeats(rows, length: int) -> Counter:
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    results = Counter()
    for doc_id, text in rows:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                removed[start : start + length] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        deduped = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results[doc_id, len(text), tuple(zip(bounds[::2], bounds[1::2])), deduped] += 1
    return results


def collect_repeats(spark, rows, length: int) -> Counter:
    result = find_repeats(make_documents_df(spark, rows), length).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


def generate_overlapping_texts(seed: int, count: int) -> list[tuple]:
    """Generate rows with random IDs whose texts mix new words with substrings of earlier texts."""
    generator = TextGenerator(seed)
    texts = [generator.text(60)]
    while len(texts) < count:
        substrings = [
            generator.choice(texts)[generator.randrange(90) :][
                : generator.randrange(150)
            ]
            for _ in "ab"
        ]
        texts.append(generator.text(generator.randrange(12)).join(substrings))
    return list(zip(generator.sample(range(100, 10_000), count), texts))


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 30])
def test_radix_sort_groups_duplicate_windows_in_order(depth):
    rng = random.Random(depth)
    data = bytes(rng.choices([0, 1, 255], [12, 1, 1], k=4000))
    starts = np.arange(len(data) - depth + 1)
    members, bounds = find_equal_prefix_groups(
        np.frombuffer(data, np.uint8), starts, depth
    )
    positions = defaultdict(set)
    for start in starts:
        positions[data[start : start + depth]].add(start)
    expected = [
        positions[window] for window in sorted(positions) if len(positions[window]) > 1
    ]
    assert list(map(set, np.split(members, bounds[1:-1]))) == expected


@pytest.mark.parametrize("length", [1, 2, 9, 50])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(length):
    texts = [text.encode() for _, text in generate_overlapping_texts(3, 40)] + [
        b"",
        b"z" * 400,
        b"",
        b"q",
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    anchors, covered = {}, []
    for text_idx, run_start, count, anchor in zip(
        *split_anchored_runs(data, offsets, length)
    ):
        for start in range(run_start, run_start + count):
            assert (
                anchors.setdefault(texts[text_idx][start : start + length], anchor)
                == anchor
            )
            covered.append((text_idx, start))
    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


@pytest.mark.parametrize("length", [7, 50])
def test_edge_cases_match_brute_force(spark, length):
    rows = make_edge_case_rows() + generate_overlapping_texts(1, 200)
    rows.append((45, rows[11][1][1000:-1000]))
    assert collect_repeats(spark, rows, length) == brute_force_repeats(rows, length)


def test_repartitioning_skewed_buckets_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ITEMS_PER_BUCKET", 200)
    generator = TextGenerator(5)
    lines = [
        "a line that many pages have in it",
        "and one that is longer than a whole window is, too.",
    ]
    rows = [
        (n, f"{generator.text(9)} {lines[n % 2]} {generator.text(9)}")
        for n in range(400)
    ]
    rows.append((500, " ".join(text for _, text in rows[:30] * 3)))
    assert collect_repeats(spark, rows, 50) == brute_force_repeats(rows, 50)


def test_long_periodic_text_is_sorted_once_per_period(spark):
    unit = "tick tock, "
    rows = [
        (1, unit * 6),
        (2, f"<{unit * 500_000}>"),
        (3, "z" * 5_000_000),
        (4, "z" * 50),
    ]
    result = collect_tuples(
        find_repeats(make_documents_df(spark, rows)), "doc_id", "spans"
    )
    assert dict(result) == {1: [], 2: [(1, 5_500_001)], 3: [], 4: [(0, 50)]}


def test_minimum_repeat_length_boundary(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (1, passage),
        (2, f"({passage[:49]})"),
        (3, f"<{passage}>"),
        (4, passage[25:] + passage[:25]),
    ]
    result = find_repeats(make_documents_df(spark, [*rows, (5, "é" * 99)]))
    assert sorted(collect_tuples(result.where("size(spans) > 0"))) == [
        (3, 52, [(1, 51)], b"<>")
    ]


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    passage = TextGenerator(2).text(20)
    rows = [
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, passage)])
    result = remove_repeats(docs_df)
    assert result.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "new  end"), *rows[3:], (None, passage)]
    assert Counter(collect_tuples(result)) == Counter(
        collect_tuples(make_documents_df(spark, expected))
    )


def test_sample_report_matches_brute_force(spark, sample):
    rows = zip(
        *pq.read_table(sample / "documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_repeats(rows, 50)
    ]
    assert sorted(collect_tuples(repeated_bytes(spark, sample))) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_repeats(spark, [], 50) == Counter()
