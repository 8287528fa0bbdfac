"""Tests for benchmark overlap detection against a brute-force search. All items are synthetic."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from caretrail.llm import decontamination
from caretrail.llm.decontamination import OverlapRule, decontaminate, find_overlaps
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples

OVERLAP_COLUMNS = (
    "doc_id",
    "item_id",
    "doc_word",
    "item_word",
    "n_words",
    "n_substituted",
)


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def brute_force_overlaps(docs, benchmark) -> Counter:
    overlaps = Counter()
    for doc_id, text in docs:
        doc_words = np.array(text.split())
        for item_id, item in benchmark:
            item_words = np.array(item.split())
            window_size, max_substitutions = (
                (13, 2) if len(item_words) >= 13 else (max(len(item_words), 8), 1)
            )
            for shift in range(
                window_size - len(item_words), len(doc_words) - window_size + 1
            ):
                positions = np.arange(
                    max(shift, 0), min(len(doc_words), shift + len(item_words))
                )
                mismatches = doc_words[positions] != item_words[positions - shift]
                covered = np.zeros(len(positions), bool)
                for start in range(len(positions) - window_size + 1):
                    covered[start : start + window_size] |= (
                        mismatches[start : start + window_size].sum()
                        <= max_substitutions
                    )
                boundaries = np.flatnonzero(
                    np.diff(covered, prepend=False, append=False)
                )
                for start, end in boundaries.reshape(-1, 2):
                    overlap = (
                        positions[start],
                        positions[start] - shift,
                        end - start,
                        mismatches[start:end].sum(),
                    )
                    overlaps[(doc_id, item_id, *overlap)] += 1
    return overlaps


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_overlaps_match_brute_force_on_two_word_vocabulary(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    generator = TextGenerator(1)
    docs, benchmark = (
        [
            (row_id, " ".join(generator.choices(["yes", "no"], k=size)))
            for row_id, size in enumerate(sizes)
        ]
        for sizes in (range(1, 50, 2), [3, 7, 8, 9, 12, 13, 14, 30, 30])
    )
    expected = brute_force_overlaps(docs, benchmark)
    result = find_overlaps(make_documents_df(spark, docs), items(spark, benchmark))
    assert (
        len(expected) > 50
        and Counter(collect_tuples(result, *OVERLAP_COLUMNS)) == expected
    )


def test_matches_with_any_two_substitutions_but_not_three(spark):
    words = [f"word{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if n in positions else w for n, w in enumerate(words))
        for positions in substitutions
    ]
    result = find_overlaps(
        make_documents_df(spark, enumerate(texts)), items(spark, [(1, " ".join(words))])
    )
    assert sorted(collect_tuples(result, "doc_id", "n_substituted")) == [
        (n, 2) for n in range(78)
    ]


def test_short_item_matches_with_any_one_substitution_but_not_two(spark):
    benchmark, texts, expected = [], [], []
    for size in range(8, 13):
        words = [f"item{size}word{n}" for n in range(size)]
        benchmark += [(size, " ".join(words)), (-size, TextGenerator(size).text(20))]
        for positions in [*combinations(range(size), 1), *combinations(range(size), 2)]:
            expected += [(len(texts), size, size, 1)] * (len(positions) == 1)
            texts.append(
                " ".join("other" if n in positions else w for n, w in enumerate(words))
            )
    result = find_overlaps(
        make_documents_df(spark, enumerate(texts)), items(spark, benchmark)
    )
    assert (
        sorted(collect_tuples(result, "doc_id", "item_id", "n_words", "n_substituted"))
        == expected
    )


def test_items_below_min_length_are_reported_and_match_with_custom_rule(spark):
    docs = make_documents_df(spark, [(1, "so what is blue then")])
    benchmark = items(
        spark, [(1, "What is blue?"), (1, "What is blue?"), (2, None), (3, "y " * 8)]
    )
    with pytest.warns(UserWarning, match="2 benchmark item.* fewer than 8 words"):
        assert decontaminate(docs, benchmark).count() == 1
    assert sorted(collect_tuples(decontamination.unsearched_items(benchmark))) == [
        (1, 3),
        (2, 0),
    ]
    exact_match_rule = OverlapRule(
        min_item_words=1, short_substitutions=0, short_masks=("1",)
    )
    assert collect_tuples(
        find_overlaps(docs, benchmark, exact_match_rule), *OVERLAP_COLUMNS
    ) == [(1, 1, 1, 0, 3, 0)]


def test_detects_and_drops_long_document_ending_in_reformatted_item(spark):
    generator = TextGenerator(4)
    clean_rows = make_edge_case_rows()
    item = generator.text(30)
    reformatted_item = re.sub(
        " ", lambda _: generator.choice([" — ", ",\n", " "]), item.upper()
    )
    contaminated_text = f"😀 {generator.text(60_000)} “{reformatted_item}”"
    docs = make_documents_df(
        spark,
        [*clean_rows, (60, contaminated_text), (None, item), (70, item), (70, item)],
    )
    benchmark = items(
        spark, [(5, item), (5, item), (6, None), (7, ""), (8, "x"), (None, "y " * 20)]
    )
    spans = Counter(
        collect_tuples(
            find_overlaps(docs, benchmark), "doc_id", "item_id", "start", "end"
        )
    )
    trailing_span = (
        60,
        5,
        len(contaminated_text) - len(reformatted_item) - 1,
        len(contaminated_text) - 1,
    )
    assert spans == {
        trailing_span: 1,
        (None, 5, 0, len(item)): 1,
        (70, 5, 0, len(item)): 2,
    }
    assert Counter(collect_tuples(decontaminate(docs, benchmark))) == Counter(
        collect_tuples(make_documents_df(spark, clean_rows))
    )


def test_text_without_spaces_is_matched_by_character(spark):
    item = "这是一个为测试而编造的中文句子没有空格"
    result = find_overlaps(
        make_documents_df(spark, [(1, f"前言。{item}。")]), items(spark, [(2, item)])
    )
    assert collect_tuples(result, "start", "n_words") == [(3, len(item))]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(short_masks=("11111",))


def test_empty_inputs_return_no_overlaps(spark):
    text = TextGenerator(5).text(20)
    assert (
        find_overlaps(make_documents_df(spark, []), items(spark, [(1, text)])).collect()
        == []
    )
    assert (
        decontaminate(make_documents_df(spark, [(1, text)]), items(spark, [])).count()
        == 1
    )
