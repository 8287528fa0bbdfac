"""Tests that winnowing matches the textbook algorithm and meets its detection guarantee."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, length
from xxhash import xxh64_intdigest

from caretrail.llm.neighbours import with_next_document
from caretrail.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples


def brute_force_winnow(text: str, gram: int, window: int) -> list[tuple]:
    word_hashes = [xxh64_intdigest(word.encode(), 42) for word in text.split()]
    hashes = []
    for start in range(max(len(word_hashes) - gram + 1, bool(word_hashes))):
        value = 0
        for word_hash in word_hashes[start : start + gram]:
            value = (value << 1 | value >> 63) % 2**64 ^ word_hash
        hashes.append((value + 2**63) % 2**64 - 2**63)
    selected_positions = {
        min(
            range(len(hashes))[start : start + width],
            key=lambda pos: (hashes[pos], -pos),
        )
        for width in (window, min(window, math.ceil(len(hashes) / window) or 1))
        for start in range(max(len(hashes) - width + 1, bool(hashes)))
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (20, 3)])
def test_fingerprints_are_rightmost_minima_of_ngram_hashes(spark, gram, window):
    generator = TextGenerator(gram)
    texts = [*map(generator.text, [*range(90), 20_000]), "tie " * 40, "tie break " * 30]
    texts += ["tie " * 80, "tie break " * 60]
    result = dict(
        collect_tuples(
            fingerprint_documents(
                make_documents_df(spark, enumerate(texts)), gram, window
            )
        )
    )
    assert result == {
        n: brute_force_winnow(text, gram, window) for n, text in enumerate(texts)
    }


def test_shared_twelve_word_passage_is_always_detected_at_correct_offset(spark):
    generator, rows = TextGenerator(9), []
    for n in range(100):
        passage = generator.text(12)
        rows += [
            (n, f"{generator.text(n)} {passage} end"),
            (-n - 1, f"{passage} {generator.text(30)}"),
        ]
    result = dict(collect_tuples(fingerprint_documents(make_documents_df(spark, rows))))
    for n in range(100):
        assert {(value, pos - n) for value, pos in result[n]} & set(
            map(tuple, result[-n - 1])
        )


def test_similarity_reflects_overlap_and_ignores_case_and_punctuation(spark):
    generator = TextGenerator(2)
    prefix = generator.text(600)
    suffix = generator.text(200)
    pairs = [
        (prefix, prefix.upper().replace(" ", ", — ")),
        (f"{prefix} {suffix}", f"{prefix} {generator.text(200)}"),
        (prefix, suffix),
        (None, "?!"),
        ("", "word"),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    similarity_df = df.select(
        jaccard_similarity(winnow(col("one")), winnow(col("other")))
    )
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        pytest.approx(0.6, abs=0.06),
        0,
        1,
        0,
    ]


def test_short_text_is_partially_similar_to_edited_copy(spark):
    generator, pairs = TextGenerator(3), []
    for size in [*range(6, 21)] * 5:
        text = generator.text(size)
        pairs += [
            (size, text, f"{text.rpartition(' ')[0]} edited"),
            (size, text, f"{text} added"),
        ]
    df = spark.createDataFrame(pairs, "size int, one string, other string")
    similarities = collect_tuples(
        df.select("size", jaccard_similarity(winnow(col("one")), winnow(col("other"))))
    )
    assert all(similarity > 0.3 for _, similarity in similarities)
    assert all(similarity < 1 for size, similarity in similarities if size <= 12)


def test_edge_cases_are_fingerprinted_without_python_udf_or_shuffle(spark, tmp_path):
    rows = make_edge_case_rows()
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    result = fingerprint_documents(spark.read.parquet(str(tmp_path / "docs")))
    formatted = collect_tuples(
        result.select("doc_id", format_fingerprint(col("fingerprint")))
    )
    assert Counter(doc_id for doc_id, _ in formatted) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {doc_id for doc_id, text in formatted if not text} == {0, 1, 2, 5, None}
    assert (
        dict(formatted)[50] == dict(formatted)[51] and dict(formatted)[9].count(":") > 5
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize("count", [0, 1, 2, 900])
def test_with_next_document_pairs_consecutive_rows_and_wraps_around(spark, count):
    ids = TextGenerator(count).sample(range(-(10**12), 10**12), count)
    rows = [(doc_id, f"text {doc_id}") for doc_id in ids]
    if count > 2:
        rows += [
            *make_edge_case_rows(10),
            *rows[:300],
            *[(doc_id, "another") for doc_id in ids[:300]],
        ]
    sorted_rows = sorted(
        (doc_id is not None, doc_id or 0, text or "", doc_id) for doc_id, text in rows
    )
    expected = Counter(
        (row[3], row[2], len(row[2]), (next_row[3], next_row[2], len(next_row[2])))
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    )
    assert (
        Counter(
            collect_tuples(
                with_next_document(make_documents_df(spark, rows), size=length("text"))
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
