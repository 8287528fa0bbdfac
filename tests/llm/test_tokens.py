"""Tests for token encoding, counting and packing against reference tokenizers and packers."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from caretrail.llm import packing, token_matrices, tokenizing
from caretrail.llm.queries import packed_pieces, stored_token_matrices
from caretrail.llm.sequences import Piece, fill_level
from caretrail.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_edge_case_rows,
    make_documents_df,
)
from tests.support import collect_tuples

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85   　aZ7.'é×日😀", "'s", "'ll", " the", "  "]


@cache
def definition(name: str = tokenizing.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def ids_of(text: str | None, name: str = tokenizing.DEFAULT_VOCABULARY) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_all(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)]


def assert_contiguous(pieces, capacity: int) -> list[int]:
    fill_levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id] and piece.length > 0
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) <= capacity
    return list(fill_levels.values())


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example(["a\n\n", "b\n\n", "", "0"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_all(tokenizing.encoder_for(definition()), texts) == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoding_matches_reference_across_vocabularies_and_cache_states(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 10)
    encoder = tokenizing.Encoder(definition(name))
    texts = [*EDGE_CASE_TEXTS[1:], TextGenerator(1).text(900)]
    for _ in range(2):
        assert encode_all(encoder, texts) == [ids_of(text, name) for text in texts]


def test_histogram_truncation_totals_and_quantiles_match_numpy(spark):
    rows = make_edge_case_rows(long_words=25_000)
    lengths = np.array([len(ids_of(text)) for _, text in rows])
    histogram = length_histogram(make_documents_df(spark, rows))
    assert dict(collect_tuples(histogram, "n_tokens", "n_docs")) == Counter(
        lengths.tolist()
    )
    for row in histogram.collect():
        assert (row.total_docs, row.total_tokens) == (len(rows), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == (lengths <= row.n_tokens).mean()

    def compute_expected(limits):
        retained_tokens = np.minimum(lengths, np.array(limits)[:, None]).sum(axis=1)
        truncated_docs = (lengths > np.array(limits)[:, None]).sum(axis=1)
        return list(
            zip(
                limits, retained_tokens, lengths.sum() - retained_tokens, truncated_docs
            )
        )

    assert sorted(collect_tuples(truncated_totals(histogram))) == compute_expected(
        range(lengths.max() + 1)
    )
    assert sorted(
        collect_tuples(truncated_totals(histogram, [0, 2, 10**9]))
    ) == compute_expected([0, 2, 10**9])
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    quantiles = dict(
        zip(probabilities, np.quantile(lengths, probabilities, method="inverted_cdf"))
    )
    assert dict(collect_tuples(length_quantiles(histogram, probabilities))) == quantiles


def test_best_fill_level_minimizes_sum_of_squares():
    rng, capacity = random.Random(2), 12
    for _ in range(500):
        counts = np.array([0, *rng.choices(range(4), k=capacity - 1), 0])
        length, costs = rng.randint(1, capacity), {}
        for level in range(capacity - length, -1, -1):
            if level == 0 or counts[level]:
                new_counts = counts.copy()
                new_counts[[level, level + length]] += (-1, 1)
                costs[level] = (new_counts[1:-1] ** 2).sum()
        assert packing.find_best_fill_level(counts, length) == min(costs, key=costs.get)


def test_sum_of_squares_packing_on_known_example():
    # Best fit would put the 3-token piece in the window filled to 7. Sum of squares picks one of
    # the windows filled to 6, because two are open at that level.
    windows = packing.pack_online(
        iter(make_pieces([6, 6, 7, 3, 4])), capacity=10, fill_gaps=False
    )
    assert [[piece.doc_id for piece in window] for window in windows] == [
        [0, 4],
        [1, 3],
        [2],
    ]


def test_partial_windows_are_flushed_at_open_token_limit(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 100)
    pending_pieces = iter(make_pieces([6] * 1000))
    assert (
        fill_level(
            next(packing.pack_online(pending_pieces, capacity=10, fill_gaps=True))
        )
        == 10
    )
    assert len(list(pending_pieces)) == 989


@pytest.mark.parametrize("fill_gaps", [True, False])
def test_packing_preserves_all_document_tokens(spark, fill_gaps):
    rows = make_edge_case_rows()
    pieces = packing.pack_documents(
        make_documents_df(spark, rows), 100, fill_gaps=fill_gaps
    ).collect()
    expected = Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in ((doc_id, [*ids_of(text), 1]) for doc_id, text in rows)
        for pos, token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    fill_levels = assert_contiguous(pieces, 100)
    if fill_gaps:
        assert sum(level < 100 for level in fill_levels) <= 3
    else:
        assert all(piece.start % 100 == 0 for piece in pieces)


def test_sample_packs_with_one_padded_sequence_and_valid_checksums(spark, sample):
    pieces = packed_pieces(spark, sample).collect()
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    ids = {row["doc_id"]: np.array([*ids_of(row["text"]), 1], "<u4") for row in rows}
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    fill_levels = assert_contiguous(pieces, 2048)
    assert (
        sum(fill_levels) == sum(map(len, ids.values())) > 2048 * (len(fill_levels) - 1)
    )
    assert pieces == packed_pieces(spark, sample).collect()


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_level = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if best_level:
            fill_levels.remove(best_level)
        fill_levels.append(best_level + length)
    windows = token_matrices.best_fit_decreasing(make_pieces(lengths), capacity)
    assert sorted(map(fill_level, windows)) == sorted(fill_levels)


@pytest.mark.parametrize("id_type", ["uint16", "uint32"])
def test_written_matrices_round_trip_all_documents(spark, tmp_path, id_type):
    rows = make_edge_case_rows()
    packed_df = token_matrices.packed_matrices(
        make_documents_df(spark, rows), 64, 50256, 7, id_type
    )
    token_matrices.write_matrices(packed_df, tmp_path / "out")
    table = pq.read_table(tmp_path / "out")
    chunks = defaultdict(list)
    for row, ids, positions, bounds in zip(
        table.to_pylist(), *token_matrices.as_matrices(table)
    ):
        assert (ids[bounds[-1] :] == 7).all() and not positions[bounds[-1] :].any()
        for doc_id, start, offset, end in zip(
            row["doc_ids"], row["doc_starts"], bounds, bounds[1:]
        ):
            assert positions[offset:end].tolist() == list(range(end - offset))
            chunks[doc_id, start].append(ids[offset:end].tolist())
    for doc_id, text in rows:
        ids = [*ids_of(text), 50256]
        for start in range(0, len(ids), 64):
            chunks[doc_id, start].remove(ids[start : start + 64])
    assert not any(chunks.values())


def test_sample_matrices_have_low_padding_overhead(spark, sample):
    assert (
        np.mean(collect_tuples(stored_token_matrices(spark, sample), "n_tokens"))
        > 0.97 * 2048
    )


def test_token_id_overflow_raises(spark):
    docs_df = make_documents_df(spark, [(1, "hello")])
    with pytest.raises(PythonException, match="wider id_type"):
        token_matrices.packed_matrices(docs_df, 8, 0, 0, "uint8").collect()


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert length_histogram(docs_df).first().n_tokens == len(ids_of("a�b"))


@pytest.mark.parametrize(
    "operator",
    [length_histogram, packing.pack_documents, token_matrices.packed_matrices],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
