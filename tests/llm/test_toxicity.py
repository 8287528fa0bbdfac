"""Tests for toxic passage detection. The insults are made-up words."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from caretrail.llm.queries import toxicity_scores
from caretrail.llm.toxicity import fit_toxicity, find_maximal_segments
from tests.brute_force import reference_roc_auc
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples

INSULTS = ["grobnix", "grobnits", "zwarf", "quagglish"]


def brute_force_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best_score, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if best_score <= 0:
        return []
    segment = (offset + a, offset + b, best_score)
    return [
        *brute_force_segments(scores[:a], offset),
        segment,
        *brute_force_segments(scores[b:], offset + b),
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    generator, rows = TextGenerator(1), []
    for doc_id in range(100, 500):
        words = generator.words(100) + generator.choices(
            INSULTS, k=4 * (doc_id % 5 == 0)
        )
        rows.append((doc_id, " ".join(generator.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (102, 7),
        (9999, 1),
        (100, 0),
        (0, 0),
        (1, 0),
        *labels[:9],
    ]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        weights = rng.choices(
            [0, 0.25, 0.5, 1, 1.5, 3], [12, 1, 1, 2, 2, 1], k=rng.randrange(40)
        )
        hits = [(pos, weight) for pos, weight in enumerate(weights) if weight]
        assert find_maximal_segments(hits, 0.5) == brute_force_segments(
            [weight - 0.5 for weight in weights]
        )


def test_locates_all_passages_in_long_text_including_unseen_inflections(spark, model):
    generator = TextGenerator(2)
    passages = ["Zwarf, you quagglish ZWARF", "grobniest of all grobnizers"]
    text = "😀 " + f" {generator.text(30_000)} ".join(["start", *passages]) + "."
    (row,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert row.score > 0.5 and all(span.p_value < 0.01 for span in row.passages)


def test_edge_cases_score_low_and_only_toxic_rows_are_dropped(spark, model):
    clean_rows = make_edge_case_rows()
    scores = collect_tuples(
        model.score(make_documents_df(spark, clean_rows)), "doc_id", "score", "passages"
    )
    assert Counter(row[0] for row in scores) == Counter(row[0] for row in clean_rows)
    assert all(0 < score < 0.1 and not passages for _, score, passages in scores)
    toxic_rows = [(doc_id, "zwarf grobnix zwarf") for doc_id in (60, None, 70, 70)]
    filtered_df = model.drop_toxic(make_documents_df(spark, clean_rows + toxic_rows))
    assert Counter(collect_tuples(filtered_df)) == Counter(
        collect_tuples(make_documents_df(spark, clean_rows))
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_drops_no_rows_when_training_labels_lack_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, "zwarf zwarf zwarf"), (2, None)])
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, labels)).drop_toxic(docs_df).count()
        == 2
    )


def test_classifies_held_out_documents_accurately(spark, larger_sample):
    scores = toxicity_scores(spark, larger_sample).drop("passages").toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(larger_sample / "labels.parquet")
    )
    assert reference_roc_auc(held_out.toxic, held_out.score) > 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.88
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels = pd.read_parquet(sample / "labels.parquet")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(sample / "documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    original_scores, flipped_label_scores = (
        dict(collect_tuples(toxicity_scores(spark, path), "doc_id", "score"))
        for path in (sample, tmp_path)
    )
    assert original_scores == pytest.approx(flipped_label_scores)
