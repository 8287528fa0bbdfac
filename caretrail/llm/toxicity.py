"""Toxic passage detection based on high-scoring word segments.

Words are weighted by their log-odds between toxic and clean documents under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). One linear scan finds all maximal scoring segments of a text
(Ruzzo and Tompa, ISMB 1999). The top segment score in clean text follows an extreme-value
distribution (Karlin and Altschul, PNAS 1990), which gives a segment's significance for a text of
that length. Short passages are thus detected in long texts, and length alone does not flag a text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from caretrail.llm.arrays import (
    block_slices,
    group_starts,
    opens_group,
    rebatch_by_text_size,
)
from caretrail.llm.documents import (
    Batches,
    encode_documents,
    map_batches,
    map_column,
    text_bytes,
)
from caretrail.llm.words import HashIndex, Words, masked_hashes, split_words
from caretrail.sources.staging import releases_staged, stage

# Each word is weighted both in full and by its prefix, which generalizes to unseen inflections.
TERM_LENGTHS = (None, 5)
# Cap on a term's count per document, so that no single document determines a weight.
COUNTS_PER_DOCUMENT = 5
PRIOR_COUNT = 4.0
# Keep a term only if a likelihood-ratio test (p of about 1/4,000) puts it above MIN_LOG_ODDS.
MIN_LOG_ODDS = 1.0
MIN_DEVIANCE = 12.0
# Per-word penalty. Gives clean text a negative drift but lets hits merge across a paragraph.
WORD_COST = 0.02
N_FOLDS = 5
COUNT_BLOCK_BYTES = 1 << 21

_TERM_COUNT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("term", "fold", "toxic", "clean")]
)
_SEGMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_SCAN_TYPE = pa.struct([("n_words", pa.int64()), ("segments", pa.list_(_SEGMENT_TYPE))])


class Lexicon:
    """The terms that are significantly more frequent in toxic text, with their log-odds."""

    def __init__(self, terms: np.ndarray, log_odds: np.ndarray):
        self._index = HashIndex(terms[log_odds > 0].view(np.uint64))
        self._log_odds = log_odds[log_odds > 0]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple]]]:
        """Yield each text's word count and maximal segments, with offsets in code points."""
        for rows in block_slices(texts):
            words = split_words(texts[rows])
            weights = self._weigh(words)
            all_hits = np.flatnonzero(weights)
            hits_by_text = np.split(
                all_hits, np.searchsorted(all_hits, words.offsets[1:-1])
            )
            for i, (n_words, hits) in enumerate(
                zip(np.diff(words.offsets), hits_by_text)
            ):
                spans = find_maximal_segments(
                    zip(hits.tolist(), weights[hits].tolist()), WORD_COST
                )
                yield n_words, [
                    (*words.char_spans(i, a, b), score) for a, b, score in spans
                ]

    def _weigh(self, words: Words) -> np.ndarray:
        weights = np.zeros(words.offsets[-1])
        for n_chars in TERM_LENGTHS:
            positions, slots, _ = self._index.probe(words.hashes(n_chars))
            log_odds = self._log_odds[self._index.entries(slots)]
            weights[positions] = np.maximum(weights[positions], log_odds)
        return weights


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in clean text.

    In ``n`` words, ``rate * n * exp(-decay * x)`` segments are expected to score at least ``x``.
    """

    rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log p-value of a segment score in clean text of ``n_words`` words."""
        log_expected = log(n_words * self.rate) - score * self.decay
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the summed negative log p-values of a text's segments."""

        def add_surprise(acc: Column, segment: Column) -> Column:
            return acc + self.surprise(segment["score"], scan["n_words"])

        return log1p(aggregate(scan["segments"], lit(0.0), add_surprise))


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by ``fit_toxicity``. ``slope`` and ``intercept`` map evidence to log-odds."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    slope: float
    intercept: float

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, ``n_words`` and toxic ``passages``.

        A passage has a ``start`` and ``end`` in code points, its summed log-odds ``score`` and a
        ``p_value`` of at most ``significance``. Only the text is scored, without truncation. Null
        and empty texts get the lowest score. Rows with a null or duplicate id are preserved, extra
        columns are ignored, and empty input returns no rows.
        """
        scan = F.col("scan")

        def with_p_value(segment: Column) -> Column:
            neg_log_p = self.law.surprise(segment["score"], scan["n_words"])
            return segment.withField("p_value", exp(-neg_log_p))

        segments = transform(scan["segments"], with_p_value)
        return docs.select("doc_id", self._scan()).select(
            "doc_id",
            self._probability(scan).alias("score"),
            "scan.n_words",
            F.filter(segments, lambda seg: seg["p_value"] <= significance).alias(
                "passages"
            ),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        scanned_df = docs.select(struct("*").alias("row"), self._scan())
        return scanned_df.where(self._probability(F.col("scan")) < threshold).select(
            "row.*"
        )

    def _scan(self) -> Column:
        # Wrap in explode so the scan is evaluated once, however many expressions reference it.
        return explode(
            array(_scan_with_lexicons([self.lexicon], lit(0), text_bytes()))
        ).alias("scan")

    def _probability(self, scan: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * self.law.evidence(scan)))


@releases_staged
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by hash, and the top ``max_terms`` terms
    by weight are kept. Exact duplicates and most near-duplicates count once. The null distribution
    and the calibration are fitted on out-of-fold scores.

    Labels other than 0 and 1, and labels with a null or unknown id, are ignored. A document with
    conflicting labels is treated as toxic. If either class has no examples, the model cannot
    discriminate and every text scores below 0.5.
    """
    examples = stage(_build_training_examples(docs, labels, max_examples))
    lexicon, *out_of_fold_lexicons = _fit_lexicons(examples, max_terms)
    scan = _scan_with_lexicons(out_of_fold_lexicons, F.col("fold"), F.col("text"))
    scans = stage(examples.select("toxic", scan.alias("scan")))
    null_dist = _fit_null_distribution(scans.where("toxic = 0").select("scan.*"))
    data = scans.select(null_dist.evidence(F.col("scan")), "toxic").toArrow()
    return ToxicityModel(
        lexicon, null_dist, *_calibrate(*(col.to_numpy() for col in data.columns))
    )


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], cost: float
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time, as (start word, end word, score).

    Every word scores ``-cost``, plus its weight if it is among the (position, weight) ``hits``.
    """
    segments, cumulative_weight = [], 0.0
    for start, weight in hits:
        low, cumulative_weight = (
            cumulative_weight - cost * start,
            cumulative_weight + weight,
        )
        end, high = start + 1, cumulative_weight - cost * (start + 1)
        if high <= low:
            continue
        # Each segment points to the nearest earlier one with a lower starting score, so the search
        # can skip those in between.
        predecessor = len(segments) - 1
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, prev_predecessor = segments[predecessor]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[predecessor:]
            predecessor = prev_predecessor
        segments.append((start, end, low, high, predecessor))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return one ``text`` per label and near-duplicate cluster, with ``toxic`` and ``fold``."""
    valid = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").try_cast("long")
    ).dropna()
    valid = (
        valid.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid = valid.join(encode_documents(docs).select("doc_id"), "doc_id", "left_semi")
    sample = valid.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = encode_documents(docs).join(broadcast(sample), "doc_id")
    clusters = labelled.withColumn(
        "family", map_column(_min_shingle_hash, pa.int64(), F.col("text"))
    )
    return (
        clusters.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select(pmod(xxhash64("family"), N_FOLDS).alias("fold"), "toxic", "text")
        .sortWithinPartitions("fold")
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over five-word shingles, which near-duplicates tend to share."""
    minhashes = []
    for rows in block_slices(texts):
        words = split_words(texts[rows])
        for doc in np.split(words.hashes(), words.offsets[1:-1]):
            minhashes.append(
                masked_hashes(doc, "11111"[: len(doc)]).min() if len(doc) else 0
            )
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def _count_terms(batches: Batches) -> Batches:
    """Count each term's occurrences in toxic and clean texts, per block and fold."""
    for block in rebatch_by_text_size(batches, COUNT_BLOCK_BYTES):
        for fold, rows in _iter_runs(block["fold"]):
            words, is_toxic = (
                split_words(block["text"][rows]),
                block["toxic"][rows].to_numpy(),
            )
            doc_indices = np.repeat(np.arange(len(is_toxic)), np.diff(words.offsets))
            for n_chars in TERM_LENGTHS:
                terms = pa.array(
                    words.hashes(n_chars).view(np.int64)
                ).dictionary_encode()
                occurrences = doc_indices << 32 | terms.indices.to_numpy()
                pairs, counts = np.unique(occurrences, return_counts=True)
                doc, term = np.divmod(pairs, 1 << 32)
                counts = np.minimum(counts, COUNTS_PER_DOCUMENT)
                sums = [
                    np.bincount(term, counts * (is_toxic[doc] == label))
                    for label in (1, 0)
                ]
                folds = np.full(len(terms.dictionary), fold)
                yield pa.record_batch(
                    [terms.dictionary, folds, *sums], _TERM_COUNT_SCHEMA
                )


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return a lexicon fitted on all examples, followed by one for each held-out fold."""
    held_out = range(-1, N_FOLDS)
    sums = [
        array(
            [
                F.sum(F.col(label) * (F.col("fold") != fold).cast("long"))
                for fold in held_out
            ]
        )
        for label in ("toxic", "clean")
    ]
    counts = stage(map_batches(examples, _count_terms, _TERM_COUNT_SCHEMA))
    totals = zip(*counts.agg(*sums).first())
    terms = counts.groupBy("term").agg(sums[0].alias("toxic"), sums[1].alias("clean"))
    weights = [
        _significant_log_odds(F.col("toxic")[n], F.col("clean")[n], *total).alias(
            f"lexicon{n}"
        )
        for n, total in enumerate(totals)
    ]
    weighted = terms.select("term", *weights)
    score = greatest(*weighted.columns[1:])
    top_terms = (
        weighted.where(score > 0)
        .orderBy(score.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms, *columns = (column.to_numpy() for column in top_terms.columns)
    return [Lexicon(terms, log_odds) for log_odds in columns]


def _significant_log_odds(
    toxic: Column, clean: Column, total_toxic: int | None, total_clean: int | None
) -> Column:
    """Return a term's smoothed log-odds if statistically significant, and 0 otherwise.

    The prior adds ``PRIOR_COUNT`` pseudo-counts per term, split in proportion to the class totals.
    """
    if not total_toxic or not total_clean:
        return lit(0.0)
    p_toxic = total_toxic / (total_toxic + total_clean)
    log_odds = log(toxic / p_toxic + PRIOR_COUNT) - log(
        clean / (1 - p_toxic) + PRIOR_COUNT
    )
    odds = math.exp(MIN_LOG_ODDS) * total_toxic / total_clean
    deviance = sum(
        when(count > 0, 2 * count * log(count / (toxic + clean) / expected)).otherwise(
            0
        )
        for count, expected in ((toxic, odds / (1 + odds)), (clean, 1 / (1 + odds)))
    )
    return when((toxic > clean * odds) & (deviance > MIN_DEVIANCE), log_odds).otherwise(
        0.0
    )


def _scan_with_lexicons(
    lexicons: Sequence[Lexicon], lexicon_index: Column, text: Column
) -> Column:
    """Scan each text with the lexicon at ``lexicon_index``.

    The lexicons are broadcast, and their size is bounded by ``max_terms``.
    """
    lexicons_bc = SparkSession.active().sparkContext.broadcast(lexicons)

    def scan(indices: pa.Array, texts: pa.Array) -> pa.Array:
        runs = (
            lexicons_bc.value[index].scan(texts[rows])
            for index, rows in _iter_runs(indices)
        )
        return pa.array([result for run in runs for result in run], _SCAN_TYPE)

    return map_column(scan, _SCAN_TYPE, lexicon_index, text)


def _iter_runs(values: pa.Array) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of consecutive equal values as (value, row slice) pairs."""
    values = values.to_numpy()
    starts = group_starts(values).tolist()
    return zip(
        values[opens_group(values)].tolist(),
        map(slice, starts, [*starts[1:], len(values)]),
    )


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Estimate the segment rate and mean score, smoothed with one minimum-weight pseudo-segment."""
    scores = aggregate("segments.score", lit(0.0), lambda acc, score: acc + score)
    sums = clean_scans.agg(
        F.sum("n_words"), F.sum(size("segments")), F.sum(scores)
    ).first()
    n_words, n_segments, total_score = (value or 0 for value in sums)
    rate = (n_segments + 1) / (n_words + 1)
    mean = (total_score + MIN_LOG_ODDS) / (n_segments + 1)
    return ExtremeValueDistribution(rate, 1 / mean)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the fit finite when the classes are separable."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    fallback = 0.0, float(min(np.log((n_toxic + 1) / (n_clean + 1)), -1))
    if not (n_toxic and n_clean and np.ptp(evidence)):
        return fallback
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([evidence, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T * (predicted * (1 - predicted)) @ features + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist()) if coefficients[0] > 0 else fallback
