"""Exact token statistics from a histogram of tokenized document lengths.

The corpus is scanned once, and only per-length counts are shuffled. A corpus of ``n`` tokens has
at most ``sqrt(2 n) + 1`` distinct lengths, so all downstream queries run on a small table.
"""

from collections.abc import Sequence
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from caretrail.llm import tokenizing
from caretrail.llm.arrays import rebatch_by_text_size
from caretrail.llm.documents import Batches, build_record_batch, map_batches
from caretrail.operators.ordered import group_and_order
from caretrail.sources.staging import releases_staged, stage

LIMITS_PER_CHUNK = 65_536
_LENGTH_SCHEMA = pa.schema([("n_tokens", pa.int64())])


@releases_staged
def length_histogram(
    docs: DataFrame, tokenizer: str | PathLike | None = None
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with its count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are cumulative sums over this and all greater lengths.
    ``truncated_tokens`` is the corpus size after truncating every document to this length,
    ``quantile`` is the fraction of documents at or below it, and ``shorter_length`` is the next
    smaller length, or -1. Every row includes ``total_docs`` and ``total_tokens``.

    Only ``text`` is read. Null and empty texts have zero tokens, long texts are tokenized in full,
    duplicate rows are counted separately, and empty input returns no rows.
    """
    vocabulary = tokenizing.broadcast_vocabulary(docs.sparkSession, tokenizer)

    def count_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, tokenizing.BLOCK_BYTES):
            _, offsets = tokenizing.encoder_for(vocabulary.value).encode(batch["text"])
            yield build_record_batch(_LENGTH_SCHEMA, n_tokens=np.diff(offsets))

    lengths = map_batches(
        docs.select(tokenizing.valid_utf8_text()), count_tokens, _LENGTH_SCHEMA
    )
    counts = stage(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    length = col("n_tokens")
    n_docs = col("n_docs")
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    longest_first = group_and_order(counts.withColumn("rank", -length), [], ["rank"])
    cumulative = longest_first.running_sum(
        docs_at_least=n_docs, tokens_at_least=length * n_docs
    )
    docs_at_least = col("docs_at_least")
    return cumulative.following(shorter_length=length).rows.select(
        length,
        n_docs,
        docs_at_least,
        "tokens_at_least",
        (total_tokens - col("tokens_at_least") + length * docs_at_least).alias(
            "truncated_tokens"
        ),
        ((total_docs - docs_at_least + n_docs) / total_docs).alias("quantile"),
        coalesce("shorter_length", lit(-1)).alias("shorter_length"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``truncated_docs`` for each ``context_limit``.

    ``limits`` defaults to every value from 0 to the maximum document length. Each limit uses the
    histogram row with the smallest length at or above it, falling back to the longest length.
    """
    min_limit = col("shorter_length") + 1
    length = col("n_tokens")
    if limits is None:
        chunk_starts = explode(sequence(min_limit, length, lit(LIMITS_PER_CHUNK)))
        histogram = histogram.withColumn("chunk", chunk_starts)
        row_limits = sequence(
            "chunk", least(col("chunk") + (LIMITS_PER_CHUNK - 1), length)
        )
    else:
        if min(limits, default=0) < 0:
            raise ValueError("Context limits cannot be negative")
        is_longest = col("docs_at_least") == col("n_docs")
        requested_limits = lit(sorted(set(limits))).cast("array<long>")
        row_limits = F.filter(
            requested_limits, lambda x: (x >= min_limit) & ((x <= length) | is_longest)
        )
    limit = col("context_limit")
    lost_tokens = col("tokens_at_least") - least(limit, length) * col("docs_at_least")
    untruncated_docs = when(limit >= length, col("n_docs")).otherwise(0)
    return histogram.withColumn("context_limit", explode(row_limits)).select(
        limit,
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        (col("docs_at_least") - untruncated_docs).alias("truncated_docs"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares lie between 0 and 1")
    n_shorter_docs = col("total_docs") - col("docs_at_least")
    rank = ceil(col("share").cast("decimal(16,15)") * col("total_docs"))
    return (
        histogram.withColumn(
            "share", explode(lit(sorted(set(probabilities))).cast("array<double>"))
        )
        .where(
            greatest(rank, lit(1)).between(
                n_shorter_docs + 1, n_shorter_docs + col("n_docs")
            )
        )
        .select("share", "n_tokens")
    )
