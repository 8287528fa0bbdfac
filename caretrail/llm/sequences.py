"""Shared sequence packing utilities: splitting documents into pieces and assigning sequence ids.

Each partition is tokenized and packed in the task that reads it, so texts and token ids are never
shuffled and there are no hot keys. Rows are sorted within each partition first, so a task retried
after an executor failure produces the same sequences with the same ids.
"""

from collections.abc import Callable, Iterator
from itertools import chain, count, islice
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from caretrail.llm import tokenizing
from caretrail.llm.arrays import rebatch_by_text_size
from caretrail.llm.documents import Batches, map_batches

SEQUENCE_BITS = 32
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


Window = list[Piece]


def fill_level(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def pack_partitions(
    docs: DataFrame,
    pack: Callable[[Iterator[Piece]], Iterator[Window]],
    build_batch: Callable[[dict[int, Window]], pa.RecordBatch],
    schema: pa.Schema,
    *,
    capacity: int,
    end_id: int,
    tokenizer: str | PathLike | None,
) -> DataFrame:
    """Pack each partition's pieces into windows and pass them to ``build_batch``, keyed by sequence id."""
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    vocabulary = tokenizing.broadcast_vocabulary(docs.sparkSession, tokenizer)

    def iter_pieces(batches: Batches) -> Iterator[Piece]:
        for batch in rebatch_by_text_size(batches, tokenizing.BLOCK_BYTES):
            batch_token_ids, offsets = tokenizing.encoder_for(vocabulary.value).encode(
                batch["text"]
            )
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(batch_token_ids, offsets[1:-1])
            ):
                token_ids = np.append(doc_token_ids, doc_token_ids.dtype.type(end_id))
                for start in range(0, len(token_ids), capacity):
                    yield Piece(
                        doc_id,
                        len(token_ids),
                        start,
                        token_ids[start : start + capacity].copy(),
                    )

    def pack_partition(batches: Batches) -> Batches:
        first_batch = next((batch for batch in batches if len(batch)), None)
        if first_batch is None:
            return
        sequence_ids = count(first_batch["partition"][0].as_py() << SEQUENCE_BITS)
        windows = zip(sequence_ids, pack(iter_pieces(chain([first_batch], batches))))
        while batch_windows := dict(islice(windows, TOKENS_PER_BATCH // capacity + 1)):
            yield build_batch(batch_windows)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), tokenizing.valid_utf8_text()
    )
    with_partition_id = texts.withColumn("partition", spark_partition_id())
    return map_batches(
        with_partition_id.sortWithinPartitions("doc_id", "text"), pack_partition, schema
    )
