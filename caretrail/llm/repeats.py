"""Exact substring deduplication across documents (Lee et al., ACL 2022).

The corpus suffix array only needs to be sorted up to the minimum match length, and only among
suffixes that could share a prefix of that length, so it is built in independent buckets:

1. Every window of ``length`` bytes gets an anchor (minimizer hash) that identical windows share.
   Anchors are shuffled without their text. Windows whose anchor occurs once must be unique and
   are filtered out.
2. The remaining windows are grouped into runs of overlapping windows and bucketed by anchor.
   Identical runs are deduplicated map-side, so even a passage that makes up a third of the corpus
   is shuffled only once per batch. A bucket that is still skewed, e.g. by a common phrase in many
   different contexts, is repartitioned by the hash of each full window.
3. Each bucket is radix sorted on the first ``length`` bytes. Groups with equal prefixes are exactly
   the duplicate windows: hashes only assign buckets and never determine a match.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretrail.llm import arrays
from caretrail.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    Batches,
    build_record_batch,
    encode_documents,
    map_batches,
    map_column,
)
from caretrail.llm.suffix_sort import (
    Runs,
    split_anchored_runs,
    find_equal_prefix_groups,
    max_windows_per_run,
)
from caretrail.operators.joins import broadcast_if_small
from caretrail.sources.staging import releases_staged, stage

ITEMS_PER_BUCKET = 250_000
SKEW_FACTOR = 3
BUFFER_BYTES = 1 << 25
SORTING_BYTES_PER_RECORD = 96

# Applied while computing spans: delete each step's shuffle files as soon as its result is staged,
# and send input to workers in small Arrow batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_LOCATION_FIELDS = [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4")]
_ANCHOR_DTYPE = np.dtype([*_LOCATION_FIELDS, ("is_shared", "?"), ("check", "<u4")])

_DOCUMENT_KEY_FIELDS = [("doc_id", pa.int64()), ("version", pa.int32())]
_PACKED_BUCKET_SCHEMA = pa.schema([("bucket", pa.int64()), ("records", pa.binary())])
_RUN_START_SCHEMA = pa.schema([*_DOCUMENT_KEY_FIELDS, ("start", pa.int32())])
# A marker removes ``count`` windows beginning at ``start``. A nonzero ``echo`` makes it a
# back-reference: the windows equal those ``echo`` bytes earlier in the same text, and are removed
# only if those are.
_MARKER_FIELDS = ("start", "count", "echo")
_MARKER_SCHEMA = pa.schema(
    [*_DOCUMENT_KEY_FIELDS, *[(name, pa.int32()) for name in _MARKER_FIELDS]]
)
_BUCKET_OR_MARKER_SCHEMA = pa.schema(
    [*_PACKED_BUCKET_SCHEMA, ("n_windows", pa.int64()), *_MARKER_SCHEMA]
)
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

KeyedRecords = tuple[np.ndarray, np.ndarray]


def find_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find and remove substrings of at least ``length`` bytes shared with a smaller ``doc_id``.

    Returns ``doc_id``, the text's UTF-8 size ``n_bytes``, the maximal removed ``spans`` as
    ``start`` and ``end`` byte offsets, and the remaining bytes as ``kept``. Matches are computed on
    the original input and never cross document boundaries. Repeats within one document are kept.

    Null, empty and short texts have nothing removed, and long texts are searched in full. Rows with
    the same id are not deduplicated against each other, and all are returned. Rows with a null id
    cannot be ordered, so they are excluded from matching. Extra columns are ignored. Empty input
    returns no rows.
    """
    return _with_duplicate_spans(encode_documents(docs), length).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(b"".join, pa.binary()).alias("kept"),
    )


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all other columns.

    Characters partially covered by a span are removed too, and documents whose entire text is
    removed are dropped. Texts without duplicate spans, including null and empty ones, are unchanged.
    """

    def decode_and_join(parts: Iterable[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    df = encode_documents(docs, struct("*").alias("row"))
    df = _with_duplicate_spans(df, length, "row").withColumn(
        "text", col("row.text").cast("binary")
    )
    first_span = get("spans", 0)
    is_fully_removed = coalesce(
        first_span["end"] - first_span["start"] == F.length("text"), lit(False)
    )
    retained = df.where(~is_fully_removed).withColumn(
        "text", when(first_span.isNotNull(), col("text"))
    )
    text = coalesce(
        _remove_spans(decode_and_join, pa.string()), col("row.text").cast("string")
    )
    return retained.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@releases_staged
def _with_duplicate_spans(
    df: DataFrame, length: int, payload_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``payload_column`` and the duplicate ``spans`` for every row."""
    if length < 1:
        raise ValueError("A repeat has at least one byte")
    spark = df.sparkSession
    texts = df.select(*DOCUMENT_KEY_COLUMNS, "text").where(isnotnull("doc_id"))
    with _override_session_conf(spark, _LOW_FOOTPRINT_CONF):
        n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        windows_per_anchor = (max_windows_per_run(length) + 1) / 2
        run_starts = _find_candidate_runs(
            texts, length, _choose_bucket_count(spark, n_bytes / windows_per_anchor)
        )
        n_runs = run_starts.agg(F.sum(size("starts"))).first()[0] or 0
        candidates = texts.join(run_starts, DOCUMENT_KEY_COLUMNS)
        markers = _mark_duplicate_windows(
            candidates, length, _choose_bucket_count(spark, n_runs * windows_per_anchor)
        )
        doc_markers = collect_set(array(*_MARKER_FIELDS))
        doc_spans = map_column(
            partial(_markers_to_spans, length=length), _SPAN_LIST_TYPE, doc_markers
        )
        spans = stage(
            markers.groupBy(*DOCUMENT_KEY_COLUMNS).agg(doc_spans.alias("spans"))
        )
    joined = df.select(*DOCUMENT_KEY_COLUMNS, payload_column).join(
        spans, DOCUMENT_KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id", payload_column, coalesce("spans", array()).alias("spans")
    )


def _find_candidate_runs(texts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Return the ``starts`` of runs with a non-unique anchor, for each document that has any."""

    def extract_anchors(batch: pa.RecordBatch) -> KeyedRecords:
        runs = split_anchored_runs(*arrays.flatten_bytes(batch["text"]), length)
        records = _build_location_records(_ANCHOR_DTYPE, batch, runs)
        records["check"] = runs.anchor >> 32
        return records, runs.anchor

    def bucket_anchors(batches: Batches) -> Batches:
        for records, anchors in _buffer_records(
            map(extract_anchors, arrays.rebatch_by_text_size(batches))
        ):
            # Only one occurrence must reach the anchor's bucket. The rest are already flagged as
            # shared, so salt their keys to avoid skew.
            records["is_shared"], is_duplicate = _flag_duplicate_keys(anchors)
            anchors[is_duplicate] = arrays.mix_hashes(
                anchors[is_duplicate] + _places(records[is_duplicate])
            )
            yield _pack_buckets(_PACKED_BUCKET_SCHEMA, records, anchors % n_buckets)

    def find_shared_anchors(bucket: pa.Table) -> pa.Table:
        records = _unpack_buckets(bucket["records"].combine_chunks(), _ANCHOR_DTYPE)
        records = records[
            records["is_shared"] | _flag_duplicate_keys(records["check"])[0]
        ]
        return pa.table(
            {name: records[name].copy() for name in _RUN_START_SCHEMA.names},
            _RUN_START_SCHEMA,
        )

    # Sort for determinism, so a retried task sends every anchor to the same bucket.
    packed = map_batches(
        texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS),
        bucket_anchors,
        _PACKED_BUCKET_SCHEMA,
    )
    starts = _apply_per_bucket(packed, find_shared_anchors, _RUN_START_SCHEMA)
    return stage(
        starts.groupBy(*DOCUMENT_KEY_COLUMNS).agg(collect_set("start").alias("starts"))
    )


def _mark_duplicate_windows(
    candidates: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    """Return possibly overlapping markers for windows that also occur under a smaller ``doc_id``."""
    content_field = ("content", "u1", (length + max_windows_per_run(length) - 1,))
    run_dtype = np.dtype([*_LOCATION_FIELDS, ("count", "<i4"), content_field])
    bucket_records = partial(_deduplicate_and_bucket, n_buckets=n_buckets)

    def bucket_runs(batches: Batches) -> Batches:
        return bucket_records(
            _extract_runs(batch, length, run_dtype)
            for batch in arrays.rebatch_by_text_size(batches)
        )

    def bucket_windows(batches: Batches) -> Batches:
        run_batches = (
            _unpack_buckets(batch["records"], run_dtype) for batch in batches
        )
        return bucket_records(
            keyed_windows
            for runs in run_batches
            for keyed_windows in _explode_windows(runs, length)
        )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        runs = _unpack_buckets(bucket["records"].combine_chunks(), run_dtype)
        return pa.table(_find_bucket_duplicates(runs, length))

    bucketed = stage(
        map_batches(candidates, bucket_runs, _BUCKET_OR_MARKER_SCHEMA),
        compression="zstd",
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.sum("n_windows").alias("size"))
    skewed_buckets = stage(
        bucket_sizes.where(col("size") > SKEW_FACTOR * ITEMS_PER_BUCKET)
    )
    if not skewed_buckets.isEmpty():
        skewed_buckets = broadcast_if_small(skewed_buckets).select("bucket")
        rebucketed = bucketed.join(skewed_buckets, "bucket", "left_semi").select(
            "records"
        )
        rebucketed = stage(
            map_batches(rebucketed, bucket_windows, _BUCKET_OR_MARKER_SCHEMA),
            compression="zstd",
        )
        bucketed = bucketed.join(skewed_buckets, "bucket", "left_anti").unionByName(
            rebucketed
        )
    map_side_markers = bucketed.where(isnull("bucket")).select(*_MARKER_SCHEMA.names)
    return map_side_markers.unionByName(
        _apply_per_bucket(
            bucketed.where(isnotnull("bucket")), find_duplicates, _MARKER_SCHEMA
        )
    )


def _deduplicate_and_bucket(
    keyed_records: Iterable[KeyedRecords], n_buckets: int
) -> Batches:
    """Emit markers for the duplicate runs in each buffer, and bucket the remaining runs by key."""
    for runs, keys in _buffer_records(keyed_records):
        canonical_idx = _find_canonical_runs(runs)
        is_later_doc = runs["doc_id"] > runs["doc_id"][canonical_idx]
        is_same_text = ~is_later_doc & (
            runs["version"] == runs["version"][canonical_idx]
        )
        backref_distances = (
            runs["start"] - runs["start"][canonical_idx]
        ) * is_same_text
        is_marked = is_later_doc | (backref_distances != 0)
        yield _build_marker_batch(
            _BUCKET_OR_MARKER_SCHEMA, runs[is_marked], backref_distances[is_marked]
        )
        needs_shuffle = ~(is_later_doc | is_same_text)
        needs_shuffle[canonical_idx] = True
        yield _pack_buckets(
            _BUCKET_OR_MARKER_SCHEMA,
            runs[needs_shuffle],
            keys[needs_shuffle] % n_buckets,
        )


def _extract_runs(batch: pa.RecordBatch, length: int, dtype: np.dtype) -> KeyedRecords:
    """Extract the runs listed in the batch's ``starts``, with their bytes, keyed by anchor."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    is_candidate_start = np.zeros(len(data), bool)
    text_offsets = np.repeat(offsets[:-1], batch["starts"].value_lengths().to_numpy())
    is_candidate_start[text_offsets + batch["starts"].flatten().to_numpy()] = True
    runs = split_anchored_runs(data, offsets, length)
    is_candidate_run = is_candidate_start[offsets[runs.text] + runs.start]
    runs = Runs(*(field[is_candidate_run] for field in runs))

    (width,) = dtype["content"].shape
    content = sliding_window_view(np.pad(data, (0, width)), width)[
        offsets[runs.text] + runs.start
    ]
    records = _build_location_records(dtype, batch, runs)
    records["count"] = runs.count
    records["content"] = content * (
        np.arange(width) < (runs.count + length - 1)[:, None]
    )
    return records, runs.anchor


def _explode_windows(runs: np.ndarray, length: int) -> Iterator[KeyedRecords]:
    """Explode runs into single-window runs keyed by content hash, one buffer at a time."""
    for chunk in np.array_split(runs, runs.nbytes * length * 8 // BUFFER_BYTES + 1):
        run_idx = np.repeat(np.arange(len(chunk)), chunk["count"])
        window_offsets = arrays.concat_ranges(0, chunk["count"])
        content = sliding_window_view(chunk["content"], length, axis=1)[
            run_idx, window_offsets
        ]
        windows = chunk[run_idx]
        windows["start"] += window_offsets
        windows["count"], windows["content"] = 1, 0
        windows["content"][:, :length] = content
        starts = length * np.arange(len(windows))
        hashes = arrays.hash_spans(content.ravel(), starts, starts + length)
        yield windows, arrays.mix_hashes(hashes)


def _find_canonical_runs(runs: np.ndarray) -> np.ndarray:
    """For each run, return the index of the first identical run with the smallest ``doc_id``."""
    row_bytes = runs.view(np.uint8).reshape(-1, runs.itemsize)[
        :, runs.dtype.fields["count"][1] :
    ]
    contents = arrays.to_binary_array(
        row_bytes.ravel(), row_bytes.shape[1] * np.arange(len(runs) + 1)
    )
    content_ids = contents.dictionary_encode().indices.to_numpy()
    doc_order = np.argsort(runs["doc_id"], kind="stable")
    return doc_order[np.unique(content_ids[doc_order], return_index=True)[1]][
        content_ids
    ]


def _find_bucket_duplicates(runs: np.ndarray, length: int) -> pa.RecordBatch:
    """Sort one bucket's windows and return markers for those shared with a smaller ``doc_id``."""
    counts = runs["count"].astype(np.int64)
    run_offsets = arrays.lengths_to_offsets(runs["count"])
    content_offsets = (
        runs.itemsize * np.arange(len(runs)) + runs.dtype.fields["content"][1]
    )
    match_idx, group_offsets = find_equal_prefix_groups(
        runs.view(np.uint8), arrays.concat_ranges(content_offsets, counts), length
    )
    doc_ids = np.repeat(runs["doc_id"], counts)[match_idx]
    is_duplicate = np.zeros(run_offsets[-1], bool)
    is_duplicate[match_idx] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    is_segment_start = arrays.opens_group(is_duplicate)
    is_segment_start[run_offsets[:-1]] = True
    segment_starts = np.flatnonzero(is_segment_start)
    counts = np.diff(segment_starts, append=len(is_segment_start))[
        is_duplicate[segment_starts]
    ]
    segment_starts = segment_starts[is_duplicate[segment_starts]]
    run_idx = arrays.find_slice_indices(run_offsets, segment_starts)
    duplicates = runs[run_idx]
    duplicates["start"] += segment_starts - run_offsets[run_idx]
    duplicates["count"] = counts
    return _build_marker_batch(_MARKER_SCHEMA, duplicates, np.zeros_like(counts))


def _build_marker_batch(
    schema: pa.Schema, runs: np.ndarray, backref_distances: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of markers, merging contiguous runs into a single marker."""
    starts = runs["start"]
    ends = runs["start"] + runs["count"]
    columns = {
        "doc_id": runs["doc_id"],
        "version": runs["version"],
        "echo": backref_distances,
    }
    is_marker_start = np.any(list(map(arrays.opens_group, columns.values())), axis=0)
    is_marker_start[1:] |= starts[1:] != ends[:-1]
    markers = {
        name: values[is_marker_start]
        for name, values in (columns | {"start": starts}).items()
    }
    return build_record_batch(
        schema,
        count=ends[np.roll(is_marker_start, -1)] - starts[is_marker_start],
        **markers,
    )


def _markers_to_spans(markers: pa.ListArray, length: int) -> pa.Array:
    """Convert each document's markers to the maximal byte spans covered by removed windows."""
    results = []
    for doc_markers in markers:
        starts, counts, backref_distances = (
            doc_markers.values.flatten().to_numpy().reshape(-1, len(_MARKER_FIELDS)).T
        )
        is_direct, source_starts = backref_distances == 0, starts - backref_distances
        is_removed = np.zeros((np.maximum(starts, source_starts) + counts).max(), bool)
        is_removed[arrays.concat_ranges(starts[is_direct], counts[is_direct])] = True
        if is_direct.any() and not is_direct.all():
            copy_idx, source_idx = (
                arrays.concat_ranges(offsets, counts * ~is_direct)
                for offsets in (starts, source_starts)
            )
            # Runs are bucketed at most twice, so back-reference chains are at most two deep.
            for _ in range(2):
                is_removed[copy_idx[is_removed[source_idx]]] = True
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        span_starts = boundaries[::2]
        span_ends = boundaries[1::2] + length - 1
        is_new_span = span_starts > np.append(-1, span_ends)[:-1]
        results.append(
            list(
                zip(
                    span_starts[is_new_span].tolist(),
                    span_ends[np.roll(is_new_span, -1)].tolist(),
                )
            )
        )
    return pa.array(results, _SPAN_LIST_TYPE)


def _remove_spans(
    join_parts: Callable[[Iterable[bytes]], object], result: pa.DataType
) -> Column:
    """Remove ``spans`` from ``text`` and combine the remaining parts with ``join_parts``."""

    def remove_from_text(text: bytes | None, spans: list[dict]) -> object:
        starts = [0, *(span["end"] for span in spans)]
        ends = [span["start"] for span in spans]
        return text and join_parts(
            text[start:end] for start, end in zip(starts, [*ends, None])
        )

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, (text.as_py() for text in texts), spans.to_pylist()),
            result,
        )

    return map_column(remove_from_batch, result, col("text"), col("spans"))


def _build_location_records(
    dtype: np.dtype, batch: pa.RecordBatch, runs: Runs
) -> np.ndarray:
    """Build one record per run, populated with its document key and start offset."""
    records = np.zeros(len(runs.start), dtype)
    for name in DOCUMENT_KEY_COLUMNS:
        records[name] = batch[name].to_numpy()[runs.text]
    records["start"] = runs.start
    return records


def _places(records: np.ndarray) -> np.ndarray:
    return arrays.mix_hashes(records["doc_id"].astype(np.uint64)) + records[
        "start"
    ].astype(np.uint64)


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and occurrences after the first."""
    _, first_idx, inverse, counts = np.unique(keys, True, True, True)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[first_idx] = False
    return counts[inverse] > 1, is_duplicate


def _buffer_records(keyed_records: Iterable[KeyedRecords]) -> Iterator[KeyedRecords]:
    """Buffer records and keys, flushing when the estimated sort memory reaches ``BUFFER_BYTES``."""
    buffer, n_bytes = [], 0
    for records, keys in keyed_records:
        buffer.append((records, keys))
        n_bytes += records.nbytes + SORTING_BYTES_PER_RECORD * len(records)
        if n_bytes >= BUFFER_BYTES:
            combined = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_bytes = 0
            yield combined
    if n_bytes:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_buckets(
    schema: pa.Schema, records: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Serialize records into one binary row per bucket to avoid Spark's per-row overhead."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    records = records.take(order)
    buckets = buckets[order].astype(np.int64)
    offsets = np.append(arrays.group_starts(buckets), len(buckets))
    columns = {
        "bucket": buckets[offsets[:-1]],
        "records": arrays.to_binary_array(records, offsets),
    }
    if "n_windows" in schema.names:
        columns["n_windows"] = np.add.reduceat(records["count"], offsets[:-1])
    return build_record_batch(schema, **columns)


def _unpack_buckets(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return arrays.flatten_bytes(packed)[0].view(dtype)


def _apply_per_bucket(
    packed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    grouped = packed.select("bucket", "records").groupBy("bucket")
    return grouped.applyInArrow(func, from_arrow_schema(schema))


def _choose_bucket_count(spark: SparkSession, n_items: float) -> int:
    """Choose enough buckets that each fits in worker memory and each shuffle partition gets several."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(n_items / ITEMS_PER_BUCKET), 4 * n_partitions)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session config. This also affects concurrent queries in other threads."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield
