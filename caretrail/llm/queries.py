"""Queries that run each operator with production parameters on the tables in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from caretrail.llm.decontamination import find_overlaps
from caretrail.llm.documents import read_table
from caretrail.llm.licenses import scan_licenses
from caretrail.llm.packing import pack_documents
from caretrail.llm.repeats import find_repeats
from caretrail.llm.simhash import near_duplicate_groups
from caretrail.llm.token_counts import length_histogram
from caretrail.llm.token_matrices import packed_matrices, write_matrices
from caretrail.llm.toxicity import fit_toxicity
from caretrail.sources.filesystem import Folder, child
from caretrail.sources.staging import create_scratch_folder

HOLDOUT_MODULUS = 5


def packed_pieces(spark: SparkSession, source: Folder) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, source, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlaps(spark: SparkSession, source: Folder) -> DataFrame:
    """Return contaminated document passages that overlap a benchmark item."""
    return find_overlaps(
        *(read_table(spark, source, name) for name in ("documents", "benchmark"))
    )


def token_length_histogram(spark: SparkSession, source: Folder) -> DataFrame:
    """Return document counts by token length, with totals, quantiles and truncated totals."""
    return length_histogram(read_table(spark, source, "documents"))


def stored_token_matrices(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Write documents as packed token ID matrices to a new folder and return what was written."""
    sequences = packed_matrices(read_table(spark, source, "documents"))
    return write_matrices(
        sequences, target or child(create_scratch_folder(spark), "matrices")
    )


def repeated_bytes(spark: SparkSession, source: Folder) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining text."""
    return find_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's detected licenses and highest detection confidence."""

    def concat_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections["label"])), ",")

    all_detections = col("detections")
    base_detections = F.filter(all_detections, lambda detection: detection["is_base"])
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        concat_labels(base_detections).alias("base_labels"),
        concat_labels(all_detections).alias("labels"),
        coalesce(array_max(all_detections["confidence"]), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Score all documents with a model trained without the labels of the 20% ``held_out`` split."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    is_holdout = (
        crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0
    )
    scores = fit_toxicity(docs, labels.where(~is_holdout)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "passages"
    )


def simhash_components(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
