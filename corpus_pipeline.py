"""Build packed training sequences from raw documents: ``python corpus_pipeline.py SOURCE TARGET``.

Each stage takes a SparkSession, the previous stage's output, and the folder containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input schema.

Every stage treats null text as empty, processes text without truncation, handles exact duplicate
rows identically, and returns no rows for empty input. See each operator's docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from caretrail import build_session
from caretrail.llm.decontamination import decontaminate
from caretrail.llm.documents import read_table
from caretrail.llm.packing import pack_documents
from caretrail.llm.repeats import remove_repeats
from caretrail.llm.simhash import drop_near_duplicates
from caretrail.llm.toxicity import fit_toxicity
from caretrail.sources.staging import releases_staged, stage


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled ones. No-op without labels."""
    training_docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(training_docs, labels).drop_toxic(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove passages seen in lower-ID documents, drop empty results, and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs, length=50)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    n_chars = length("text").cast(deduplicated_df.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. No-op if the benchmark is empty."""
    return decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's token IDs and position."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", reject_benchmark_leaks),
    ("packing", pack),
]


@releases_staged
def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared folder."""
    docs = read_table(spark, source_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, source_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a text corpus"
    )
    parser.add_argument(
        "source", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
