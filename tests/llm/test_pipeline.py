"""End-to-end pipeline tests with one injected case per stage. The toxic words are made up."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from caretrail.llm.documents import read_table
from caretrail.llm.tokenizing import DEFAULT_VOCABULARY
from caretrail.sources.staging import stage
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples


def write_source(spark, folder, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ).coalesce(1),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_remove_injected_cases_and_pack_remaining_documents(spark, tmp_path):
    generator = TextGenerator(8)
    clean_docs = {doc_id: generator.text(200) for doc_id in range(100, 200)}
    toxic_docs = {
        doc_id: f"{generator.text(50)} zwarf grobnix zwarf"
        for doc_id in range(200, 231)
    }
    benchmark_item = generator.text(30)
    unique_prefix = f"{generator.text(150)}|"
    injected_docs = {
        300: f"{clean_docs[100]} more",
        301: unique_prefix + clean_docs[101][:400],
        302: f"{generator.text(90)} {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(100, 230)]
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), (400, None)]
    source = write_source(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs = input_docs = read_table(spark, source, "documents")
    for (_, transform), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_docs), {300}, set(), {302}]
    ):
        previous_docs, docs = docs, stage(transform(spark, docs, source))
        assert docs.dtypes == input_docs.dtypes
        assert {
            row[0]
            for row in set(collect_tuples(previous_docs, "doc_id"))
            - set(collect_tuples(docs, "doc_id"))
        } == expected_dropped_ids
    assert collect_tuples(docs.where("doc_id = 301"), "text", "n_chars") == [
        (unique_prefix, len(unique_prefix))
    ]

    token_ids_by_doc = {}
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs, source).orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean_docs | {301: unique_prefix, 400: ""}


@pytest.mark.parametrize(
    "rows, kept",
    [([], set()), (make_edge_case_rows(), {0, *range(3, 11), 40, 50, 60, -(2**63)})],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    source = write_source(spark, tmp_path, rows, [(None, None)], [(None, None)])
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, source).collect()
    } == kept
