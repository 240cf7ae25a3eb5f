"""Tests for the corpus pipeline. The toxic text is synthetic test data."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    awkward_documents,
    no_documents,
    random_text,
    vocabulary,
)
from tests.samples import make_df
from tunemart.sources.folders import materialize

CLEAN, TOXIC, COPIES, NEAR_COPIES = (
    set(range(start, start + 40)) for start in range(0, 160, 40)
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(25)
    words = vocabulary(rng)
    clean_texts = [random_text(rng, words, 150) for _ in CLEAN]
    toxic_texts = [random_text(rng, words, 100) + " blockhead" * 3 for _ in TOXIC]
    texts = [
        *clean_texts,
        *toxic_texts,
        *clean_texts,
        *(f"{text} {words[0]}" for text in clean_texts),
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)]
    make_df(spark, DOCUMENTS_DDL, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def iter_stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_filters_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in df.collect()}
        for df in iter_stage_results(spark, docs_df, corpus_dir)
    )
    assert non_toxic_ids == CLEAN | COPIES | NEAR_COPIES
    assert exact_dedup_ids == CLEAN | NEAR_COPIES
    assert near_dedup_ids == CLEAN
    assert packed_ids == mixed_ids < CLEAN and len(mixed_ids) == 30
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == packed_ids


@pytest.mark.parametrize("build", [awkward_documents, no_documents])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, build):
    docs_df = build(spark)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    )
    assert result_df.isEmpty() == docs_df.isEmpty()
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
