"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postroom.scale.scratch import materialize
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.samples import rows


def test_filters_and_deduplicates_before_mixing_and_encoding(spark, tmp_path):
    long_text = generate_text(1, 4000)
    passage = generate_text(2, 60, line_words=60)
    unique_text = generate_text(3, 100) + "\n"
    retained_texts = {
        1: long_text,
        5: f"{passage}\n{generate_text(4, 80)}",
        6: unique_text,
        8: generate_text(5, 30),
    }
    dropped_texts = {
        2: long_text,
        3: f"{long_text} and more",
        4: "too short",
        7: passage,
        9: None,
    }
    texts = retained_texts | dropped_texts | {6: unique_text + passage}
    input_rows = [
        (doc_id, text, "rare" if doc_id > 1 else "web")
        for doc_id, text in texts.items()
    ]
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = Counter(
        rows(
            corpus_pipeline.run_pipeline(spark, str(tmp_path)),
            "doc_id",
            "decoded_sha256",
        )
    )
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in retained_texts.items()
    }
    # The rare source is upsampled 3x, which leaves too little budget for the long document.
    assert actual == {(doc_id, digests[doc_id]): 3 for doc_id in (5, 6, 8)}


def test_removing_duplicate_passage_updates_n_chars(spark):
    passage = generate_text(2, 60, line_words=60)
    docs = documents(
        spark, [(1, passage), (2, f"é\n{passage}"), (3, None), (4, ""), (5, passage)]
    )
    cleaned = corpus_pipeline.remove_repeats(
        spark, docs.withColumn("n_chars", F.lit(-1)), ""
    )
    assert rows(cleaned, "doc_id", "n_chars") == [(1, -1), (2, 2), (3, -1), (4, -1)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = with_colliding_columns(documents(spark, make_edge_case_rows())).withColumn(
        "n_chars", F.expr("bigint(NULL)")
    )
    result = materialize(stage(spark, docs, ""))
    assert result.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
        assert_preserves_input_columns(result)
