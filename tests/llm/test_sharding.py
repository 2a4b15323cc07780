"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from postroom.llm import queries
from postroom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    uses_python_udf,
    with_colliding_columns,
)
from tests.samples import rows


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_shards_are_stratified_by_source(spark, as_if_huge):
    source_sizes = {"hot": 700, "warm": 210, None: 91}
    docs = documents(
        spark,
        [
            (doc_id, "", name)
            for doc_id, name in enumerate(Counter(source_sizes).elements())
        ],
    )
    actual = rows(assign_shards(docs, 7), "shard", "slot", "source", "doc_id")
    assert_balanced_and_contiguous([row[:2] for row in actual], 7)
    counts = Counter((shard, source) for shard, _, source, _ in actual)
    assert all(
        abs(counts[shard, name] - size / 7) <= 1
        for shard in range(7)
        for name, size in source_sizes.items()
    )
    assert (
        max(
            doc_id
            for shard, _, source, doc_id in actual
            if (shard, source) == (0, "hot")
        )
        > 600
    )

    assert (
        rows(assign_shards(docs.coalesce(1), 7), "shard", "slot", "source", "doc_id")
        == actual
    )
    assert (
        rows(assign_shards(docs, 7, seed=1), "shard", "slot", "source", "doc_id")
        != actual
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = documents(
        spark,
        [
            (doc_id, "", f"site{doc_id}" if doc_id < 100 else "hot")
            for doc_id in range(1000)
        ],
    )
    singleton_counts = Counter(
        rows(assign_shards(docs, 4).filter("source != 'hot'"), "shard")
    )
    assert len(singleton_counts) == 4 and max(singleton_counts.values()) < 45


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, as_if_huge):
    input_rows = make_edge_case_rows() + [(None, "same", "web")] * 30
    assigned = assign_shards(with_colliding_columns(documents(spark, input_rows)), 5)
    actual = rows(assigned, "shard", "slot", "doc_id", "text", "source")
    assert sort_nulls_first(row[2:] for row in actual) == sort_nulls_first(input_rows)
    assert_balanced_and_contiguous([row[:2] for row in actual], 5)
    assert_preserves_input_columns(assigned, "shard", "slot")
    rerun = assign_shards(with_colliding_columns(documents(spark, input_rows[::-1])), 5)
    assert rows(rerun, "shard", "slot", "doc_id", "text", "source") == actual


def test_fewer_rows_than_shards_leaves_empty_shards(spark):
    assert rows(assign_shards(documents(spark, []), 4)) == []
    assigned = assign_shards(documents(spark, [(1, "", "a"), (2, "", "a")]), 4)
    assert rows(assigned, "shard", "slot") == [(0, 0), (2, 0)]


def test_shard_files_are_sorted_by_slot(spark, tmp_path, as_if_huge):
    docs = documents(
        spark, [(doc_id, f"text {doc_id}", "ab"[doc_id % 2]) for doc_id in range(90)]
    )
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_query_shards_sample_corpus_without_python_udfs(spark, archive, corpus):
    result = queries.shards(spark, archive)
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in corpus]
    assert rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 16)
    assert not uses_python_udf(result)
