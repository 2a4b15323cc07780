"""Tests that MaxScore returns exactly the same matches as brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from postroom.llm import maxscore, queries
from postroom.llm.maxscore import quantize, find_top_k_matches
from tests.llm.corpus import with_colliding_columns
from tests.samples import make_df, rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_matches(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(
    "low, high, density",
    [(-500, 500, 1), (0, 2, 1), (0, 90, 0.1), (-9, -1, 1), (0, 1, 1)],
)
def test_pruning_preserves_top_k_and_breaks_ties_by_id(monkeypatch, low, high, density):
    monkeypatch.setattr(maxscore, "FIRST_WINDOW", 4)
    rng = np.random.default_rng(0)
    vectors = rng.integers(low, high, (700, 12)) * (rng.random((700, 12)) < density)
    ids = rng.permutation(700)
    index = maxscore._ShardIndex(ids, vectors)
    candidates = list(zip(ids, vectors.tolist()))
    for query_id, query in zip(ids[:30], [*vectors[:15], *-vectors[15:30]]):
        expected = [
            match[2:] for match in reference_matches([(query_id, query)], candidates, 5)
        ]
        assert list(zip(*index.search(query, 5, query_id))) == expected


def test_merged_shard_and_block_results_match_brute_force(spark, as_if_huge):
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 6)).tolist()
    candidates = list(enumerate(vectors + [vectors[0]] * 150))
    query_rows = candidates[::10]
    input_dfs = (
        with_colliding_columns(make_df(spark, VECTORS_SCHEMA, input_rows))
        for input_rows in (query_rows, candidates)
    )
    result = find_top_k_matches(*input_dfs, 7, block_components=120)
    assert rows(result) == reference_matches(query_rows, candidates, 7)


def test_handles_edge_case_vectors(spark):
    input_rows = [(1, [2, 1]), (2, [3]), (2, [3]), (3, []), (4, [0, 1, 9]), (4, [-5])]
    df = make_df(
        spark, VECTORS_SCHEMA, [*input_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    assert rows(find_top_k_matches(df.filter("vec_id IN (1, 5, 6)"), df, 10)) == [
        (1, 1, 2, 6),
        (1, 2, 4, 1),
        (1, 3, 3, 0),
    ]
    self_match = find_top_k_matches(df.filter("vec_id = 4"), df, 1, skip_own_id=False)
    assert rows(self_match) == [(4, 1, 4, 82)]
    assert rows(find_top_k_matches(df.limit(0), df, 3)) == []
    assert rows(find_top_k_matches(df, df.limit(0), 3)) == []


def test_score_overflow_raises(spark):
    large_vectors = make_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        find_top_k_matches(large_vectors, large_vectors, 1).collect()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, "n int, x array<float>", enumerate(vectors))
    actual = [vector for _, vector in rows(df.select("n", quantize("x", 1024)))]
    assert actual == [[512, -1], [], None, None, None, None]


def test_query_matches_reference_on_sample_embeddings(spark, archive):
    embeddings = pq.read_table(f"{archive}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    query_rows = [row for row in vectors if row[0] % 100 == 0]
    assert rows(queries.nearest_vectors(spark, archive)) == reference_matches(
        query_rows, vectors, 10
    )
