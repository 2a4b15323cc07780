"""Exact top-k inner product search with MaxScore pruning.

Each vector dimension is treated as a term. Candidates are hash-partitioned into shards, each with
an inverted index, and every query block is searched against every shard. Blocks and shards are
bounded in size, and neither is broadcast. Spark merges the per-shard top-k results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName
from postroom.llm.batches import lengths, ship_library
from postroom.scale.scratch import materialize_with_metrics
from postroom.scale.windows import top_per_key

# A shard's first window sets the pruning threshold. Later windows grow by `WINDOW_GROWTH` as the
# threshold tightens.
FIRST_WINDOW = 512
WINDOW_GROWTH = 8


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any is null or non-finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class _ShardIndex:
    """An inverted index for one shard, with each term's impact scores ordered by row id.

    Embeddings are dense, so posting lists are stored as arrays indexed by row position.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._postings = np.ascontiguousarray(vectors[order].T)
        self._highest = self._postings.max(axis=1, initial=0)
        self._lowest = self._postings.min(axis=1, initial=0)
        self._largest = np.maximum(self._highest, -self._lowest.astype(float))

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows, excluding `exclude_id`."""
        if np.abs(query.astype(float)) @ self._largest >= 2.0**62:
            raise OverflowError(
                "scores could exceed 64 bits; quantize with a smaller scale"
            )
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        top_rows = top_scores = np.zeros(0, np.int64)
        start, window_size = 0, FIRST_WINDOW
        while start < len(self._ids):
            stop = min(start + window_size, len(self._ids))
            # Terms whose combined upper bound does not exceed the k-th score are non-essential.
            # An equal score is not enough, because later rows have larger ids and lose ties.
            num_non_essential = 0
            if len(top_scores) == k:
                num_non_essential = np.searchsorted(
                    cumulative_bounds, top_scores[-1], "right"
                )
            essential_terms = terms[num_non_essential:]
            rows = np.arange(start, stop)
            scores = np.einsum(
                "t,tr->r",
                query[essential_terms],
                self._postings[essential_terms, start:stop],
            )
            for i in reversed(range(num_non_essential)):
                competitive = np.flatnonzero(
                    scores > top_scores[-1] - cumulative_bounds[i]
                )
                rows, term = rows[competitive], terms[i]
                scores = scores[competitive] + query[term] * self._postings[term].take(
                    rows
                )
                if not len(rows):
                    break
            is_eligible = self._ids[rows] != exclude_id
            rows = np.concatenate([top_rows, rows[is_eligible]])
            scores = np.concatenate([top_scores, scores[is_eligible]])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            top_rows = rows[top_indices]
            top_scores = scores[top_indices]
            start = stop
            window_size = window_size * WINDOW_GROWTH
        return self._ids[top_rows], top_scores


def _pad_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths(vectors)[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop rows with nulls, deduplicate by id, and return the vectors, count and max dimension."""
    typed_df = df.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    deduplicated_df, (count, max_dim) = materialize_with_metrics(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector")),
        F.count("*"),
        F.max(F.size("vector")),
    )
    return deduplicated_df, count, max_dim


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return each query's top k candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector` column (see `quantize`). Other columns are
    ignored. Each task holds one shard and one query block of about `block_components` values each.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped, and
    duplicate ids keep the lexicographically greatest vector. Short and empty vectors are
    zero-padded. If there are fewer than k candidates, all are returned. If either input is empty,
    so is the result. Scores that could overflow 64 bits raise an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library()
    query_vectors, num_queries, query_dim = _prepare_vectors(queries)
    candidate_vectors, num_candidates, candidate_dim = _prepare_vectors(candidates)
    dim = max(query_dim, candidate_dim, 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(num_queries * dim / block_components))
    num_shards = math.ceil(
        max(num_candidates * dim / block_components, parallelism / num_blocks)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int").alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_matrix, shard_matrix = (
            _pad_vectors(t["vector"].combine_chunks(), dim) for t in (block, shard)
        )
        index = _ShardIndex(shard["id"].to_numpy(), shard_matrix)
        query_ids = block["id"].to_pylist()
        results = [np.zeros((3, 0), np.int64)]
        for query_id, query in zip(query_ids, query_matrix):
            ids, scores = index.search(query, k, query_id if skip_own_id else None)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    query_blocks = bucket_and_replicate(
        query_vectors, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_shards = bucket_and_replicate(
        candidate_vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_blocks.cogroup(candidate_shards).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_hits = top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")
