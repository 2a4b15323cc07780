"""Weighted PageRank by power iteration.

Dangling nodes (those with no outgoing edges) distribute their score evenly across all nodes.
Summing their scores would cost an extra query per iteration, so a virtual pool node represents
them: it receives a copy of their incoming contributions and has an edge to every node. Each
iteration is then one join and one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from postroom.scale.skew import get_min_hot_rows, get_shuffle_partitions

DAMPING = 0.85
# Iterations between score checkpoints, which limit plan size and recomputation after a failure.
CHECKPOINT_INTERVAL = 5

_POOL_NODE_ID = -1


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's `id`, total outgoing weight and slice count for its outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("sum(weight) AS outflow"),
        F.expr(
            f"int(ceil(count(weight) / {get_min_hot_rows(edges.sparkSession)})) AS slices"
        ),
    )
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute transition probabilities by ID, copying dangling nodes' in-edges to the pool node."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "slices AS target_slices"
    )
    with_sources = skew_aware_join(edges, sources, "source", spread_by="target")
    return skew_aware_join(
        with_sources, targets, "target", spread_by="id", keys_from=edges
    ).selectExpr(
        "id",
        "pmod(hash(target), slices) AS slice",
        f"explode(if(target_slices = 0, array(target_id, {_POOL_NODE_ID}), array(target_id))) AS target_id",
        "target_slices",
        "weight / outflow AS share",
    )


def _partition_transitions(transitions: DataFrame, num_edges: int) -> DataFrame:
    """Partition and sort transitions by the join key, where `slice` salts high-degree sources."""
    spark = transitions.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), num_edges // get_min_hot_rows(spark) + 1
    )
    join_keys = ["id", "slice"]
    return (
        materialize(transitions)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )


def pagerank(edges: DataFrame, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Return each `node`'s `score` after `iterations` over edges (`source`, `target`, `weight`).

    Edges are partitioned once and cached; each iteration shuffles only scores keyed by numeric ID.
    """
    spark = edges.sparkSession
    edges, num_edges = materialize_with_count(edges)
    nodes, (num_nodes, num_dangling) = materialize_with_metrics(
        _index_nodes(edges), F.count("*"), F.expr("count_if(slices = 0)")
    )
    pool_slices = num_nodes // get_min_hot_rows(spark) + 1
    uniform_prob = f"if(id = {_POOL_NODE_ID}, {num_dangling}, 1) / {max(num_nodes, 1)}"
    all_nodes = nodes.select("id", "slices").union(
        spark.sql(f"SELECT {_POOL_NODE_ID}, {pool_slices}")
    )
    pool_edges = all_nodes.selectExpr(
        str(_POOL_NODE_ID), f"pmod(hash(id), {pool_slices})", "*", uniform_prob
    )
    scores = all_nodes.withColumn("score", F.expr(uniform_prob))
    next_score = f"{1 - damping}D * {uniform_prob} + {damping}D * inflow AS score"
    checkpoints: list[DataFrame] = []
    with cached(
        _partition_transitions(
            _build_transitions(edges, nodes).union(pool_edges), num_edges
        )
    ) as transitions:
        for iteration in range(1, iterations + 1):
            scores = (
                scores.filter("slices > 0")
                .selectExpr("id", "score", "explode(sequence(0, slices - 1)) AS slice")
                .join(transitions, ["id", "slice"])
                .groupBy(F.expr("target_id AS id"))
                .agg(
                    F.expr("max(target_slices) AS slices"),
                    F.expr("sum(score * share) AS inflow"),
                )
                .selectExpr("id", "slices", next_score)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
                release(*checkpoints)
                checkpoints = [scores]
    return nodes.select("id", "node").join(scores, "id").select("node", "score")
