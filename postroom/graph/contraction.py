"""Connected components and community detection by iterative contraction of an undirected graph.

Each edge is a row with endpoints `a` and `b`. In each iteration, every node selects a nearby leader
and nodes with the same leader are merged. The node count drops by a constant factor each time, so
even a long chain converges in a few iterations, each on a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.scale.joins import skew_aware_join, with_group_aggregates
from postroom.scale.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Community detection stops when the total modularity gain of all proposed merges is below this.
MIN_MODULARITY_GAIN = 0.005


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions as `node`, `neighbour` and any `extra_cols`."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *extra_cols)


def _join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node column onto both endpoints of each edge as `<column>_a` and `<column>_b`."""
    joined = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        values = nodes.selectExpr(
            f"node AS {endpoint}", f"{column} AS {column}_{endpoint}"
        )
        joined = skew_aware_join(
            joined, values, endpoint, spread_by=other, keys_from=edges
        )
    return joined


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, *extra_cols: str
) -> DataFrame:
    return _join_node_attribute(edges, leaders, "leader").selectExpr(
        "least(leader_a, leader_b) AS a",
        "greatest(leader_a, leader_b) AS b",
        *extra_cols,
    )


def _resolve_groups(leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve per-iteration leader mappings to each node's group ID (minimum node) and group size.

    Mappings are composed in reverse order so that only the final join covers all nodes.
    """
    resolved = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        roots = resolved.selectExpr("node AS leader", "leader AS top")
        joined = skew_aware_join(leaders, roots, "leader", "left", spread_by="node")
        to_release = resolved, leaders
        resolved = materialize(
            joined.selectExpr("node", "coalesce(top, leader) AS leader")
        )
        release(*to_release)
    group_aggs = F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    with_groups = with_group_aggregates(
        resolved, "leader", *group_aggs, spread_by="node"
    )
    return with_groups.select("node", "group_id", "group_size")


def _select_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader` by following the lowest-hash neighbour for two hops.

    The hop with the lower hash wins, so a star collapses in one iteration and a chain shrinks to a
    third. Reseeding the hash in each iteration keeps convergence independent of the node IDs.
    """
    adjacency = symmetrize_edges(edges)
    first_hop = adjacency.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS neighbour")
    )
    second_hop = first_hop.toDF("neighbour", "next")
    leader_expr = (
        f"if(xxhash64({seed}, next) < xxhash64({seed}, neighbour), next, neighbour)"
    )
    two_hops = skew_aware_join(
        first_hop, second_hop, "neighbour", spread_by="node", keys_from=adjacency
    )
    return two_hops.selectExpr("node", f"{leader_expr} AS leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its component's minimum node (`group_id`) and size.

    `edges` is evaluated more than once and should be cheap to compute.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        leader_mappings.append(
            materialize(_select_local_leaders(edges, seed=len(leader_mappings)))
        )
        contracted = (
            _contract_edges(edges, leader_mappings[-1]).filter("a != b").distinct()
        )
        previous_edges, (edges, num_edges) = edges, materialize_with_count(contracted)
        if len(leader_mappings) > 1:
            release(previous_edges)
        if num_edges == 0:
            release(edges)
            return _resolve_groups(leader_mappings)


def connected_components_by_key(node_keys: DataFrame) -> DataFrame:
    """Run `connected_components` on (`node`, `key`) rows, connecting nodes that share a key.

    Each node is linked to its key's minimum node, which avoids generating all pairs. Nodes that
    share no key are excluded.
    """
    node_keys = materialize(node_keys.select("node", "key").distinct())
    with_min_node = with_group_aggregates(
        node_keys, "key", F.expr("min(node) AS a"), spread_by="node"
    )
    edges = with_min_node.selectExpr("a", "node AS b").filter("a != b").distinct()
    return connected_components(materialize(edges))


def _propose_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    """Return each node's proposed `leader` and the modularity `gain` of merging into it.

    A node selects the neighbour with the highest gain, but proposes a merge only if that neighbour
    has the higher strength (weighted degree). Otherwise two nodes that select each other would swap
    labels instead of merging.
    """
    strengths = (
        symmetrize_edges(edges, "weight")
        .groupBy("node")
        .agg(F.expr("sum(weight) AS strength"))
    )
    gain = f"(weight - strength_a / {2 * total_weight}D * strength_b) / {total_weight}D"
    a_is_weaker = "if(strength_a = strength_b, xxhash64(a) < xxhash64(b), strength_a < strength_b)"
    candidates = symmetrize_edges(
        _join_node_attribute(edges, strengths, "strength"),
        f"if(a = b, 0D, {gain}) AS gain",
        f"if({a_is_weaker}, b, a) AS heavier",
    )
    return (
        candidates.groupBy("node")
        .agg(F.expr("max(struct(gain, xxhash64(neighbour), heavier)) AS best"))
        .selectExpr(
            "node", "if(best.gain > 0, best.heavier, node) AS leader", "best.gain"
        )
        .withColumn("gain", F.expr("if(leader = node, 0D, gain)"))
    )


def _resolve_merge_proposals(proposals: DataFrame, seed: int) -> DataFrame:
    """Set each node's `leader` to its merge target if that target stays fixed, else to itself.

    If a target has a proposal of its own, a seeded hash decides whether it stays fixed.
    """
    targets = (
        proposals.filter("leader != node")
        .select(F.col("leader").alias("node"))
        .distinct()
    )
    fixed_targets = proposals.filter(
        f"leader = node OR xxhash64({seed}, node) < 0"
    ).join(targets, "node")
    fixed_nodes = materialize(fixed_targets.select("node"))
    flagged = proposals.join(
        fixed_nodes.withColumn("stays", F.lit(True)), "node", "left"
    )
    valid_leaders = fixed_nodes.selectExpr("node AS leader", "true AS welcome")
    joined = skew_aware_join(
        flagged, valid_leaders, "leader", "left", spread_by="node", keys_from=proposals
    )
    leader_expr = "if(welcome AND stays IS NULL, leader, node) AS leader"
    leaders = materialize(joined.selectExpr("node", leader_expr))
    release(fixed_nodes)
    return leaders


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` in edges (`a`, `b`, `weight`) with its community's minimum node and size.

    Greedily maximises modularity, merging many nodes per iteration until the gain is negligible.
    Intra-community edges are kept as self-loops to preserve each community's strength. The result
    is deterministic.
    """
    edges, (total_weight,) = materialize_with_metrics(
        edges.select("a", "b", "weight"), F.sum("weight")
    )
    leader_mappings: list[DataFrame] = []
    while True:
        proposals, (gain,) = materialize_with_metrics(
            _propose_merges(edges, total_weight), F.sum("gain")
        )
        leader_mappings.append(
            _resolve_merge_proposals(proposals, seed=len(leader_mappings))
        )
        to_release = proposals, edges
        if gain < MIN_MODULARITY_GAIN:
            release(*to_release)
            return _resolve_groups(leader_mappings)
        grouped_edges = _contract_edges(edges, leader_mappings[-1], "weight").groupBy(
            "a", "b"
        )
        edges = materialize(grouped_edges.agg(F.expr("sum(weight) AS weight")))
        release(*to_release)
