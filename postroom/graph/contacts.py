"""Build and analyse the sender-recipient contact graph from enriched emails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import split_distinct_items
from postroom.graph.contraction import (
    symmetrize_edges,
    detect_communities,
    connected_components,
)
from postroom.graph.pagerank import pagerank
from postroom.scale.scratch import materialize


def extract_sender_recipient_pairs(emails: DataFrame) -> DataFrame:
    """Return one row per message, `sender` and To/Cc/Bcc `recipient`, excluding self-pairs."""
    return (
        emails.withColumn("sender", F.explode(split_distinct_items("from_addr")))
        .withColumn(
            "recipient", F.explode(split_distinct_items("to_addr", "cc", "bcc"))
        )
        .filter("sender != recipient")
    )


def mutual_contacts(emails: DataFrame) -> DataFrame:
    """Return address pairs that have emailed each other, with message counts in each direction."""
    return (
        extract_sender_recipient_pairs(emails)
        .groupBy(
            F.expr("least(sender, recipient) AS address_a"),
            F.expr("greatest(sender, recipient) AS address_b"),
        )
        .agg(
            F.expr("count_if(sender < recipient) AS a_to_b"),
            F.expr("count_if(sender > recipient) AS b_to_a"),
            F.expr("max(date_ts) AS last_date_ts"),
        )
        .filter("a_to_b > 0 AND b_to_a > 0")
    )


def build_contact_edges(emails: DataFrame) -> DataFrame:
    """Return mutual contacts as edges (`a`, `b`), with the total message count as `weight`."""
    return mutual_contacts(emails).selectExpr(
        "address_a AS a", "address_b AS b", "a_to_b + b_to_a AS weight"
    )


def contact_components(emails: DataFrame) -> DataFrame:
    """Return the connected component and degree of each address in the mutual contact graph."""
    edges = materialize(build_contact_edges(emails))
    return (
        connected_components(edges)
        .join(symmetrize_edges(edges).groupBy("node").count(), "node")
        .toDF("address", "component_id", "component_size", "num_contacts")
    )


def detect_contact_communities(emails: DataFrame) -> DataFrame:
    """Assign each address in the mutual contact graph to a community of frequent contacts."""
    return detect_communities(build_contact_edges(emails)).toDF(
        "address", "community_id", "community_size"
    )


def compute_contact_pagerank(emails: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each address's PageRank, weighting edges by message count. Scores sum to 1."""
    edges = (
        extract_sender_recipient_pairs(emails).groupBy("sender", "recipient").count()
    )
    return pagerank(edges.toDF("source", "target", "weight"), iterations).toDF(
        "address", "score"
    )
