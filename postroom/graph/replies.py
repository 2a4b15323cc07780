"""Rebuild conversations from fetched emails' Message-ID, In-Reply-To and References headers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.headers import (
    get_header_ignore_case,
    extract_first_message_id,
    extract_message_ids,
)
from postroom.graph.contraction import connected_components_by_key
from postroom.operators.messages import latest_fetches
from postroom.scale.joins import skew_aware_join, with_group_aggregates
from postroom.scale.scratch import materialize, materialize_with_metrics


def _resolve_parents(fetches: DataFrame) -> DataFrame:
    header_ids = fetches.select(
        "msg_id",
        "fetch_id",
        extract_first_message_id(get_header_ignore_case("Message-ID")).alias("own"),
        extract_first_message_id(get_header_ignore_case("In-Reply-To")).alias(
            "answers"
        ),
    )
    messages = materialize(latest_fetches(header_ids).drop("fetch_id"))
    parent_lookup = (
        messages.groupBy("own").agg(F.min("msg_id")).toDF("answers", "parent_msg_id")
    )
    return skew_aware_join(
        messages, parent_lookup, "answers", "left", spread_by="msg_id"
    )


def build_reply_trees(fetches: DataFrame) -> DataFrame:
    """Return each message's parent, root and depth; root and depth are null for cyclic ancestry.

    Uses pointer jumping: each iteration replaces a message's ancestor with that ancestor's own,
    doubling the distance covered. The shallowest unresolved message with a root always reaches it
    in the next iteration, so if an iteration resolves nothing, the remainder must lead into cycles.
    """
    count_rooted = F.count_if("rooted")
    initial = _resolve_parents(fetches).selectExpr(
        "msg_id",
        "parent_msg_id",
        "coalesce(parent_msg_id, msg_id) AS ancestor",
        "if(parent_msg_id IS NULL, 0L, 1L) AS depth",
        "parent_msg_id IS NULL AS rooted",
    )
    current, (num_newly_resolved,) = materialize_with_metrics(initial, count_rooted)
    resolved: list[DataFrame] = []
    while num_newly_resolved:
        ancestors = reduce(DataFrame.union, resolved, current).selectExpr(
            "msg_id AS ancestor",
            "ancestor AS next",
            "depth AS steps",
            "rooted AS arrived",
        )
        resolved.append(current.filter("rooted"))
        joined = skew_aware_join(
            current.filter("NOT rooted"), ancestors, "ancestor", spread_by="msg_id"
        )
        current, (num_newly_resolved,) = materialize_with_metrics(
            joined.selectExpr(
                "msg_id",
                "parent_msg_id",
                "next AS ancestor",
                "depth + steps AS depth",
                "arrived AS rooted",
            ),
            count_rooted,
        )
    return reduce(DataFrame.union, resolved, current).selectExpr(
        "msg_id",
        "parent_msg_id",
        "if(rooted, ancestor, NULL) AS root_msg_id",
        "if(rooted, depth, NULL) AS depth",
    )


def rethread_conversations(fetches: DataFrame) -> DataFrame:
    """Group messages connected by shared threads or header IDs into conversations.

    The graph has one node per thread rather than per message. Most IDs are referenced within a
    single thread and therefore add no edges.
    """
    header_ids = F.concat(
        F.slice(extract_message_ids(get_header_ignore_case("Message-ID")), 1, 1),
        extract_message_ids(get_header_ignore_case("In-Reply-To")),
        extract_message_ids(get_header_ignore_case("References")),
    )
    node = F.expr("coalesce('thread ' || thread_id, 'message ' || msg_id) AS node")
    messages = materialize(
        latest_fetches(
            fetches.select("msg_id", "fetch_id", node, header_ids.alias("tokens"))
        )
    )
    components = connected_components_by_key(
        messages.selectExpr("node", "explode(tokens) AS key")
    )
    nodes = materialize(
        messages.groupBy("node")
        .agg(F.expr("min(msg_id) AS first_id"), F.expr("count(*) AS size"))
        .join(components, "node", "left")
        .selectExpr("node", "first_id", "size", "coalesce(group_id, node) AS component")
    )
    conversations = with_group_aggregates(
        nodes,
        "component",
        F.expr("min(first_id) AS conversation_id"),
        F.expr("sum(size) AS num_messages"),
        F.expr("count_if(startswith(node, 'thread ')) AS num_threads"),
        spread_by="node",
    )
    return skew_aware_join(messages, conversations, "node", spread_by="msg_id").select(
        "msg_id", "conversation_id", "num_messages", "num_threads"
    )
