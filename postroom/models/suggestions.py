"""Recipient suggestions for the mailbox's own sender addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.labels import has_label
from postroom.functions.times import DAY_MS
from postroom.graph.contacts import extract_sender_recipient_pairs
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize
from postroom.scale.windows import top_per_key

# Age in days at which a message's weight decays to half that of a new message.
HALF_WEIGHT_DAYS = 180


def _compute_interaction_weights(emails: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compute recency-weighted sent and received counts per address pair before the cutoff."""
    weight_expr = f"1 / (1 + ({cutoff_ms}D - date_ts) / {HALF_WEIGHT_DAYS * DAY_MS})"
    return (
        extract_sender_recipient_pairs(emails.filter(F.col("date_ts") < cutoff_ms))
        .withColumns({"weight": F.expr(weight_expr), "ours": has_label("SENT")})
        .selectExpr(
            "stack(2, sender, recipient, weight, 0D, ours, recipient, sender, 0D, weight, false)"
            " AS (address, suggestion, wrote, heard, ours)"
        )
        .groupBy("address", "suggestion")
        .agg(
            *map(
                F.expr,
                ["sum(wrote) AS wrote", "sum(heard) AS heard", "any(ours) AS ours"],
            )
        )
    )


def suggest_recipients(emails: DataFrame, cutoff_ms: int, top_n: int = 5) -> DataFrame:
    """Return the most likely next recipients for each address with SENT mail before the cutoff.

    Previous recipients rank first, by the frequency and recency of messages in both directions.
    Inbound-only contacts come next, followed by the most popular recipients overall.
    """
    interactions = materialize(_compute_interaction_weights(emails, cutoff_ms))
    users = interactions.filter("ours").select("address").distinct()
    popular_recipients = (
        interactions.groupBy("suggestion")
        .agg(F.expr("count_if(wrote > 0) AS writers"))
        .orderBy(F.desc("writers"), "suggestion")
        .limit(top_n + 1)
        .select(F.collect_list(F.struct("suggestion", "writers")))
    )
    candidates = (
        skew_aware_join(
            interactions, users, "address", "left_semi", spread_by="suggestion"
        )
        .unionByName(
            users.select("*", F.inline(popular_recipients.scalar())),
            allowMissingColumns=True,
        )
        .filter("suggestion != address")
        .groupBy("address", "suggestion")
        .agg(
            # Round so that floating-point summation order does not break ties.
            F.expr("round(max(wrote + least(wrote, heard)), 9) AS affinity"),
            F.expr("round(max(heard), 9) AS heard"),
            F.expr("max(writers) AS writers"),
        )
    )
    sort_cols = [
        *map(F.desc_nulls_last, ["affinity", "heard", "writers"]),
        "suggestion",
    ]
    top_candidates = top_per_key(candidates, ["address"], sort_cols, top_n)
    return top_candidates.select("address", "place", "suggestion")
