"""Reports on labels, mailboxes and recipients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.addresses import strip_plus_tags
from postroom.functions.labels import has_label, is_received
from postroom.functions.text import split_distinct_items, is_single_item
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize


def label_stats(emails: DataFrame, labels: DataFrame) -> DataFrame:
    """Count messages, unread messages, threads and bytes per label, including unused labels.

    Unlabelled messages are grouped under ''.
    """
    measures = {
        "num_emails": "count(*)",
        "num_unread": "count_if(unread)",
        "num_threads": "count(DISTINCT msg_thread_id)",
        "total_size": "sum(size_est)",
    }
    label_counts = (
        emails.withColumn("unread", has_label("UNREAD"))
        .withColumn("label", F.explode_outer(split_distinct_items("label_ids")))
        .groupBy(F.expr("coalesce(label, '') AS label_id"))
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    return labels.join(label_counts, "label_id", "full").fillna(0, list(measures))


def mailbox_stats(emails: DataFrame) -> DataFrame:
    """Return each mailbox's message counts, number of `+tag` aliases and top sender."""
    # Explode each message into its base mailboxes and tagged aliases. Counts and senders come from
    # the mailbox rows; aliases only need a distinct count, so each collapses to a single row.
    address = F.explode(
        split_distinct_items(strip_plus_tags("delivered_to"), "delivered_to")
    )
    partial_counts = (
        emails.withColumn("name", address)
        .groupBy("name", F.expr("if(contains(name, '+'), NULL, from_addr) AS sender"))
        .agg(
            F.expr("count(*) AS emails"),
            F.count_if(has_label("UNREAD")).alias("unread"),
            F.count_if(has_label("SPAM")).alias("spam"),
        )
    )
    return partial_counts.groupBy(strip_plus_tags("name").alias("mailbox")).agg(
        *(
            F.expr(f"sum(if(sender IS NULL, 0, {measure})) AS num_{measure}")
            for measure in ("emails", "unread", "spam")
        ),
        F.expr("count_if(sender IS NULL) AS num_aliases"),
        F.expr(
            "min(if(sender != '', struct(-emails, sender), NULL)).sender AS top_sender"
        ),
    )


def recipient_stats(emails: DataFrame) -> DataFrame:
    """Count messages by role (To, Cc, Bcc) and distinct senders for each recipient address."""
    roles = {
        "num_emails": ("to_addr", "cc", "bcc"),
        "num_to": ("to_addr",),
        "num_cc": ("cc",),
        "num_bcc": ("bcc",),
    }
    recipients = F.array(
        *(split_distinct_items(*columns) for columns in roles.values())
    )
    return (
        emails.select(
            "from_addr", "date_ts", F.posexplode(recipients).alias("role", "addresses")
        )
        .withColumn("address", F.explode("addresses"))
        .groupBy("address")
        .agg(
            *(
                F.expr(f"count_if(role = {role}) AS {name}")
                for role, name in enumerate(roles)
            ),
            F.expr("count(DISTINCT from_addr) AS num_senders"),
            F.expr("max(date_ts) AS last_date_ts"),
        )
    )


def suggest_filters(
    emails: DataFrame,
    labels: DataFrame,
    cutoff_ms: int,
    min_emails: int = 5,
    min_percent: int = 70,
) -> DataFrame:
    """Suggest filters that apply a user label to a sender's mail, and evaluate them on later mail.

    A filter is suggested if at least `min_emails` and at least `min_percent` percent of the
    messages received from the sender before the cutoff have the label. The remaining messages,
    including undated ones, are held out for evaluation.
    """
    received = filter_without_pushdown(
        emails.filter(is_received()), is_single_item("from_addr")
    )
    pre_cutoff = F.coalesce(F.col("date_ts") < cutoff_ms, F.lit(False))
    # '' is never a real label ID, so it serves as a sentinel for each sender's total row.
    label_id = F.explode(F.array_append(split_distinct_items("label_ids"), "")).alias(
        "label_id"
    )
    counts = materialize(
        received.select("from_addr", "date_ts", label_id)
        .groupBy("from_addr", "label_id")
        .agg(
            F.count_if(pre_cutoff).alias("num_earlier"),
            F.count_if(~pre_cutoff).alias("num_later"),
        )
    )
    candidates = counts.filter(
        (F.col("label_id") != "") & (F.col("num_earlier") >= min_emails)
    )
    filters = (
        candidates.toDF(
            "from_addr", "label_id", "num_earlier_labelled", "num_later_labelled"
        )
        .join(counts.filter("label_id = ''").drop("label_id"), "from_addr")
        .filter(f"100 * num_earlier_labelled >= {min_percent} * num_earlier")
    )
    user_labels = labels.filter("label_type = 'user'")
    return skew_aware_join(
        filters, user_labels, "label_id", spread_by="from_addr"
    ).select(
        "from_addr",
        "label_id",
        "label_name",
        *(
            f"num_{period}{suffix}"
            for period in ("earlier", "later")
            for suffix in ("", "_labelled")
        ),
    )
