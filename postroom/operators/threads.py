"""Filters that keep or drop entire threads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postroom.functions.labels import has_label
from postroom.scale.joins import skew_aware_join


def known_threads(emails: DataFrame) -> DataFrame:
    """Return the distinct thread ids of stored messages."""
    return emails.select("msg_thread_id").filter("msg_thread_id IS NOT NULL").distinct()


def _has_label(messages: DataFrame, label: str) -> Column:
    if isinstance(messages.schema["label_ids"].dataType, ArrayType):
        return F.array_contains("label_ids", label)
    return has_label(label)


def matches_filters(
    messages: DataFrame, condition: Column | None, label: str | None
) -> Column:
    """Build a predicate that requires both the label and the condition, ignoring either if None."""
    predicate = F.lit(True) if condition is None else condition
    return predicate if label is None else _has_label(messages, label) & predicate


def filter_threads(
    messages: DataFrame,
    condition: Column | None = None,
    label: str | None = None,
    thread: str = "msg_thread_id",
) -> DataFrame:
    """Return all messages in threads where any message has the label and meets the condition.

    Accepts stored rows or nested messages. The added `matched` column flags the messages that
    match directly. A message without a thread id is treated as its own thread.
    """
    predicate = matches_filters(messages, condition, label)
    flagged = messages.withColumn("matched", F.coalesce(predicate, F.lit(False)))
    matching_threads = (
        messages.filter(predicate)
        .select(thread)
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = skew_aware_join(
        flagged, matching_threads, thread, "left", spread_by="msg_id"
    )
    return joined.filter("matched OR _hit").drop("_hit")


def filter_by_label(
    messages: DataFrame, label: str = "INBOX", thread: str = "msg_thread_id"
) -> DataFrame:
    """Return all messages in threads where any message has the label."""
    return filter_threads(messages, label=label, thread=thread)
