"""Reports on storage usage and cleanup candidates."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.headers import get_header_ignore_case, extract_first_message_id
from postroom.functions.labels import has_label, is_received
from postroom.functions.text import ascii_lower, split_distinct_items, is_single_item
from postroom.functions.times import DAY_MS, RECENT_DAYS, recent_cutoff, trunc_div
from postroom.operators.enrich import enrich_addresses
from postroom.operators.messages import flatten_messages, latest_fetches
from postroom.operators.threads import known_threads
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import skew_aware_join
from postroom.scale.windows import with_running_aggregates, top_per_key

# Default retention policy: retention period in days per label, and labels that exempt a thread.
RETENTION_DAYS = {
    "SPAM": 30,
    "TRASH": 30,
    "CATEGORY_PROMOTIONS": 365,
    "CATEGORY_SOCIAL": 365,
}
PROTECTED_LABELS = ("STARRED", "IMPORTANT", "SENT")


def storage_by_sender(emails: DataFrame) -> DataFrame:
    """Rank all senders by total message bytes, with the running total and cumulative share."""
    senders = emails.groupBy("from_addr").agg(
        F.expr("count(*) AS num_emails"),
        F.expr("coalesce(sum(size_est), 0) AS total_size"),
    )
    increments = {"place": F.lit(1), "running_size": F.col("total_size")}
    ranked = with_running_aggregates(
        senders, [], [F.desc("total_size"), "from_addr"], F.sum, increments
    )
    grand_total = ranked.select(F.sum("total_size")).scalar()
    return ranked.select(
        "from_addr",
        "place",
        "num_emails",
        "total_size",
        "running_size",
        F.try_divide("running_size", grand_total).alias("running_share"),
    )


def largest_messages(emails: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` largest messages for each sender domain."""
    emails_with_size = emails.filter("size_est IS NOT NULL")
    largest = top_per_key(
        emails_with_size, ["from_2ld"], [F.desc("size_est"), "msg_id"], top_n
    )
    return largest.select(
        "from_2ld", "place", "msg_id", "size_est", "date_ts", "raw_subject"
    )


def unsubscribe_candidates(
    emails: DataFrame,
    as_of_ms: int | None = None,
    days: int = RECENT_DAYS,
    min_recent: int = 5,
    min_unread_percent: int = 70,
) -> DataFrame:
    """Find frequent recent senders whose mail is mostly unread and whom the user never emailed."""
    recent = emails.filter(
        (F.col("date_ts") >= recent_cutoff(as_of_ms, days)) & is_received()
    )
    candidates = (
        filter_without_pushdown(recent, is_single_item("from_addr"))
        .groupBy("from_addr")
        .agg(
            F.expr("count(*) AS num_recent"),
            F.count_if(has_label("UNREAD")).alias("num_unread"),
            F.expr("coalesce(sum(size_est), 0) AS recent_size"),
        )
        .filter(F.col("num_recent") >= min_recent)
        .filter(F.col("num_unread") * 100 >= F.col("num_recent") * min_unread_percent)
    )
    recipient = F.explode(split_distinct_items("to_addr", "cc", "bcc")).alias(
        "from_addr"
    )
    sent_recipients = emails.filter(has_label("SENT")).select(recipient).distinct()
    return candidates.join(sent_recipients, "from_addr", "left_anti")


def unsubscribe_links(fetches: DataFrame) -> DataFrame:
    """Return each sender's latest web and mailto links from the List-Unsubscribe header.

    Spam is excluded because following its links only confirms that the address is active.
    """

    def get_latest_link(scheme: str) -> Column:
        link = F.regexp_extract("offer", f"(?i)<({scheme}:[^<>]++)>", 1)
        return F.max(
            F.when(link != "", F.struct("date_ts", "msg_id", link.alias("link")))
        )["link"]

    with_header = fetches.withColumn(
        "offer", get_header_ignore_case("List-Unsubscribe")
    )
    messages = latest_fetches(
        flatten_messages(with_header, carry=["fetch_id", "offer"])
    )
    list_messages = enrich_addresses(
        messages.filter(F.isnotnull("offer") & ~has_label("SPAM")), ["from"]
    )
    return (
        filter_without_pushdown(list_messages, is_single_item("from_addr"))
        .groupBy("from_addr")
        .agg(
            F.expr("count(*) AS num_offers"),
            get_latest_link("https?").alias("web_link"),
            get_latest_link("mailto").alias("mail_link"),
        )
        .filter("web_link IS NOT NULL OR mail_link IS NOT NULL")
    )


def retention_plan(
    emails: DataFrame,
    as_of_ms: int,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
    protected_labels: Sequence[str] = PROTECTED_LABELS,
) -> DataFrame:
    """Return messages past the retention period of any of their labels, without deleting them.

    An entire thread is exempt if any of its messages has a label in `protected_labels`.
    `expired_label` is the expired label with the shortest retention period.
    """
    age_ms = F.try_subtract(F.lit(as_of_ms), "date_ts")
    expired_labels = (
        F.when(has_label(label) & (age_ms >= days * DAY_MS), label)
        for label, days in sorted(retention_days.items(), key=itemgetter(1, 0))
    )
    is_protected = reduce(or_, map(has_label, protected_labels), F.lit(False))
    expired = (
        emails.withColumn("expired_label", F.coalesce(*expired_labels))
        .filter(F.isnotnull("expired_label") & ~is_protected)
        .withColumn("age_days", trunc_div(age_ms, DAY_MS))
    )
    protected_threads = known_threads(emails.filter(is_protected))
    return skew_aware_join(
        expired, protected_threads, "msg_thread_id", "left_anti", spread_by="msg_id"
    ).select("msg_id", "msg_thread_id", "expired_label", "age_days", "size_est")


def attachment_stats(fetches: DataFrame) -> DataFrame:
    """Aggregate attachment counts, message counts and sizes by MIME type and file extension."""
    attachments_expr = (
        "filter(payload.sections, section -> section.filename != '') AS attachments"
    )
    extension = F.expr(
        "if(contains(filename, '.'), substring_index(filename, '.', -1), '')"
    )
    return (
        latest_fetches(fetches.selectExpr("msg_id", "fetch_id", attachments_expr))
        .selectExpr("msg_id", "inline(attachments)")
        .groupBy(
            ascii_lower(F.expr("coalesce(mime_type, '')")).alias("mime_type"),
            ascii_lower(extension).alias("extension"),
        )
        .agg(
            F.expr("count(*) AS num_attachments"),
            F.expr("count(DISTINCT msg_id) AS num_messages"),
            F.expr("coalesce(sum(body_size), 0) AS total_bytes"),
            F.expr("max(body_size) AS max_bytes"),
        )
    )


def duplicate_deliveries(fetches: DataFrame) -> DataFrame:
    """Find duplicate Message-ID headers, with the `msg_id` to keep and the redundant bytes."""
    header_id = extract_first_message_id(get_header_ignore_case("Message-ID")).alias(
        "header_id"
    )
    size = F.zeroifnull("size_estimate").alias("size")
    return (
        latest_fetches(fetches.select("msg_id", "fetch_id", header_id, size))
        .filter("header_id IS NOT NULL")
        .groupBy("header_id")
        .agg(
            F.expr("count(*) AS num_copies"),
            F.expr("min(msg_id) AS keep_msg_id"),
            F.expr("sum(size) - min_by(size, msg_id) AS extra_bytes"),
        )
        .filter("num_copies > 1")
    )
