"""Named report queries over a snapshot. Each query parses only the headers it needs."""

from pyspark.sql import DataFrame, SparkSession

from postroom.functions.times import DAY_MS, RECENT_DAYS
from postroom.reports import (
    backlog,
    cleanup,
    conversations,
    core,
    domains,
    headers,
    mailboxes,
    sketches,
    timeline,
)
from postroom.scale.scratch import new_scratch_path
from postroom.schemas import PARTICIPANT_HEADERS
from postroom.snapshot import AS_OF_MS, Snapshot
from postroom.sources.landing import FETCHES, HISTORY
from postroom.sources.table import publish_table


def _load_with_senders(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).enriched("from")


def _load_with_participants(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).enriched(*PARTICIPANT_HEADERS)


def message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored messages."""
    return core.message_count(Snapshot(spark, folder).emails())


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per UTC day."""
    return core.daily_counts(Snapshot(spark, folder).emails())


def pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message count and time range per sender and recipient list."""
    return core.pair_stats(Snapshot(spark, folder).enriched("from", "to"))


def sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender's volume, first and last message and time span."""
    return core.sender_stats(_load_with_senders(spark, folder))


def domain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender domain's volume, sender count, first and last message and time span."""
    return core.domain_stats(_load_with_senders(spark, folder))


def recent_sender_stats(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS, days: int = RECENT_DAYS
) -> DataFrame:
    """Return recently active senders with their recent count and all-time dates."""
    return core.recent_sender_stats(_load_with_senders(spark, folder), as_of_ms, days)


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five senders by message count."""
    return core.top_senders(_load_with_senders(spark, folder))


def recent_counts(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Count all-time and last-180-day messages per sender domain, including inactive domains."""
    return core.recent_counts(_load_with_senders(spark, folder), "from_2ld", as_of_ms)


def active_only(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return sender domains with messages in the last 180 days."""
    return core.filter_active(recent_counts(spark, folder, as_of_ms))


def order_report(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Sort all sender domains by recent message count, then by total message count."""
    counts = recent_counts(spark, folder, as_of_ms)
    return core.order_report(counts, ["num_recent", "num_emails"], ["from_2ld"])


def limit_report(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return the top five sender domains by recent message count."""
    counts = recent_counts(spark, folder, as_of_ms)
    return core.limit_report(counts, 5, ["num_recent", "num_emails"], ["from_2ld"])


def distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact number of distinct senders per sender domain."""
    return core.distinct_senders(_load_with_senders(spark, folder), "from_2ld")


def key_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and subject of each sender domain's latest and earliest message."""
    return core.key_extremes(_load_with_senders(spark, folder), "from_2ld")


def boundary_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subjects of each sender's last and first message."""
    return core.boundary_subjects(_load_with_senders(spark, folder), "from_addr")


def attach_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each message to its sender domain's latest and earliest timestamp and subject."""
    return core.attach_extremes(_load_with_senders(spark, folder), "from_2ld").select(
        "msg_id",
        "from_2ld",
        "date_ts",
        "max_date_ts",
        "min_date_ts",
        "last_raw_subject",
        "first_raw_subject",
    )


def thread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the thread table: size, participants, time range and first subject."""
    threads = conversations.thread_stats(_load_with_participants(spark, folder))
    return publish_table(threads, new_scratch_path(spark))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's reply latency within threads."""
    return conversations.reply_latency(_load_with_senders(spark, folder))


def awaiting_reply(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Find threads in which an outgoing message has had no reply for at least a week."""
    return conversations.awaiting_reply(Snapshot(spark, folder).emails(), as_of_ms)


def label_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, unread messages, threads and bytes per label."""
    snapshot = Snapshot(spark, folder)
    return mailboxes.label_stats(snapshot.emails(), snapshot.labels())


def mailbox_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mailbox's message counts, number of aliases and top sender."""
    return mailboxes.mailbox_stats(
        Snapshot(spark, folder).enriched("from", "delivered_to")
    )


def recipient_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by role (To, Cc, Bcc) and distinct senders for each recipient."""
    return mailboxes.recipient_stats(_load_with_participants(spark, folder))


def storage_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Rank senders by storage usage, with the cumulative share."""
    return cleanup.storage_by_sender(_load_with_senders(spark, folder))


def largest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest messages per sender domain."""
    return cleanup.largest_messages(_load_with_senders(spark, folder))


def unsubscribe_candidates(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Find frequent recent senders whose mail is mostly unread and who were never emailed."""
    return cleanup.unsubscribe_candidates(
        _load_with_participants(spark, folder), as_of_ms
    )


def unsubscribe_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender's latest unsubscribe links."""
    return cleanup.unsubscribe_links(Snapshot(spark, folder).feed(FETCHES))


def retention_plan(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """List the old spam, trash and bulk mail that the default retention policy would delete."""
    return cleanup.retention_plan(Snapshot(spark, folder).emails(), as_of_ms)


def attachment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return attachment counts and total bytes by type and file extension."""
    return cleanup.attachment_stats(Snapshot(spark, folder).feed(FETCHES))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate messages and the storage used by their redundant copies."""
    return cleanup.duplicate_deliveries(Snapshot(spark, folder).feed(FETCHES))


def header_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile header names in fetched mail, including those missed by case-sensitive ingestion."""
    return headers.header_census(Snapshot(spark, folder).feed(FETCHES))


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each message's Date header with the mail service timestamp."""
    return headers.delivery_delay(Snapshot(spark, folder).feed(FETCHES))


def domain_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per sender domain and recipient domain."""
    return domains.domain_flows(_load_with_participants(spark, folder))


def sender_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the grand total and subtotals per domain, host and sender."""
    return domains.sender_rollup(_load_with_senders(spark, folder))


def subject_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring subject templates per sender domain."""
    return domains.subject_templates(_load_with_senders(spark, folder))


def reply_to_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find sender domains whose messages have a different Reply-To domain."""
    return domains.reply_to_mismatch(
        Snapshot(spark, folder).enriched("from", "reply_to")
    )


def borrowed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders that use another organisation's display name (display name spoofing)."""
    return domains.display_name_spoofing(_load_with_senders(spark, folder))


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find sender domains at Levenshtein distance 1 from a higher-volume domain."""
    return domains.lookalike_domains(_load_with_senders(spark, folder))


def daily_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily counts with a seven-day moving average and a running total."""
    return timeline.daily_volume_trend(Snapshot(spark, folder).emails())


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count sent and received messages by weekday and hour."""
    return timeline.weekday_hour_profile(Snapshot(spark, folder).emails())


def monthly_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten sender domains by volume, with their previous month's rank."""
    return timeline.monthly_top_domains(_load_with_senders(spark, folder))


def sender_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the senders in each monthly cohort that are still active in later months."""
    return timeline.sender_cohorts(_load_with_senders(spark, folder))


def rolling_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Count active senders over a trailing 180-day window for each day with messages."""
    return timeline.rolling_active_senders(_load_with_senders(spark, folder))


def sender_cadence(
    spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return each regular sender's sending interval and time since their last message."""
    return timeline.sender_cadence(_load_with_senders(spark, folder), as_of_ms)


def domain_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a sender domain's volume was far above its baseline."""
    return timeline.domain_volume_spikes(_load_with_senders(spark, folder))


def approx_domain_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct senders and threads per sender domain."""
    return sketches.approx_domain_senders(_load_with_senders(spark, folder))


def approx_correspondents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct correspondents per month, per year and overall from stored sketches."""
    monthly = sketches.monthly_correspondent_sketches(
        _load_with_participants(spark, folder)
    )
    return sketches.approx_correspondents(
        publish_table(monthly, new_scratch_path(spark))
    )


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of message size per sender domain."""
    return sketches.approx_size_quantiles(_load_with_senders(spark, folder))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts for senders with at least 0.5% of all messages."""
    return sketches.approx_heavy_senders(_load_with_senders(spark, folder))


def inbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily inbox backlog, unread count and time to read."""
    snapshot = Snapshot(spark, folder)
    return backlog.inbox_backlog(snapshot.emails(), snapshot.feed(HISTORY))


def suggest_filters(
    spark: SparkSession, folder: str, cutoff_ms: int = AS_OF_MS - RECENT_DAYS * DAY_MS
) -> DataFrame:
    """Suggest filters from how each sender's mail was labelled, and evaluate them on later mail."""
    snapshot = Snapshot(spark, folder)
    return mailboxes.suggest_filters(
        snapshot.enriched("from"), snapshot.labels(), cutoff_ms
    )
