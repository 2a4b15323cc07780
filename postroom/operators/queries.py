"""Named queries that flatten, parse, filter and reconcile the messages in a snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.addresses import ADDRESS_PATTERN
from postroom.operators import enrich, history, listings, messages, reconcile, threads
from postroom.scale.scratch import materialize, new_scratch_path
from postroom.schemas import STORED_HEADERS
from postroom.snapshot import Snapshot
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, LISTINGS, THREADS
from postroom.sources.responses import (
    accepted,
    explode_batch_parts,
    explode_thread_messages,
)
from postroom.sources.table import publish_table

URGENT_SINCE_2023_FILTER = "raw_subject RLIKE '(?i)urgent' AND date_ts >= 1672531200000"


def extract_headers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Extract the seven stored headers from each fetch."""
    headers = messages.extract_headers(Snapshot(spark, snapshot_dir).feed(FETCHES))
    return headers.select("fetch_id", *STORED_HEADERS).distinct()


def flatten_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten each fetch into a message table row, including its history id."""
    fetches = messages.filter_with_message_id(
        Snapshot(spark, snapshot_dir).feed(FETCHES)
    )
    return messages.flatten_messages(
        fetches, keep_history_id=True, carry=["fetch_id"]
    ).distinct()


def flatten_v1(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten the messages in landed threads to the thread sync (v1) schema."""
    landed = accepted(
        explode_thread_messages(Snapshot(spark, snapshot_dir).feed(THREADS))
    )
    return messages.flatten_messages(
        landed, version=1, carry=["doc_id", "pos"]
    ).distinct()


def flatten_v2(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten the messages in landed batches to the message sync (v2) schema."""
    landed = accepted(explode_batch_parts(Snapshot(spark, snapshot_dir).feed(BATCHES)))
    return messages.flatten_messages(
        landed, version=2, carry=["batch_id", "pos"]
    ).distinct()


def extract_addresses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per address in the six address headers of stored messages."""
    return enrich.extract_addresses(Snapshot(spark, snapshot_dir).emails())


def validate_addresses(
    spark: SparkSession, snapshot_dir: str, pattern: str = ADDRESS_PATTERN
) -> DataFrame:
    """Write unparseable address headers to a warnings directory and return them."""
    invalid_headers = enrich.find_unparseable_headers(
        Snapshot(spark, snapshot_dir).emails(), pattern
    )
    return publish_table(invalid_headers, new_scratch_path(spark))


def enrichment_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count stored rows with missing or incorrect derived columns, per address header."""
    return enrich.enrichment_audit(Snapshot(spark, snapshot_dir).emails())


def filter_by_label(
    spark: SparkSession, snapshot_dir: str, label: str = "INBOX"
) -> DataFrame:
    """Return all messages in fetched threads where any message currently has the label."""
    latest = messages.latest_fetches(Snapshot(spark, snapshot_dir).feed(FETCHES))
    message_labels = materialize(
        latest.select("msg_id", "thread_id", "fetch_id", "label_ids")
    )
    filtered = threads.filter_by_label(message_labels, label, thread="thread_id")
    return filtered.select("msg_id", "thread_id", "fetch_id", "matched")


def filter_threads(
    spark: SparkSession,
    snapshot_dir: str,
    condition: Column | str = URGENT_SINCE_2023_FILTER,
    label: str | None = "INBOX",
) -> DataFrame:
    """Return all messages in stored threads where any message matches both label and condition."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    filtered = threads.filter_threads(
        Snapshot(spark, snapshot_dir).emails(), condition, label
    )
    return filtered.select(
        "msg_id", "msg_thread_id", "date_ts", "raw_subject", "matched"
    )


def get_known_threads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ids of already stored threads, which the thread sync would skip."""
    return threads.known_threads(Snapshot(spark, snapshot_dir).emails(version=1))


def dataset_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return messages that differ between the thread sync and message sync tables."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconcile.dataset_diff(snapshot.emails(), snapshot.emails(version=1))


def label_intervals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build and publish each message's label intervals from the change log."""
    intervals = history.label_intervals(Snapshot(spark, snapshot_dir).feed(HISTORY))
    return publish_table(intervals, new_scratch_path(spark))


def label_dwell_times(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute how long messages keep each label, such as UNREAD or INBOX."""
    return history.label_dwell_times(
        history.label_intervals(Snapshot(spark, snapshot_dir).feed(HISTORY))
    )


def plan_new_message_fetch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the next message fetch plan: listed ids not yet stored, in batches of 100."""
    snapshot = Snapshot(spark, snapshot_dir)
    pages = LISTINGS.read(spark, snapshot.land(LISTINGS))
    return publish_table(
        listings.find_new_messages(pages, snapshot.emails()), new_scratch_path(spark)
    )


def new_threads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the next thread fetch plan: listed threads with no stored message."""
    snapshot = Snapshot(spark, snapshot_dir)
    pages = LISTINGS.read(spark, snapshot.land(LISTINGS))
    fetch_plan = listings.new_threads(pages, snapshot.emails(version=1)).drop("run_id")
    return publish_table(fetch_plan, new_scratch_path(spark))


def known_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return stored messages that appear in the listings."""
    snapshot = Snapshot(spark, snapshot_dir)
    return listings.known_messages(snapshot.feed(LISTINGS), snapshot.emails())


def ingest_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the listed, known and new ids for each sync run."""
    snapshot = Snapshot(spark, snapshot_dir)
    return listings.ingest_summary(
        snapshot.feed(LISTINGS), snapshot.emails(), snapshot.emails(version=1)
    )


def build_fetch_retry_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the list of messages that are still missing after all fetches."""
    snapshot = Snapshot(spark, snapshot_dir)
    missing = listings.find_messages_to_retry(
        snapshot.feed(LISTINGS), snapshot.feed(BATCHES), snapshot.emails()
    )
    return publish_table(missing, new_scratch_path(spark))


def listing_run_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether each sync run's listing is complete or must be rerun."""
    return listings.audit_listing_runs(Snapshot(spark, snapshot_dir).feed(LISTINGS))


def vanished_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return stored messages that are no longer listed, flagging those with a logged deletion."""
    snapshot = Snapshot(spark, snapshot_dir)
    return listings.find_unlisted_messages(
        snapshot.feed(LISTINGS), snapshot.emails(), snapshot.feed(HISTORY)
    )


def missed_thread_replies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return replies that the thread sync misses because it skips known threads."""
    snapshot = Snapshot(spark, snapshot_dir)
    return listings.find_missed_thread_replies(
        snapshot.feed(THREADS), snapshot.emails(version=1)
    )
