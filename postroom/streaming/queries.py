"""Named queries that replay a snapshot through a streaming job and return its output.

Each feed lands in two halves. The job runs after each, resuming from its checkpoint the second time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postroom.models.queries import TRAINING_CUTOFF_MS
from postroom.models.triage import train_triage_models
from postroom.reports.core import SENDER_COLUMNS
from postroom.scale.scratch import new_scratch_path
from postroom.scale.sizes import MIN_SCAN_BYTES, estimate_size_bytes
from postroom.scale.skew import get_shuffle_partitions
from postroom.snapshot import Snapshot
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, LISTINGS, Feed
from postroom.sources.table import StoredTable
from postroom.streaming import arrivals, health, tables
from postroom.streaming.runner import state_partitions


def _replay_feeds(
    snapshot: Snapshot,
    feeds: list[Feed],
    job: Callable[..., StreamingQuery],
    *job_args: object
) -> None:
    """Run `job(*streams, *job_args, checkpoint)` until all feeds are fully processed."""
    spark = snapshot.spark
    checkpoint = new_scratch_path(snapshot.spark)
    # The input size is known up front, so the state partition count needs no headroom for growth.
    estimated_partitions = (
        sum(estimate_size_bytes(snapshot.feed(feed)) for feed in feeds)
        // MIN_SCAN_BYTES
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, estimated_partitions),
    )
    for landing_paths in zip(*map(snapshot.land_in_halves, feeds)):
        streams = [feed.stream(spark, path) for feed, path in zip(feeds, landing_paths)]
        with state_partitions(spark, num_partitions):
            query = job(*streams, *job_args, checkpoint)
        query.awaitTermination()


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed batches into the message table and return its contents."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.trial_table()
    _replay_feeds(snapshot, [BATCHES], tables.sync_stream, table)
    return table.read()


def stream_apply_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change log into the message table and return its contents."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.trial_table()
    _replay_feeds(snapshot, [HISTORY], tables.stream_apply_history, table)
    return table.read()


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the fetched messages and return the daily report."""
    report_path = new_scratch_path(spark)
    _replay_feeds(
        Snapshot(spark, folder), [FETCHES], arrivals.stream_daily_counts, report_path
    )
    return StoredTable(spark, report_path).read().select("date", "num_emails")


def stream_sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the fetched messages and return the sender report."""
    report_path = new_scratch_path(spark)
    _replay_feeds(
        Snapshot(spark, folder), [FETCHES], arrivals.stream_sender_stats, report_path
    )
    return StoredTable(spark, report_path).read().select(*SENDER_COLUMNS)


def stream_sender_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the fetched messages and return each sender's message bursts."""
    activity_path = new_scratch_path(spark)
    _replay_feeds(
        Snapshot(spark, folder),
        [FETCHES],
        arrivals.stream_sender_activity,
        activity_path,
    )
    return arrivals.sender_bursts(spark, activity_path)


def stream_new_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the fetched messages and return the new-sender alerts."""
    snapshot = Snapshot(spark, folder)
    alerts_path = new_scratch_path(spark)
    _replay_feeds(
        snapshot,
        [FETCHES],
        arrivals.stream_new_senders,
        snapshot.enriched("from"),
        alerts_path,
    )
    return StoredTable(spark, alerts_path).read()


def stream_fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the batches and count accepted, throttled and failed fetches in sliding one-hour windows."""
    report_path = new_scratch_path(spark)
    _replay_feeds(
        Snapshot(spark, folder), [BATCHES], health.stream_fetch_errors, report_path
    )
    return StoredTable(spark, report_path).read()


def stream_fetch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the listings and batches and return the listing-to-fetch lag of matched messages."""
    matches_path = new_scratch_path(spark)
    _replay_feeds(
        Snapshot(spark, folder),
        [LISTINGS, BATCHES],
        health.stream_fetch_lag,
        matches_path,
    )
    return StoredTable(spark, matches_path).read()


def stream_triage(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Train and save the models, then predict spam score, importance and category for incoming mail."""
    snapshot = Snapshot(spark, folder)
    models_path = new_scratch_path(spark)
    verdicts_path = new_scratch_path(spark)
    train_triage_models(snapshot.emails(), models_path, cutoff_ms)
    _replay_feeds(
        snapshot,
        [FETCHES],
        arrivals.stream_triage,
        snapshot.emails(),
        models_path,
        verdicts_path,
    )
    return StoredTable(spark, verdicts_path).read()
