"""Named queries that read a snapshot's landed responses and set up its tables."""

from pyspark.sql import DataFrame, SparkSession

from postroom.operators.listings import build_listing_index
from postroom.plans.sync import quarantine_rejected_rows
from postroom.scale.scratch import materialize, new_scratch_path
from postroom.schemas import EMAIL_SCHEMAS_BY_VERSION
from postroom.snapshot import Snapshot
from postroom.sources import datasets
from postroom.sources.landing import BATCHES, LISTINGS, THREADS
from postroom.sources.responses import (
    accepted,
    explode_batch_parts,
    explode_thread_messages,
)
from postroom.sources.table import StoredTable


def read_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages in landed thread documents, one row per document and position."""
    messages = accepted(explode_thread_messages(Snapshot(spark, folder).feed(THREADS)))
    return messages.selectExpr(
        "doc_id",
        "pos",
        "doc_thread_id",
        "msg_id",
        "thread_id AS msg_thread_id",
        "label_ids",
        "size_estimate",
        "internal_date",
        "coalesce(array_size(payload.headers), 0) AS num_headers",
    ).distinct()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every part of the landed batches with its outcome, and quarantine rejected parts."""
    columns = ["batch_id", "pos", "run_id", "status_code", "msg_id", "outcome"]
    parts = explode_batch_parts(Snapshot(spark, folder).feed(BATCHES))
    outcomes = materialize(parts.select(*columns, "doc").distinct())
    quarantine_rejected_rows(outcomes, StoredTable(spark, new_scratch_path(spark)))
    return outcomes.drop("doc")


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct thread and message ids in the landed listing pages."""
    return build_listing_index(Snapshot(spark, folder).feed(LISTINGS))


def read_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Read the version 1 (thread sync) table with the current schema. History ids are null."""
    return datasets.read_with_current_schema(
        Snapshot(spark, folder).trial_table(version=1)
    )


def ensure_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Create the message table if it does not exist and return its rows unchanged."""
    table = Snapshot(spark, folder).trial_table()
    table.create()
    return table.read()


def ensure_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Set up and describe all four message tables in a root seeded with the two all-mail tables."""
    snapshot = Snapshot(spark, folder)
    root = new_scratch_path(spark)
    for version in EMAIL_SCHEMAS_BY_VERSION:
        datasets.get_message_table(spark, root, "all", version).replace(
            snapshot.emails(version)
        )
    return datasets.ensure_datasets(spark, root)
