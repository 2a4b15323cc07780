"""Entry points for scheduled jobs. A failing stage raises, and the next run resumes the work."""

from pyspark.sql import DataFrame, SparkSession

from postroom.filesystem import HadoopPath
from postroom.plans.exports import publish_reports
from postroom.plans.maintenance import enrich_table
from postroom.plans.sync import (
    MessageSyncResult,
    sync_history,
    sync_messages,
    sync_threads,
)
from postroom.sources.datasets import get_message_table


def sync_and_enrich(
    spark: SparkSession, landing_path: str, root: str, scope: str = "all"
) -> MessageSyncResult:
    """Ingest landed message batches, then enrich the target table."""
    table = get_message_table(spark, root, scope)
    result = sync_messages(landing_path, table)
    enrich_table(table)
    return result


def run_mirror_cycle(
    spark: SparkSession, landing_path: str, root: str, scope: str = "all"
) -> None:
    """Sync a table with the mail service: ingest new messages, apply changes, then enrich.

    Responses land in the `batches` subdirectory and the change log in `history`; both are optional.
    Each step is incremental.
    """
    table = get_message_table(spark, root, scope)
    landing_dir = HadoopPath(spark, landing_path)
    table.create()
    if landing_dir.holds("batches"):
        sync_messages(f"{landing_path}/batches", table)
    if landing_dir.holds("history"):
        sync_history(f"{landing_path}/history", table)
    enrich_table(table)


def sync_enrich_report(
    spark: SparkSession,
    landing_path: str,
    root: str,
    output_path: str,
    as_of_ms: int | None = None,
) -> dict[str, DataFrame]:
    """Ingest landed threads, enrich the table, and publish all six reports from the same commit."""
    table = get_message_table(spark, root, version=1)
    sync_threads(landing_path, table)
    enrich_table(table)
    return publish_reports(table.read(), output_path, as_of_ms)
