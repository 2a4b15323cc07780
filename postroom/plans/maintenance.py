"""Jobs that modify stored messages. Each job writes a single atomic commit."""

from pyspark.sql import DataFrame

from postroom.operators.enrich import enrich_addresses
from postroom.operators.history import build_merge_updates, get_latest_changes
from postroom.operators.messages import flatten_messages, latest_fetches
from postroom.operators.reconcile import combine_versions
from postroom.scale.joins import bloom_prefilter
from postroom.scale.sizes import repartition_if_small
from postroom.schemas import DERIVED_COLUMNS
from postroom.sources.datasets import (
    ENRICHED_MARKER,
    read_with_current_schema,
    exclude_deleted,
)
from postroom.sources.table import StoredTable, get_common_marker, publish_table

ENRICH_TAG = "enrich"


def enrich_table(table: StoredTable, full_refresh: bool = False) -> None:
    """Populate the derived address columns of a v1 or v2 table.

    Only rows inserted or replaced since the last enrichment are read and rewritten, unless
    `full_refresh` is set.
    """
    base = table.current()
    pending_segments = [
        segment
        for segment in base.holding()
        if full_refresh or segment.mark != ENRICHED_MARKER
    ]
    if pending_segments:
        df = repartition_if_small(table.read_segments(pending_segments, table.schema))
        table.swap(
            pending_segments, enrich_addresses(df), ENRICH_TAG, base, ENRICHED_MARKER
        )


def compact_table(table: StoredTable) -> list[str]:
    """Compact a table's current rows into one commit and purge obsolete data files.

    Only files written by this process are deleted. The rest are returned for the caller to delete.
    """
    table.compact()
    return table.purge()


def _get_latest_fetch_rows(fetches: DataFrame) -> DataFrame:
    # Flatten first to avoid shuffling headers that are not stored.
    flattened = flatten_messages(fetches, keep_history_id=True, carry=["fetch_id"])
    return latest_fetches(flattened).drop("fetch_id")


def upsert_emails(table: StoredTable, fetches: DataFrame) -> None:
    """Upsert each message's latest fetch, overwriting all columns, including derived ones.

    Messages deleted from the table are not reinserted.
    """
    base = table.current()
    table.merge(
        exclude_deleted(_get_latest_fetch_rows(fetches), table, base), base=base
    )


def update_addresses(table: StoredTable, fetches: DataFrame) -> None:
    """Update only the derived columns of stored messages from their latest fetch."""
    base = table.current()
    updates = enrich_addresses(_get_latest_fetch_rows(fetches)).select(
        "msg_id", *DERIVED_COLUMNS
    )
    candidates = bloom_prefilter(table.read(base), updates, ["msg_id"])
    table.merge(candidates.drop(*DERIVED_COLUMNS).join(updates, "msg_id"), base=base)


def apply_history(table: StoredTable, change_log: DataFrame) -> None:
    """Apply label changes and permanent deletions from the change log to the table."""
    base = table.current()
    updates = build_merge_updates(table.read(base), get_latest_changes(change_log))
    table.merge(updates, base=base, mark=get_common_marker(base.holding()))


def merge_datasets(
    newer_table: StoredTable, older_table: StoredTable, output_path: str
) -> DataFrame:
    """Merge two message tables into a deduplicated, enriched output table and return its rows."""
    combined = combine_versions(
        repartition_if_small(read_with_current_schema(newer_table)),
        read_with_current_schema(older_table),
    )
    return publish_table(combined, output_path)
