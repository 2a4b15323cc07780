"""Erase correspondents from a message table and its downstream reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postroom.functions.text import ascii_lower, split_items
from postroom.operators.enrich import enrich_addresses
from postroom.plans.exports import publish_reports
from postroom.plans.incremental import SENDER_STATE, refresh_aggregate_state
from postroom.plans.sync import get_quarantine_table
from postroom.reports.core import SENDER_AGG
from postroom.scale.filters import filter_without_pushdown
from postroom.schemas import ADDRESS_HEADERS, derived_columns
from postroom.sources.datasets import ENRICHED_MARKER
from postroom.sources.table import DELETED_COL, StoredTable, get_common_marker

ERASE_TAG = "erase"


def _contains_any(text_col: str, addresses: Column) -> Column:
    has_match = F.exists(
        addresses, lambda address: F.contains(ascii_lower(text_col), address)
    )
    return F.coalesce(has_match, F.lit(False))


def _involves_addresses(addresses: Column) -> Column:
    """Match rows with any of the addresses in a header, by substring if it cannot be parsed."""
    predicate = F.lit(False)
    for header in ADDRESS_HEADERS:
        parsed = F.col(derived_columns(header)[0])
        raw_match = F.when(parsed == "", _contains_any(f"raw_{header}", addresses))
        predicate |= raw_match.otherwise(
            F.arrays_overlap(split_items(parsed), addresses)
        )
    return predicate


def erase_correspondents(
    table: StoredTable,
    addresses: Sequence[str],
    reports_dir: str,
    as_of_ms: int | None = None,
) -> list[str]:
    """Delete all messages from or to the addresses and republish the reports without them.

    Only the ids are retained, as tombstones that stop later syncs from restoring the messages.
    Quarantined responses that mention an address are also deleted. Each step is a separate,
    idempotent commit.

    Earlier table versions written by this process are purged. The paths of the others are
    returned, and the caller must delete them to complete the erasure. Landed files, externally
    managed data, exports and models are outside the tables and are not modified.
    """
    if (
        isinstance(addresses, str)
        or not addresses
        or not all("@" in address for address in addresses)
    ):
        raise ValueError("give a list of whole addresses")
    targets = F.array(*(ascii_lower(F.lit(address)) for address in addresses))
    base_commit = table.current()
    is_enriched = get_common_marker(base_commit.holding()) == ENRICHED_MARKER
    headers = () if is_enriched else ADDRESS_HEADERS

    to_delete = filter_without_pushdown(
        enrich_addresses(table.read(base_commit), headers), _involves_addresses(targets)
    )
    deletions = to_delete.withColumn(DELETED_COL, F.lit(True))
    erase_commit = table.merge(
        deletions, ERASE_TAG, base=base_commit, mark=ENRICHED_MARKER
    )
    reports = publish_reports(
        enrich_addresses(table.read(erase_commit), headers), reports_dir, as_of_ms
    )
    changed_tables = [
        table,
        *(StoredTable(table.spark, f"{reports_dir}/{name}") for name in reports),
    ]

    state_table = StoredTable(
        table.spark, f"{reports_dir}/{SENDER_STATE}", SENDER_AGG.key
    )
    if state_table.latest():
        refresh_aggregate_state(SENDER_AGG, state_table, table)
        changed_tables.append(state_table)
    quarantine_table = get_quarantine_table(table)
    if quarantine_commit := quarantine_table.latest():
        retained = quarantine_table.read(quarantine_commit).filter(
            ~_contains_any("doc", targets)
        )
        quarantine_table.replace(retained, ERASE_TAG, base=quarantine_commit)
        changed_tables.append(quarantine_table)
    return [path for changed_table in changed_tables for path in changed_table.purge()]
