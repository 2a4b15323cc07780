"""Ingestion jobs. All state is stored in the table, so an interrupted job is safe to rerun.

The commit that writes a run's messages also records the landing files it consumed. Later runs skip
those files, so cost scales with the new data rather than with the whole landing directory.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postroom.operators.enrich import enrich_addresses
from postroom.operators.history import (
    build_merge_updates,
    get_latest_changes,
    merge_latest_changes,
)
from postroom.operators.messages import flatten_messages
from postroom.operators.threads import filter_threads, known_threads, matches_filters
from postroom.scale.joins import (
    anti_join,
    bloom_prefilter,
    find_new_rows,
    skew_aware_join,
)
from postroom.scale.scratch import cached
from postroom.scale.sizes import fits_broadcast
from postroom.scale.windows import first_per_key
from postroom.schemas import EMAILS_V1_SCHEMA, TIMESTAMP, LONG, STRING, make_struct
from postroom.sources.datasets import ENRICHED_MARKER, get_known_ids, exclude_deleted
from postroom.sources.landing import BATCHES, HISTORY, THREADS, Feed
from postroom.sources.responses import (
    MESSAGE_FIELDS,
    accepted,
    explode_batch_parts,
    get_rejected_rows,
    explode_thread_messages,
)
from postroom.sources.table import Commit, Ledgers, StoredTable, get_common_marker

log = logging.getLogger(__name__)

# A file is reprocessed if it has changed or is read with a different `selection`.
_CONSUMED_FILES_LEDGER = "consumed"
_CONSUMED_FILE_SCHEMA = make_struct(
    path=STRING, length=LONG, modified=TIMESTAMP, selection=STRING
)
# Out-of-order changes that arrived before their message.
_PENDING_CHANGES_LEDGER = "early_changes"


@dataclass(frozen=True)
class MessageSyncResult:
    """Message sync result: distinct known and new message counts, total row count and commit."""

    num_known: int
    num_new: int
    num_total: int
    commit: Commit


@dataclass(frozen=True)
class ThreadSyncResult:
    """Thread sync result: counts of known threads skipped and messages upserted."""

    num_skipped_threads: int
    num_written: int


def get_quarantine_table(table: StoredTable) -> StoredTable:
    """Return the quarantine table that holds a table's rejected rows and rejection reasons."""
    return StoredTable(table.spark, f"{table.path}_quarantine")


def quarantine_rejected_rows(
    exploded: DataFrame, quarantine_table: StoredTable
) -> None:
    """Quarantine the rejected rows of exploded responses, skipping those already quarantined."""
    rejected = get_rejected_rows(exploded)
    base = quarantine_table.latest()
    if base:
        response_id_col = rejected.columns[0]
        rejected = anti_join(
            rejected, quarantine_table.read(base), [response_id_col, "pos", "doc"]
        )
    quarantine_table.append(rejected, base=base)


def _read_unconsumed_files(
    feed: Feed, landing_path: str, table: StoredTable, base: Commit, selection: str = ""
) -> tuple[DataFrame, Ledgers]:
    """Return the responses from unconsumed files and the ledger entries for those files."""
    # No files are opened here. Metadata comes from the listing, so a file that grows is reread.
    files = table.spark.read.load(landing_path, "binaryFile").select(
        "path",
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.lit(selection).alias("selection"),
    )
    if ledger_segments := base.holding(_CONSUMED_FILES_LEDGER):
        files = anti_join(
            files,
            table.read_segments(ledger_segments, _CONSUMED_FILE_SCHEMA),
            files.columns,
        )
    paths = [path for path, in files.select("path").collect()]
    return feed.read_files(table.spark, paths), {_CONSUMED_FILES_LEDGER: files}


def flatten_responses(exploded: DataFrame, version: int = 2) -> DataFrame:
    """Flatten the messages in exploded responses, which greatly reduces the row size."""
    envelope_cols = [name for name in exploded.columns if name not in MESSAGE_FIELDS]
    return flatten_messages(exploded, version, carry=envelope_cols)


def append_new_messages(
    parts: DataFrame,
    table: StoredTable,
    base: Commit,
    enrich: bool = False,
    ledgers: Ledgers | None = None,
) -> Commit:
    """Quarantine rejected batch parts and append the first occurrence of each unseen message.

    `parts` comes from `flatten_responses`. It is read several times and should be cached.
    """
    quarantine_rejected_rows(parts, get_quarantine_table(table))
    # Accepted ids are never null. Making them non-nullable avoids a second shuffle in the joins.
    messages = (
        accepted(parts)
        .select("batch_id", "pos", *table.schema.names)
        .fillna({"msg_id": ""})
    )
    deduplicated = first_per_key(messages, table.key, ["batch_id", "pos"]).drop("pos")
    new_messages = find_new_rows(deduplicated, get_known_ids(table, base), table.key)
    df, marker = (
        (enrich_addresses(new_messages), ENRICHED_MARKER)
        if enrich
        else (new_messages, "")
    )
    return table.append(df, base=base, mark=marker, ledgers=ledgers)


def read_added_messages(table: StoredTable, commit: Commit) -> DataFrame:
    """Read the rows appended by one message sync, including their source `batch_id`."""
    schema = StructType([*table.schema, StructField("batch_id", LONG)])
    return table.read_segments(commit.added, schema)


def _count_dataframes(**dfs: DataFrame) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query so the counts run in parallel."""
    spark = next(iter(dfs.values())).sparkSession
    counts = (
        df.selectExpr("count(*)").scalar().alias(name) for name, df in dfs.items()
    )
    return spark.range(1, numPartitions=1).select(*counts).first().asDict()


def sync_messages(landing_path: str, table: StoredTable) -> MessageSyncResult:
    """Ingest messages from landed batches, skipping those already stored or previously deleted."""
    table.create()
    base = table.current()
    responses, consumed_files = _read_unconsumed_files(
        BATCHES, landing_path, table, base
    )
    with cached(flatten_responses(explode_batch_parts(responses))) as parts:
        commit = append_new_messages(parts, table, base, ledgers=consumed_files)
        counts = _count_dataframes(
            offered=accepted(parts).select("msg_id").distinct(),
            new=read_added_messages(table, commit),
            total=table.read(commit),
        )
    result = MessageSyncResult(
        counts["offered"] - counts["new"], counts["new"], counts["total"], commit
    )
    log.info("%s: %s", table.path, result)
    return result


def _deduplicate_new_thread_messages(
    messages: DataFrame, known_thread_ids: DataFrame
) -> DataFrame:
    source_cols = ["doc_thread_id", "doc_id", "pos"]
    latest_first = [F.desc("doc_id"), F.desc("pos")]
    candidates = messages.select(*source_cols, *EMAILS_V1_SCHEMA.names)
    if not fits_broadcast(known_thread_ids):
        # Deduplicate before the shuffle join, since salting by msg_id cannot spread duplicates.
        candidates = first_per_key(
            candidates, ["doc_thread_id", "msg_id"], latest_first
        )
    new_messages = skew_aware_join(
        candidates, known_thread_ids, "doc_thread_id", "left_anti", spread_by="msg_id"
    )
    return first_per_key(new_messages, ["msg_id"], latest_first).drop(*source_cols)


def sync_threads(
    landing_path: str,
    table: StoredTable,
    label: str | None = None,
    condition: Column | None = None,
) -> ThreadSyncResult:
    """Ingest messages from landed threads, skipping any thread that is already in the table.

    If a label or condition is given, a document is kept only when one of its messages matches all
    given filters. Messages are deduplicated, keeping the last occurrence, and upserted by id.
    Messages deleted from the table are not reinserted.
    """
    table.create()
    base = table.current()
    documents, consumed_files = _read_unconsumed_files(
        THREADS, landing_path, table, base, repr((label, condition))
    )
    exploded = explode_thread_messages(documents)
    flagged = exploded.withColumn("wanted", matches_filters(exploded, condition, label))
    with cached(flatten_responses(flagged, version=1)) as flattened:
        quarantine_rejected_rows(flattened.drop("wanted"), get_quarantine_table(table))
        messages = accepted(flattened)
        if label is not None or condition is not None:
            messages = filter_threads(messages, F.col("wanted"), thread="doc_id")
        incoming_threads = messages.selectExpr(
            "doc_thread_id AS msg_thread_id"
        ).distinct()
        existing_threads = known_threads(table.read(base)).join(
            incoming_threads, "msg_thread_id", "left_semi"
        )
        with cached(existing_threads.toDF("doc_thread_id")) as known_thread_ids:
            num_skipped = known_thread_ids.count()
            upserts = exclude_deleted(
                _deduplicate_new_thread_messages(messages, known_thread_ids),
                table,
                base,
            )
            commit = table.merge(upserts, base=base, ledgers=consumed_files)
    result = ThreadSyncResult(
        num_skipped, table.read_segments(commit.added, table.schema).count()
    )
    log.info("%s: %s", table.path, result)
    return result


def sync_history(landing_path: str, table: StoredTable) -> None:
    """Apply label changes and deletions from landing files that the table has not consumed.

    Changes for messages not yet stored are buffered and applied in a run after the message arrives.
    """
    base = table.current()
    change_log, consumed_files = _read_unconsumed_files(
        HISTORY, landing_path, table, base
    )
    with cached(get_latest_changes(change_log)) as new_changes:
        # Materialize the cache so Spark has size statistics for choosing join strategies.
        new_changes.count()
        pending_changes = new_changes.union(
            table.read_segments(
                base.holding(_PENDING_CHANGES_LEDGER), new_changes.schema
            )
        )
        with table.screened(pending_changes, base) as candidates:
            known_ids = get_known_ids(
                table, base, bloom_prefilter(candidates, new_changes, table.key)
            )
            ledgers = {
                **consumed_files,
                _PENDING_CHANGES_LEDGER: find_new_rows(
                    new_changes, known_ids, table.key
                ),
            }
            updates = build_merge_updates(
                candidates, merge_latest_changes(pending_changes)
            )
            marker = get_common_marker(base.holding())
            table.merge(
                updates, base=base, mark=marker, ledgers=ledgers, screened=candidates
            )
