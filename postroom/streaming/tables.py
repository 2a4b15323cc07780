"""Streaming jobs that keep the message table up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postroom.operators.history import (
    build_merge_updates,
    get_latest_changes,
    merge_latest_changes,
)
from postroom.plans.sync import append_new_messages, flatten_responses
from postroom.scale.joins import anti_join, bloom_semi_join
from postroom.scale.scratch import cached
from postroom.schemas import LONG, STRING, make_struct
from postroom.sources.responses import explode_batch_parts
from postroom.sources.table import NO_COMMIT, Commit, StoredTable, get_common_marker
from postroom.streaming.runner import start_foreach_batch

_INITIAL_STATES_LEDGER = "starts"
_INITIAL_STATE_SCHEMA = make_struct(msg_id=STRING, label_ids=STRING, history_id=LONG)


def sync_stream(
    responses: DataFrame,
    table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich and append new messages from incoming batch responses, and quarantine rejected rows.

    The table is the only state. Replays are idempotent because stored messages are skipped.
    """
    table.create()

    def append_batch(parts: DataFrame, _: int) -> None:
        append_new_messages(parts, table, table.current(), enrich=True)

    return start_foreach_batch(
        flatten_responses(explode_batch_parts(responses)),
        append_batch,
        checkpoint,
        interval,
    )


def stream_apply_history(
    records: DataFrame, table: StoredTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Merge label changes and deletions into the table, tolerating out-of-order records.

    A journal in the checkpoint directory stores the changes and each message's initial state: its
    labels and history id when the stream first processed it. Each micro-batch is journaled first.
    The affected messages are then rebuilt from their initial state and all their changes, so the
    result is independent of arrival order, micro-batch boundaries and replays.
    """
    journal = StoredTable(table.spark, f"{checkpoint}/journal")

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table_base = table.current()
        journal_base = journal.latest() or NO_COMMIT
        msg_ids = batch_df.select("msg_id").distinct()

        def filter_affected(df: DataFrame) -> DataFrame:
            return bloom_semi_join(df, msg_ids, ["msg_id"])

        def read_initial_states(commit: Commit) -> DataFrame:
            return filter_affected(
                journal.read_segments(
                    commit.holding(_INITIAL_STATES_LEDGER), _INITIAL_STATE_SCHEMA
                )
            )

        with cached(msg_ids):
            # Materialize the cache so Spark has size statistics for choosing join strategies.
            msg_ids.count()
            with table.screened(msg_ids, table_base) as emails:
                untracked_emails = anti_join(
                    filter_affected(emails),
                    read_initial_states(journal_base),
                    ["msg_id"],
                )
                ledgers = {
                    _INITIAL_STATES_LEDGER: untracked_emails.select(
                        *_INITIAL_STATE_SCHEMA.names
                    )
                }
                journal_commit = journal.append(
                    get_latest_changes(batch_df), base=journal_base, ledgers=ledgers
                )
                initial_emails = emails.drop("label_ids", "history_id").join(
                    read_initial_states(journal_commit), "msg_id"
                )
                updates = build_merge_updates(
                    initial_emails,
                    merge_latest_changes(filter_affected(journal.read(journal_commit))),
                )
                table.merge(
                    updates,
                    base=table_base,
                    mark=get_common_marker(table_base.holding()),
                    screened=emails,
                )

    return start_foreach_batch(records, merge_batch, checkpoint, interval)
