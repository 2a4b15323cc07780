"""Tests for ingestion and enrichment jobs: stored rows, quarantine, reports and crash recovery."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postroom.plans import erasure, exports, maintenance, scheduled, sync
from postroom.sources.datasets import get_message_table
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, THREADS, Feed
from postroom.sources.table import StoredTable
from tests.failures import crash_at_commit
from tests.samples import (
    batch,
    change,
    email,
    fetch,
    make_df,
    land,
    message,
    rows,
    thread_document,
)

STORED_EMAIL = email(
    "m1", "old@a.example", msg_thread_id="t1", label_ids="OLD", from_addr="kept"
)
INCOMING_MESSAGES = [
    message("m1", "t1", labelIds=["NEW"]),
    message("m2", "t1"),
    message("m3", "t2", labelIds=["INBOX"], sizeEstimate=10),
    message("m4", "t2", sizeEstimate=9000),
]
THREAD_DOCUMENTS = [
    thread_document(1, "t1", *INCOMING_MESSAGES[:2]),
    thread_document(2, "t2", *INCOMING_MESSAGES[2:]),
]


@pytest.fixture
def root(table):
    return str(Path(table.path).parent)


@pytest.fixture
def older(spark, root):
    return get_message_table(spark, root, version=1)


def store(table, *emails):
    table.replace(make_df(table.spark, table.schema, emails))


def test_message_sync_deduplicates_and_quarantines_idempotently(spark, table, landing):
    store(table, STORED_EMAIL)
    duplicate_batch = batch(2, message("m2", labelIds=["LATER"]), {"id": ""})
    responses = (
        duplicate_batch,
        batch(1, *INCOMING_MESSAGES),
        duplicate_batch,
        batch(3, doc='{"parts": ['),
    )
    for num_known, num_new in [(1, 3), (4, 0)]:
        land(spark, BATCHES, landing, *responses)
        result = sync.sync_messages(landing, table)
        assert (result.num_known, result.num_new, result.num_total) == (
            num_known,
            num_new,
            4,
        )
        assert rows(table.read(), "msg_id", "label_ids", "from_addr") == [
            ("m1", "OLD", "kept"),
            ("m2", "", ""),
            ("m3", "INBOX", ""),
            ("m4", "", ""),
        ]
        assert rows(
            sync.get_quarantine_table(table).read(), "batch_id", "pos", "outcome", "doc"
        ) == [
            (2, 1, "no_id", None),
            (3, -1, "unreadable", '{"parts": ['),
        ]


def test_truncated_file_quarantines_only_its_last_line(spark, table, landing):
    Path(landing).mkdir()
    # Synthetic data: each file is truncated in the middle of an envelope.
    truncated_lines = ['{"batch_id": 8, "do', '{"batch_id": 9, "doc": "{']
    for index, line in enumerate(truncated_lines):
        valid_line = json.dumps(
            batch(index, message(f"m{index}"), landed_at="2024-07-02T09:30:00Z")
        )
        Path(landing, f"{index}.json").write_text(f"{valid_line}\n{line}")
        assert sync.sync_messages(landing, table).num_new == 1
    assert rows(sync.get_quarantine_table(table).read(), "doc") == [
        (line,) for line in truncated_lines
    ]


def test_retry_stores_uncommitted_messages(spark, table, landing):
    land(spark, BATCHES, landing, batch(1, *INCOMING_MESSAGES))
    with crash_at_commit(table.path, "append"):
        sync.sync_messages(landing, table)
    assert table.read().isEmpty()
    assert sync.sync_messages(landing, table).num_new == table.read().count() == 4


def test_thread_sync_skips_known_threads_and_their_replies(spark, older, landing):
    store(older, STORED_EMAIL, email("m4", from_addr="reset"))
    land(spark, THREADS, landing, *THREAD_DOCUMENTS, thread_document(3, None, {}))
    first_result = sync.sync_threads(landing, older)
    assert (first_result.num_skipped_threads, first_result.num_written) == (1, 2)
    assert rows(older.read(), "msg_id", "from_addr") == [
        ("m1", "kept"),
        ("m3", ""),
        ("m4", ""),
    ]
    assert rows(sync.get_quarantine_table(older).read(), "doc_id", "outcome") == [
        (3, "no_id")
    ]
    assert sync.sync_threads(landing, older) == sync.ThreadSyncResult(0, 0)
    land(spark, THREADS, landing, *THREAD_DOCUMENTS)
    replay_result = sync.sync_threads(landing, older)
    assert (replay_result.num_skipped_threads, replay_result.num_written) == (2, 0)


def test_thread_sync_requires_same_message_to_match_label_and_condition(
    spark, older, landing
):
    land(spark, THREADS, landing, *THREAD_DOCUMENTS)
    assert (
        sync.sync_threads(
            landing, older, "INBOX", F.expr("size_estimate > 99")
        ).num_written
        == 0
    )
    sync.sync_threads(landing, older, "INBOX", F.expr("size_estimate < 99"))
    assert rows(older.read(), "msg_id") == [("m3",), ("m4",)]


def test_rerun_recovers_from_crash_between_sync_and_enrichment(
    spark, table, root, landing
):
    store(table, STORED_EMAIL)
    land(spark, BATCHES, landing, batch(1, message("m2")))
    with crash_at_commit(table.path, maintenance.ENRICH_TAG):
        scheduled.sync_and_enrich(spark, landing, root)
    assert rows(table.read(), "msg_id", "from_addr") == [("m1", "kept"), ("m2", "")]
    scheduled.sync_and_enrich(spark, landing, root)
    assert rows(table.read(), "from_addr") == [("ann@a.example",), ("old@a.example",)]


def test_incremental_enrichment_rewrites_only_new_appends(spark, table):
    store(table, STORED_EMAIL)
    maintenance.enrich_table(table)
    enriched_files = set(table.read().inputFiles())
    table.append(make_df(spark, table.schema, [email("m2", "B@b.example")]))
    maintenance.enrich_table(table)
    assert enriched_files < set(table.read().inputFiles())
    assert rows(table.read(), "from_addr") == [("b@b.example",), ("old@a.example",)]

    maintenance.compact_table(table)
    compaction_commit = table.current()
    assert len(compaction_commit.holding()) == 1
    maintenance.enrich_table(table)
    assert table.latest() == compaction_commit


def test_upserted_rows_are_re_enriched(spark, table):
    store(table, STORED_EMAIL, email("m2", "b@b.example"))
    maintenance.enrich_table(table)
    refetched_df = make_df(spark, FETCHES.schema, [fetch(1, "m1", From="n@n.test")])
    maintenance.upsert_emails(table, refetched_df)
    assert rows(table.read(), "msg_thread_id", "from_addr") == [
        (None, ""),
        (None, "b@b.example"),
    ]
    deletion_df = make_df(spark, HISTORY.schema, [change(1, "m2", "messageDeleted")])
    maintenance.apply_history(table, deletion_df)
    maintenance.enrich_table(table)
    assert rows(table.read(), "from_addr") == [("n@n.test",)]


def test_apply_history_skips_stale_changes_and_is_idempotent(spark, table):
    synced_email = email("m1", label_ids="Z,B,B", history_id=5)
    store(table, synced_email, email("m2"), email("m3", label_ids="Z,A"))
    change_log = [
        change(5, "m1", "messageDeleted"),
        change(7, "m1", "labelRemoved", "B"),
        change(6, "m1", "labelAdded", "A", "B"),
        change(1, "m2", "messageDeleted"),
        change(9, "m3", "messageAdded", "X"),
    ]
    for _ in range(2):
        maintenance.apply_history(table, make_df(spark, HISTORY.schema, change_log))
        actual = rows(table.read(), "msg_id", "label_ids", "history_id")
        assert actual == [("m1", "A,Z", 7), ("m3", "Z,A", None)]


def test_rerun_overwrites_all_reports_with_consistent_counts(
    spark, root, landing, tmp_path
):
    for document in THREAD_DOCUMENTS:
        land(spark, THREADS, landing, document)
        published = scheduled.sync_enrich_report(
            spark, landing, root, str(tmp_path), as_of_ms=0
        )
    assert len(published) == 6
    for name in published.keys() - {"recent_sender_stats"}:
        report_df = StoredTable(spark, str(tmp_path / name)).read()
        assert sum(row[0] for row in report_df.collect()) == 4


def test_sync_reads_only_new_or_appended_files(table, landing):
    first_file = Path(landing, "first [1].json")
    second_file = Path(landing, "second.json")
    first_file.parent.mkdir()
    with patch.object(
        Feed, "read_files", autospec=True, side_effect=Feed.read_files
    ) as read_spy:
        for index, files in enumerate([[first_file], [], [second_file], [first_file]]):
            for file in files:
                response = batch(index, message(f"m{index}"), landed_at=None)
                with file.open("a") as handle:
                    print(json.dumps(response), file=handle)
            assert sync.sync_messages(landing, table).num_new == len(files)
            assert read_spy.call_args.args[-1] == [f"file:{file}" for file in files]


def test_upsert_and_enrichment_rewrite_only_affected_files(spark, table):
    emails_df = make_df(
        spark, table.schema, [email(f"m{n}", "a@a.test") for n in range(30)]
    )
    table.replace(emails_df.repartitionByRange(3, "msg_id"))
    maintenance.enrich_table(table)
    initial_files = set(table.read().inputFiles())
    refetched_df = make_df(spark, FETCHES.schema, [fetch(1, "m7", From="n@n.test")])
    maintenance.upsert_emails(table, refetched_df)
    merged_files = set(table.read().inputFiles())
    maintenance.enrich_table(table)
    final_files = set(table.read().inputFiles())
    assert (len(initial_files), len(initial_files & final_files)) == (3, 2)
    assert rows(
        spark.read.parquet(*final_files - merged_files), "msg_id", "from_addr"
    ) == [("m7", "n@n.test")]


def test_deleted_messages_are_not_reingested(spark, table, root, landing):
    land(spark, BATCHES, landing, batch(1, message("m1"), message("m2")))
    sync.sync_messages(landing, table)
    deletion_df = make_df(spark, HISTORY.schema, [change(1, "m1", "messageDeleted")])
    maintenance.apply_history(table, deletion_df)
    maintenance.enrich_table(table)
    assert maintenance.compact_table(table) == []
    land(spark, BATCHES, landing, batch(1, message("m1"), message("m2")))
    assert scheduled.sync_and_enrich(spark, landing, root).num_known == 2
    maintenance.upsert_emails(table, make_df(spark, FETCHES.schema, [fetch(1, "m1")]))
    assert rows(table.read(), "msg_id") == [("m2",)]


def test_change_arriving_before_its_message_is_applied_later(
    spark, table, root, landing
):
    land(spark, HISTORY, f"{landing}/history", change(4, "m1", "labelAdded", "EARLY"))
    scheduled.run_mirror_cycle(spark, landing, root)
    land(spark, BATCHES, f"{landing}/batches", batch(1, message("m1")))
    with crash_at_commit(table.path, "merge"):
        scheduled.run_mirror_cycle(spark, landing, root)
    scheduled.run_mirror_cycle(spark, landing, root)
    assert rows(table.read(), "label_ids", "from_2ld") == [("EARLY", "a.example")]


def test_erasure_retains_only_ids_of_erased_messages(
    spark, table, root, landing, tmp_path
):
    def make_message(msg_id, sender):
        return message(msg_id, sender=sender, internalDate="0")

    # Synthetic data: the second header and the second response are intentionally malformed.
    to_erase = make_message("m1", "Secret <EVE@a.test>"), make_message(
        "m2", "Secret <xeve@a.test"
    )
    responses = batch(1, *to_erase, make_message("m3", "steve@a.test")), batch(
        2, doc='{"Secret Eve@a.test'
    )
    land(spark, BATCHES, landing, *responses)
    scheduled.sync_and_enrich(spark, landing, root)
    reports_path = str(tmp_path / "reports")
    exports.publish_reports(table.read(), reports_path, as_of_ms=0)

    with crash_at_commit(f"{reports_path}/sender_stats", "replace"):
        erasure.erase_correspondents(table, ["Eve@a.test"], reports_path, as_of_ms=0)
    assert (
        erasure.erase_correspondents(table, ["Eve@a.test"], reports_path, as_of_ms=0)
        == []
    )
    contents = "".join(
        str(pq.read_table(file).to_pylist()) for file in tmp_path.rglob("*.parquet")
    )
    assert "steve@" in contents and "Secret" not in contents and "'eve@" not in contents

    land(spark, BATCHES, landing, *responses)
    scheduled.sync_and_enrich(spark, landing, root)
    assert rows(table.read(), "msg_id") == [("m3",)]
    assert rows(StoredTable(spark, f"{reports_path}/message_count").read()) == [(1,)]
    with pytest.raises(ValueError, match="whole addresses"):
        erasure.erase_correspondents(table, [""], reports_path)
