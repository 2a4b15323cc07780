"""Tests for streaming jobs under restarts, crashes, replays, late data and varying batch sizes."""

from datetime import timedelta

import pytest

from postroom.functions.times import MINUTE_MS
from postroom.operators.enrich import enrich_addresses
from postroom.plans.sync import get_quarantine_table
from postroom.schemas import EMAILS_SCHEMA
from postroom.sources import table as table_module
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, LISTINGS
from postroom.sources.table import StoredTable
from postroom.streaming import arrivals, health, tables
from tests.failures import crash_at_commit
from tests.samples import (
    LANDED_AT,
    batch,
    change,
    email,
    fetch,
    make_df,
    land,
    listing_page,
    message,
    rows,
)


@pytest.fixture
def output(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, landing, tmp_path):
    """Write records to the landing zone, then run a job from its checkpoint until it catches up."""

    def land_and_run(
        job, feed, job_args, *records, checkpoint="checkpoint", max_files=None
    ):
        if records:
            land(spark, feed, landing, *records)
        stream = feed.stream(spark, landing, max_files)
        job(stream, *job_args, str(tmp_path / checkpoint)).awaitTermination()

    return land_and_run


def test_sync_stream_is_idempotent_after_crash_or_checkpoint_loss(run, table):
    job = tables.sync_stream, BATCHES, [table]
    run(*job, batch(1, message("m1", sender="First@a.test")), batch(2, doc=""))
    with crash_at_commit(table.path, "append", after=True):
        run(
            *job,
            batch(3, message("m1"), message("m2", internalDate="0"), landed_at=None),
        )
    run(*job)
    run(*job, checkpoint="new", max_files=1)
    assert rows(table.read(), "msg_id", "from_addr") == [
        ("m1", "first@a.test"),
        ("m2", "ann@a.example"),
    ]
    assert rows(get_quarantine_table(table).read(), "batch_id") == [(2,)]


@pytest.mark.parametrize("after", [False, True])
def test_replayed_micro_batch_is_counted_once(run, output, after):
    job = arrivals.stream_daily_counts, FETCHES, [output.path]
    run(*job, fetch(2, "m1"), fetch(1, "m1", 0))
    assert rows(output.read(), "date", "num_emails") == [("1970-01-01", 1)]
    with crash_at_commit(output.path, "batch1", after=after):
        run(*job, fetch(1, "m1", 0), fetch(3, "m2", 0), fetch(4, "m3"))
    run(*job)
    assert rows(output.read(), "date", "num_emails") == [(None, 1), ("1970-01-01", 2)]


def test_compaction_between_micro_batches_preserves_counts(run, output, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD_COUNT", 2)
    job = arrivals.stream_daily_counts, FETCHES, [output.path]
    run(*job, fetch(1, "m1"))
    run(*job, fetch(2, "m2"))
    with crash_at_commit(output.path, "batch2"):
        run(*job, fetch(3, "m3"))
    run(*job)
    assert len(output.current().segments) == 2
    assert rows(output.read(), "date", "num_emails") == [(None, 3)]


def test_stream_with_trigger_interval_keeps_running(spark, landing, output, tmp_path):
    land(spark, FETCHES, landing, fetch(1, "m1"))
    fetches = FETCHES.stream(spark, landing)
    checkpoint = str(tmp_path / "checkpoint")
    query = arrivals.stream_daily_counts(
        fetches, output.path, checkpoint, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        land(spark, FETCHES, landing, fetch(2, "m1"), fetch(3, "m2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(output.read(), "num_emails") == [(2,)]


def test_sender_stats_are_independent_of_batch_boundaries(run, output):
    job = arrivals.stream_sender_stats, FETCHES, [output.path]
    columns = "num_emails", "first_raw_subject", "last_raw_subject"
    run(*job, fetch(1, "m5", 9000, From="a@a.test", Subject="loses the tie"))
    run(
        *job,
        fetch(2, "m4", 9000, From="a@a.test", Subject="last"),
        fetch(3, "m6", 1000, From="a@a.test", Subject="backfilled"),
    )
    assert rows(output.read(), *columns) == [(3, "backfilled", "last")]
    run(*job, checkpoint="new")
    assert rows(output.read(), *columns) == [(3, "backfilled", "last")]


def test_late_message_merges_adjacent_bursts(spark, run, output):
    def make_fetch_at(time_ms):
        return fetch(time_ms, f"m{time_ms}", time_ms, From="a@a.test")

    job = arrivals.stream_sender_activity, FETCHES, [output.path]
    half_hour = 30 * MINUTE_MS
    run(*job, *map(make_fetch_at, [0, 1, 2, 2 + 2 * half_hour, 3 + 3 * half_hour]))
    assert rows(arrivals.sender_bursts(spark, output.path)) == [("a@a.test", 0, 2, 3)]
    run(*job, make_fetch_at(2 + half_hour))
    merged_burst = ("a@a.test", 0, 2 + 2 * half_hour, 5)
    assert rows(arrivals.sender_bursts(spark, output.path)) == [merged_burst]


def test_new_sender_triggers_exactly_one_alert(spark, run, output):
    archive_df = enrich_addresses(
        make_df(spark, EMAILS_SCHEMA, [email("m0", "old@a.test")])
    )
    job = arrivals.stream_new_senders, FETCHES, [archive_df, output.path]
    run(*job, fetch(2, "m2", From="new@a.test"), fetch(1, "m1", From="NEW@a.test"))
    with crash_at_commit(output.path, "batch1", after=True):
        senders = ["new@a.test", "old@a.test", "new@b.test", "nobody"]
        run(
            *job, *(fetch(3 + n, "m3", From=sender) for n, sender in enumerate(senders))
        )
    run(*job)
    assert rows(output.read(), "from_addr", "fetch_id", "new_domain") == [
        ("new@a.test", 1, False),
        ("new@b.test", 5, True),
    ]


def test_history_stream_handles_out_of_order_changes(spark, run, table):
    table.replace(
        make_df(
            spark,
            EMAILS_SCHEMA,
            [email("m1", label_ids="A", history_id=3), email("m2")],
        )
    )
    job = tables.stream_apply_history, HISTORY, [table]
    latest_changes = change(9, "m1", "labelRemoved", "B"), change(
        7, "m2", "messageDeleted"
    )
    run(*job, *latest_changes)
    with crash_at_commit(table.path, "merge", after=True):
        run(
            *job,
            change(5, "m1", "labelAdded", "B", "C"),
            change(8, "m2", "labelAdded", "X"),
        )
    run(
        *job,
        change(3, "m1", "messageDeleted"),
        change(2, "m1", "labelRemoved", "A"),
        *latest_changes,
    )
    assert rows(table.read(), "msg_id", "label_ids", "history_id") == [("m1", "A,C", 9)]


def test_late_batch_updates_earlier_windows(run, output):
    job = health.stream_fetch_errors, BATCHES, [output.path]
    first_batch = batch(1, message("m1"))
    run(*job, first_batch, batch(2, landed_at=LANDED_AT + timedelta(days=30)))
    run(*job, first_batch, batch(3, doc='{"parts": [{"statusCode": "429"}]}'))
    counts = [row[1:] for row in rows(output.read())]
    assert counts == [(2, 1, 1, 1, 0)] * 4 + [(1, 0, 0, 0, 0)] * 4


def test_listing_arriving_after_its_fetch_is_joined_once(spark, tmp_path, output):
    pages_path = str(tmp_path / "pages")
    batches_path = str(tmp_path / "batches")
    hour = timedelta(hours=1)
    on_time_batch = batch(1, message("m1"), landed_at=LANDED_AT + hour)
    late_batch = batch(
        2, message("m1"), landed_at=LANDED_AT + hour + timedelta(microseconds=1)
    )
    for page in (listing_page(1, "m1", run_id=2), listing_page(2, "m1", "m1")):
        land(spark, LISTINGS, pages_path, page)
        land(spark, BATCHES, batches_path, on_time_batch, late_batch)
        streams = LISTINGS.stream(spark, pages_path), BATCHES.stream(
            spark, batches_path
        )
        health.stream_fetch_lag(
            *streams, output.path, str(tmp_path / "state")
        ).awaitTermination()
    assert rows(output.read()) == [(2, 1, "m1", 1, health.MAX_LAG_MICROS)]


def test_state_store_uses_rocksdb_and_contains_only_ids(spark, run, output, tmp_path):
    job = arrivals.stream_sender_stats, FETCHES, [output.path]
    run(*job, fetch(1, "m1", 0, From="a@a.test", Subject="private"))
    run(*job, fetch(2, "m1", 0, From="b@b.test"), fetch(3, "m2", 1, From="a@a.test"))
    assert rows(output.read(), "email_from", "num_emails") == [("a@a.test", 2)]
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/1").read_text()
    )
    state = str(spark.read.load(str(tmp_path / "checkpoint"), "statestore").collect())
    assert "m1" in state and "private" not in state and "a.test" not in state


@pytest.mark.parametrize("chunks", [[[0, 1, 2]], [[0], [1], [2]], [[2, 1], [0]]])
def test_labels_with_commas_are_independent_of_batch_boundaries(
    spark, run, table, chunks
):
    table.replace(make_df(spark, EMAILS_SCHEMA, [email("m1", label_ids="K")]))
    change_log = [
        change(1, "m1", "labelAdded", "Z,A", "Y,B"),
        change(2, "m1", "labelRemoved", "Z,A"),
        change(3, "m1", "labelRemoved", "B"),
    ]
    for chunk in chunks:
        run(
            tables.stream_apply_history,
            HISTORY,
            [table],
            *(change_log[index] for index in chunk),
        )
    assert rows(table.read(), "label_ids", "history_id") == [("K,Y,B", 3)]
