"""Tests that applying the change log takes one scan to find affected files and one to rewrite them."""

import pytest

from postroom.plans import maintenance, sync
from postroom.sources.datasets import ENRICHED_MARKER, get_message_table
from postroom.sources.landing import HISTORY
from postroom.streaming.tables import stream_apply_history
from tests.samples import change, email, make_df, land, rows
from tests.scans import measure_rows_read
from tests.shuffles import broadcasting_up_to

# Broadcast thresholds that select a shuffle, a saturated or normal Bloom filter, or a broadcast.
SHUFFLED = -1
FULL_FILTER = 24
FILTERED = 96
BROADCAST = 1 << 20
ROWS_PER_FILE = 1000


def synced(table, landing):
    sync.sync_history(landing, table)


def streamed(table, landing):
    history_stream = HISTORY.stream(table.spark, landing)
    stream_apply_history(
        history_stream, table, f"{landing}_checkpoint"
    ).awaitTermination()


def stored(spark, root, *emails_by_file):
    table = get_message_table(spark, str(root))
    for emails, marker in zip(emails_by_file, ("", ENRICHED_MARKER), strict=True):
        table.append(make_df(spark, table.schema, emails).coalesce(1), mark=marker)
    return table


@pytest.mark.parametrize("job", [synced, streamed])
@pytest.mark.parametrize("limit", [FILTERED, BROADCAST])
def test_reads_affected_files_twice_and_other_files_once(
    spark, tmp_path, landing, job, limit
):
    emails_by_file = [
        [email(f"{prefix}{n}") for n in range(ROWS_PER_FILE)] for prefix in "ab"
    ]
    table = stored(spark, tmp_path / "100% of [the] mail", *emails_by_file)
    files_before = set(table.read().inputFiles())
    labelled_ids = {f"a{n}" for n in range(30)}
    land(
        spark,
        HISTORY,
        landing,
        *(change(n, f"a{n}", "labelAdded", "A") for n in range(30)),
    )
    with broadcasting_up_to(spark, limit):
        assert (
            2 * ROWS_PER_FILE
            < measure_rows_read(spark, lambda: job(table, landing))
            < 4 * ROWS_PER_FILE
        )
    assert len(files_before & set(table.read().inputFiles())) == 1
    msg_ids = sorted(record["msg_id"] for emails in emails_by_file for record in emails)
    expected = [(msg_id, "A" if msg_id in labelled_ids else "") for msg_id in msg_ids]
    assert rows(table.read(), "msg_id", "label_ids") == expected


# Synthetic data with null, empty and duplicate IDs in both the table and the change log.
EDGE_CASE_FILES = (
    [
        email(None),
        email(""),
        email("twice"),
        email("gone"),
        email("newer", history_id=9),
    ],
    [email(None), email("twice", history_id=9), *(email(f"m{n}") for n in range(50))],
)
EDGE_CASE_CHANGE_LOG = [
    *[change(1, "twice", "labelAdded", "A")] * 2,
    change(2, None, "messageDeleted"),
    change(3, "", "labelAdded", None, "B"),
    change(4, "gone", "messageDeleted"),
    change(5, "newer", "messageDeleted"),
    *(change(10 + n, f"absent{n}", "labelAdded", "C") for n in range(30)),
]


@pytest.mark.parametrize("limit", [SHUFFLED, FULL_FILTER, BROADCAST])
def test_sync_matches_plain_merge_for_edge_case_ids(spark, tmp_path, landing, limit):
    table, baseline_table = (
        stored(spark, tmp_path / name, *EDGE_CASE_FILES) for name in ("synced", "plain")
    )
    maintenance.apply_history(
        baseline_table, make_df(spark, HISTORY.schema, EDGE_CASE_CHANGE_LOG)
    )
    land(spark, HISTORY, landing, *EDGE_CASE_CHANGE_LOG)
    with broadcasting_up_to(spark, limit):
        synced(table, landing)
    assert rows(table.read()) == rows(baseline_table.read())
    assert rows(table.deleted_keys(table.current())) == [("gone",)]


def test_sync_with_empty_change_log_rewrites_no_files(spark, tmp_path, landing):
    table = stored(spark, tmp_path / "root", *EDGE_CASE_FILES)
    before_df = table.read()
    land(spark, HISTORY, landing)
    synced(table, landing)
    assert set(before_df.inputFiles()) <= set(table.read().inputFiles())
    assert rows(table.read()) == rows(before_df)


@pytest.mark.parametrize("limit", [SHUFFLED, FULL_FILTER, BROADCAST])
def test_stream_preserves_null_ids_and_updates_all_duplicates(
    spark, tmp_path, landing, limit
):
    table = stored(spark, tmp_path / "root", *EDGE_CASE_FILES)
    land(spark, HISTORY, landing, *EDGE_CASE_CHANGE_LOG)
    with broadcasting_up_to(spark, limit):
        streamed(table, landing)
    assert rows(table.read(), "msg_id", "label_ids", "history_id") == [
        *[(None, "", None)] * 2,
        ("", "B", 3),
        *sorted((f"m{n}", "", None) for n in range(50)),
        ("newer", "", 9),
        *[("twice", "A", 1)] * 2,
    ]
