"""Tests for reports refreshed incrementally from the message table."""

import pytest

from postroom.functions.times import DAY_MS
from postroom.plans.incremental import refresh_domain_stats, restate_daily_counts
from postroom.plans.maintenance import apply_history, enrich_table
from postroom.plans.sync import sync_messages
from postroom.reports import core
from postroom.sources import table as table_module
from postroom.sources.landing import BATCHES, HISTORY
from postroom.sources.table import StoredTable
from tests.failures import crash_at_commit
from tests.samples import batch, change, email, make_df, land, message, rows


@pytest.fixture
def report(tmp_path):
    return str(tmp_path / "report")


def add(table, *emails):
    return table.append(make_df(table.spark, table.schema, emails))


def assert_daily_report_is_current(table, report_path):
    report_df = StoredTable(table.spark, report_path).read()
    assert rows(report_df, "num_emails", "date") == rows(
        core.daily_counts(table.read())
    )


def test_only_changed_days_are_restated(table, report):
    add(table, email("m1", date_ts=0), email("m2", date_ts=DAY_MS), email("m3"))
    assert rows(restate_daily_counts(table, report)) == []
    add(table, email("m4", date_ts=5), email("m5"))
    add(table, email("m6", date_ts=-DAY_MS))
    assert rows(restate_daily_counts(table, report)) == [
        (None, 1, 1, 2),
        ("1969-12-31", 0, 1, 1),
        ("1970-01-01", 1, 1, 2),
    ]
    assert rows(restate_daily_counts(table, report)) == []
    assert_daily_report_is_current(table, report)


@pytest.mark.parametrize("after", [False, True])
def test_emails_are_counted_exactly_once_after_crash(table, report, after):
    add(table, email("m1", date_ts=0))
    restate_daily_counts(table, report)
    commit = add(table, email("m2", date_ts=0))
    with crash_at_commit(report, f"through{commit.version}", after=after):
        restate_daily_counts(table, report)
    add(table, email("m3", date_ts=0))
    restate_daily_counts(table, report)
    assert_daily_report_is_current(table, report)


def test_redelivered_batches_are_counted_once(spark, table, report, landing, tmp_path):
    state_path = str(tmp_path / "state")
    add(table, email("m1", "ann@a.example"))
    refresh_domain_stats(table, state_path, report)
    for num_added in (1, 0):
        land(spark, BATCHES, landing, batch(1, message("m1"), message("m2")))
        sync_messages(landing, table)
        refreshed_df = refresh_domain_stats(table, state_path, report)
        assert rows(refreshed_df, "num_emails", "num_senders", "num_added") == [
            (2, 1, num_added)
        ]


def test_deletions_rebuild_the_report(spark, table, report):
    add(table, email("m1", date_ts=0), email("m2", date_ts=DAY_MS))
    restate_daily_counts(table, report)
    apply_history(
        table, make_df(spark, HISTORY.schema, [change(1, "m2", "messageDeleted")])
    )
    restate_daily_counts(table, report)
    assert_daily_report_is_current(table, report)


def test_long_commit_chain_is_compacted(spark, table, report, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD_COUNT", 2)
    for n in range(4):
        add(table, email(f"m{n}", date_ts=n % 2 * DAY_MS))
        restate_daily_counts(table, report)
    latest_commit = StoredTable(spark, report).current()
    assert (latest_commit.tag, len(latest_commit.segments)) == ("through4", 2)
    assert_daily_report_is_current(table, report)


def test_domain_report_includes_backfill_after_enrichment(table, report, tmp_path):
    state_path = str(tmp_path / "state")
    add(
        table,
        email("m1", "a@x.test", date_ts=DAY_MS, raw_subject="old"),
        email("m2", "c@y.test"),
    )
    refresh_domain_stats(table, state_path, report)
    add(
        table,
        email("m3", "A@x.test", date_ts=0, raw_subject="older"),
        email("m4", "b@x.test"),
    )
    enrich_table(table)
    refreshed_df = refresh_domain_stats(table, state_path, report)
    assert rows(refreshed_df.drop("num_added")) == rows(core.domain_stats(table.read()))
    assert rows(
        refreshed_df, "from_2ld", "num_senders", "first_raw_subject", "num_added"
    ) == [
        ("x.test", 2, "older", 2),
        ("y.test", 1, None, 0),
    ]


def test_emails_appended_during_refresh_are_counted_once(table, report, monkeypatch):
    add(table, email("m1", date_ts=0))
    restate_daily_counts(table, report)
    add(table, email("m2", date_ts=0))
    original_latest = StoredTable.latest
    pending_emails = [email("m3", date_ts=0)]

    def get_latest_with_concurrent_append(stored_table):
        if stored_table.path == report and pending_emails:
            add(table, pending_emails.pop())
        return original_latest(stored_table)

    monkeypatch.setattr(StoredTable, "latest", get_latest_with_concurrent_append)
    for expected_count in (2, 3):
        assert rows(restate_daily_counts(table, report), "new_count") == [
            (expected_count,)
        ]
