"""Tests for physical plan properties that affect performance on a large archive."""

import re

import pytest

from postroom.catalog import get_named_queries
from tests.samples import plan

QUERIES = get_named_queries()


@pytest.fixture
def steps(spark, archive):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield lambda name: plan(QUERIES[name](spark, archive))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "columns", "hash_shuffles"),
    [
        ("message_count", "", 0),
        ("daily_counts", "date_ts", 1),
        ("pair_stats", "raw_from raw_to date_ts", 1),
        ("sender_stats", "msg_id raw_from date_ts raw_subject", 1),
        ("recent_sender_stats", "msg_id raw_from date_ts raw_subject", 1),
        ("domain_stats", "msg_id raw_from date_ts raw_subject", 2),
        ("mutual_contacts", "raw_from raw_to raw_cc raw_bcc date_ts", 1),
        ("mailbox_stats", "label_ids raw_from raw_delivered_to", 2),
        ("approx_domain_senders", "msg_thread_id raw_from", 1),
    ],
)
def test_reports_scan_once_with_column_pruning(steps, name, columns, hash_shuffles):
    plan_lines = steps(name)
    (scan,) = [line for line in plan_lines if line.startswith("FileScan")]
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns.split()
    assert (
        sum(line.startswith("Exchange hashpartitioning") for line in plan_lines)
        == hash_shuffles
    )
    assert not any("Join" in line or "Python" in line for line in plan_lines)


@pytest.mark.parametrize(
    "name", ["domain_stats", "sender_cohorts", "sender_cadence", "domain_volume_spikes"]
)
def test_sender_is_parsed_once(steps, name):
    assert "\n".join(steps(name)).count("RLIKE(raw_from") == 1


@pytest.mark.parametrize(
    "name", ["read_threads", "read_listing", "flatten_v2", "known_messages"]
)
def test_filters_do_not_reparse_json(steps, name):
    assert not any(
        line.startswith("Filter") and "from_json" in line for line in steps(name)
    )


def test_filters_are_pushed_down_to_scan(steps):
    assert any("EqualTo(kind,messages)" in line for line in steps("known_messages"))
    assert any(
        "GreaterThanOrEqual(date_ts," in line for line in steps("filter_threads")
    )


def test_unused_nested_payload_fields_are_pruned(steps):
    (scan,) = [
        line for line in steps("attachment_stats") if line.startswith("FileScan")
    ]
    assert "sections" in scan and "headers" not in scan
