"""Tests for report edge cases using small message datasets."""

import pytest

from postroom.functions.times import DAY_MS
from postroom.reports import cleanup, core, domains
from postroom.snapshot import AS_OF_MS
from tests.samples import email, enriched, collect_ordered_rows, rows

ANN = "ann@mail.acme.example"
BOB = "bob@acme.example"
ME = "me@home.example"
CUTOFF_MS = 1704240000000
MESSAGES = [
    ("m3", ANN, f"{ME}, bo@home.example", CUTOFF_MS, "tie-b"),
    ("m2", ANN, ME, CUTOFF_MS, "tie-a"),
    ("m1", ANN, ME, 1704067200000, "first"),
    ("m4", BOB, ME, CUTOFF_MS - 10_800_001, "early"),
    ("m5", BOB, ME, CUTOFF_MS - 1, None),
    ("m6", "not an address", ME, 1893456000000, "future"),
    ("m7", None, None, None, "undated"),
]
ANN_EXPECTED_ACTIVITY = (
    "2024-01-03 00:00:00",
    "2024-01-01 00:00:00",
    "2.00",
    "tie-a",
    "first",
)
EMPTY_SENDER_EXPECTED_ACTIVITY = (
    "2030-01-01 00:00:00",
    "2030-01-01 00:00:00",
    "0.00",
    "future",
    "future",
)


@pytest.fixture(scope="module")
def reports(spark):
    emails = [email(*row[:3], date_ts=row[3], raw_subject=row[4]) for row in MESSAGES]
    return core.build_standard_reports(enriched(spark, emails), AS_OF_MS)


def test_message_count(reports):
    assert collect_ordered_rows(reports["message_count"]) == [(7,)]


def test_daily_counts_sort_null_dates_last(reports):
    assert collect_ordered_rows(reports["daily_counts"]) == [
        (1, "2030-01-01"),
        (2, "2024-01-03"),
        (2, "2024-01-02"),
        (1, "2024-01-01"),
        (1, None),
    ]


def test_pair_stats_do_not_explode_recipient_lists(reports):
    assert collect_ordered_rows(
        reports["pair_stats"], "msg_count", "from_addr", "to_2ld"
    ) == [
        (2, ANN, "home.example"),
        (2, BOB, "home.example"),
        (1, "", ""),
        (1, "", "home.example"),
        (1, ANN, "home.example,home.example"),
    ]


def test_sender_stats_preserve_null_subjects_and_round_half_up(reports):
    assert collect_ordered_rows(reports["sender_stats"]) == [
        (3, 1, ANN, *ANN_EXPECTED_ACTIVITY),
        (2, 1, "", *EMPTY_SENDER_EXPECTED_ACTIVITY),
        (
            2,
            1,
            BOB,
            "2024-01-02 23:59:59",
            "2024-01-02 20:59:59",
            "0.13",
            None,
            "early",
        ),
    ]


def test_domain_stats(reports):
    assert collect_ordered_rows(reports["domain_stats"]) == [
        (5, 2, "acme.example", *ANN_EXPECTED_ACTIVITY),
        (2, 1, "", *EMPTY_SENDER_EXPECTED_ACTIVITY),
    ]


def test_recent_sender_stats_apply_cutoff_to_counts_but_not_dates(reports):
    assert collect_ordered_rows(reports["recent_sender_stats"]) == [
        (2, ANN, *ANN_EXPECTED_ACTIVITY),
        (1, "", *EMPTY_SENDER_EXPECTED_ACTIVITY),
    ]


def test_retention_plan_excludes_all_messages_in_protected_threads(spark):
    def make_aged_email(msg_id, labels, age_days, thread_id=None):
        return email(
            msg_id,
            label_ids=labels,
            date_ts=-age_days * DAY_MS,
            msg_thread_id=thread_id,
        )

    emails = [
        make_aged_email("due", "SPAM", 30),
        make_aged_email("young", "SPAM", 29),
        make_aged_email("both", "CATEGORY_SOCIAL,TRASH", 400),
        make_aged_email("starred", "SPAM,STARRED", 400),
        make_aged_email("answered", "TRASH", 400, "t1"),
        make_aged_email("answer", "SENT", 1, "t1"),
        email("undated", label_ids="SPAM"),
    ]
    retention_df = cleanup.retention_plan(enriched(spark, emails), as_of_ms=0)
    actual = rows(retention_df, "msg_id", "expired_label", "age_days")
    assert actual == [("both", "TRASH", 400), ("due", "SPAM", 30)]


def test_spoofing_only_flags_display_names_with_a_dominant_organisation(
    spark, as_if_huge
):
    # All senders, including the impersonators, are synthetic.
    email_counts = {
        ("Acme News <news@mail.acme.co.test>", ""): 10,
        ("Acme News <offers@acme.co.test>", ""): 1,
        ('"ACME news" <win@acne.co.test>', "SPAM"): 30,
        ("Support <help@a.test>", ""): 12,
        ("Support <help@b.test>", ""): 4,
        ("bare@a.test", ""): 20,
        ("bare@b.test", ""): 1,
        (None, ""): 1,
    }
    sender_label_pairs = [
        pair for pair, count in email_counts.items() for _ in range(count)
    ]
    emails = [
        email(str(n), sender, label_ids=labels)
        for n, (sender, labels) in enumerate(sender_label_pairs)
    ]
    actual = rows(domains.display_name_spoofing(enriched(spark, emails)))
    assert actual == [("win@acne.co.test", "acme news", "acme.co.test", 30, 30)]
