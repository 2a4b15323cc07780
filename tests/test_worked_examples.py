"""Tests that compare named queries on small datasets against hand-computed results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from postroom.catalog import get_named_queries
from postroom.functions.times import DAY_MS
from postroom.reports.timeline import daily_volume_trend
from postroom.schemas import EMAILS_SCHEMA
from postroom.snapshot import AS_OF_MS
from tests.samples import (
    change,
    email,
    fetch,
    make_df,
    listing_page,
    rows,
    write_snapshot,
)

CUTOFF_MS = AS_OF_MS - 180 * DAY_MS
# Noon on January 1 of the year 40,001,970, far outside Spark's supported date range.
FAR_FUTURE_MS = 100_000 * 146_097 * DAY_MS + DAY_MS // 2
A, B, C = "a@x.test", "b@x.test", "c@y.test"


def mail(
    msg_id, sender=None, time=None, subject=None, thread=None, labels="", **columns
) -> dict:
    fields = {
        "date_ts": time,
        "raw_subject": subject,
        "msg_thread_id": thread,
        "label_ids": labels,
    }
    return email(msg_id, sender, **fields, **columns)


def make_emails_on_days(*sender_days: tuple[str | None, int]) -> list[dict]:
    dated_emails = [
        mail(f"m{n}", sender, day * DAY_MS)
        for n, (sender, day) in enumerate(sender_days)
    ]
    return [*dated_emails, mail("undated", A)]


def make_history_record(hour: int | None, *change_args) -> dict:
    changed_at = (
        None
        if hour is None
        else datetime(2024, 7, 1, tzinfo=UTC) + timedelta(hours=hour)
    )
    return change(*change_args) | {"changed_at": changed_at}


TIE_BREAK_TABLES = {
    "emails": [
        mail("m2", A, CUTOFF_MS, "loses the late tie"),
        mail("m1", "A@X.test", CUTOFF_MS, None),
        mail("m4", B, CUTOFF_MS - 1, "loses the early tie"),
        mail("m3", B, CUTOFF_MS - 1, "first"),
        mail("m0", A, None, "undated"),
        mail("m5", "no address", 7, ""),
        mail("m6", C, None, "never dated"),
    ]
}
LISTING_PAGE = listing_page(1, "m1", "new", "m1", "M2")
LISTING_TABLES = {
    "emails": [mail("m1", thread="t1"), mail("m2"), mail("t9")],
    "emails_v1": [mail("m1", thread="t1"), mail("m3", thread="t1"), mail("t9")],
    "listing_pages": [
        LISTING_PAGE,
        LISTING_PAGE,
        listing_page(5, run_id=2, kind="threads", doc='{"threads": [{"id": "t9"}]}'),
        listing_page(
            4, run_id=2, kind="threads", doc='{"threads":[{"id":"t1"},{},{"id":"t9"}]}'
        ),
        listing_page(6, run_id=3),
    ],
}
THREAD_TABLES = {
    "emails": [
        mail(
            "m2",
            B,
            10,
            "tie",
            "t",
            "UNREAD,UNREAD",
            to=f"{A},{A}",
            raw_cc=A,
            size_est=5,
        ),
        mail("m1", A, 10, None, "t", "SENT", to=B, raw_bcc=C),
        mail("m3", A, AS_OF_MS - 7 * DAY_MS, "waits", "t", "SENT"),
        mail("m4", None, AS_OF_MS, None, "t", "DRAFT,UNREAD", to=B, size_est=2),
        mail("m5", A, AS_OF_MS - 7 * DAY_MS + 1, "too new", "u", "SENT"),
        mail("m6", None, None, "undated", ""),
        mail("m7", B, 0, None, None, "SENT"),
    ],
    "mail_labels": [("SENT", "Sent", "system"), ("Label_1", None, "user")],
}
CALENDAR_TABLES = {
    "emails": [
        *make_emails_on_days((A, 0), (A, 0), (None, 1), (A, 179), (B, 180)),
        mail("far", A, FAR_FUTURE_MS),
    ]
}
VERSION_COMPARISON_TABLES = {
    "emails": [
        mail("same", A, from_addr="x"),
        mail("differs", A, subject=""),
        mail("new"),
    ],
    "emails_v1": [mail("same", A), mail("differs", B, labels="X"), mail("old", C)],
}
MARK_READ_RECORD = make_history_record(3, 3, "m2", "labelRemoved", "UNREAD")
HISTORY_TABLES = {
    "emails": [
        mail("m0", labels="INBOX,UNREAD"),
        mail("m1", labels="INBOX", history_id=2),
    ],
    "history_records": [
        make_history_record(0, 1, "m2", "messageAdded", "INBOX", "UNREAD", "UNREAD"),
        make_history_record(1, 2, "m1", "labelRemoved", "INBOX"),
        MARK_READ_RECORD,
        MARK_READ_RECORD,
        make_history_record(25, 5, "m1", "labelAdded", "UNREAD"),
        make_history_record(50, 4, "m1", "labelRemoved", "UNREAD"),
        make_history_record(51, 6, "m2", "messageDeleted"),
        make_history_record(None, 7, "m0", "messageDeleted"),
    ],
}
HOUR_MICROS = 3_600_000_000

# Query name -> (input tables, columns to compare or "" for all, expected rows in any order).
EXAMPLES = {
    "key_extremes": (
        TIE_BREAK_TABLES,
        "",
        [("", 7, 7, "", ""), ("x.test", CUTOFF_MS, CUTOFF_MS - 1, None, "first")]
        + [("y.test", None, None, None, None)],
    ),
    "attach_extremes": (
        TIE_BREAK_TABLES,
        "msg_id min_date_ts last_raw_subject first_raw_subject",
        [(f"m{n}", CUTOFF_MS - 1, None, "first") for n in range(5)]
        + [("m5", 7, "", ""), ("m6", None, None, None)],
    ),
    "distinct_senders": (TIE_BREAK_TABLES, "", [("", 1), ("x.test", 2), ("y.test", 1)]),
    "recent_counts": (
        TIE_BREAK_TABLES,
        "",
        [("", 1, 0), ("x.test", 5, 2), ("y.test", 1, 0)],
    ),
    "limit_report": (
        {
            "emails": [
                mail(str(n), f"a@{name}", CUTOFF_MS)
                for n, name in enumerate("gfedcbag")
            ]
        },
        "place from_2ld",
        list(enumerate("gabcd", 1)),
    ),
    "sender_rollup": (
        {"emails": TIE_BREAK_TABLES["emails"][:3]},
        "depth from_2ld from_addr num_emails num_senders",
        [(0, None, None, 3, 2), (1, "x.test", None, 3, 2), (2, "x.test", None, 3, 2)]
        + [(3, "x.test", A, 2, 1), (3, "x.test", B, 1, 1)],
    ),
    "update_addresses": (
        {
            "emails": [
                mail("m1", A, to_addr="old"),
                mail("m2", A, from_addr="left over"),
            ],
            "fetched_messages": [fetch(2, "m1", From=C)] * 2
            + [fetch(1, "m1", To=B), fetch(3, "m9")],
        },
        "msg_id raw_from from_addr from_2ld to_addr",
        [("m1", A, C, "y.test", ""), ("m2", A, "left over", "", "")],
    ),
    "filter_by_label": (
        {
            "fetched_messages": [
                fetch(fetch_id, msg_id) | {"thread_id": thread, "label_ids": labels}
                for fetch_id, msg_id, thread, labels in [
                    (1, "archived", "u", ["INBOX"]),
                    (2, "archived", "u", ["inbox"]),
                    *[(3, "hit", "t", [None, "INBOX"])] * 2,
                    (4, "reply", "t", None),
                    (5, "alone", None, ["INBOX"]),
                    (6, "other", None, []),
                    (7, "", "u", ["INBOX"]),
                ]
            ]
        },
        "",
        [("hit", "t", 3, True), ("reply", "t", 4, False), ("alone", None, 5, True)],
    ),
    "known_messages": (LISTING_TABLES, "", [("m1", "t1")]),
    "new_threads": (LISTING_TABLES, "", [("t9", 4)]),
    "ingest_summary": (
        LISTING_TABLES,
        "",
        [(1, "messages", 3, 1, 2), (2, "threads", 2, 1, 1), (3, "messages", 0, 0, 0)],
    ),
    "thread_stats": (
        THREAD_TABLES,
        "msg_thread_id num_emails num_unread num_participants total_size first_raw_subject",
        [("t", 4, 2, 3, 7, None), ("u", 1, 0, 1, 0, "too new"), ("", 1, 0, 0, 0, None)],
    ),
    "reply_latency": (
        THREAD_TABLES,
        "",
        [(B, 1, 0, 0, 0), (A, 1, *[AS_OF_MS - 7 * DAY_MS - 10] * 3)],
    ),
    "awaiting_reply": (THREAD_TABLES, "", [("t", "m3", "waits", 7)]),
    "recipient_stats": (
        THREAD_TABLES,
        "",
        [(A, 1, 1, 1, 0, 1, 10), (B, 2, 2, 0, 0, 2, AS_OF_MS), (C, 1, 0, 0, 1, 1, 10)],
    ),
    "label_stats": (
        THREAD_TABLES,
        "label_id label_name num_emails num_unread num_threads total_size",
        [
            ("", None, 1, 0, 1, 0),
            ("SENT", "Sent", 4, 0, 2, 0),
            ("UNREAD", None, 2, 2, 1, 7),
        ]
        + [("DRAFT", None, 1, 1, 1, 2), ("Label_1", None, 0, 0, 0, 0)],
    ),
    "mailbox_stats": (
        {
            "emails": [
                mail(
                    "m1", B, labels="SPAM,UNREAD", raw_delivered_to="me+a@h, ME+b+c@h"
                ),
                mail("m2", A, raw_delivered_to="me@h"),
                *(
                    mail(msg_id, None, raw_delivered_to="me+a@h, you@h")
                    for msg_id in ("m3", "m4")
                ),
                mail("m5", A),
            ]
        },
        "",
        [("me@h", 4, 1, 1, 2, A), ("you@h", 2, 0, 0, 0, None)],
    ),
    "daily_counts": (
        CALENDAR_TABLES,
        "",
        [(2, "1970-01-01"), (1, "1970-01-02"), (1, "1970-06-29"), (1, "1970-06-30")]
        + [(1, "+40001970-01-01"), (1, None)],
    ),
    "rolling_active_senders": (
        CALENDAR_TABLES,
        "",
        [("1970-01-01", 2, 1, 1), ("1970-01-02", 3, 2, 1), ("1970-06-29", 4, 2, 0)]
        + [("1970-06-30", 3, 3, 1), ("+40001970-01-01", 1, 1, 0)],
    ),
    "sender_cohorts": (
        CALENDAR_TABLES,
        "",
        [("1970-01", month_offset, 1, 1) for month_offset in (0, 5, 480_000_000)]
        + [("1970-06", 0, 1, 1)],
    ),
    "sender_cadence": (
        CALENDAR_TABLES,
        "",
        [(A, 3, 179, 14_609_699_821, 19_905 - 14_609_700_000)],
    ),
    "approx_correspondents": (
        CALENDAR_TABLES,
        "",
        [("1970-01", 3, 1), ("1970-06", 2, 2), ("1970", 5, 2), ("all", 6, 2)]
        + [("+40001970-01", 1, 1), ("+40001970", 1, 1)],
    ),
    "weekday_hour_profile": (
        {
            "emails": [
                mail("m1", A, FAR_FUTURE_MS),
                mail("m2", A, -1000, labels="SENT"),
                mail("m3", A, -1),
            ]
        },
        "",
        [
            (
                day,
                hour,
                int((day, hour) == (3, 23)),
                int((day, hour) in [(4, 0), (4, 12)]),
            )
            for day in range(1, 8)
            for hour in range(24)
        ],
    ),
    "daily_volume_trend": (
        {"emails": make_emails_on_days((A, 0), (A, 0), (A, 6), (A, 7))},
        "",
        [(f"1970-01-0{day}", 2 * (day == 1), 2 / 7, 2) for day in range(1, 7)]
        + [("1970-01-07", 1, 3 / 7, 3), ("1970-01-08", 1, 2 / 7, 4)],
    ),
    "monthly_top_domains": (
        {
            "emails": [
                *make_emails_on_days((C, -1), (C, 0), (A, 30), (A, 59)),
                mail("far", A, -FAR_FUTURE_MS),
            ]
        },
        "",
        [("1969-12", 1, "y.test", 1, None), ("1970-01", 1, "x.test", 1, None)]
        + [("1970-01", 2, "y.test", 1, 1), ("1970-03", 1, "x.test", 1, None)]
        + [("-39998031-12", 1, "x.test", 1, None)],
    ),
    "domain_volume_spikes": (
        {
            "emails": make_emails_on_days(
                *[(A, 0), (C, 0), (None, 0)] * 28, (C, 0), *[(A, 28), (C, 28)] * 5
            )
            + [mail(f"far{n}", A, FAR_FUTURE_MS) for n in range(5)]
        },
        "",
        [("x.test", "1970-01-01", 28, 0), ("y.test", "1970-01-01", 29, 0)]
        + [("x.test", "1970-01-29", 5, 28), ("x.test", "+40001970-01-01", 5, 0)],
    ),
    "domain_volume_forecast": (
        {
            "emails": [
                *make_emails_on_days(*[(A, 0), (C, 0)] * 49),
                mail("far", A, -FAR_FUTURE_MS),
            ]
        },
        "from_2ld actual",
        [("x.test", 0)] * 28,
    ),
    "lookalike_domains": (
        {
            "emails": make_emails_on_days(
                *[("a@acme.test", 0)] * 10,
                *((f"a@{name}.test", 0) for name in "acne acm acmes amce 9cme".split()),
            )
        },
        "",
        [("acme.test", f"{name}.test", 10, 1) for name in ("acne", "acm", "acmes")],
    ),
    "dataset_diff": (
        VERSION_COMPARISON_TABLES,
        "",
        [("differs", "changed", "label_ids,raw_from,raw_subject")]
        + [("new", "only_v2", ""), ("old", "only_v1", "")],
    ),
    "merge_datasets": (
        VERSION_COMPARISON_TABLES,
        "msg_id from_addr found_in",
        [
            ("same", A, "both"),
            ("differs", A, "both"),
            ("new", "", "v2"),
            ("old", C, "v1"),
        ],
    ),
    "enrichment_audit": (
        {
            "emails": [
                *VERSION_COMPARISON_TABLES["emails"],
                mail("broken", "no address"),
            ]
        },
        "",
        [("from", 3, 1, 1, 1)]
        + [
            (header, 0, 0, 0, 0)
            for header in ("to", "cc", "bcc", "delivered_to", "reply_to")
        ],
    ),
    "header_census": (
        {
            "fetched_messages": [fetch(1, "m1", Old=""), fetch(3, "m2", CC="", date="")]
            + [fetch(2, "m1", Cc="", CC="")] * 2
        },
        "",
        [("cc", 2, 1, 2, 1), ("date", 1, 0, 1, 0)],
    ),
    "delivery_delay": (
        {
            "fetched_messages": [
                fetch(1, "m1", 500, DATE="Thu, 1 Jan 1970 01:00:01 +0100"),
                fetch(2, "m2", 500, Date="30 Feb 1970 00:00:00 GMT"),
                fetch(3, "m3", None, Date="1 jan 1970 00:00:00 gmt"),
            ]
        },
        "",
        [("m1", 1000, 500, -500), ("m2", None, 500, None), ("m3", 0, None, None)],
    ),
    "rethread_conversations": (
        {
            "fetched_messages": [
                fetch(1, "m3", References="<missing>") | {"thread_id": "t"},
                fetch(2, "m2", In_Reply_To="<missing>") | {"thread_id": "u"},
                fetch(3, "m1") | {"thread_id": "u"},
                fetch(4, "m4", Message_ID="<own> <missing>"),
                fetch(5, "m5"),
            ]
        },
        "",
        [(f"m{n}", "m1", 3, 2) for n in (1, 2, 3)]
        + [("m4", "m4", 1, 0), ("m5", "m5", 1, 0)],
    ),
    "unsubscribe_links": (
        {
            "fetched_messages": [
                fetch(
                    1, "m1", 1, From=A, List_Unsubscribe="<mailto:u@x>, <https://old>"
                ),
                fetch(2, "m2", 2, From=A, list_unsubscribe="<https://new>"),
                fetch(3, "m3", 3, From=A, List_Unsubscribe="<http://no>")
                | {"label_ids": ["SPAM"]},
                fetch(4, "m4", 4, From=B, List_Unsubscribe="<ftp://no>"),
            ]
        },
        "",
        [(A, 2, "https://new", "mailto:u@x")],
    ),
    "label_intervals": (
        HISTORY_TABLES,
        "",
        [
            ("m2", "UNREAD", 1, 3, 3 * HOUR_MICROS),
            ("m2", "INBOX", 1, 6, 51 * HOUR_MICROS),
        ]
        + [("m1", "UNREAD", 5, None, None)],
    ),
    "label_dwell_times": (
        HISTORY_TABLES,
        "",
        [("UNREAD", 1, *[3 * HOUR_MICROS] * 3), ("INBOX", 1, *[51 * HOUR_MICROS] * 3)],
    ),
    "inbox_backlog": (
        HISTORY_TABLES,
        "",
        [("2024-07-01", 3, 1, 1, 3 * HOUR_MICROS), ("2024-07-02", 3, 2, 0, None)]
        + [("2024-07-03", 2, 2, 0, None)],
    ),
    "suggest_filters": (
        {
            "emails": [
                *(
                    mail(f"m{n}", A, CUTOFF_MS - 1, labels="L,L,S,M" if n else "L,S")
                    for n in range(7)
                ),
                *(mail(f"plain{n}", A, 0) for n in range(3)),
                mail("sent", A, 0, labels="SENT"),
                mail("later", A, CUTOFF_MS, labels="L,M"),
                mail("undated", A),
            ],
            "mail_labels": [
                ("L", None, "user"),
                ("M", "Rare", "user"),
                ("S", "Own", "system"),
            ],
        },
        "",
        [(A, "L", None, 10, 7, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently and yield futures of their rows, keyed by name."""

    def run_example(name, snapshot_dir):
        tables, columns, _ = EXAMPLES[name]
        result_df = get_named_queries()[name](
            spark, write_snapshot(snapshot_dir, **tables)
        )
        return rows(result_df, *columns.split())

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert Counter(results[name].result()) == Counter(EXAMPLES[name][2])


def test_date_spine_with_outlier_timestamp_spans_multiple_partitions(spark, as_if_huge):
    emails_df = make_df(
        spark, EMAILS_SCHEMA, [mail("m1", time=0), mail("m2", time=253_402_214_400_000)]
    )
    trend_df = daily_volume_trend(emails_df).selectExpr(
        "spark_partition_id() AS task", "running_total"
    )
    partition_totals = trend_df.groupBy("task").agg({"running_total": "sum"}).collect()
    assert (
        len(partition_totals) > 1
        and sum(total for _, total in partition_totals) == 2_932_897 + 1
    )
