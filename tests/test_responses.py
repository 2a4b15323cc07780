"""Tests for landed responses and fetch plans. The malformed documents are synthetic."""

import json
import os
from datetime import timedelta

from postroom.operators import listings
from postroom.operators.messages import flatten_messages
from postroom.schemas import EMAILS_SCHEMA
from postroom.sources.landing import BATCHES, LISTINGS, THREADS
from postroom.sources.responses import (
    accepted,
    explode_batch_parts,
    explode_thread_messages,
)
from tests.samples import LANDED_AT, batch, email, make_df, listing_page, message, rows

VALID_PART = '{"statusCode": "200", "body": {"id": "ok"}}'
TRAILING_JSON_FRAGMENTS = [
    ',"x":1',
    ',"x":{}',
    ',"whole":true} junk',
    ',"nextPageToken":"t2"',
    ',"document":{"parts":[],"messages":[]}',
    '},"x":{"document":{}',
    "}}",
]


def parse_batch_parts(spark, *docs):
    responses = [batch(batch_id, doc=doc) for batch_id, doc in enumerate(docs)]
    return explode_batch_parts(make_df(spark, BATCHES.schema, responses))


def test_flatten_uses_first_case_sensitive_header_match(spark):
    names = ["From", "Delivered-To", "Delivered-To", "CC", "Subject"]
    values = [
        "Ann <ann@a.test>",
        "one@home.test",
        "two@home.test",
        "missed@home.test",
        "Grüße",
    ]
    headers = [{"name": name, "value": value} for name, value in zip(names, values)]
    full_message = message(
        "m1", labelIds=["INBOX", "Label_7"], historyId="9", internalDate="17"
    )
    parts = [
        {"statusCode": "200", "body": full_message | {"payload": {"headers": headers}}},
        {"statusCode": "200", "body": {"id": "m2"}},
        {"statusCode": "429", "body": {"error": {"code": 429}}},
    ]
    flattened_df = flatten_messages(
        accepted(parse_batch_parts(spark, json.dumps({"parts": parts})))
    )
    columns = [
        "label_ids",
        "raw_delivered_to",
        "raw_cc",
        "raw_subject",
        "date_ts",
        "history_id",
    ]
    assert rows(flattened_df, "msg_id", *columns) == [
        ("m1", "INBOX,Label_7", "one@home.test", None, "Grüße", 17, None),
        ("m2", "", None, None, None, None, None),
    ]


def test_malformed_batch_documents_are_marked_unreadable(spark):
    valid_doc = f'{{"parts": [{VALID_PART}]}}'
    docs = [
        valid_doc[:-1],
        valid_doc + "}",
        valid_doc * 2,
        f"[{valid_doc}]",
        valid_doc.replace('"', "'"),
    ]
    docs += [valid_doc.replace("parts", "Parts"), '{"parts": {}}', "{}", "", None]
    docs += [valid_doc + suffix for suffix in TRAILING_JSON_FRAGMENTS]
    actual = rows(parse_batch_parts(spark, *docs), "batch_id", "pos", "outcome", "doc")
    assert actual == [
        (batch_id, -1, "unreadable", doc) for batch_id, doc in enumerate(docs)
    ]


def test_threads_and_listings_with_trailing_json_are_marked_unreadable(spark):
    docs = ['{"messages":[{"id":"a"}]}' + suffix for suffix in TRAILING_JSON_FRAGMENTS]
    threads_df = make_df(
        spark, THREADS.schema, [{"doc_id": n, "doc": doc} for n, doc in enumerate(docs)]
    )
    assert rows(explode_thread_messages(threads_df), "outcome") == [
        ("unreadable",)
    ] * len(docs)
    pages = [listing_page(n, run_id=n, doc=doc) for n, doc in enumerate(docs)]
    pages_df = make_df(spark, LISTINGS.schema, pages)
    assert rows(listings.build_listing_index(pages_df)) == []
    audit_df = listings.audit_listing_runs(pages_df)
    assert rows(audit_df, "num_unreadable", "complete") == [(1, False)] * len(docs)


def test_malformed_part_does_not_affect_other_parts(spark):
    expected_outcomes = {
        "7": "bad_status",
        '{"statusCode": "500", "body": "<html>"}': "bad_status",
        '{"statusCode": "200", "body": [1, {"id": "x"}]}': "no_id",
        '{"statusCode": "200", "body": {"sizeEstimate": "big", "id": "x"}}': "accepted",
        '{"statusCode": "200", "body": {"id": "x", "payload": {"headers": [1, {}]}}}': "accepted",
    }
    parts_df = parse_batch_parts(
        spark, *(f'{{"parts": [{part}, {VALID_PART}]}}' for part in expected_outcomes)
    )
    malformed_df = parts_df.filter("pos = 0")
    valid_df = parts_df.filter("pos = 1")
    assert rows(malformed_df, "batch_id", "outcome") == list(
        enumerate(expected_outcomes.values())
    )
    assert rows(valid_df, "msg_id", "outcome") == [("ok", "accepted")] * len(
        expected_outcomes
    )


def test_landing_preserves_raw_text_and_microsecond_precision(spark, landing):
    landed_at = LANDED_AT + timedelta(microseconds=1)
    responses = [
        batch(1, landed_at=landed_at, doc='cut "off\n\\'),
        batch(2, landed_at=None, doc=""),
    ]
    original_df = make_df(spark, BATCHES.schema, responses)
    BATCHES.land(original_df, landing)
    assert rows(BATCHES.read(spark, landing)) == rows(original_df)


def test_raw_responses_are_numbered_by_file_mtime_and_line_order(
    spark, tmp_path, as_if_huge
):
    docs = [f'{{"line": {number}}}' for number in range(30, 0, -1)]
    for filename, age_seconds, lines in [("b", 2, docs[:20]), ("a", 1, docs[20:])]:
        (tmp_path / filename).write_text("\n".join(lines))
        os.utime(tmp_path / filename, (0, LANDED_AT.timestamp() - age_seconds))
    pages_df = LISTINGS.wrap(
        spark, str(tmp_path), run_id=7, first_number=100, kind="threads"
    )
    assert pages_df.dtypes == make_df(spark, LISTINGS.schema, []).dtypes
    assert rows(pages_df, "page_id", "doc") == list(enumerate(docs, start=100))


def test_new_ids_are_split_into_batches_of_100_by_first_seen_page(spark):
    msg_ids = [f"m{number}" for number in range(250, 0, -1)]
    first_page = listing_page(1, *msg_ids, *msg_ids[:50])
    pages_df = make_df(
        spark, LISTINGS.schema, [listing_page(2, "m1", "later"), first_page, first_page]
    )
    fetch_plan_df = listings.find_new_messages(
        pages_df, make_df(spark, EMAILS_SCHEMA, [email(msg_ids[0])])
    )
    expected = [(msg_id, 1, index // 100) for index, msg_id in enumerate(msg_ids[1:])]
    assert rows(fetch_plan_df, "msg_id", "page_id", "batch_no") == sorted(
        [*expected, ("later", 2, 0)]
    )


def test_listing_run_is_complete_only_if_all_pages_are_present_and_readable(spark):
    first_page_doc = '{"nextPageToken": "a"}'
    last_page_doc = "{}"
    pages_by_run = {
        1: [(None, first_page_doc), ("a", last_page_doc)],
        2: [(None, first_page_doc)],
        3: [("a", last_page_doc)],
        4: [(None, first_page_doc), ("a", '{"error": {}}')],
    }
    pages = [
        listing_page(run_id * 10 + page_index, run_id=run_id, page_token=token, doc=doc)
        for run_id, run_pages in pages_by_run.items()
        for page_index, (token, doc) in enumerate(run_pages)
    ]
    assert rows(
        listings.audit_listing_runs(make_df(spark, LISTINGS.schema, pages * 2))
    ) == [
        (1, 2, 0, 0, True),
        (2, 1, 0, 1, False),
        (3, 1, 0, 0, False),
        (4, 2, 1, 0, False),
    ]
