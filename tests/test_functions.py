"""Tests for the text, label, header and time column expressions."""

import time
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from postroom.functions import headers, labels, text, times
from tests.samples import make_df, collect_ordered_rows

TIMESTAMP_STRATEGY = st.integers(-(10**13), 10**14)


def assert_column_function(spark, data_type: str, column_fn, cases: dict) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(collect_ordered_rows(df.select("value", column_fn("value")))) == cases


def test_to_long_parses_only_in_range_ascii_integers(spark):
    valid = {" +17\n": 17, "-9223372036854775808": -(2**63), "007": 7}
    invalid = ["9223372036854775808", "1.0", "1e3", "١", "\x015", "- 1", "", None]
    assert_column_function(
        spark, "string", text.to_long, valid | dict.fromkeys(invalid)
    )


def test_subject_templates(spark):
    cases = {
        " RE: fwd:Fw: Order\t 12-345 ": "order #-#",
        "Ré: É ١٢": "ré: É ١٢",
        "note re: this": "note re: this",
        "re:": "",
    }
    assert_column_function(spark, "string", text.subject_template, cases)


def test_has_label_requires_exact_match(spark):
    cases = {
        "SENT": True,
        "A,SENT,B": True,
        "UNSENT,SENT2": False,
        "sent, SENT": False,
        "": False,
    }
    assert_column_function(
        spark, "string", lambda value: labels.has_label("SENT", value), cases
    )


def test_get_header_returns_first_match_even_if_null(spark):
    header_list = [
        None,
        {"name": "CC", "value": "1"},
        {"name": "Cc"},
        {"name": "Cc", "value": "3"},
    ]
    df = make_df(
        spark,
        "list array<struct<name: string, value: string>>",
        [(header_list,), (None,)],
    )
    result = df.select(
        headers.get_header("Cc", "list"),
        headers.get_header("CC", "list"),
        headers.get_header_ignore_case("cc", "list"),
        headers.get_header("To", "list"),
    )
    assert collect_ordered_rows(result) == [
        (None, "1", "1", None),
        (None, None, None, None),
    ]


def test_utc_datetime_truncates_toward_zero_and_handles_extreme_values(spark):
    cases = {
        -1: "1970-01-01 00:00:00",
        -1000: "1969-12-31 23:59:59",
        1710037800999: "2024-03-10 02:30:00",
        -62_167_219_201_000: "-0001-12-31 23:59:59",
        2**63 - 1: "+292278994-08-17 07:12:55",
        -(2**63): "-292275055-05-16 16:47:05",
        None: None,
    }
    assert_column_function(spark, "bigint", times.utc_datetime, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(TIMESTAMP_STRATEGY, TIMESTAMP_STRATEGY), min_size=40, max_size=80
    )
)
def test_utc_datetime_and_days_span_match_python(spark, pairs):
    pairs = [(max(pair), min(pair)) for pair in [*pairs, (10_800_000, 0), (431_999, 0)]]
    df = make_df(spark, "last bigint, first bigint", pairs)
    expected = [
        (
            str(datetime(1970, 1, 1) + timedelta(seconds=int(Decimal(last) / 1000))),
            str(
                (Decimal(last - first) / times.DAY_MS).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            ),
        )
        for last, first in pairs
    ]
    result = df.select(times.utc_datetime("last"), times.days_span("last", "first"))
    assert collect_ordered_rows(result) == expected


def test_recent_cutoff_truncates_to_seconds_and_defaults_to_now(spark):
    cutoffs = spark.range(1).select(
        times.recent_cutoff(1719792000999), times.recent_cutoff(days=1)
    )
    fixed, rolling = cutoffs.first()
    assert fixed == 1704240000000
    assert abs(rolling + times.DAY_MS - time.time() * 1000) < 10 * times.MINUTE_MS


def test_parses_date_headers(spark):
    valid = {
        "Thu, 1 Jan 1970 08:00:01 +0800": 1000,
        "01 JAN 1970\r\n 00:00:00 -0030 (odd)": 1_800_000,
        " abc, 29 feb 1972 00:00:00 gmt ": 789 * times.DAY_MS,
    }
    invalid = [
        "29 Feb 1970 00:00:00 GMT",
        "1 Jan 1970 24:00:00 GMT",
        "1 Jan 1970 00:00:60 GMT",
        "1 Jan 70 00:00:00 GMT",
        "1 Jan 1970 00:00 GMT",
        "1 Jan 1970 00:00:00 UTC",
        "1 Jan 1970 00:00:00 GMT (a) (b)",
        "",
        None,
    ]
    assert_column_function(
        spark, "string", times.header_time, valid | dict.fromkeys(invalid)
    )
