"""Tests for publishing the six standard reports together."""

import pytest

from postroom.plans.exports import publish_reports
from postroom.reports.core import build_standard_reports
from postroom.snapshot import AS_OF_MS
from tests.samples import email, make_df, rows
from tests.scans import measure_rows_read

# Synthetic data: null and duplicate IDs, null and empty senders, and tied and null timestamps.
EDGE_CASE_EMAILS = [
    *[email("m1", from_addr="a@a.test", date_ts=AS_OF_MS, raw_subject="twice")] * 2,
    email("m1", from_addr="b@a.test", date_ts=0),
    email(None, from_addr="a@a.test", date_ts=AS_OF_MS, raw_subject="no id"),
    email("m2", from_addr=None, date_ts=AS_OF_MS),
    email("m3"),
]


def test_publishing_scans_table_at_most_three_times(spark, table, tmp_path):
    emails = [
        email(f"m{n}", from_addr=f"s{n % 7}@a.test", date_ts=n) for n in range(1000)
    ]
    table.replace(make_df(spark, table.schema, emails))
    rows_read = measure_rows_read(
        spark, lambda: publish_reports(table.read(), str(tmp_path), as_of_ms=0)
    )
    assert len(emails) <= rows_read < 4 * len(emails)


@pytest.mark.parametrize("mail", [[], EDGE_CASE_EMAILS])
def test_published_reports_match_standalone_reports(spark, table, tmp_path, mail):
    table.replace(make_df(spark, table.schema, mail))
    published_reports = publish_reports(table.read(), str(tmp_path), AS_OF_MS)
    for name, expected_df in build_standard_reports(table.read(), AS_OF_MS).items():
        assert published_reports[name].dtypes == expected_df.dtypes
        assert rows(published_reports[name]) == rows(expected_df)
