"""Tests for lookups in the email exports clustered by sender and by domain."""

import pytest

from postroom.plans.exports import cluster_emails, lookup_emails
from postroom.schemas import EMAILS_SCHEMA
from tests.samples import email, make_df


def collect_with_scan_count(df) -> tuple[list[int], int]:
    msg_ids = sorted(int(row.msg_id) for row in df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return msg_ids, scan.metrics().apply("numOutputRows").value()


def test_lookup_skips_data_by_key_and_time_range(spark, tmp_path, as_if_huge):
    spark.conf.set("spark.sql.shuffle.partitions", 10)
    emails = [
        email(str(n), f"s{n % 50}@{'ab'[n % 2]}.test", date_ts=n or None)
        for n in range(1000)
    ]
    cluster_emails(make_df(spark, EMAILS_SCHEMA, emails), str(tmp_path))
    for filters, expected_ids in [
        ({"sender": "S0@a.test"}, range(0, 1000, 50)),
        ({"domain": "a.test", "until_ms": 8}, [2, 4, 6]),
        ({"domain": "b.test", "since_ms": 501, "until_ms": 505}, [501, 503]),
        ({"domain": "c.test"}, []),
    ]:
        actual_ids, rows_scanned = collect_with_scan_count(
            lookup_emails(spark, str(tmp_path), **filters)
        )
        assert actual_ids == list(expected_ids) and rows_scanned <= 250
    with pytest.raises(ValueError):
        lookup_emails(spark, str(tmp_path))
