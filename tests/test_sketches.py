"""Tests comparing approximate reports with exact results on edge cases and data large enough to force estimation."""

import pytest

from postroom.reports import sketches
from postroom.schemas import ADDRESS_HEADERS
from postroom.snapshot import Snapshot
from tests.samples import rows


@pytest.fixture(params=["awkward", "many"])
def emails(request, spark, awkward):
    if request.param == "awkward":
        return Snapshot(spark, awkward).enriched(*ADDRESS_HEADERS)
    return spark.range(300_000).selectExpr(
        "string(int(log2(id + 1))) AS from_2ld",
        "string(if(id % 3 = 0, 1000000 div (pmod(hash(id), 1000000) + 1), -id)) AS from_addr",
        "'to' || id % 5000 AS to_addr",
        "'' AS cc",
        "'' AS bcc",
        "string(id div 2) AS msg_thread_id",
        "id * 200000 AS date_ts",
        "pmod(xxhash64(id), 1000000) AS size_est",
    )


def assert_close(actual_rows, expected_rows, exact_columns):
    assert [row[:exact_columns] for row in actual_rows] == [
        row[:exact_columns] for row in expected_rows
    ]
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual[exact_columns:] == pytest.approx(
            expected[exact_columns:], rel=0.03
        )


def test_approx_distinct_senders_and_threads_are_within_tolerance(spark, emails):
    exact_df = spark.sql(
        "SELECT from_2ld, count(*), count(DISTINCT from_addr), count(DISTINCT msg_thread_id)"
        " FROM {emails} GROUP BY 1",
        emails=emails,
    )
    assert_close(
        rows(sketches.approx_domain_senders(emails)), rows(exact_df), exact_columns=2
    )


def test_monthly_sketches_are_small_and_mergeable(spark, emails):
    exact_df = spark.sql(
        """
        SELECT span, count(DISTINCT row), count(DISTINCT nullif(address, ''))
        FROM (
            SELECT *, monotonically_increasing_id() AS row,
                string(date_from_unix_date(int(floor((date_ts div 1000) / 86400)))) AS day
            FROM {emails} WHERE date_ts IS NOT NULL
        )
        LATERAL VIEW explode(array(left(day, 7), left(day, 4), 'all')) AS span
        LATERAL VIEW explode(split(concat_ws(',', from_addr, to_addr, cc, bcc), ',')) AS address
        GROUP BY span
        """,
        emails=emails,
    )
    monthly_sketches_df = sketches.monthly_correspondent_sketches(emails)
    assert monthly_sketches_df.filter("length(sketch) > 20000").isEmpty()
    assert_close(
        rows(sketches.approx_correspondents(monthly_sketches_df)),
        rows(exact_df),
        exact_columns=2,
    )


def test_approx_quantiles_are_observed_sizes_within_rank_tolerance(spark, emails):
    sizes_df = spark.sql(
        "SELECT from_2ld, sort_array(collect_list(size_est)) FROM {emails}"
        " WHERE size_est IS NOT NULL GROUP BY 1",
        emails=emails,
    )
    actual_rows = rows(sketches.approx_size_quantiles(emails))
    for (domain, sorted_sizes), (actual_domain, count, *estimates) in zip(
        rows(sizes_df), actual_rows, strict=True
    ):
        assert (actual_domain, count) == (domain, len(sorted_sizes))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = int((quantile - 0.005) * count)
            max_rank = int((quantile + 0.005) * count)
            assert estimate in sorted_sizes[max(min_rank - 1, 0) : max_rank + 1]


def test_heavy_senders_are_found_across_merged_sketches(emails, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)
    total = emails.count()
    exact_counts = dict(
        rows(emails.groupBy("from_addr").count().filter(f"count >= {0.004 * total}"))
    )
    actual_rows = rows(sketches.approx_heavy_senders(emails))
    heavy_hitters = {
        sender for sender, count in exact_counts.items() if count >= 0.005 * total
    }
    assert (
        heavy_hitters
        and heavy_hitters
        <= {sender for sender, _, _ in actual_rows}
        <= exact_counts.keys()
    )
    for sender, estimate, reported_total in actual_rows:
        assert (
            abs(estimate - exact_counts[sender]) <= 0.001 * total
            and reported_total == total
        )
