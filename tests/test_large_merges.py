"""Tests for change sets that are too large to broadcast but affect a small part of the table."""

import random
from pathlib import Path

import pytest

from postroom.plans import maintenance, sync
from postroom.scale import joins
from postroom.sources.landing import BATCHES, FETCHES, HISTORY
from postroom.streaming.tables import stream_apply_history
from tests.samples import batch, change, email, fetch, make_df, land, message, rows
from tests.shuffles import broadcasting_up_to, measure_shuffle_bytes

NUM_EMAILS, SUBJECT_BYTES, LIMIT = 2000, 2000, 480
TABLE_BYTES = NUM_EMAILS * SUBJECT_BYTES
CHANGED_INDICES = range(1, NUM_EMAILS, 50)
CHANGE_LOG = [
    change(0, "m0", "messageDeleted"),
    *(change(n, f"m{n}", "labelAdded", "A") for n in CHANGED_INDICES),
]
EXPECTED_LABELS = sorted(
    (f"m{n}", "A" if n in CHANGED_INDICES else "") for n in range(1, NUM_EMAILS)
)


@pytest.fixture
def bulky(spark, table):
    # Use random synthetic subjects so compression cannot hide a large shuffle.
    rng = random.Random(1)
    subjects = (rng.randbytes(SUBJECT_BYTES // 2).hex() for _ in range(NUM_EMAILS))
    emails = [email(f"m{n}", raw_subject=subject) for n, subject in enumerate(subjects)]
    table.replace(make_df(spark, table.schema, emails))
    with broadcasting_up_to(spark, LIMIT):
        yield table


def test_history_sync_does_not_shuffle_unchanged_rows(spark, bulky, landing):
    land(spark, HISTORY, landing, *CHANGE_LOG)
    assert (
        measure_shuffle_bytes(spark, lambda: sync.sync_history(landing, bulky))
        < TABLE_BYTES / 4
    )
    assert rows(bulky.read(), "msg_id", "label_ids") == EXPECTED_LABELS


def test_history_stream_does_not_shuffle_unchanged_rows(
    spark, bulky, landing, tmp_path
):
    land(spark, HISTORY, landing, *CHANGE_LOG)

    def run_stream():
        history_stream = HISTORY.stream(spark, landing)
        stream_apply_history(
            history_stream, bulky, str(tmp_path / "checkpoint")
        ).awaitTermination()

    assert measure_shuffle_bytes(spark, run_stream) < TABLE_BYTES / 4
    assert rows(bulky.read(), "msg_id", "label_ids") == EXPECTED_LABELS


def test_address_update_does_not_shuffle_unchanged_rows(spark, bulky):
    fetches_df = make_df(
        spark,
        FETCHES.schema,
        [fetch(n, f"m{n}", From="n@n.test") for n in CHANGED_INDICES],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: maintenance.update_addresses(bulky, fetches_df)
    )
    assert shuffle_bytes < TABLE_BYTES / 4
    expected = [
        (f"m{n}", "n@n.test" if n in CHANGED_INDICES else "") for n in range(NUM_EMAILS)
    ]
    assert rows(bulky.read(), "msg_id", "from_addr") == sorted(expected)


@pytest.mark.parametrize(
    ("limit", "kind"), [(24, "long"), (LIMIT, "long"), (LIMIT, "int")]
)
def test_bloom_joins_are_exact_regardless_of_filter_saturation(spark, limit, kind):
    stored_rows = [
        (None, None),
        ("a", None),
        (None, 1),
        *((f"k{n}", n) for n in range(300)),
    ] * 2
    incoming_rows = stored_rows[1:100:2] * 2 + [(None, None), ("absent", 0)]
    join_keys = ["name", "number"]
    stored_df = make_df(spark, "name string, number long", stored_rows)
    incoming_df = make_df(spark, f"name string, number {kind}", incoming_rows)
    expected_matched = rows(joins.semi_join(stored_df, incoming_df, join_keys))
    expected_unmatched = rows(joins.anti_join(stored_df, incoming_df, join_keys))
    with broadcasting_up_to(spark, limit):
        assert (
            rows(joins.bloom_semi_join(stored_df, incoming_df, join_keys))
            == expected_matched
        )
        assert (
            rows(joins.bloom_anti_join(stored_df, incoming_df, join_keys))
            == expected_unmatched
        )


def test_compressed_responses_round_trip(spark, tmp_path):
    original_df = make_df(
        spark, BATCHES.schema, [batch(n, message(f"m{n}")) for n in range(200)]
    )
    uncompressed_dir = tmp_path / "plain"
    compressed_dir = tmp_path / "packed"
    BATCHES.land(original_df, str(uncompressed_dir))
    BATCHES.land(original_df, str(compressed_dir), compress=True)
    assert rows(BATCHES.read(spark, str(compressed_dir))) == rows(original_df)

    def get_size_bytes(directory: Path) -> int:
        return sum(file.stat().st_size for file in directory.glob("part-*"))

    assert get_size_bytes(compressed_dir) < get_size_bytes(uncompressed_dir) / 4
