"""Tests for StoredTable commits, merges, compaction and concurrent writes."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from postroom.sources import table as table_module
from postroom.sources.datasets import ensure_datasets, get_message_table
from postroom.sources.table import StoredTable, publish_table
from tests.failures import crash_at_commit
from tests.samples import email, make_df, plan, rows


@pytest.fixture
def pairs(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "two words"), ["key"])


def values(spark, *records):
    return make_df(spark, "key string, value int", records)


def get_segment_folders(segments):
    return [segment.folder for segment in segments]


def changes(spark, *records):
    return make_df(spark, "key string, value int, _deleted boolean", records)


def test_latest_commit_takes_precedence_across_appends_and_merges(spark, pairs):
    pairs.append(values(spark, ("a", 1), ("b", 1), (None, 1)))
    pairs.append(values(spark, ("c", 2)))
    pairs.merge(
        changes(
            spark, ("a", 3, True), ("b", 3, False), ("d", 3, False), (None, 3, None)
        )
    )
    pairs.append(values(spark, ("a", 4)))
    pairs.merge(changes(spark, ("d", 5, True)))
    expected = [(None, 3), ("a", 4), ("b", 3), ("c", 2)]
    assert rows(StoredTable(spark, pairs.path).read()) == expected

    compaction_commit = pairs.compact()
    assert rows(pairs.read()) == expected
    assert (
        len(compaction_commit.holding()) == 1
        and pairs.compact().version == compaction_commit.version
    )
    assert rows(pairs.deleted_keys(compaction_commit)) == [("a",), ("d",)]


def test_merge_rewrites_only_affected_files_and_reads_need_no_shuffle(
    spark, pairs, as_if_huge
):
    pairs.replace(
        spark.range(0, 40, numPartitions=4).selectExpr("string(id) key", "0 value")
    )
    initial_files = set(pairs.read().inputFiles())
    pairs.merge(values(spark, ("7", 1), ("new", 1)))
    assert len(initial_files & set(pairs.read().inputFiles())) == 3
    pairs.merge(changes(spark, ("39", 2, True), ("7", 2, False)))
    assert len(initial_files & set(pairs.read().inputFiles())) == 2
    expected = {str(n): 0 for n in range(39)} | {"7": 2, "new": 1}
    assert rows(pairs.read()) == sorted(expected.items())
    assert not any("Exchange" in node or "Join" in node for node in plan(pairs.read()))


def test_auto_compaction_rewrites_only_small_segments(spark, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD_COUNT", 3)
    monkeypatch.setattr(table_module, "LARGE_SEGMENT_BYTES", 20_000)
    pairs.replace(spark.range(10_000).selectExpr("string(id) key", "0 value"))
    large_segment_files = set(pairs.read().inputFiles())
    for n in range(1, 8):
        commit = pairs.append(
            values(spark, (f"n{n}", n)), ledgers={"log": spark.range(1)}
        )
        assert len(commit.holding()) <= 4 and len(commit.holding("log")) <= 3
    assert large_segment_files < set(pairs.read().inputFiles())
    assert rows(pairs.read().selectExpr("count(*)", "sum(value)")) == [(10_007, 28)]
    assert (
        pairs.read_segments(commit.holding("log"), spark.range(1).schema).count() == 7
    )


def test_direct_parquet_read_fails_instead_of_returning_duplicates(spark, pairs):
    for value in (1, 2):
        publish_table(values(spark, ("a", value)), pairs.path)
    for reader in (spark.read, spark.read.schema("key string")):
        with pytest.raises(Exception, match="commit-0000000"):
            reader.parquet(pairs.path).collect()


def test_rejects_writes_based_on_stale_snapshot(spark, pairs):
    base_commit = pairs.replace(values(spark, ("a", 1)))
    stale_df = pairs.read()
    pairs.append(values(spark, ("b", 2)))
    with pytest.raises(RuntimeError, match="another job"):
        pairs.replace(stale_df)
    with pytest.raises(RuntimeError, match="another job"):
        pairs.merge(values(spark, ("a", 3)), base=base_commit)
    pairs.replace(pairs.read())
    assert rows(pairs.read()) == [("a", 1), ("b", 2)]


def test_purge_removes_only_files_written_by_this_process(spark, pairs):
    with patch.dict(table_module._owned_folders):
        (unowned_segment,) = pairs.replace(values(spark, ("old", 0))).segments
    pairs.replace(
        spark.range(0, 2, numPartitions=2).selectExpr("string(id) key", "1 value")
    )
    pairs.merge(values(spark, ("0", 2)))
    assert pairs.purge() == [f"{pairs.path}/{unowned_segment.folder}"]
    on_disk_df = spark.read.parquet(*map(str, Path(pairs.path).glob("*/*.parquet")))
    assert (
        rows(on_disk_df)
        == [*rows(pairs.read()), ("old", 0)]
        == [("0", 2), ("1", 1), ("old", 0)]
    )


def test_reads_have_snapshot_isolation(spark, pairs):
    snapshot_df = publish_table(values(spark, ("a", 1)), pairs.path)
    publish_table(values(spark, ("b", 2)), pairs.path)
    assert (rows(snapshot_df), rows(pairs.read())) == ([("a", 1)], [("b", 2)])


@pytest.mark.parametrize("write", ["append", "merge", "replace"])
def test_uncommitted_write_is_never_visible(spark, pairs, write):
    pairs.replace(values(spark, ("a", 1)), tag="start")
    with crash_at_commit(pairs.path, write):
        getattr(pairs, write)(values(spark, ("lost", 2)))
    assert rows(pairs.read()) == [("a", 1)]
    retry_commit = pairs.append(values(spark, ("b", 3)))
    assert rows(pairs.read()) == [("a", 1), ("b", 3)]
    assert get_segment_folders(
        pairs.appends_between(1, retry_commit)
    ) == get_segment_folders(retry_commit.added)


def test_appends_between_requires_only_appends_or_ignored_commits(spark, pairs):
    start_commit = pairs.replace(values(spark, ("a", 1)))
    append_commit = pairs.append(values(spark, ("b", 2)))
    end_commit = pairs.compact()
    assert pairs.appends_between(start_commit.version, end_commit) is None
    assert get_segment_folders(
        pairs.appends_between(start_commit.version, end_commit, ["compact"])
    ) == get_segment_folders(append_commit.added)
    assert pairs.appends_between(0, end_commit, ignore=["replace", "compact"]) is None


def test_appends_between_returns_none_after_appended_segment_is_purged(spark, pairs):
    start_commit = pairs.replace(values(spark, ("a", 1)))
    append_commit = pairs.append(values(spark, ("b", 2)))
    end_commit = pairs.swap(
        append_commit.added, values(spark, ("b", 2)), "rewrite", append_commit
    )
    assert len(pairs.superseded()) == 1 and pairs.purge() == []
    assert rows(pairs.read()) == [("a", 1), ("b", 2)]
    assert (
        pairs.appends_between(start_commit.version, end_commit, ignore=["rewrite"])
        is None
    )


def test_concurrent_write_that_commits_second_fails(spark, pairs):
    pairs.replace(values(spark, ("a", 1)))
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, path):
        original_write(writer, path)
        with patch.object(DataFrameWriter, "parquet", original_write):
            pairs.append(values(spark, ("faster", 3)))

    with patch.object(DataFrameWriter, "parquet", write_with_concurrent_append):
        with pytest.raises(RuntimeError, match="another job"):
            pairs.append(values(spark, ("slower", 2)))
    assert rows(pairs.read()) == [("a", 1), ("faster", 3)]


def test_adopted_source_files_are_not_modified(spark, pairs, tmp_path):
    source_path = str(tmp_path / "source")
    values(spark, ("a", 1)).write.parquet(source_path)
    pairs.adopt(source_path)
    pairs.merge(values(spark, ("a", 2)))
    assert (rows(pairs.read()), rows(spark.read.parquet(source_path))) == (
        [("a", 2)],
        [("a", 1)],
    )
    with pytest.raises(FileExistsError):
        pairs.adopt(source_path)


def test_rejects_invalid_operations(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="msg_id"):
        table.append(values(spark, ("a", 1)))
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, table.path).merge(values(spark))
    with pytest.raises(ValueError, match="tag"):
        StoredTable(spark, table.path).replace(values(spark), tag="../up")
    with pytest.raises(ValueError, match="scope"):
        get_message_table(spark, table.path, scope="sent")


def test_creates_only_missing_datasets_with_full_schema(spark, tmp_path):
    root = str(tmp_path)
    existing_table = get_message_table(spark, root, "inbox", 1)
    existing_table.append(
        make_df(
            spark, existing_table.schema, [email("m1", msg_thread_id="t1"), email("m2")]
        )
    )
    assert rows(ensure_datasets(spark, root)) == [
        ("all", 1, True, 30, 0, 0),
        ("all", 2, True, 31, 0, 0),
        ("inbox", 1, False, 30, 2, 1),
        ("inbox", 2, True, 31, 0, 0),
    ]
    assert rows(ensure_datasets(spark, root), "created") == [(False,)] * 4
    created_table = get_message_table(spark, root)
    assert (
        spark.read.parquet(*created_table.read().inputFiles()).schema
        == created_table.schema
    )
