"""Tests that skew-aware operations match their standard equivalents and split hot keys."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postroom.filesystem import NewDirectory
from postroom.scale.joins import find_new_rows, skew_aware_join
from postroom.scale.scratch import materialize, get_shared_folder
from postroom.scale.skew import find_hot_keys
from postroom.scale.windows import (
    exact_percentiles,
    with_running_aggregates,
    top_per_key,
)
from tests.samples import make_df, plan, rows

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the keys are 0, a sixth are null, and the rest vary."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 401 END AS key",
        "nullif(pmod(hash(id), 50), 7) AS value",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    return max(size for _, size, _ in partition_sizes_df.collect()) / NUM_ROWS


def test_finds_hot_keys_including_null(skewed, as_if_huge):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert rows(skewed.filter(hot_keys.holds).select("key").distinct()) == [
        (None,),
        (0,),
    ]
    assert hot_keys.slices == 5
    assert find_hot_keys(skewed, ["id"]) is None


def test_finds_same_hot_keys_from_preaggregated_counts(skewed, as_if_huge):
    hot_keys = find_hot_keys(skewed.groupBy("key").count(), ["key"], "count")
    assert rows(skewed.filter(hot_keys.holds).select("key").distinct()) == [
        (None,),
        (0,),
    ]
    assert hot_keys.slices == 5


def test_small_input_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, skewed, as_if_huge, how):
    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    joined_df = skew_aware_join(skewed, lookup_df, "key", how, spread_by="id")
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
    assert not any("Broadcast" in line for line in plan(joined_df))


def test_skew_aware_join_broadcasts_small_lookup_and_rejects_invalid_arguments(
    spark, skewed
):
    lookup_df = spark.range(3).toDF("key")
    joined_df = skew_aware_join(skewed, lookup_df, "key", spread_by="id")
    assert any(line.startswith("BroadcastHashJoin") for line in plan(joined_df))
    with pytest.raises(ValueError):
        skew_aware_join(skewed, lookup_df, "key", "full", spread_by="id")
    with pytest.raises(TypeError):
        skew_aware_join(
            skewed, lookup_df.selectExpr("int(key) AS key"), "key", spread_by="id"
        )


def test_hot_keys_are_split_across_partitions(spark, skewed, as_if_huge):
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    lookup_df = spark.range(401).selectExpr("id AS key", "-id AS looked_up")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(
            skew_aware_join(skewed, lookup_df, "key", "left", spread_by="id")
        )
        < 0.25
    )
    assert (
        get_max_partition_fraction(
            with_running_aggregates(skewed, ["key"], ["id"], F.sum, {"n": F.lit(1)})
        )
        < 0.25
    )


@pytest.mark.parametrize(
    ("group", "aggregate", "include_current"),
    [
        (["key"], F.sum, True),
        (["key"], F.max, False),
        ([], F.sum, False),
        ([], F.min, True),
    ],
)
def test_running_aggregates_match_window_functions(
    skewed, as_if_huge, group, aggregate, include_current
):
    order_by = [F.desc(F.hash("id") % 9), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    value_columns = {"so_far": F.col("value")}
    actual_df = with_running_aggregates(
        skewed,
        group,
        order_by,
        aggregate,
        value_columns,
        include_current=include_current,
    )
    assert rows(actual_df) == rows(
        skewed.withColumn("so_far", aggregate("value").over(window))
    )


def test_exact_percentiles_match_nearest_rank_values(skewed, as_if_huge):
    non_null_df = skewed.filter("value IS NOT NULL")
    expected = [
        (
            key,
            len(values),
            values[(len(values) - 1) // 2],
            values[(9 * len(values) - 1) // 10],
        )
        for key, values in rows(
            non_null_df.groupBy("key").agg(F.sort_array(F.collect_list("value")))
        )
    ]
    assert (
        rows(exact_percentiles(non_null_df, "key", "value", {"p50": 50, "p90": 90}))
        == expected
    )


def test_top_per_key_limits_before_the_shuffle(skewed):
    plan_lines = plan(top_per_key(skewed, ["key"], ["id"], 5))
    shuffle_index = next(
        index for index, line in enumerate(plan_lines) if line.startswith("Exchange")
    )
    assert plan_lines[shuffle_index + 1].startswith("WindowGroupLimit")


def test_find_new_rows_uses_null_safe_key_comparison(spark):
    incoming_df = make_df(spark, "key int", [(None,), (1,), (2,)])
    stored_df = make_df(spark, "key int", [(None,), (1,), (3,)])
    assert rows(find_new_rows(incoming_df, stored_df, ["key"])) == [(2,)]


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_make_temporary_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewDirectory(spark, str(tmp_path)).make_temporary()
