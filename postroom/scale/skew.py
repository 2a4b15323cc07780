"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.postroom.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching the hot keys, and the number of buckets the largest one needs."""

    holds: Column
    slices: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def find_hot_keys(
    df: DataFrame, key: Sequence[str], count_col: str | None = None
) -> HotKeys | None:
    """Find keys with over half the rows of an average shuffle partition, or return None.

    The number of hot keys is at most twice the number of shuffle partitions, and they are
    identified by 64-bit hashes, so the result is always small. A hash collision only causes a
    non-skewed key to be split unnecessarily. For pre-aggregated input, `count_col` names the
    column that holds the row counts.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    key_hash = F.xxhash64(*key)
    weight = F.col(count_col) if count_col else F.lit(1)
    weighted = df.select(key_hash.alias("key_hash"), weight.alias("weight"))
    key_counts = weighted.rollup("key_hash").agg(F.sum("weight").alias("count"))
    # The rollup's grand total has a null hash and sorts first.
    top_counts = (
        key_counts.orderBy(F.desc("count"), "key_hash")
        .limit(max_hot_keys + 1)
        .collect()
    )
    if not top_counts:
        return None
    threshold = max(get_min_hot_rows(spark), top_counts[0]["count"] / max_hot_keys)
    hot_counts = [row for row in top_counts[1:] if row["count"] > threshold]
    if not hot_counts:
        return None
    return HotKeys(
        holds=key_hash.isin([row["key_hash"] for row in hot_counts]),
        slices=math.ceil(hot_counts[0]["count"] / threshold),
    )
