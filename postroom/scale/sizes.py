"""Broadcast and repartitioning decisions based on Spark's size estimates."""

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum input size per scan task, regardless of how many cores are idle.
MIN_SCAN_BYTES = 4 << 20
# Minimum amount of compressed mail that justifies a separate parsing or tokenising task.
MIN_WORK_BYTES = 256 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses for join planning."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to increase parallelism before expensive per-row work.

    Larger DataFrames are returned unchanged, without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan_partitions = max(1, size_bytes // MIN_SCAN_BYTES)
    target_partitions = min(parallelism, size_bytes // MIN_WORK_BYTES)
    return (
        df.repartition(target_partitions)
        if target_partitions > 2 * scan_partitions
        else df
    )
