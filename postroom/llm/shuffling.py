"""Deterministic shuffling and skew-resistant running totals over the shuffled order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName
from postroom.scale.skew import get_shuffle_partitions

BUCKETS_PER_TASK = 8


def draw(seed: int, *columns: ColumnOrName) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_col: str,
    value: Column,
) -> DataFrame:
    """Add the exclusive running sum (`before`) and total (`total`) of `value` within each group.

    Rows are ordered by `order_col`, which must be uniformly distributed over [0, 1]. Equal-width
    buckets then have similar row counts, so no sampling is needed: each bucket is summed
    independently, starting from an extra row that holds its offset and the group total.
    The input is scanned twice.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumns(
        {"stretch": F.floor(F.col(order_col) * num_buckets), "value": value}
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums = bucketed.groupBy(*group_cols, "stretch").agg(
        F.sum("value").alias("sum")
    )
    offsets = bucket_sums.select(
        *group_cols,
        "stretch",
        F.zeroifnull(F.sum("sum").over(preceding_window)).alias("value"),
        F.sum("sum").over(group_window).alias("carried_total"),
    )
    running_window = (
        Window.partitionBy(*group_cols, "stretch")
        .orderBy(F.asc_nulls_first(order_col), tiebreak_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = {
        "before": F.sum("value").over(running_window) - F.col("value"),
        "total": F.max("carried_total").over(running_window),
    }
    with_totals = bucketed.unionByName(offsets, allowMissingColumns=True).withColumns(
        total_cols
    )
    return with_totals.filter(F.isnull("carried_total")).select(
        *df.columns, *total_cols
    )
