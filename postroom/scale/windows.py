"""Skew-resistant window operations that avoid processing a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName
from postroom.scale.scratch import materialize
from postroom.scale.skew import find_hot_keys

_RANK_COL = "_place"
_SLICE_COL = "_slice"
_PREFIX_AGG_COL = "_carried"


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `top_n` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle (for limits up to 1,000), so each input
    partition shuffles at most `top_n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, key, order_by, 1, _RANK_COL).drop(_RANK_COL)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    include_current: bool = True,
    slice_all: bool = False,
) -> DataFrame:
    """Add the running sum, minimum or maximum of each value, in order within each group.

    Non-skewed groups use a regular window. Hot groups (or all rows, if `slice_all` is set or
    `group_by` is empty) are range-partitioned, and each partition is seeded with an extra row
    holding the aggregate of the preceding partitions. `df` is read more than once and should be
    cheap to compute.
    """

    def accumulate(
        input_df: DataFrame, window: WindowSpec, inclusive: bool
    ) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return input_df.withColumns(
            {name: agg_func(name).over(frame) for name in values}
        )

    def accumulate_by_group(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return accumulate(input_df.withColumns(dict(values)), window, include_current)

    def accumulate_by_range(input_df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize to give both reads the same partition ids.
        ranges = input_df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
        partitioned = materialize(ranges).withColumns(dict(values))
        agg_exprs = [agg_func(name).alias(name) for name in values]
        partial_aggs = partitioned.groupBy(*group_by, _SLICE_COL).agg(*agg_exprs)
        prefix_aggs = accumulate(
            partial_aggs,
            Window.partitionBy(*group_by).orderBy(_SLICE_COL),
            inclusive=False,
        )
        seeded = partitioned.unionByName(
            prefix_aggs.withColumn(_PREFIX_AGG_COL, F.lit(True)),
            allowMissingColumns=True,
        )
        window = Window.partitionBy(*group_by, _SLICE_COL).orderBy(
            F.asc_nulls_last(_PREFIX_AGG_COL), *order_by
        )
        accumulated = accumulate(seeded, window, include_current)
        return accumulated.filter(F.isnull(_PREFIX_AGG_COL)).drop(
            _SLICE_COL, _PREFIX_AGG_COL
        )

    if slice_all or not group_by:
        return accumulate_by_range(df)
    hot_keys = find_hot_keys(df, group_by)
    if hot_keys is None:
        return accumulate_by_group(df)
    return accumulate_by_group(df.filter(~hot_keys.holds)).unionByName(
        accumulate_by_range(df.filter(hot_keys.holds))
    )


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the `count` of non-null values and the named exact percentiles for each key.

    Percentile p is the value at position ceil(p * count / 100) in ascending order. It is computed
    from the key's cumulative histogram, so no task holds all of a key's values in memory.
    """
    non_null = df.filter(F.isnotnull(value_col))
    histogram = materialize(
        non_null.groupingSets([[key, value_col], [key]], key, value_col).count()
    )
    # A key's subtotal has a null value and sorts first, so the running sum copies it to every bin.
    is_subtotal = F.isnull(value_col)
    counts = {
        "total": F.when(is_subtotal, F.col("count")),
        "reached": F.when(~is_subtotal, F.col("count")),
    }
    cumulative = with_running_aggregates(histogram, [key], [value_col], F.sum, counts)
    percentile_exprs = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(key).agg(F.max("total").alias("count"), *percentile_exprs)
