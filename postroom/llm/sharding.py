"""Build shards that preserve the source distribution, using proportional stratified interleaving.

The rows of each source are randomly ordered and spaced evenly over [0, 1) by rank. Sorting all rows
by that fraction interleaves the sources proportionally, so any contiguous range, including every
shard and every shard prefix, has the same source distribution as the full dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.llm.shuffling import draw, with_running_totals
from postroom.scale.scratch import materialize, release
from postroom.scale.windows import with_running_aggregates

_SHARD_COLUMNS = ("shard", "slot")


def _with_unique_key(df: DataFrame) -> DataFrame:
    """Add a unique `key` composed of the id and the row number within that id."""
    if df.groupBy("id").count().filter("count > 1").isEmpty():
        numbered_df = df.withColumn("number", F.lit(1).cast("long"))
    else:
        # `ticket` only breaks ties between identical rows, so that they too can be distributed.
        sort_columns = {
            "content": F.xxhash64(F.to_json("row")),
            "ticket": F.monotonically_increasing_id(),
        }
        sortable_df = materialize(df.withColumns(sort_columns))
        numbered_df = with_running_aggregates(
            sortable_df, ["id"], list(sort_columns), F.sum, {"number": F.lit(1)}
        )
    return numbered_df.select(F.struct("id", "number").alias("key"), "source", "row")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row, and assignment is deterministic for a given input and
    seed. Only ids and sources are ranked, so the text is shuffled just once, in the final join.

    Null is treated as a regular source. Every row gets a unique slot, including duplicates and rows
    with a null id. Ties between sources are broken in ascending source order. Empty input produces
    empty output, and some shards are empty if there are fewer rows than shards.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be positive")
    keyed_df = _with_unique_key(
        df.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.struct("*").alias("row"),
        )
    )
    randomized_df = keyed_df.select("key", "source", draw(seed, "key").alias("draw"))
    ranked_df = with_running_totals(randomized_df, ["source"], "draw", "key", F.lit(1))
    # Offset each source randomly; with a fixed offset, all single-row sources land in the middle shard.
    fraction = (F.col("before") + draw(seed, "source")) / F.col("total")
    fractions_df = materialize(
        ranked_df.select("key", "source", fraction.alias("fraction"))
    )
    assignments_df = (
        with_running_totals(fractions_df, [], "fraction", "source", F.lit(1))
        .withColumn("shard", F.expr(f"int(before * {num_shards} div total)"))
        .withColumn(
            "slot",
            F.expr(f"before - (shard * total + {num_shards - 1}) div {num_shards}"),
        )
    )
    input_columns = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in _SHARD_COLUMNS
    )
    return keyed_df.join(assignments_df.select("key", *_SHARD_COLUMNS), "key").select(
        *input_columns, *_SHARD_COLUMNS
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order. Large shards are
    written by multiple tasks.
    """
    materialized_df = materialize(sharded_df)
    sorted_df = materialized_df.repartitionByRange(
        *_SHARD_COLUMNS
    ).sortWithinPartitions(*_SHARD_COLUMNS)
    sorted_df.write.partitionBy("shard").parquet(path)
    release(materialized_df)
