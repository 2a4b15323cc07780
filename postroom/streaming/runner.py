"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postroom.scale.scratch import cached
from postroom.scale.skew import get_shuffle_partitions

# Late rows must not be dropped, so state never expires and must be able to grow beyond the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state partitions for streams first started within this context.

    Every micro-batch writes files for every partition, and the count is fixed once checkpointed.
    """
    previous_count = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous_count)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that caches each micro-batch and passes it to `batch_handler`.

    With an `interval` such as "1 minute", the query keeps running. Otherwise it processes the
    available data and stops. A micro-batch is replayed after a failure, so `batch_handler` must be
    idempotent. State is kept in RocksDB unless the session configures another state store.
    """
    conf = stream_df.sparkSession.conf
    for name, value in ROCKSDB_STATE_CONF.items():
        conf.set(name, conf.get(name, value))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce to discard the sort order left by stateful operators, which can break caching.
        with cached(
            batch_df.coalesce(get_shuffle_partitions(batch_df.sparkSession))
        ) as cached_df:
            # Materialise every partition to commit the stream's state even if `batch_handler` reads
            # nothing. This also gives Spark size statistics for choosing join strategies.
            cached_df.count()
            batch_handler(cached_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
