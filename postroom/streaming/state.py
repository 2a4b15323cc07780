"""Stream deduplication with exactly-once table writes and incremental aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postroom.operators.summaries import MergeableAggregation
from postroom.scale.joins import semi_join
from postroom.scale.scratch import cached
from postroom.scale.windows import first_per_key
from postroom.sources.table import Commit, StoredTable
from postroom.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicate a stream, keeping each key's first row by `order` in the key's first micro-batch.

    `dropDuplicates` would keep an arbitrary row and shuffle all rows for a key to one task. Instead,
    an aggregation identifies new keys as those seen at only one batch timestamp. The data rows
    bypass the aggregation, so the state store holds only keys and timestamps.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: str

    def _stream(self) -> DataFrame:
        timestamped_keys = self.rows.select(
            *self.key, F.current_timestamp().alias("batch_time")
        )
        keys = timestamped_keys.groupBy(*self.key).agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )
        return self.rows.unionByName(keys.filter("is_new"), allowMissingColumns=True)

    def _firsts(self, batch_df: DataFrame) -> DataFrame:
        first_rows = first_per_key(
            batch_df.filter("is_new IS NULL"), self.key, [self.order]
        )
        return semi_join(first_rows, batch_df.filter("is_new"), self.key).drop("is_new")

    def commit_to(
        self,
        table: StoredTable,
        write_batch: Callable[[DataFrame, str, Commit | None], object],
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Write each micro-batch as exactly one commit. This stream must be the table's only writer.

        `write_batch` receives the deduplicated rows, a commit tag used to detect and skip replayed
        micro-batches, and the base commit. If the base is None it must overwrite the table, because
        a new checkpoint reprocesses all input.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            tag = f"batch{batch_id}"
            base = table.current() if batch_id else None
            if base is None or base.tag != tag:
                with cached(self._firsts(batch_df)) as deduplicated_df:
                    write_batch(deduplicated_df, tag, base)

        return start_foreach_batch(self._stream(), commit_batch, checkpoint, interval)

    def append_to(
        self,
        path: str,
        transform: Callable[[DataFrame], DataFrame],
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Transform the deduplicated rows and append them to the table at `path`, exactly once."""
        table = StoredTable(self.rows.sparkSession, path)

        def write_batch(
            deduplicated_df: DataFrame, tag: str, base: Commit | None
        ) -> None:
            (table.append if base else table.replace)(
                transform(deduplicated_df), tag, base=base
            )

        return self.commit_to(table, write_batch, checkpoint, interval)

    def summarise_to(
        self,
        path: str,
        aggregation: MergeableAggregation,
        checkpoint: str,
        interval: str | None = None,
        condition: str = "true",
    ) -> StreamingQuery:
        """Aggregate the deduplicated rows matching `condition` into a summary table, exactly once."""
        table = StoredTable(self.rows.sparkSession, path, aggregation.key)

        def write_batch(
            deduplicated_df: DataFrame, tag: str, base: Commit | None
        ) -> None:
            partial_aggregates = aggregation.of(deduplicated_df.filter(condition))
            if base:
                aggregation.fold(table, partial_aggregates, tag, base)
            else:
                aggregation.store(table, partial_aggregates, tag)

        return self.commit_to(table, write_batch, checkpoint, interval)
