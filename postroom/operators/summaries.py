"""Mergeable aggregations for updating stored reports incrementally as new mail arrives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from postroom.scale.joins import semi_join
from postroom.sources.table import Commit, StoredTable


@dataclass(frozen=True)
class MergeableAggregation:
    """A keyed aggregation whose partial results can be merged.

    `per_row` provides the key and measure expressions for each input row, `measures` maps each
    measure to its aggregate function, and `present` provides extra columns for the stored summary.
    """

    key: tuple[str, ...]
    per_row: Callable[[], dict[str, Column]]
    measures: dict[str, Callable[[str], Column]]
    present: Callable[[], dict[str, Column]] = dict

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate the input rows by key."""
        return self.combine(df.withColumns(self.per_row()))

    def aggregates(self) -> list[Column]:
        """Return the aggregate expression for each measure."""
        return [agg_func(name).alias(name) for name, agg_func in self.measures.items()]

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint inputs into one row per key."""
        return partials.groupBy(*self.key).agg(*self.aggregates())

    def store(self, table: StoredTable, summary: DataFrame, tag: str) -> None:
        """Overwrite the table with the full summary."""
        table.replace(summary.withColumns(self.present()), tag)

    def fold(
        self, table: StoredTable, delta: DataFrame, tag: str, base_commit: Commit
    ) -> None:
        """Merge the summary of new rows into the table, upserting affected keys in one commit."""
        stored = table.read(base_commit).select(*delta.columns)
        updates = self.combine(semi_join(stored, delta, self.key).unionByName(delta))
        table.merge(updates.withColumns(self.present()), tag, base=base_commit)
