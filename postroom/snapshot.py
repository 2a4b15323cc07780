"""An archive snapshot: a folder with one Parquet table per dataset.

Named queries treat a snapshot as read-only. Queries that represent a job run it in a sandbox:
the snapshot's rows are staged unchanged in scratch landing folders and tables, and the job runs
against those. A root of live message tables can also serve as a snapshot of just those tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postroom.filesystem import HadoopPath
from postroom.operators.enrich import enrich_addresses
from postroom.scale.scratch import new_scratch_path
from postroom.schemas import EMAIL_SCHEMAS_BY_VERSION, MAIL_LABELS_SCHEMA
from postroom.sources.datasets import get_message_table
from postroom.sources.landing import Feed
from postroom.sources.table import StoredTable

# Default as-of timestamp for the named queries: 2024-07-01 00:00 UTC.
AS_OF_MS = 1_719_792_000_000

_EMAIL_TABLES = {1: "emails_v1", 2: "emails"}


@dataclass(frozen=True)
class Snapshot:
    """Access to the tables in a snapshot folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _is_live(self, version: int) -> bool:
        return not HadoopPath(self.spark, self.folder).holds(
            f"{_EMAIL_TABLES[version]}.parquet"
        )

    def emails(self, version: int = 2) -> DataFrame:
        """Read the message table as stored. Its derived columns may be unpopulated or stale."""
        if self._is_live(version):
            return get_message_table(self.spark, self.folder, version=version).read()
        return self._read(_EMAIL_TABLES[version], EMAIL_SCHEMAS_BY_VERSION[version])

    def enriched(self, *headers: str) -> DataFrame:
        """Read the message table and recompute the derived columns for the given headers."""
        return enrich_addresses(self.emails(), headers)

    def labels(self) -> DataFrame:
        """Read the label lookup table."""
        return self._read("mail_labels", MAIL_LABELS_SCHEMA)

    def feed(self, feed: Feed) -> DataFrame:
        """Read all rows of a landed feed."""
        return self._read(feed.name, feed.schema)

    def trial_table(self, version: int = 2, root: str | None = None) -> StoredTable:
        """Create a scratch message table seeded with the snapshot's messages."""
        table = get_message_table(
            self.spark, root or new_scratch_path(self.spark), version=version
        )
        if self._is_live(version):
            table.replace(self.emails(version))
        else:
            table.adopt(self._path(_EMAIL_TABLES[version]))
        return table

    def land(self, feed: Feed, compress: bool = False) -> str:
        """Write an entire feed to a scratch landing folder and return its path."""
        folder = new_scratch_path(self.spark)
        feed.land(self.feed(feed), folder, compress)
        return folder

    def land_in_halves(self, feed: Feed) -> Iterator[str]:
        """Write a feed in two halves by sequence, yielding the same landing folder after each."""
        df = self.feed(feed)
        folder = new_scratch_path(self.spark)
        median = df.select(F.percentile_approx(feed.sequence, 0.5, 100)).first()[0]
        is_first_half = F.col(feed.sequence) <= (median or 0)
        for condition in (is_first_half, ~is_first_half):
            feed.land(df.filter(condition), folder)
            yield folder
