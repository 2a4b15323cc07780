"""Landing folders, where a downloader writes responses from the mail service.

Raw responses land as JSON Lines. Each line is an envelope with the sequence number, sync run id,
arrival time and response text (`doc`), so a truncated response can still be quarantined by its
sequence number. Records that are already typed land as Parquet.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from postroom import schemas
from postroom.filesystem import literal_path
from postroom.scale.windows import with_running_aggregates

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Gzip files are not splittable, so cap the number of rows per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 5_000}


@dataclass(frozen=True)
class Feed:
    """A landed input feed, with its schema and file format."""

    name: str
    schema: StructType
    file_format: str

    @property
    def sequence(self) -> str:
        """The name of the feed's sequence number column."""
        return self.schema.names[0]

    def land(self, df: DataFrame, folder: str, compress: bool = False) -> None:
        """Append rows to a landing folder as new files, gzipping JSON if `compress` is set."""
        writer = df.select(*self.schema.names).write.options(**_TIMESTAMP_OPTIONS)
        if compress and self.file_format == "json":
            writer = writer.options(**_COMPRESSED_WRITE_OPTIONS)
        writer.save(folder, self.file_format, mode="append")

    def wrap(
        self,
        spark: SparkSession,
        path: str,
        run_id: int,
        first_number: int,
        kind: str = "messages",
        whole_files: bool = False,
    ) -> DataFrame:
        """Wrap raw JSON responses in envelopes, one per line, or one per file with `whole_files`.

        Sequence numbers start at `first_number`, ordered by file modification time, path and line.
        For listing pages, `kind` is the listed resource type and page tokens are left null.
        """
        responses = spark.read.text(path, wholetext=whole_files).selectExpr(
            "value AS doc",
            "_metadata.file_modification_time AS landed_at",
            "struct(_metadata.file_path, _metadata.file_block_start) AS block",
            "monotonically_increasing_id() AS line",
        )
        numbered = with_running_aggregates(
            responses, [], ["landed_at", "block", "line"], F.sum, {"n": F.lit(1)}
        )
        envelope = {
            self.sequence: F.col("n") + (first_number - 1),
            "run_id": F.lit(run_id),
            "kind": F.lit(kind),
        }
        return numbered.withColumns(envelope).to(self.schema)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all files in a landing folder."""
        return self._load(spark.read, folder)

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the landed files at the given paths."""
        if not paths:
            return spark.range(0).select().to(self.schema)
        return self._load(spark.read, [literal_path(path) for path in paths])

    def stream(
        self, spark: SparkSession, folder: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream files from a landing folder, oldest first, up to `max_files` per micro-batch."""
        options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
        return self._load(spark.readStream.options(**options), folder)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list
    ) -> DataFrame:
        if self.file_format != "json":
            return reader.load(path, self.file_format, self.schema)
        # A line with a corrupt envelope is passed downstream as a malformed response.
        schema = StructType([*self.schema, StructField("line", schemas.STRING)])
        df = reader.json(path, schema, columnNameOfCorruptRecord="line")
        return df.withColumn("doc", F.coalesce("doc", "line")).drop("line")


LISTINGS = Feed("listing_pages", schemas.LISTING_PAGES_SCHEMA, "json")
BATCHES = Feed("batch_responses", schemas.BATCH_RESPONSES_SCHEMA, "json")
THREADS = Feed("thread_documents", schemas.THREAD_DOCUMENTS_SCHEMA, "json")
FETCHES = Feed("fetched_messages", schemas.FETCHED_MESSAGES_SCHEMA, "parquet")
HISTORY = Feed("history_records", schemas.HISTORY_RECORDS_SCHEMA, "parquet")
