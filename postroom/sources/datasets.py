"""The four message tables under a root, one per scope (all mail or inbox) and schema version."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.scale.joins import find_new_rows
from postroom.schemas import EMAILS_SCHEMA, EMAIL_SCHEMAS_BY_VERSION
from postroom.sources.table import DELETED_COL, Commit, StoredTable

SCOPES = ("all", "inbox")
# Marks message table segments whose derived columns are populated and correct.
ENRICHED_MARKER = "enriched"


def get_message_table(
    spark: SparkSession, root: str, scope: str = "all", version: int = 2
) -> StoredTable:
    """Return the message table for a scope and schema version. It may not exist yet."""
    if scope not in SCOPES or version not in EMAIL_SCHEMAS_BY_VERSION:
        raise ValueError(
            f"there is no dataset with scope {scope!r} and version {version!r}"
        )
    path = f"{root.rstrip('/')}/{scope}_v{version}"
    return StoredTable(spark, path, ["msg_id"], EMAIL_SCHEMAS_BY_VERSION[version])


def read_with_current_schema(table: StoredTable) -> DataFrame:
    """Read a message table with the current schema. `history_id` is null for version 1."""
    return StoredTable(table.spark, table.path, table.key, EMAILS_SCHEMA).read()


def get_known_ids(
    table: StoredTable, commit: Commit, stored: DataFrame | None = None
) -> DataFrame:
    """Return the ids of stored and permanently deleted messages, which do not need fetching.

    Pass `stored` to skip the table scan if the relevant rows have already been read.
    """
    stored = table.read(commit) if stored is None else stored
    return stored.select("msg_id").union(table.deleted_keys(commit))


def exclude_deleted(df: DataFrame, table: StoredTable, commit: Commit) -> DataFrame:
    """Filter out messages that were deleted from the table. Expects one row per message."""
    return (
        find_new_rows(df, table.deleted_keys(commit), table.key)
        if commit.holding(DELETED_COL)
        else df
    )


def ensure_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Create any missing tables, leave existing ones unchanged, and return a summary of each."""
    summaries = []
    for scope, version in product(SCOPES, EMAIL_SCHEMAS_BY_VERSION):
        table = get_message_table(spark, root, scope, version)
        created = table.create()
        emails = StoredTable(spark, table.path).read()
        summaries.append(
            emails.agg(
                F.lit(scope).alias("scope"),
                F.lit(version).alias("schema_version"),
                F.lit(created).alias("created"),
                F.lit(len(emails.columns)).alias("num_columns"),
                F.count("*").alias("num_emails"),
                F.count_distinct("msg_thread_id").alias("num_threads"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
