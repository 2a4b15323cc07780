"""Build the downloader's fetch plan from listed ids that are missing from the live tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postroom.operators.listings import find_new_messages, new_threads
from postroom.sources.datasets import get_known_ids, get_message_table
from postroom.sources.landing import LISTINGS
from postroom.sources.responses import extract_listed_ids
from postroom.sources.table import NO_COMMIT


@dataclass(frozen=True)
class FetchPlan:
    """A persisted fetch plan, with distinct counts of the known and new listed ids."""

    rows: DataFrame
    num_known: int
    num_new: int


def plan_fetch(
    spark: SparkSession,
    landing_path: str,
    root: str,
    output_path: str,
    scope: str = "all",
) -> FetchPlan:
    """Write the listed messages and threads missing from the tables to a new Parquet directory.

    Messages are grouped into batches, and deleted messages are not refetched. The tables are not
    modified, and a table that does not exist yet is treated as empty.
    """
    pages = LISTINGS.read(spark, landing_path)
    v2_table, v1_table = (
        get_message_table(spark, root, scope, version) for version in (2, 1)
    )
    messages = find_new_messages(
        pages, get_known_ids(v2_table, v2_table.latest() or NO_COMMIT)
    )
    threads = new_threads(pages, v1_table.read(v1_table.latest() or NO_COMMIT))
    plan = messages.selectExpr(
        "'messages' AS kind", "msg_id AS listed_id", "run_id", "page_id", "batch_no"
    ).union(
        threads.selectExpr("'threads'", "thread_id", "run_id", "first_page_id", "NULL")
    )
    plan.write.parquet(output_path)
    saved_plan = spark.read.schema(plan.schema).parquet(output_path)
    num_listed = (
        extract_listed_ids(pages).select("kind", "listed_id").distinct().count()
    )
    num_new = saved_plan.count()
    return FetchPlan(saved_plan, num_listed - num_new, num_new)
