"""Plan and audit syncs by comparing the mail service's listings with stored messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.operators.history import MESSAGE_DELETED
from postroom.operators.threads import known_threads
from postroom.scale.joins import semi_join, find_new_rows, skew_aware_join
from postroom.scale.scratch import materialize
from postroom.scale.windows import first_per_key
from postroom.schemas import LISTING_STATUS_SCHEMA
from postroom.sources.responses import (
    accepted,
    explode_batch_parts,
    extract_listed_ids,
    explode_thread_messages,
    with_parsed_document,
)

# Maximum number of messages the mail service returns in one batch.
FETCH_BATCH_SIZE = 100


def _extract_listed_messages(pages: DataFrame) -> DataFrame:
    return extract_listed_ids(pages, "messages").withColumnRenamed(
        "listed_id", "msg_id"
    )


def _exclude_stored(listed: DataFrame, stored: DataFrame, join_key: str) -> DataFrame:
    # Materialize so the listings are parsed once and Spark knows whether it can broadcast them.
    return find_new_rows(materialize(listed), stored, [join_key])


def build_listing_index(pages: DataFrame) -> DataFrame:
    """Return the page count and first page id for each listed thread and message id."""
    return (
        extract_listed_ids(pages)
        .groupBy("kind", "listed_id")
        .agg(
            F.count_distinct("page_id").alias("num_pages"),
            F.min("page_id").alias("first_page_id"),
        )
    )


def find_new_messages(
    pages: DataFrame, emails: DataFrame, batch_size: int = FETCH_BATCH_SIZE
) -> DataFrame:
    """Return listed messages that are not stored, batched within the page that first lists them."""
    first_listed = first_per_key(
        _extract_listed_messages(pages), ["msg_id"], ["page_id", "pos"]
    )
    # After deduplication, each window partition holds at most one response's worth of ids.
    row_num = F.row_number().over(Window.partitionBy("page_id").orderBy("pos"))
    return _exclude_stored(first_listed, emails, "msg_id").select(
        "msg_id",
        "run_id",
        "page_id",
        ((row_num - 1) / batch_size).cast("int").alias("batch_no"),
    )


def new_threads(pages: DataFrame, emails: DataFrame) -> DataFrame:
    """Return listed threads with no stored message, with the page and run that first list them."""
    first_listed = first_per_key(
        extract_listed_ids(pages, "threads"), ["listed_id"], ["page_id"]
    )
    threads = first_listed.selectExpr(
        "listed_id AS thread_id", "page_id AS first_page_id", "run_id"
    )
    return _exclude_stored(
        threads, known_threads(emails).toDF("thread_id"), "thread_id"
    )


def known_messages(pages: DataFrame, emails: DataFrame) -> DataFrame:
    """Return listed messages that are already stored and do not need fetching."""
    listed = _extract_listed_messages(pages).select("msg_id").distinct()
    return emails.select("msg_id", "msg_thread_id").join(listed, "msg_id", "left_semi")


def find_unlisted_messages(
    pages: DataFrame, emails: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Return stored messages missing from all listings; `confirmed` flags logged deletions."""
    listed = _extract_listed_messages(pages).select("msg_id").distinct()
    deleted = (
        change_log.filter(F.col("change_type") == MESSAGE_DELETED)
        .select("msg_id")
        .distinct()
    )
    return (
        emails.select("msg_id", "date_ts", "size_est")
        .join(listed, "msg_id", "left_anti")
        .join(deleted.withColumn("confirmed", F.lit(True)), "msg_id", "left")
        .fillna({"confirmed": False})
    )


def ingest_summary(
    pages: DataFrame, emails: DataFrame, thread_emails: DataFrame
) -> DataFrame:
    """Count the distinct listed, known and new ids per sync run and listing kind.

    Messages are looked up in `emails` and threads in `thread_emails` (the thread sync's table).
    """
    stored = emails.selectExpr("'messages' AS kind", "msg_id AS listed_id").union(
        known_threads(thread_emails).selectExpr("'threads'", "msg_thread_id")
    )
    join_keys = ["kind", "listed_id"]
    listed = materialize(
        extract_listed_ids(pages).select("run_id", *join_keys).distinct()
    )
    known = semi_join(stored, listed, join_keys).withColumn("known", F.lit(True))
    joined = listed.join(known, join_keys, "left")
    all_runs = pages.select("run_id", "kind")
    return (
        joined.unionByName(all_runs, allowMissingColumns=True)
        .groupBy("run_id", "kind")
        .agg(
            F.count("listed_id").alias("num_listed"),
            F.count("known").alias("num_known"),
        )
        .selectExpr("*", "num_listed - num_known AS num_new")
    )


def find_messages_to_retry(
    pages: DataFrame, responses: DataFrame, emails: DataFrame
) -> DataFrame:
    """Return listed messages that are neither stored nor in an accepted part of any batch."""
    fetched = accepted(explode_batch_parts(responses)).select("msg_id").distinct()
    listed = (
        _extract_listed_messages(pages)
        .groupBy("msg_id")
        .agg(
            F.count_distinct("run_id").alias("num_runs"),
            F.max("page_id").alias("last_page_id"),
        )
    )
    return _exclude_stored(listed, emails.select("msg_id").union(fetched), "msg_id")


def audit_listing_runs(pages: DataFrame) -> DataFrame:
    """Check that each sync run's pages are all readable and form a complete pagination chain.

    A page counts as dangling if no page in its run was requested with its `nextPageToken`.
    """
    page_tokens = (
        with_parsed_document(pages, LISTING_STATUS_SCHEMA)
        .selectExpr(
            "run_id",
            "page_id",
            "coalesce(page_token, '') AS asked_with",
            "if(document IS NOT NULL AND document.error IS NULL,"
            " coalesce(document.nextPageToken, ''), NULL) AS hands_on",
        )
        .distinct()
    )
    # '' is the first page's request token and the last page's next token; null means unreadable.
    stack_expr = "stack(2, asked_with, true, hands_on, false) AS (token, asked)"
    token_counts = (
        page_tokens.selectExpr("run_id", stack_expr)
        .groupBy("run_id", "token")
        .agg(
            F.expr("count_if(asked) AS asked"),
            F.expr("count_if(NOT asked) AS handed_on"),
        )
    )
    return (
        token_counts.groupBy("run_id")
        .agg(
            F.expr("sum(asked) AS num_pages"),
            F.expr("sum(if(token IS NULL, handed_on, 0)) AS num_unreadable"),
            F.expr("sum(if(token != '' AND asked = 0, handed_on, 0)) AS num_dangling"),
            F.expr(
                "any(token <=> '' AND asked > 0 AND handed_on > 0) AS has_both_ends"
            ),
        )
        .withColumn(
            "complete", F.expr("has_both_ends AND num_unreadable + num_dangling = 0")
        )
        .drop("has_both_ends")
    )


def find_missed_thread_replies(documents: DataFrame, emails: DataFrame) -> DataFrame:
    """Return landed messages that the thread sync skips because their thread is already stored."""
    missing_messages = (
        accepted(explode_thread_messages(documents))
        .groupBy(F.col("doc_thread_id").alias("thread_id"), "msg_id")
        .agg(F.max("doc_id").alias("last_doc_id"))
        .join(emails, "msg_id", "left_anti")
    )
    stored_counts = (
        emails.groupBy("msg_thread_id").count().toDF("thread_id", "num_stored")
    )
    return skew_aware_join(
        materialize(missing_messages), stored_counts, "thread_id", spread_by="msg_id"
    )
