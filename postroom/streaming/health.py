"""Streaming jobs that monitor ingestion health: fetch errors and listing-to-fetch lag."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postroom.operators.summaries import MergeableAggregation
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import cached
from postroom.schemas import BATCH_SCHEMA
from postroom.sources.responses import (
    ACCEPTED,
    accepted,
    explode_batch_parts,
    extract_listed_ids,
    classify_batch_part,
    with_parsed_document,
)
from postroom.sources.table import NO_COMMIT, Commit, StoredTable
from postroom.streaming.state import StreamDeduplicator

THROTTLED_STATUS = "429"
MAX_LAG_MICROS = 3_600_000_000

_MESSAGE_EVENTS_LEDGER = "sightings"
_COUNT_COLUMNS = (
    "num_batches",
    "num_accepted",
    "num_rejected",
    "num_throttled",
    "num_unreadable",
)
_SLIDING_HOUR_AGG = MergeableAggregation(
    key=("window_start_ms",),
    per_row=lambda: {
        "window_start_ms": F.unix_millis(
            F.window("landed_at", "1 hour", "15 minutes")["start"]
        ),
        "num_batches": F.lit(1),
    },
    measures=dict.fromkeys(_COUNT_COLUMNS, F.sum),
)


def count_batch_outcomes(responses: DataFrame) -> DataFrame:
    """Count the parts of each batch response by outcome."""
    parts = F.col("document.parts")

    def count_parts(predicate: Callable[[Column], Column]) -> Column:
        return F.zeroifnull(F.array_size(F.filter(parts, predicate)))

    counts = {
        "num_accepted": count_parts(lambda part: classify_batch_part(part) == ACCEPTED),
        "num_rejected": count_parts(lambda part: classify_batch_part(part) != ACCEPTED),
        "num_throttled": count_parts(
            lambda part: part["statusCode"] == THROTTLED_STATUS
        ),
        "num_unreadable": parts.isNull().cast("int"),
    }
    counts_df = with_parsed_document(responses, BATCH_SCHEMA).withColumns(counts)
    return counts_df.select("batch_id", "landed_at", *counts)


def stream_fetch_errors(
    responses: DataFrame, report_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update batch and outcome counts over one-hour windows sliding every 15 minutes.

    Each batch is counted once, and a late batch updates the past windows it belongs to.
    """
    outcomes = count_batch_outcomes(responses.filter("landed_at IS NOT NULL"))
    deduplicator = StreamDeduplicator(outcomes, ("batch_id",), "landed_at")
    return deduplicator.summarise_to(
        report_path, _SLIDING_HOUR_AGG, checkpoint, interval
    )


def _extract_message_events(documents: DataFrame) -> DataFrame:
    """Return one event per message ID for each listing page or batch response that contains it."""
    pages = documents.filter("is_page").withColumn("kind", F.lit("messages"))
    batches = documents.filter("NOT is_page")
    listed_df = extract_listed_ids(pages.withColumnRenamed("number", "page_id"))
    fetched_df = accepted(
        explode_batch_parts(batches.withColumnRenamed("number", "batch_id"))
    )
    common_exprs = "run_id", "unix_micros(landed_at) AS micros"
    return (
        listed_df.selectExpr(
            "true AS is_page", "page_id AS number", "listed_id AS msg_id", *common_exprs
        )
        .union(fetched_df.selectExpr("false", "batch_id", "msg_id", *common_exprs))
        .distinct()
    )


def _join_listings_to_fetches(
    new_events: DataFrame, previous_events: DataFrame
) -> DataFrame:
    """Join each listing to fetches of the same message and run within the following hour.

    Only pairs with at least one new event are returned. The join key includes an hourly bucket, so
    a repeatedly listed and fetched message is compared only within the same or an adjacent hour.
    Skewed buckets are distributed across several tasks.
    """
    hour_expr = f"floor(micros / {MAX_LAG_MICROS})"
    bucketed_events = new_events.selectExpr(
        "*", f"explode(array({hour_expr}, {hour_expr} + if(is_page, 1, -1))) AS hour"
    ).selectExpr(
        "struct(run_id, msg_id, hour, NOT is_page AS is_page) AS meeting",
        "struct(number, micros) AS offer",
    )
    candidates = previous_events.unionByName(
        new_events.filter("NOT is_page")
    ).selectExpr(
        "*", f"struct(run_id, msg_id, {hour_expr} AS hour, is_page) AS meeting"
    )
    candidates, bucketed_events = (
        df.withColumn("meeting", F.to_json("meeting"))
        for df in (candidates, bucketed_events)
    )
    return (
        skew_aware_join(candidates, bucketed_events, "meeting", spread_by="number")
        .selectExpr(
            "if(is_page, number, offer.number) AS page_id",
            "if(is_page, offer.number, number) AS batch_id",
            "msg_id",
            "run_id",
            "if(is_page, offer.micros - micros, micros - offer.micros) AS lag_micros",
        )
        .filter(F.col("lag_micros").between(0, MAX_LAG_MICROS))
    )


def stream_fetch_lag(
    pages: DataFrame,
    responses: DataFrame,
    matches_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append listing-to-fetch matches with at most an hour of lag, once both sides have arrived.

    The state store tracks only page and batch IDs. Their message IDs are kept in a table ledger,
    from which each micro-batch reads the runs it has new events for, regardless of their age.
    """

    def select_documents(df: DataFrame, id_col: str, is_page: bool) -> DataFrame:
        valid_df = df.filter("landed_at IS NOT NULL AND run_id IS NOT NULL")
        key_exprs = f"{is_page} AS is_page", f"{id_col} AS number"
        return valid_df.selectExpr(*key_exprs, "run_id", "landed_at", "doc")

    table = StoredTable(pages.sparkSession, matches_path)

    def write_batch(batch_df: DataFrame, tag: str, base: Commit | None) -> None:
        with cached(_extract_message_events(batch_df)) as new_events:
            min_run_id, max_run_id = new_events.agg(
                F.min("run_id"), F.max("run_id")
            ).first()
            previous_events = table.read_segments(
                (base or NO_COMMIT).holding(_MESSAGE_EVENTS_LEDGER), new_events.schema
            )
            matches = _join_listings_to_fetches(
                new_events,
                previous_events.filter(F.col("run_id").between(min_run_id, max_run_id)),
            )
            write_fn = table.append if base else table.replace
            write_fn(
                matches, tag, base=base, ledgers={_MESSAGE_EVENTS_LEDGER: new_events}
            )

    listings = select_documents(pages.filter("kind = 'messages'"), "page_id", True)
    combined_df = listings.union(select_documents(responses, "batch_id", False))
    deduplicator = StreamDeduplicator(combined_df, ("is_page", "number"), "landed_at")
    return deduplicator.commit_to(table, write_batch, checkpoint, interval)
