"""Streaming reports and alerts over fetched messages, processed in `fetch_id` order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postroom.functions.times import MINUTE_MS
from postroom.models.features import FEATURE_HEADERS
from postroom.models.triage import TriageModels
from postroom.operators.enrich import enrich_addresses
from postroom.operators.messages import flatten_messages, filter_with_message_id
from postroom.operators.summaries import MergeableAggregation
from postroom.reports.core import DAILY_AGG, SENDER_AGG
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import find_new_rows, skew_aware_join
from postroom.sources.table import StoredTable
from postroom.streaming.state import StreamDeduplicator

BURST_GAP_MS = 30 * MINUTE_MS


def _flatten_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    messages = flatten_messages(filter_with_message_id(fetches), carry=["fetch_id"])
    return enrich_addresses(messages, ["from"]).select("fetch_id", "msg_id", *columns)


def _deduplicate_messages(fetches: DataFrame, *columns: str) -> StreamDeduplicator:
    return StreamDeduplicator(
        _flatten_fetches(fetches, *columns), ("msg_id",), "fetch_id"
    )


def _get_or_create_baseline(df: DataFrame, path: str) -> DataFrame:
    table = StoredTable(df.sparkSession, path, schema=df.schema)
    return table.read(table.latest() or table.replace(df))


def stream_daily_counts(
    fetches: DataFrame, report_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily report, counting each message once however late it arrives."""
    deduplicator = _deduplicate_messages(fetches, "date_ts")
    return deduplicator.summarise_to(report_path, DAILY_AGG, checkpoint, interval)


def stream_sender_stats(
    fetches: DataFrame, report_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the sender report; late data can change a sender's earliest message."""
    deduplicator = _deduplicate_messages(fetches, "from_addr", "date_ts", "raw_subject")
    return deduplicator.summarise_to(report_path, SENDER_AGG, checkpoint, interval)


# The slot width equals the maximum gap within a burst, so a slot never spans two bursts.
_SENDER_SLOT_AGG = MergeableAggregation(
    key=("from_addr", "slot"),
    per_row=lambda: {
        "slot": F.floor(F.col("date_ts") / BURST_GAP_MS),
        "first_date_ts": F.col("date_ts"),
        "last_date_ts": F.col("date_ts"),
        "num_emails": F.lit(1),
    },
    measures={"first_date_ts": F.min, "last_date_ts": F.max, "num_emails": F.sum},
)


def stream_sender_activity(
    fetches: DataFrame, activity_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate messages by sender and 30-minute slot, as input to `sender_bursts`."""
    deduplicator = _deduplicate_messages(fetches, "from_addr", "date_ts")
    has_sender_and_date = "from_addr != '' AND date_ts IS NOT NULL"
    return deduplicator.summarise_to(
        activity_path, _SENDER_SLOT_AGG, checkpoint, interval, has_sender_and_date
    )


def sender_bursts(
    spark: SparkSession, activity_path: str, min_emails: int = 3
) -> DataFrame:
    """Sessionise each sender's messages into bursts with gaps of at most 30 minutes.

    Ongoing bursts are included. The window runs over pre-aggregated slots rather than individual
    messages, so a high-volume sender cannot overload a partition.
    """
    sender_window = Window.partitionBy("from_addr").orderBy("slot")
    burst_cutoff = F.try_add(
        F.lag("last_date_ts").over(sender_window), F.lit(BURST_GAP_MS)
    )
    return (
        StoredTable(spark, activity_path)
        .read()
        .withColumn("starts_burst", F.col("first_date_ts") > burst_cutoff)
        .withColumn("burst", F.count_if("starts_burst").over(sender_window))
        .groupBy("from_addr", "burst")
        .agg(*_SENDER_SLOT_AGG.aggregates())
        .filter(F.col("num_emails") >= min_emails)
        .drop("burst")
    )


def _build_new_sender_alerts(known: DataFrame, arrivals: DataFrame) -> DataFrame:
    new_senders = find_new_rows(arrivals, known, ["from_addr"])
    known_domains, incoming_domains = (
        df.select("from_2ld").distinct() for df in (known, arrivals)
    )
    matched_domains = known_domains.join(
        incoming_domains, "from_2ld", "left_semi"
    ).withColumn("new_domain", F.lit(False))
    alerts = skew_aware_join(
        new_senders, matched_domains, "from_2ld", "left", spread_by="from_addr"
    )
    columns = "from_addr", "fetch_id", "msg_id", "raw_subject", "new_domain"
    return alerts.fillna({"new_domain": True}).select(*columns)


def stream_new_senders(
    fetches: DataFrame,
    emails: DataFrame,
    alerts_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert for each sender not present in the enriched archive `emails`.

    The archive's senders are saved with the checkpoint on the first run, so the archive is read
    only once and a concurrent sync that stores the new mail does not suppress its alert.
    """
    senders = emails.select("from_addr", "from_2ld").distinct()
    known_senders = _get_or_create_baseline(senders, f"{checkpoint}/known_senders")
    messages = _flatten_fetches(fetches, "raw_subject", "from_addr", "from_2ld")
    deduplicator = StreamDeduplicator(
        filter_without_pushdown(messages, F.expr("from_addr != ''")),
        ("from_addr",),
        "fetch_id",
    )
    return deduplicator.append_to(
        alerts_path,
        partial(_build_new_sender_alerts, known_senders),
        checkpoint,
        interval,
    )


def stream_triage(
    fetches: DataFrame,
    emails: DataFrame,
    models_path: str,
    verdicts_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the saved models' predictions for each received message not in the archive `emails`.

    The archive's IDs are saved with the checkpoint on the first run, so a message is still scored
    if a concurrent sync stores it first.
    """
    models = TriageModels(models_path)
    archived_ids = _get_or_create_baseline(
        emails.select("msg_id"), f"{checkpoint}/archived"
    )

    def score_new_messages(arrivals: DataFrame) -> DataFrame:
        new_messages = find_new_rows(arrivals, archived_ids, ["msg_id"])
        return models.verdicts(
            enrich_addresses(new_messages, FEATURE_HEADERS), carry=["fetch_id"]
        )

    messages = flatten_messages(filter_with_message_id(fetches), carry=["fetch_id"])
    deduplicator = StreamDeduplicator(messages, ("msg_id",), "fetch_id")
    return deduplicator.append_to(
        verdicts_path, score_new_messages, checkpoint, interval
    )
