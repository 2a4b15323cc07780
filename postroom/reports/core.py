"""The six standard reports and their helpers, for either version of the enriched email table.

Address lists are compared as concatenated strings, and '' (a missing or invalid header) is treated
as a regular sender and domain. Each report scans the table once, or skips the scan if the table's
`sender_summary` is passed as `senders`. Hosts and domains are derived from addresses after
aggregation, which avoids reading and shuffling them for every message.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.addresses import extract_domains, extract_hosts
from postroom.functions.times import (
    RECENT_DAYS,
    format_epoch_day,
    days_span,
    recent_cutoff,
    utc_datetime,
    to_epoch_day,
)
from postroom.operators.summaries import MergeableAggregation
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize

SPAN_COLUMNS = (
    "last_email_date",
    "first_email_date",
    "days_span",
    "last_raw_subject",
    "first_raw_subject",
)
SENDER_COLUMNS = ("num_emails", "num_senders", "email_from", *SPAN_COLUMNS)
DOMAIN_COLUMNS = ("num_emails", "num_senders", "from_2ld", *SPAN_COLUMNS)
_RECENT_COUNT_COL = "num_emails_last_6months"


@cache
def _activity_columns() -> dict[str, Column]:
    # The earliest and latest messages are both selected with `min`, so ties always resolve to the
    # smallest msg_id. Bitwise NOT reverses the timestamp order; negation could overflow.
    boundary_template = (
        "if(date_ts IS NULL, NULL, struct({} AS sort_key, msg_id, raw_subject))"
    )
    return {
        "num_emails": F.lit(1),
        "earliest": F.expr(boundary_template.format("date_ts")),
        "latest": F.expr(boundary_template.format("~date_ts")),
    }


@cache
def _boundary_columns() -> dict[str, Column]:
    return {
        "max_date_ts": F.expr("~latest.sort_key"),
        "min_date_ts": F.expr("earliest.sort_key"),
        "last_raw_subject": F.expr("latest.raw_subject"),
        "first_raw_subject": F.expr("earliest.raw_subject"),
    }


@cache
def _span_columns() -> dict[str, Column]:
    last_ts, first_ts, last_subject, first_subject = _boundary_columns().values()
    return {
        "last_email_date": utc_datetime(last_ts),
        "first_email_date": utc_datetime(first_ts),
        "days_span": days_span(last_ts, first_ts),
        "last_raw_subject": last_subject,
        "first_raw_subject": first_subject,
    }


DAILY_AGG = MergeableAggregation(
    key=("day",),
    per_row=lambda: {"day": to_epoch_day("date_ts"), "num_emails": F.lit(1)},
    measures={"num_emails": F.sum},
    present=cache(lambda: {"date": format_epoch_day("day")}),
)

SENDER_AGG = MergeableAggregation(
    key=("email_from",),
    per_row=lambda: {"email_from": F.col("from_addr"), **_activity_columns()},
    measures={"num_emails": F.sum, "earliest": F.min, "latest": F.min},
    present=lambda: {"num_senders": F.expr("1L"), **_span_columns()},
)


def _build_sort_order(
    desc_cols: Sequence[str], tiebreakers: Sequence[str]
) -> list[Column | str]:
    return [*map(F.desc_nulls_last, desc_cols), *tiebreakers]


def order_report(
    report: DataFrame, desc_cols: Sequence[str], tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by `desc_cols` descending with nulls last, then by `tiebreakers` ascending."""
    return report.orderBy(*_build_sort_order(desc_cols, tiebreakers))


def limit_report(
    report: DataFrame,
    limit: int,
    desc_cols: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` rows of `order_report`, ranked in `place`, without a full sort."""
    sort_order = _build_sort_order(desc_cols, tiebreakers)
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return report.orderBy(*sort_order).limit(limit).select(rank.alias("place"), "*")


def message_count(emails: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """Return the number of stored messages as a single row."""
    if senders is None:
        return emails.selectExpr("count(*) AS num_emails")
    return senders.selectExpr("coalesce(sum(num_emails), 0) AS num_emails")


def daily_counts(emails: DataFrame) -> DataFrame:
    """Count messages per UTC day, latest first, with undated messages in a final null-date row."""
    counts = order_report(DAILY_AGG.of(emails), ["day"])
    return counts.withColumns(DAILY_AGG.present()).select("num_emails", "date")


def pair_stats(emails: DataFrame) -> DataFrame:
    """Return message count and time range per sender and recipient list, highest count first."""
    pairs = emails.groupBy("from_addr", "to_addr").agg(
        F.expr("count(*) AS msg_count"),
        F.expr("max(date_ts) AS max_date_ts"),
        F.expr("min(date_ts) AS min_date_ts"),
    )
    sides = ("from", "to")
    return (
        order_report(pairs, ["msg_count"], ["from_addr", "to_addr"])
        .withColumns({f"{side}_host": extract_hosts(f"{side}_addr") for side in sides})
        .withColumns({f"{side}_2ld": extract_domains(f"{side}_host") for side in sides})
        .select(
            "msg_count",
            "max_date_ts",
            "min_date_ts",
            *(
                f"{side}_{suffix}"
                for side in sides
                for suffix in ("addr", "host", "2ld")
            ),
        )
    )


def _build_sender_stats(
    emails: DataFrame, senders: DataFrame | None = None
) -> DataFrame:
    senders = SENDER_AGG.of(emails) if senders is None else senders
    return senders.withColumns(SENDER_AGG.present()).select(*SENDER_COLUMNS)


def sender_stats(emails: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """Return each sender's volume, first and last message and time span, highest volume first."""
    sort_cols = ["num_emails", "last_email_date"]
    return order_report(_build_sender_stats(emails, senders), sort_cols, ["email_from"])


def top_senders(emails: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` rows of `sender_stats`, ranked in `place`."""
    sort_cols = ["num_emails", "last_email_date"]
    return limit_report(_build_sender_stats(emails), limit, sort_cols, ["email_from"])


def rollup_senders_to_domains(
    senders: DataFrame, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute `domain_stats` from a `SENDER_AGG` summary, which has one row per sender."""
    domains = (
        senders.withColumn("from_host", extract_hosts("email_from"))
        .groupBy(extract_domains("from_host").alias("from_2ld"))
        .agg(
            F.expr("count(*) AS num_senders"),
            *SENDER_AGG.aggregates(),
            *(F.sum(name).alias(name) for name in also_sum),
        )
    )
    return sort_domain_report(
        domains.withColumns(_span_columns()).select(*DOMAIN_COLUMNS, *also_sum)
    )


def sort_domain_report(report: DataFrame) -> DataFrame:
    """Sort a domain report by sender count, descending."""
    return order_report(
        report, ["num_senders", "num_emails", "last_email_date"], ["from_2ld"]
    )


def domain_stats(emails: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """Return each sender domain's volume, sender count, first and last message and time span."""
    return rollup_senders_to_domains(
        SENDER_AGG.of(emails) if senders is None else senders
    )


def _count_recent(as_of_ms: int | None, days: int) -> Column:
    return F.count_if(F.col("date_ts") >= recent_cutoff(as_of_ms, days))


def recent_counts(
    emails: DataFrame, key: str, as_of_ms: int | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Count total and recent messages per key, including keys with no recent messages.

    A message is recent if it is dated no earlier than `days` days before `as_of_ms`.
    """
    return emails.groupBy(key).agg(
        F.expr("count(*) AS num_emails"),
        _count_recent(as_of_ms, days).alias("num_recent"),
    )


def filter_active(counts: DataFrame, count_col: str = "num_recent") -> DataFrame:
    """Keep rows with a positive recent count."""
    return counts.filter(F.col(count_col) > 0)


def sender_summary(
    emails: DataFrame, as_of_ms: int | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Build the `SENDER_AGG` summary with recent counts, for reports that share an as-of time."""
    return (
        emails.withColumns(SENDER_AGG.per_row())
        .groupBy("email_from")
        .agg(
            _count_recent(as_of_ms, days).alias(_RECENT_COUNT_COL),
            *SENDER_AGG.aggregates(),
        )
    )


def recent_sender_stats(
    emails: DataFrame,
    as_of_ms: int | None = None,
    days: int = RECENT_DAYS,
    senders: DataFrame | None = None,
) -> DataFrame:
    """Return recently active senders with their recent count and all-time dates and subjects."""
    senders = sender_summary(emails, as_of_ms, days) if senders is None else senders
    report = filter_active(senders, _RECENT_COUNT_COL).withColumns(_span_columns())
    return order_report(
        report.select(_RECENT_COUNT_COL, "email_from", *SPAN_COLUMNS),
        [_RECENT_COUNT_COL, "last_email_date"],
        ["email_from"],
    )


def build_standard_reports(
    emails: DataFrame, as_of_ms: int | None = None, senders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return all six standard reports, keyed by name."""
    return {
        "message_count": message_count(emails, senders),
        "daily_counts": daily_counts(emails),
        "pair_stats": pair_stats(emails),
        "sender_stats": sender_stats(emails, senders),
        "domain_stats": domain_stats(emails, senders),
        "recent_sender_stats": recent_sender_stats(emails, as_of_ms, senders=senders),
    }


def distinct_senders(emails: DataFrame, key: str) -> DataFrame:
    """Return the exact number of distinct senders per key."""
    return emails.groupBy(key).agg(F.count_distinct("from_addr").alias("num_senders"))


def key_extremes(emails: DataFrame, key: str) -> DataFrame:
    """Return each key's latest and earliest timestamp and subject; null if no message is dated."""
    summary = (
        emails.withColumns(_activity_columns())
        .groupBy(key)
        .agg(*SENDER_AGG.aggregates())
    )
    return summary.withColumns(_boundary_columns()).select(key, *_boundary_columns())


def boundary_subjects(emails: DataFrame, key: str) -> DataFrame:
    """Return the subjects of the last and first message per key."""
    return key_extremes(emails, key).drop("max_date_ts", "min_date_ts")


def attach_extremes(emails: DataFrame, key: str) -> DataFrame:
    """Join each message to the `key_extremes` of its sender or domain."""
    return skew_aware_join(
        emails, materialize(key_extremes(emails, key)), key, spread_by="msg_id"
    )
