"""Jobs that export the message table as reports, CSV files or clustered copies for lookups."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.text import ascii_lower
from postroom.operators.enrich import enrich_addresses
from postroom.reports.core import sender_summary, build_standard_reports
from postroom.scale.scratch import cached
from postroom.scale.sizes import repartition_if_small
from postroom.schemas import ADDRESS_HEADERS, LONG, STRING, derived_columns, make_struct
from postroom.sources.csv_files import read_csv, write_csv
from postroom.sources.table import StoredTable, publish_table

# Message export columns, in output order, mapped to their CSV header names.
EXPORT_HEADERS = {
    "msg_id": "MSG_ID",
    "thread_id": "THREAD_ID",
    **{
        column: column.removesuffix("_addr")
        for header in ("from", "to", "cc", "bcc", "reply_to", "delivered_to")
        for column in derived_columns(header)
    },
    "date_ts": "DATE",
    "subject": "SUBJECT",
    "size_est": "SIZE_EST",
}
EXPORT_SCHEMA = make_struct(
    **dict.fromkeys(EXPORT_HEADERS, STRING) | {"date_ts": LONG, "size_est": LONG}
)


def publish_reports(
    emails: DataFrame, output_dir: str, as_of_ms: int | None = None
) -> dict[str, DataFrame]:
    """Publish and return the six standard reports for enriched mail, overwriting earlier ones.

    Four of the reports share one per-sender summary. All are submitted concurrently so that one
    report's small final stages overlap with another's scan.
    """
    with cached(sender_summary(emails, as_of_ms)) as senders:
        # Populate the cache first, or each concurrent report would compute the summary itself.
        senders.count()
        reports = build_standard_reports(emails, as_of_ms, senders)
        write_report = inheritable_thread_target(emails.sparkSession)(
            lambda name: publish_table(reports[name], f"{output_dir}/{name}")
        )
        with ThreadPoolExecutor(len(reports)) as pool:
            return dict(zip(reports, pool.map(write_report, reports)))


def select_export_columns(emails: DataFrame, keep_subject: bool = False) -> DataFrame:
    """Reparse addresses and select the export columns. Subjects are blank unless `keep_subject`."""
    subject = F.col("raw_subject") if keep_subject else F.lit("")
    return (
        enrich_addresses(emails)
        .withColumns({"thread_id": F.col("msg_thread_id"), "subject": subject})
        .select(*EXPORT_HEADERS)
    )


def _run_folder(output_dir: str, run_id: str | None) -> str:
    return f"{output_dir}/{run_id or time.time_ns() // 1_000_000}"


def export_reports_csv(
    emails: DataFrame,
    output_dir: str,
    run_id: str | None = None,
    as_of_ms: int | None = None,
) -> str:
    """Write the six standard reports as sorted CSV to a run subdirectory and return its path."""
    run_dir = _run_folder(output_dir, run_id)
    for name, report in build_standard_reports(emails, as_of_ms).items():
        write_csv(report, f"{run_dir}/{name}")
    return run_dir


def export_messages_csv(
    emails: DataFrame,
    output_dir: str,
    run_id: str | None = None,
    keep_subject: bool = False,
) -> str:
    """Write all messages as CSV to a new subdirectory and return its path.

    The subdirectory is named after `run_id`, defaulting to the current time in epoch milliseconds.
    """
    run_dir = _run_folder(output_dir, run_id)
    records = select_export_columns(repartition_if_small(emails), keep_subject)
    write_csv(records.toDF(*EXPORT_HEADERS.values()), run_dir)
    return run_dir


def read_exported_messages(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read one run's message export, using the column names from `select_export_columns`."""
    return read_csv(spark, run_dir, EXPORT_SCHEMA)


def _range_partition_and_sort(emails: DataFrame, key_col: str) -> DataFrame:
    # Including `msg_id` lets a hot key span several files, even when its timestamps are equal.
    sort_cols = [key_col, "date_ts", "msg_id"]
    return emails.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def cluster_emails(emails: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write two enriched copies, `by_sender` and `by_domain`, each sorted by key and timestamp.

    Each file covers a contiguous key range, so lookups by key, or by key and time, can skip files
    using Parquet statistics. Only the sender is parsed before the first shuffle, and the second
    copy is built from the first.
    """
    other_headers = [header for header in ADDRESS_HEADERS if header != "from"]
    sorted_emails = _range_partition_and_sort(
        enrich_addresses(emails, ["from"]), "from_addr"
    )
    by_sender = publish_table(
        enrich_addresses(sorted_emails, other_headers), f"{output_dir}/by_sender"
    )
    by_domain = publish_table(
        _range_partition_and_sort(by_sender, "from_2ld"), f"{output_dir}/by_domain"
    )
    return {"by_sender": by_sender, "by_domain": by_domain}


def lookup_emails(
    spark: SparkSession,
    clustered_dir: str,
    *,
    sender: str | None = None,
    domain: str | None = None,
    since_ms: int | None = None,
    until_ms: int | None = None,
) -> DataFrame:
    """Look up messages by sender or sender domain in the tables written by `cluster_emails`.

    `since_ms` is inclusive and `until_ms` is exclusive; setting either excludes undated messages.
    Predicates are pushed down to Parquet, which skips row groups based on their statistics.
    """
    if (sender is None) == (domain is None):
        raise ValueError("look up either a sender or a domain")
    table_name, key_col = (
        ("by_sender", "from_addr") if domain is None else ("by_domain", "from_2ld")
    )
    lookup_value = ascii_lower(F.lit(sender if domain is None else domain))
    matches = (
        StoredTable(spark, f"{clustered_dir}/{table_name}")
        .read()
        .filter(F.col(key_col) == lookup_value)
    )
    if since_ms is not None:
        matches = matches.filter(F.col("date_ts") >= since_ms)
    return matches if until_ms is None else matches.filter(F.col("date_ts") < until_ms)
