"""Named queries that run a batch job on a snapshot in scratch storage and return its output."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.plans import (
    erasure,
    exports,
    fetching,
    incremental,
    maintenance,
    scheduled,
    sync,
)
from postroom.reports import core
from postroom.scale.scratch import new_scratch_path
from postroom.snapshot import AS_OF_MS, Snapshot
from postroom.sources.csv_files import read_csv, write_csv
from postroom.sources.datasets import get_message_table
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, LISTINGS, THREADS
from postroom.sources.table import StoredTable

# Cutoff at which the input is split to demonstrate how a job resumes.
MIDPOINT_TIMESTAMP = "2024-07-08 00:00:00 UTC"
ERASED_ADDRESSES = (
    "desk@home.example",
    "archive@home.example",
    "notify@mail.sogariko.example",
)
FIRST_QUARTER_2024 = {"since_ms": 1_704_067_200_000, "until_ms": 1_711_929_600_000}
LOOKUP_FILTERS = {
    "sender": {"sender": "desk@home.example"},
    "domain": {"domain": "home.example"},
    "domain_time": {"domain": "sogariko.example", **FIRST_QUARTER_2024},
}

# SQL expressions for the row key and message count of each stored table.
_KEY_AND_COUNT_EXPRS = {
    "emails": ("msg_id", "1L"),
    "message_count": ("''", "num_emails"),
    "daily_counts": ("date", "num_emails"),
    "pair_stats": ("from_addr, to_addr", "msg_count"),
    "sender_stats": ("email_from", "num_emails"),
    "domain_stats": ("from_2ld", "num_emails"),
    "recent_sender_stats": ("email_from", "num_emails_last_6months"),
}


def _is_before(column: str, cutoff: str) -> Column:
    return (F.col(column) < F.lit(cutoff).cast("timestamp")).eqNullSafe(True)


def sync_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the landed batches and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    sync.sync_messages(snapshot.land(BATCHES), table)
    return table.read()


def append_emails(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the rows appended by a message sync, each with its source batch id."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    return sync.read_added_messages(
        table, sync.sync_messages(snapshot.land(BATCHES), table).commit
    )


def resume_message_sync(
    spark: SparkSession, snapshot_dir: str, stopped_at: str = MIDPOINT_TIMESTAMP
) -> DataFrame:
    """Run a partial sync and two reruns, and return the attempt that stored each message."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    landing_path = new_scratch_path(spark)
    responses = snapshot.feed(BATCHES)
    before_cutoff = _is_before("landed_at", stopped_at)

    def run_attempt(attempt_no: int) -> DataFrame:
        added = sync.read_added_messages(
            table, sync.sync_messages(landing_path, table).commit
        )
        return added.selectExpr(
            "msg_id", f"{attempt_no} AS attempt", "batch_id", "label_ids", "date_ts"
        )

    BATCHES.land(responses.filter(before_cutoff), landing_path)
    first_attempt = run_attempt(1)
    BATCHES.land(responses.filter(~before_cutoff), landing_path)
    return reduce(DataFrame.union, [first_attempt, run_attempt(2), run_attempt(3)])


def sync_threads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the landed threads and return the v1 message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table(version=1)
    sync.sync_threads(snapshot.land(THREADS), table)
    return table.read()


def sync_inbox_threads(
    spark: SparkSession,
    snapshot_dir: str,
    label: str = "INBOX",
    condition: Column | str = "size_estimate >= 5000",
) -> DataFrame:
    """Build an inbox table from landed threads with a message matching the label and condition."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    table = get_message_table(spark, new_scratch_path(spark), scope="inbox", version=1)
    sync.sync_threads(
        Snapshot(spark, snapshot_dir).land(THREADS), table, label, condition
    )
    return table.read()


def enrich_addresses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the message table with its address, host and domain columns populated."""
    table = Snapshot(spark, snapshot_dir).trial_table()
    maintenance.enrich_table(table)
    return table.read()


def sync_and_enrich(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the scheduled message sync and enrichment, and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    root = new_scratch_path(spark)
    table = snapshot.trial_table(root=root)
    scheduled.sync_and_enrich(spark, snapshot.land(BATCHES), root)
    return table.read()


def sync_enrich_report(
    spark: SparkSession, snapshot_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Sync threads, enrich the table, publish all six reports and return the domain report."""
    snapshot = Snapshot(spark, snapshot_dir)
    root = new_scratch_path(spark)
    snapshot.trial_table(version=1, root=root)
    landing_path = snapshot.land(THREADS)
    output_path = new_scratch_path(spark)
    reports = scheduled.sync_enrich_report(
        spark, landing_path, root, output_path, as_of_ms
    )
    return core.sort_domain_report(reports["domain_stats"])


def upsert_emails(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert refetched messages and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    maintenance.upsert_emails(table, snapshot.feed(FETCHES))
    return table.read()


def update_addresses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Overwrite the derived columns of refetched messages and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    maintenance.update_addresses(table, snapshot.feed(FETCHES))
    return table.read()


def apply_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge label changes and deletions from the change log and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    maintenance.apply_history(table, snapshot.feed(HISTORY))
    return table.read()


def merge_datasets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge the message sync and thread sync tables into one enriched table."""
    snapshot = Snapshot(spark, snapshot_dir)
    v2_table = snapshot.trial_table(version=2)
    v1_table = snapshot.trial_table(version=1)
    return maintenance.merge_datasets(v2_table, v1_table, new_scratch_path(spark))


def cluster_emails(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write copies clustered by domain and by sender, and return the one clustered by domain."""
    clustered = exports.cluster_emails(
        Snapshot(spark, snapshot_dir).emails(), new_scratch_path(spark)
    )
    return clustered["by_domain"]


def export_projection(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Select the CSV export columns for all messages, including the subject."""
    return exports.select_export_columns(
        Snapshot(spark, snapshot_dir).emails(), keep_subject=True
    )


def export_messages_csv(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export all messages with their parsed addresses to CSV and read them back."""
    exported = exports.export_messages_csv(
        Snapshot(spark, snapshot_dir).emails(), new_scratch_path(spark)
    )
    return exports.read_exported_messages(spark, exported)


def export_report_csv(
    spark: SparkSession, snapshot_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the sender report as sorted CSV and read it back."""
    report = core.sender_stats(Snapshot(spark, snapshot_dir).enriched("from"))
    path = new_scratch_path(spark)
    write_csv(report, path, single_file)
    return read_csv(spark, path, report.schema)


def incremental_domain_stats(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a message sync, then incrementally refresh the domain report from saved state."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    state_path = new_scratch_path(spark)
    incremental.refresh_aggregate_state(
        core.SENDER_AGG, StoredTable(spark, state_path, core.SENDER_AGG.key), table
    )
    sync.sync_messages(snapshot.land(BATCHES), table)
    return incremental.refresh_domain_stats(table, state_path, new_scratch_path(spark))


def restate_daily_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the days in the stored daily report that change after a message sync."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    report_path = new_scratch_path(spark)
    incremental.restate_daily_counts(table, report_path)
    sync.sync_messages(snapshot.land(BATCHES), table)
    return incremental.restate_daily_counts(table, report_path)


def mirror_mailbox(
    spark: SparkSession, snapshot_dir: str, first_cycle_at: str = MIDPOINT_TIMESTAMP
) -> DataFrame:
    """Run two mirror cycles, replay the old batches and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    root = new_scratch_path(spark)
    landing_path = new_scratch_path(spark)
    table = snapshot.trial_table(root=root)
    feeds = (BATCHES, "landed_at", "batches"), (HISTORY, "changed_at", "history")
    for is_first_cycle in (True, False):
        for feed, timestamp_col, subdir in feeds:
            cycle_records = snapshot.feed(feed).filter(
                _is_before(timestamp_col, first_cycle_at) == is_first_cycle
            )
            feed.land(cycle_records, f"{landing_path}/{subdir}", compress=True)
        scheduled.run_mirror_cycle(spark, landing_path, root)
    scheduled.sync_and_enrich(spark, snapshot.land(BATCHES, compress=True), root)
    return table.read()


def live_fetch_plan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the fetch plans for the landed listings before and after ingesting the responses."""
    snapshot = Snapshot(spark, snapshot_dir)
    root = new_scratch_path(spark)
    v2_table, v1_table = (snapshot.trial_table(version, root) for version in (2, 1))
    listings_path = snapshot.land(LISTINGS)

    def build_plan(plan_no: int) -> DataFrame:
        plan = fetching.plan_fetch(spark, listings_path, root, new_scratch_path(spark))
        return plan.rows.select(F.lit(plan_no).alias("plan_no"), "*")

    first_plan = build_plan(1)
    sync.sync_messages(snapshot.land(BATCHES), v2_table)
    sync.sync_threads(snapshot.land(THREADS), v1_table)
    return first_plan.union(build_plan(2))


def compact_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sync, upsert and apply the change log, then compact and return the message table."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = snapshot.trial_table()
    sync.sync_messages(snapshot.land(BATCHES), table)
    maintenance.upsert_emails(table, snapshot.feed(FETCHES))
    maintenance.apply_history(table, snapshot.feed(HISTORY))
    maintenance.compact_table(table)
    return table.read()


def erase_correspondent(
    spark: SparkSession,
    snapshot_dir: str,
    addresses: Sequence[str] = ERASED_ADDRESSES,
    as_of_ms: int = AS_OF_MS,
) -> DataFrame:
    """List every row of the table and its six reports after an erasure and a batch replay."""
    snapshot = Snapshot(spark, snapshot_dir)
    root = new_scratch_path(spark)
    output_path = new_scratch_path(spark)
    table = snapshot.trial_table(root=root)
    scheduled.sync_and_enrich(spark, snapshot.land(BATCHES), root)
    reports = exports.publish_reports(table.read(), output_path, as_of_ms)
    erasure.erase_correspondents(table, addresses, output_path, as_of_ms)
    scheduled.sync_and_enrich(spark, snapshot.land(BATCHES), root)

    def read_audit_rows(name: str, stored_table: StoredTable) -> DataFrame:
        df, (key_expr, count_expr) = stored_table.read(), _KEY_AND_COUNT_EXPRS[name]
        subject_exprs = (
            column if column in df.columns else f"CAST(NULL AS STRING) AS {column}"
            for column in ("last_raw_subject", "first_raw_subject")
        )
        id_exprs = f"'{name}' AS stored_in", f"concat_ws(' ', {key_expr}) AS row_key"
        return df.selectExpr(*id_exprs, f"{count_expr} AS num_emails", *subject_exprs)

    report_dfs = (
        read_audit_rows(name, StoredTable(spark, f"{output_path}/{name}"))
        for name in reports
    )
    return reduce(DataFrame.union, report_dfs, read_audit_rows("emails", table))


def lookup_emails(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Look up messages in the clustered copies by sender, by domain, and by domain and quarter."""
    clustered_path = new_scratch_path(spark)
    exports.cluster_emails(Snapshot(spark, snapshot_dir).emails(), clustered_path)
    results = (
        exports.lookup_emails(spark, clustered_path, **filters).select(
            F.lit(name).alias("lookup"), "*"
        )
        for name, filters in LOOKUP_FILTERS.items()
    )
    return reduce(DataFrame.union, results)
