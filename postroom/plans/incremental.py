"""Stored reports that are refreshed incrementally from rows appended to the message table.

Each report commit is tagged with the message table version it reflects. The tag and the aggregates
are written atomically, so a rerun or crash cannot double-count a message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.operators.enrich import enrich_addresses
from postroom.operators.summaries import MergeableAggregation
from postroom.plans.maintenance import ENRICH_TAG
from postroom.reports.core import DAILY_AGG, SENDER_AGG, rollup_senders_to_domains
from postroom.scale.scratch import materialize
from postroom.sources.table import COMPACT_TAG, StoredTable, publish_table

# Subdirectory of the reports directory that holds the domain report's state.
SENDER_STATE = "sender_state"
_LAST_COMMIT_KEY = "through"


def refresh_aggregate_state(
    aggregation: MergeableAggregation, state: StoredTable, messages: StoredTable
) -> DataFrame:
    """Refresh the stored aggregate state and return the aggregates of the appended messages.

    If there is no state yet, or stored messages were updated or deleted, the state is fully
    recomputed and the result is empty.
    """

    def aggregate_emails(emails: DataFrame) -> DataFrame:
        return aggregation.of(enrich_addresses(emails, ["from"]))

    # Pin one commit so the tag, appends and rows stay consistent under concurrent writes.
    source_commit = messages.current()
    state_commit = state.latest()
    appends = None
    tag = f"{_LAST_COMMIT_KEY}{source_commit.version}"
    emails = messages.read(source_commit)
    if state_commit and state_commit.tag.startswith(_LAST_COMMIT_KEY):
        last_version = int(state_commit.tag.removeprefix(_LAST_COMMIT_KEY))
        appends = messages.appends_between(
            last_version, source_commit, ignore=(ENRICH_TAG, COMPACT_TAG)
        )
    if appends:
        delta_agg = materialize(
            aggregate_emails(messages.read_segments(appends, emails.schema))
        )
        aggregation.fold(state, delta_agg, tag, state_commit)
        return delta_agg
    full_agg = aggregate_emails(emails)
    if appends is None:
        aggregation.store(state, full_agg, tag)
    return full_agg.limit(0)


def refresh_domain_stats(
    messages: StoredTable, state_path: str, report_path: str
) -> DataFrame:
    """Publish the domain report from per-sender state; `num_added` counts each domain's new mail.

    State is stored per sender to keep the distinct sender count exact.
    """
    state = StoredTable(messages.spark, state_path, SENDER_AGG.key)
    added_counts = refresh_aggregate_state(SENDER_AGG, state, messages).selectExpr(
        "email_from", "num_emails AS num_added"
    )
    senders = (
        state.read().join(added_counts, "email_from", "left").fillna({"num_added": 0})
    )
    return publish_table(
        rollup_senders_to_domains(senders, also_sum=["num_added"]), report_path
    )


def restate_daily_counts(messages: StoredTable, report_path: str) -> DataFrame:
    """Restate the stored daily report for new and backfilled mail; return the days that changed."""
    report = StoredTable(messages.spark, report_path, DAILY_AGG.key)
    added_counts = refresh_aggregate_state(DAILY_AGG, report, messages).toDF(
        "changed_day", "num_added"
    )
    return (
        report.read()
        .join(added_counts, F.expr("day <=> changed_day"))
        .selectExpr(
            "date",
            "num_emails - num_added AS old_count",
            "num_added",
            "num_emails AS new_count",
        )
    )
