"""Derive table updates and label history from the mail service's change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.labels import join_labels
from postroom.functions.text import split_items
from postroom.scale.joins import bloom_prefilter
from postroom.scale.scratch import materialize
from postroom.scale.windows import exact_percentiles, with_running_aggregates
from postroom.sources.table import DELETED_COL

MESSAGE_ADDED = "messageAdded"
MESSAGE_DELETED = "messageDeleted"
LABEL_ADDED = "labelAdded"
LABEL_REMOVED = "labelRemoved"


def _is_change_type(*change_types: str) -> Column:
    return F.col("change_type").isin(*change_types)


def merge_latest_changes(changes: DataFrame) -> DataFrame:
    """Merge `get_latest_changes` results from several log ranges, keeping the latest per key."""
    return changes.groupBy("msg_id", "label", "deletes").agg(
        F.max("change_id").alias("change_id"),
        F.max_by("adds", "change_id").alias("adds"),
    )


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change for each message and label.

    Deletions and changes without a label have a null `label`. Each message is reduced to about
    one row per label, regardless of how many log records it has.
    """
    changes = change_log.filter(
        _is_change_type(LABEL_ADDED, LABEL_REMOVED, MESSAGE_DELETED)
    )
    return merge_latest_changes(
        changes.filter("msg_id IS NOT NULL").select(
            "msg_id",
            F.explode_outer(F.array_remove("label_ids", "")).alias("label"),
            _is_change_type(MESSAGE_DELETED).alias("deletes"),
            F.col("history_id").alias("change_id"),
            _is_change_type(LABEL_ADDED).alias("adds"),
        )
    )


def build_merge_updates(emails: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `get_latest_changes` output and return the affected rows, ready to merge.

    Rows are updated or marked `_deleted`. A change applies if it is newer than the row's
    `history_id`, or if `history_id` is null.
    """
    changes_by_message = changes.groupBy("msg_id").agg(
        F.collect_list(F.struct("label", "deletes", "change_id", "adds")).alias(
            "changes"
        )
    )
    applicable_changes = F.expr(
        "filter(changes, c -> history_id IS NULL OR c.change_id > history_id)"
    )
    unchanged_labels = F.array_except(split_items("label_ids"), "changes.label")
    added_labels = F.expr("filter(changes, change -> change.adds).label")
    return (
        bloom_prefilter(emails, changes_by_message, ["msg_id"])
        .join(changes_by_message, "msg_id")
        .withColumn("changes", applicable_changes)
        .filter("size(changes) > 0")
        .withColumns(
            {
                "label_ids": join_labels(
                    F.sort_array(F.array_union(unchanged_labels, added_labels))
                ),
                "history_id": F.greatest(
                    "history_id", F.array_max("changes.change_id")
                ),
                DELETED_COL: F.array_max("changes.deletes"),
            }
        )
        .drop("changes")
    )


def build_label_intervals(change_log: DataFrame) -> DataFrame:
    """Return each message's label intervals, bounded by their `opened` and `closed` changes.

    An interval ends at the label's next removal or the message's next deletion, whichever comes
    first. Additions with the same end are merged into one interval that starts at the earliest.
    """
    change = F.struct(
        "history_id", F.unix_micros("changed_at").alias("micros"), "change_type"
    )

    def with_next_change(
        df: DataFrame, partition_cols: list[str], change_type: str, output_col: str
    ) -> DataFrame:
        agg_inputs = {output_col: F.when(_is_change_type(change_type), change)}
        return with_running_aggregates(
            df, partition_cols, [F.desc("history_id")], F.min, agg_inputs
        )

    deduplicated_log = materialize(change_log.filter("msg_id IS NOT NULL").distinct())
    label_changes = (
        with_next_change(deduplicated_log, ["msg_id"], MESSAGE_DELETED, "deletion")
        .withColumn("label_id", F.explode(F.array_distinct("label_ids")))
        .filter("label_id IS NOT NULL")
        .drop("label_ids")
    )
    return (
        with_next_change(
            label_changes, ["msg_id", "label_id"], LABEL_REMOVED, "removal"
        )
        .filter(_is_change_type(MESSAGE_ADDED, LABEL_ADDED))
        .groupBy("msg_id", "label_id", F.least("removal", "deletion").alias("closed"))
        .agg(F.min(change).alias("opened"))
    )


def label_intervals(change_log: DataFrame) -> DataFrame:
    """Flatten `build_label_intervals` output into start and end history ids and a duration."""
    return build_label_intervals(change_log).selectExpr(
        "msg_id",
        "label_id",
        "opened.history_id AS opened_history_id",
        "closed.history_id AS closed_history_id",
        "closed.micros - opened.micros AS held_micros",
    )


def label_dwell_times(intervals: DataFrame) -> DataFrame:
    """Compute duration percentiles for each label, such as UNREAD, from closed `label_intervals`."""
    closed_intervals = intervals.filter("held_micros >= 0")
    percentiles = {"median_micros": 50, "p90_micros": 90, "max_micros": 100}
    dwell_times = exact_percentiles(
        closed_intervals, "label_id", "held_micros", percentiles
    )
    return dwell_times.withColumnRenamed("count", "num_intervals")
