"""Daily inbox backlog and time-to-read metrics, computed by replaying the change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.labels import has_label
from postroom.functions.times import DAY_MS, format_epoch_day, floor_div
from postroom.operators.history import (
    LABEL_ADDED,
    LABEL_REMOVED,
    MESSAGE_ADDED,
    MESSAGE_DELETED,
    build_label_intervals,
)
from postroom.scale.joins import semi_join, anti_join
from postroom.scale.scratch import materialize
from postroom.scale.windows import (
    exact_percentiles,
    first_per_key,
    with_running_aggregates,
)

_LABELS = {"inbox": "INBOX", "unread": "UNREAD"}


def _epoch_day(micros: Column) -> Column:
    return floor_div(micros, 1000 * DAY_MS).alias("day")


def _get_initial_states(stored_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed message's initial state, with its arrival day in `enters` if unstored."""
    known_states = materialize(
        semi_join(stored_states, changes.select("msg_id").distinct(), ["msg_id"])
    )
    additions = changes.filter(F.col("change_type") == MESSAGE_ADDED)
    label_flags = {
        name: F.array_contains("label_ids", label) for name, label in _LABELS.items()
    }
    first_additions = (
        first_per_key(additions, ["msg_id"], ["history_id"])
        .withColumns(label_flags)
        .fillna(False)
    )
    added_states = first_additions.select(
        *stored_states.columns, F.col("day").alias("enters")
    )
    return anti_join(added_states, known_states, ["msg_id"]).unionByName(
        known_states, allowMissingColumns=True
    )


def _compute_daily_deltas(initial_states: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each message's inbox and unread count deltas for every day on which it has changes.

    Changes are pre-aggregated so the window only processes one row per message and day.
    """
    change_type = F.col("change_type")
    label_change = F.struct("history_id", (change_type == LABEL_ADDED).alias("adds"))
    is_label_change = change_type.isin(LABEL_ADDED, LABEL_REMOVED)
    change_cols = {
        f"{name}_change": F.when(
            is_label_change & F.array_contains("label_ids", label), label_change
        )
        for name, label in _LABELS.items()
    } | {"deletion": F.when(change_type == MESSAGE_DELETED, F.col("history_id"))}
    daily_changes = changes.groupBy("msg_id", "day").agg(
        *(F.max(col).alias(name) for name, col in change_cols.items())
    )

    def change_applies_sql(change_id: str) -> str:
        return f"({change_id} IS NOT NULL AND coalesce({change_id} > history_id, true))"

    def has_label_sql(name: str) -> str:
        return f"if({change_applies_sql(f'{name}_change.history_id')}, {name}_change.adds, {name})"

    in_inbox = f"coalesce(day >= enters, true) AND NOT {change_applies_sql('deletion')} AND {has_label_sql('inbox')}"
    count_exprs = {
        "num_inbox": f"int({in_inbox})",
        "num_unread": f"int({in_inbox} AND {has_label_sql('unread')})",
    }
    initial_exprs = (
        "int(enters IS NULL AND inbox)",
        "int(enters IS NULL AND inbox AND unread)",
    )
    message_window = Window.partitionBy("msg_id").orderBy("day")
    deltas = (
        (
            F.col(name)
            - F.coalesce(F.lag(name).over(message_window), F.expr(initial_expr))
        ).alias(name)
        for name, initial_expr in zip(count_exprs, initial_exprs)
    )
    return (
        daily_changes.withColumns(
            {name: F.max(name).over(message_window) for name in change_cols}
        )
        .join(initial_states, "msg_id")
        .withColumns(
            {name: F.expr(count_expr) for name, count_expr in count_exprs.items()}
        )
        .select("day", *deltas)
    )


def _compute_daily_read_stats(changes: DataFrame) -> DataFrame:
    """Compute the daily read count and median time to read for messages that arrived unread."""
    unread_intervals = build_label_intervals(changes).filter(
        (F.col("label_id") == _LABELS["unread"])
        & (F.col("opened.change_type") == MESSAGE_ADDED)
        & (F.col("closed.change_type") == LABEL_REMOVED)
    )
    day = _epoch_day(F.col("closed.micros"))
    time_to_read = F.expr("closed.micros - opened.micros AS held")
    return exact_percentiles(
        unread_intervals.select(day, time_to_read),
        "day",
        "held",
        {"median_read_micros": 50},
    )


def inbox_backlog(emails: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return end-of-day inbox and unread counts and read stats for each UTC day with a change.

    Stored messages count from the start, and others from the day they are added. A change applies
    only if it is newer than the message's initial state. Records without a timestamp are ignored.
    """
    valid_changes = change_log.filter("changed_at IS NOT NULL AND msg_id IS NOT NULL")
    changes = valid_changes.select("*", _epoch_day(F.unix_micros("changed_at")))
    label_flags = (has_label(label).alias(name) for name, label in _LABELS.items())
    stored_states = emails.select("msg_id", "history_id", *label_flags)

    # The initial counts have a null day, so they sort first in the running totals.
    initial_counts = stored_states.selectExpr(
        "NULL", "count_if(inbox)", "count_if(inbox AND unread)"
    )
    zero_deltas = changes.selectExpr("day", "0", "0")
    deltas = (
        _compute_daily_deltas(_get_initial_states(stored_states, changes), changes)
        .union(initial_counts)
        .union(zero_deltas)
    )
    count_cols = {name: F.col(name) for name in ("num_inbox", "num_unread")}
    daily_deltas = materialize(
        deltas.groupBy("day").agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    running_totals = with_running_aggregates(
        daily_deltas, [], ["day"], F.sum, count_cols
    ).filter("day IS NOT NULL")
    return running_totals.join(
        _compute_daily_read_stats(valid_changes), "day", "left"
    ).select(
        format_epoch_day("day").alias("date"),
        *count_cols,
        F.zeroifnull("count").alias("num_read"),
        "median_read_micros",
    )
