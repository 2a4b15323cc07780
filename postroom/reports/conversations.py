"""Reports on thread size, reply latency and unanswered threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.labels import has_label
from postroom.functions.text import split_distinct_items
from postroom.functions.times import DAY_MS, trunc_div
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.scratch import materialize
from postroom.scale.windows import (
    exact_percentiles,
    first_per_key,
    with_running_aggregates,
)


def thread_stats(emails: DataFrame) -> DataFrame:
    """Compute each thread's size, participants, time range and first subject from enriched mail."""
    threaded_emails = emails.filter("msg_thread_id IS NOT NULL")
    totals = threaded_emails.groupBy("msg_thread_id").agg(
        F.expr("count(*) AS num_emails"),
        F.count_if(has_label("UNREAD")).alias("num_unread"),
        F.expr("coalesce(sum(size_est), 0) AS total_size"),
        F.expr("max(date_ts) AS last_date_ts"),
        F.expr(
            "min(if(date_ts IS NULL, NULL, struct(date_ts, msg_id, raw_subject))) AS opening"
        ),
    )
    participant = F.explode_outer(
        split_distinct_items("from_addr", "to_addr", "cc", "bcc")
    )
    participant_counts = (
        threaded_emails.select("msg_thread_id", participant.alias("address"))
        .groupBy("msg_thread_id")
        .agg(F.expr("count(DISTINCT address) AS num_participants"))
    )
    return totals.join(participant_counts, "msg_thread_id").selectExpr(
        "msg_thread_id",
        "num_emails",
        "num_unread",
        "num_participants",
        "total_size",
        "opening.date_ts AS first_date_ts",
        "last_date_ts",
        "opening.raw_subject AS first_raw_subject",
    )


def reply_latency(emails: DataFrame) -> DataFrame:
    """Compute exact latency percentiles for each sender's replies to other senders in a thread."""
    dated_emails = emails.filter("msg_thread_id IS NOT NULL AND date_ts IS NOT NULL")
    messages = filter_without_pushdown(
        dated_emails.select("msg_thread_id", "date_ts", "msg_id", "from_addr"),
        F.expr("from_addr != ''"),
    )
    # In ascending order, the max over preceding rows is the previous message, as with lag().
    with_previous = with_running_aggregates(
        materialize(messages),
        ["msg_thread_id"],
        ["date_ts", "msg_id"],
        F.max,
        {"previous": F.struct("date_ts", "msg_id", "from_addr")},
        include_current=False,
    )
    replies = with_previous.filter("previous.from_addr != from_addr").selectExpr(
        "from_addr", "try_subtract(date_ts, previous.date_ts) AS latency"
    )
    percentiles = {"median_ms": 50, "p90_ms": 90, "max_ms": 100}
    latencies = exact_percentiles(replies, "from_addr", "latency", percentiles)
    return latencies.withColumnRenamed("count", "num_replies")


def awaiting_reply(emails: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    """Find threads whose latest non-draft message was sent by the user at least `days` days ago."""
    messages = (
        emails.filter("msg_thread_id IS NOT NULL AND date_ts IS NOT NULL")
        .filter(~has_label("DRAFT"))
        .withColumn(
            "overdue",
            has_label("SENT") & (F.col("date_ts") <= as_of_ms - days * DAY_MS),
        )
        # Null out subjects that cannot appear in the result to reduce shuffle size.
        .withColumn("raw_subject", F.expr("if(overdue, raw_subject, NULL)"))
    )
    latest_messages = first_per_key(
        messages, ["msg_thread_id"], [F.desc("date_ts"), "msg_id"]
    )
    days_waiting = trunc_div(F.try_subtract(F.lit(as_of_ms), "date_ts"), DAY_MS)
    return latest_messages.filter("overdue").select(
        "msg_thread_id", "msg_id", "raw_subject", days_waiting.alias("days_waiting")
    )
