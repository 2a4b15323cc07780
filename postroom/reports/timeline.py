"""Time series reports by UTC day, hour or month. Messages without a timestamp are excluded.

Messages are aggregated by day or month before any window function is applied, so a window
partition has at most one row per calendar day, regardless of sender or archive volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.labels import has_label, is_received
from postroom.functions.times import (
    RECENT_DAYS,
    format_epoch_day,
    hour_of_week,
    to_month_index,
    format_month_index,
    to_epoch_day,
)
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.scratch import materialize
from postroom.scale.skew import get_shuffle_partitions
from postroom.scale.windows import with_running_aggregates


def _with_day_index(emails: DataFrame) -> DataFrame:
    """Drop messages without a timestamp and add the epoch day as `day`."""
    return emails.filter("date_ts IS NOT NULL").withColumn(
        "day", to_epoch_day("date_ts")
    )


def _with_month_index(emails: DataFrame) -> DataFrame:
    """Drop messages without a timestamp and add the `day` and `month` indexes."""
    return _with_day_index(emails).withColumn("month", to_month_index("day"))


def daily_volume_trend(emails: DataFrame) -> DataFrame:
    """Return gap-filled daily message counts with a 7-day moving average and a running total.

    A single outlier timestamp can make the date range very long, so the calendar is generated and
    aggregated across many tasks.
    """
    spark = emails.sparkSession
    counts = materialize(_with_day_index(emails).groupBy("day").count())
    start, end = counts.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day) + 1, 0)"
    ).first()
    calendar = spark.range(start, end, numPartitions=get_shuffle_partitions(spark))
    exploded = counts.selectExpr(
        "count", "posexplode(sequence(day, day + 6)) AS (age, day)"
    )
    series = (
        exploded.filter(F.col("day") < end)
        .selectExpr("day", "if(age = 0, count, 0) AS own", "count")
        .union(calendar.selectExpr("id", "0", "0"))
        .groupBy("day")
        .agg(F.expr("sum(own) AS num_emails"), F.expr("sum(count) / 7 AS mean_7d"))
    )
    totals = with_running_aggregates(
        series, [], ["day"], F.sum, {"running_total": F.col("num_emails")}
    )
    return totals.select(
        format_epoch_day("day").alias("date"), "num_emails", "mean_7d", "running_total"
    )


def weekday_hour_profile(emails: DataFrame) -> DataFrame:
    """Count sent and received messages for each of the 168 hours of the week. Monday is day 1."""
    counts = emails.groupBy(hour_of_week("date_ts").alias("id")).agg(
        F.count_if(has_label("SENT")).alias("num_sent"),
        F.count_if(is_received()).alias("num_received"),
    )
    hours = emails.sparkSession.range(0, 7 * 24, numPartitions=1)
    return hours.join(counts, "id", "left").selectExpr(
        "CAST(id div 24 + 1 AS INT) AS day_of_week",
        "CAST(id % 24 AS INT) AS hour_of_day",
        "coalesce(num_sent, 0) AS num_sent",
        "coalesce(num_received, 0) AS num_received",
    )


def monthly_top_domains(emails: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top sender domains by volume, with their overall prior-month rank."""
    volumes = (
        _with_month_index(emails)
        .groupBy("month", "from_2ld")
        .agg(F.expr("count(*) AS num_emails"))
    )
    order_by = [F.desc("num_emails"), "from_2ld"]
    ranked = with_running_aggregates(
        materialize(volumes), ["month"], order_by, F.sum, {"place": F.lit(1)}
    )
    previous = F.lag(F.struct("month", "place")).over(
        Window.partitionBy("from_2ld").orderBy("month")
    )
    return (
        ranked.withColumn("before", previous)
        .filter(F.col("place") <= top_n)
        .select(
            format_month_index("month").alias("mail_month"),
            "place",
            "from_2ld",
            "num_emails",
            F.expr(
                "if(before.month + 1 = month, before.place, NULL) AS previous_place"
            ),
        )
    )


def sender_cohorts(emails: DataFrame) -> DataFrame:
    """Count monthly active senders per cohort, defined by the month of a sender's first message.

    `months_later` is null if it overflows a 32-bit integer (about 179 million years).
    """
    active_months = _with_month_index(emails).select("from_addr", "month").distinct()
    return (
        filter_without_pushdown(active_months, F.expr("from_addr != ''"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("from_addr")))
        .groupBy("cohort", "month")
        .count()
        .select(
            format_month_index("cohort").alias("cohort_month"),
            F.expr("try_cast(month - cohort AS INT) AS months_later"),
            F.col("count").alias("num_active"),
            F.max("count").over(Window.partitionBy("cohort")).alias("cohort_size"),
        )
    )


def rolling_active_senders(
    emails: DataFrame, window_days: int = RECENT_DAYS
) -> DataFrame:
    """Count messages and distinct senders over the trailing `window_days` for each day with mail.

    Each (sender, day) row enters the window on that day and expires `window_days` later. It counts
    toward distinct senders until it expires or the sender's next active day replaces it. A running
    sum of these deltas gives exact distinct counts without duplicating rows for every window.
    """
    sender_window = Window.partitionBy("from_addr").orderBy("day")
    deltas = (
        _with_day_index(emails)
        .groupBy("from_addr", "day")
        .count()
        .withColumns(
            {
                "expires": F.col("day") + window_days,
                "next_day": F.lead("day").over(sender_window),
                "is_new": F.isnull(F.lag("day").over(sender_window)).cast("int"),
            }
        )
        .selectExpr(
            "stack(3,"
            " day, count, 1, is_new, true,"
            " expires, -count, 0, 0, false,"
            " least(expires, next_day), 0L, -1, 0, false"
            ") AS (day, emails, senders, new_senders, has_mail)"
        )
    )
    daily_deltas = deltas.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("emails", "senders", "new_senders")),
        F.expr("any(has_mail) AS has_mail"),
    )
    totals = {"num_emails": F.col("emails"), "num_senders": F.col("senders")}
    return (
        with_running_aggregates(materialize(daily_deltas), [], ["day"], F.sum, totals)
        .filter("has_mail")
        .select(
            format_epoch_day("day").alias("date"),
            *totals,
            F.expr("new_senders AS num_new_senders"),
        )
    )


def sender_cadence(emails: DataFrame, as_of_ms: int, min_days: int = 3) -> DataFrame:
    """Return each regular sender's median and maximum gap, and days since their last message."""
    active_days = _with_day_index(emails).select("from_addr", "day").distinct()
    previous_day = F.lag("day").over(Window.partitionBy("from_addr").orderBy("day"))
    as_of_day = to_epoch_day(F.lit(as_of_ms))
    return (
        filter_without_pushdown(active_days, F.expr("from_addr != ''"))
        .withColumn("gap", F.col("day") - previous_day)
        .groupBy("from_addr")
        .agg(
            F.expr("count(*) AS num_days"),
            F.expr(
                "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)) AS median_gap_days"
            ),
            F.expr("bigint(max(gap)) AS max_gap_days"),
            (as_of_day - F.max("day")).cast("bigint").alias("days_silent"),
        )
        .filter(F.col("num_days") >= min_days)
    )


def domain_volume_spikes(
    emails: DataFrame, min_emails: int = 5, factor: int = 5
) -> DataFrame:
    """Find days when a domain's volume is at least `factor` times its prior 28-day daily mean."""
    volumes = (
        _with_day_index(emails)
        .groupBy("from_2ld", "day")
        .agg(F.expr("count(*) AS num_emails"))
    )
    baseline_window = (
        Window.partitionBy("from_2ld").orderBy("day").rangeBetween(-28, -1)
    )
    return (
        filter_without_pushdown(volumes, F.expr("from_2ld != ''"))
        .withColumn(
            "previous_28d", F.zeroifnull(F.sum("num_emails").over(baseline_window))
        )
        .filter(F.col("num_emails") >= min_emails)
        .filter(F.col("num_emails") * 28 >= F.col("previous_28d") * factor)
        .select(
            "from_2ld",
            format_epoch_day("day").alias("date"),
            "num_emails",
            "previous_28d",
        )
    )
