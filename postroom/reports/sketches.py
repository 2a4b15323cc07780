"""Approximate reports over enriched emails that shuffle compact sketches instead of raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import split_distinct_items
from postroom.functions.times import to_month_index, format_month_index, to_epoch_day

# 2^14 registers give a standard error under 1% and use at most 16 kB. Small sets are exact.
HLL_LOG_REGISTERS = 14
# The quantile rank error is at most 0.1% of a group's rows.
QUANTILE_ACCURACY = 1000
# The count error for frequent senders is at most 3.5 / 10,000 of all rows.
MAX_TRACKED_SENDERS = 10_000
# Number of input partitions whose sketches are merged by one task before the final merge.
MERGE_FAN_IN = 1000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores '', which is a valid value here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LOG_REGISTERS
    )


def approx_domain_senders(emails: DataFrame) -> DataFrame:
    """Count messages and estimate distinct senders and threads per sender domain."""
    return emails.groupBy("from_2ld").agg(
        F.expr("count(*) AS num_emails"),
        F.hll_sketch_estimate(_distinct_sketch("from_addr")).alias("approx_senders"),
        F.hll_sketch_estimate(_distinct_sketch("msg_thread_id")).alias(
            "approx_threads"
        ),
    )


def monthly_correspondent_sketches(emails: DataFrame) -> DataFrame:
    """Return each month's message count and a mergeable HLL sketch of senders and recipients."""
    correspondents = split_distinct_items("from_addr", "to_addr", "cc", "bcc")
    return (
        emails.filter("date_ts IS NOT NULL")
        .withColumn("month", to_month_index(to_epoch_day("date_ts")))
        .select("month", F.posexplode_outer(correspondents).alias("pos", "address"))
        .groupBy("month")
        .agg(
            F.expr("count_if(coalesce(pos, 0) = 0) AS num_emails"),
            _distinct_sketch("address").alias("sketch"),
        )
        .withColumn("month", format_month_index("month"))
    )


def approx_correspondents(
    sketches: DataFrame, periods: Column | None = None
) -> DataFrame:
    """Estimate distinct correspondents per period using only the monthly sketches.

    `periods` is an array of the periods each `month` belongs to. It defaults to the month itself,
    its year and `all`.
    """
    if periods is None:
        periods = F.expr("array(month, left(month, length(month) - 3), 'all')")
    return (
        sketches.withColumn("span", F.explode(periods))
        .groupBy("span")
        .agg(
            F.expr("sum(num_emails) AS num_emails"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_addresses"),
        )
    )


def approx_size_quantiles(emails: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of message size per sender domain."""
    quantiles = F.percentile_approx("size_est", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        emails.filter("size_est IS NOT NULL")
        .groupBy("from_2ld")
        .agg(F.expr("count(*) AS num_emails"), quantiles.alias("sizes"))
        .selectExpr(
            "from_2ld",
            "num_emails",
            "sizes[0] AS p50_size",
            "sizes[1] AS p90_size",
            "sizes[2] AS p99_size",
        )
    )


def approx_heavy_senders(emails: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: senders that account for at least `min_share` of all messages.

    Senders up to 10% below that threshold may also be included.
    """
    relaxed_share = 0.9 * min_share
    max_tracked = max(MAX_TRACKED_SENDERS, math.ceil(50 / min_share))
    merge_group = F.floor(F.spark_partition_id() / MERGE_FAN_IN)
    partial_sketches = emails.groupBy(merge_group).agg(
        F.expr("count(*) AS emails"),
        F.expr(f"approx_top_k_accumulate(from_addr, {max_tracked}) AS sketch"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(emails) AS total_emails"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / relaxed_share)}))"
    )
    return (
        merged.selectExpr(top_k_expr, "total_emails")
        .toDF("from_addr", "approx_count", "total_emails")
        .filter(F.col("approx_count") >= F.col("total_emails") * relaxed_share)
    )
