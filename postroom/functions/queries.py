"""Named queries that each apply one column function to an entire snapshot table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions import addresses, labels, text, times
from postroom.snapshot import Snapshot
from postroom.sources.landing import FETCHES


def join_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each fetch's labels in the comma-separated storage format."""
    label_ids = labels.join_labels("label_ids").alias("label_ids")
    return (
        Snapshot(spark, snapshot_dir)
        .feed(FETCHES)
        .select("fetch_id", label_ids)
        .distinct()
    )


def to_long(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each fetch's timestamp and history id, cast from string to bigint."""
    long_columns = (
        text.to_long(name).alias(name) for name in ("internal_date", "history_id")
    )
    return (
        Snapshot(spark, snapshot_dir)
        .feed(FETCHES)
        .select("fetch_id", *long_columns)
        .distinct()
    )


def address_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the addresses in each message's To header."""
    return Snapshot(spark, snapshot_dir).enriched("to").select("msg_id", "to_addr")


def host_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the hosts in each message's To header."""
    return Snapshot(spark, snapshot_dir).enriched("to").select("msg_id", "to_host")


def domain_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the second-level domains in each message's To header."""
    return Snapshot(spark, snapshot_dir).enriched("to").select("msg_id", "to_2ld")


def is_ip_host(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each distinct sender host and whether it looks like an IP address."""
    emails_df = Snapshot(spark, snapshot_dir).enriched("from")
    hosts_df = emails_df.select(
        F.explode(text.split_items("from_host")).alias("host")
    ).distinct()
    return hosts_df.withColumn("is_ip_host", addresses.is_ip_host("host"))


def utc_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each message's UTC date as a string."""
    emails_df = Snapshot(spark, snapshot_dir).emails()
    return emails_df.select("msg_id", times.utc_date("date_ts").alias("date"))


def utc_datetime(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each message's UTC timestamp as a string with second precision."""
    emails_df = Snapshot(spark, snapshot_dir).emails()
    return emails_df.select("msg_id", times.utc_datetime("date_ts").alias("email_date"))


def days_span(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the days between each thread's first and last message, to two decimal places."""
    span = times.days_span(F.max("date_ts"), F.min("date_ts"))
    return (
        Snapshot(spark, snapshot_dir)
        .emails()
        .groupBy("msg_thread_id")
        .agg(span.alias("days_span"))
    )


def recent_cutoff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the recency cutoff as of each message's timestamp."""
    cutoff = times.recent_cutoff(F.col("date_ts"))
    return (
        Snapshot(spark, snapshot_dir)
        .emails()
        .select("msg_id", cutoff.alias("cutoff_ms"))
    )
