"""Email header reports, based on the latest fetch of each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.headers import get_header_ignore_case
from postroom.functions.text import ascii_lower, to_long
from postroom.functions.times import header_time
from postroom.operators.messages import latest_fetches
from postroom.schemas import STORED_HEADERS


def header_census(fetches: DataFrame) -> DataFrame:
    """Count messages, repeats, case variants and ingestion misses per header name.

    Ingestion matches its seven headers case-sensitively; `num_missed` counts the messages in which
    such a header appears only with different casing.
    """
    ingested_headers = list(STORED_HEADERS.values())
    messages = latest_fetches(
        fetches.select("msg_id", "fetch_id", "payload.headers.name")
    )
    # Mail software writes the same headers in the same order, so there are few distinct layouts.
    layouts = messages.groupBy("name").agg(
        F.expr("min(msg_id) AS layout"), F.expr("count(*) AS messages")
    )
    case_variants = (
        layouts.withColumn("spelling", F.explode("name"))
        .filter("spelling IS NOT NULL")
        .groupBy("layout", "messages", ascii_lower("spelling").alias("header_name"))
        .agg(F.expr("count(*) AS times"), F.expr("collect_set(spelling) AS spellings"))
        .selectExpr("*", "posexplode(spellings) AS (pos, spelling)")
        .withColumn("messages", F.expr("if(pos = 0, messages, 0)"))
    )
    is_ingested_header = F.col("header_name").isin(
        [name.lower() for name in ingested_headers]
    )
    is_missed = is_ingested_header & ~F.arrays_overlap(
        "spellings", F.lit(ingested_headers)
    )
    return case_variants.groupBy("header_name").agg(
        F.expr("sum(messages) AS num_messages"),
        F.expr("sum(if(times > 1, messages, 0)) AS num_repeated"),
        F.expr("count(DISTINCT spelling) AS num_spellings"),
        F.sum(F.when(is_missed, F.col("messages")).otherwise(0)).alias("num_missed"),
    )


def delivery_delay(fetches: DataFrame) -> DataFrame:
    """Compare each Date header with the mail service timestamp to detect delays and clock skew."""
    timestamps = fetches.select(
        "msg_id",
        "fetch_id",
        header_time(get_header_ignore_case("Date")).alias("header_ts"),
        to_long("internal_date").alias("date_ts"),
    )
    delay = F.try_subtract("date_ts", "header_ts")
    return latest_fetches(timestamps).drop("fetch_id").withColumn("delay_ms", delay)
