"""Classifier features derived from a message's headers, subject, size and time, never labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import subject_template
from postroom.functions.times import hour_of_week

# The address headers that must be enriched beforehand.
FEATURE_HEADERS = ("from", "to", "delivered_to", "reply_to")

_FEATURE_EXPRS = {
    "sender": "from_addr",
    "domain": "from_2ld",
    "suffix": "substring_index(from_host, '.', -1)",
    "subdomain": "if(from_host = from_2ld, '', substring_index(from_host, '.', 1))",
    "local_part": "regexp_replace(substring_index(from_addr, '@', 1), '[0-9]+|[+].*', '#')",
    "local_shape": (
        "regexp_replace(regexp_replace(substring_index(from_addr, '@', 1), '[a-z]+', 'a'),"
        " '[0-9]+', '#')"
    ),
    "replies": "CASE reply_to_2ld WHEN '' THEN 'unset' WHEN from_2ld THEN 'home' ELSE 'away' END",
    "addressed": "find_in_set(delivered_to, to_addr) > 0",
    "recipients": "int(log2(size(split(to_addr, ','))))",
    "copied": "raw_cc IS NOT NULL",
    "answer": "raw_subject RLIKE '(?i)^ *(re|fwd?):'",
    "size": "int(2 * log2(size_est))",
    "hours": "week_hour % 24 div 3",
    "weekend": "week_hour div 24 > 4",
}


def _build_feature_tokens() -> Column:
    # Prefix values with their feature index so equal values of different features don't collide.
    value_exprs = ", ".join(f"string({expr})" for expr in _FEATURE_EXPRS.values())
    return F.expr(
        f"transform(array({value_exprs}), (value, n) -> n || '=' || coalesce(value, '?'))"
    )


def with_tokens(emails: DataFrame) -> DataFrame:
    """Add `tokens`: one per message feature, including null features, and one per subject word."""
    subject = subject_template(F.expr("coalesce(raw_subject, '')"))
    words = F.regexp_extract_all(subject, F.lit(r"\p{L}++|\S"), 0)
    with_week_hour = emails.withColumn("week_hour", hour_of_week("date_ts"))
    return with_week_hour.withColumn(
        "tokens", F.concat(_build_feature_tokens(), words)
    ).drop("week_hour")
