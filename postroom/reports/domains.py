"""Sender domain reports over enriched emails: traffic flows, drill-downs and fraud indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.addresses import display_name, extract_hosts, organisation
from postroom.functions.labels import has_label
from postroom.functions.text import (
    ascii_lower,
    split_distinct_items,
    is_single_item,
    subject_template,
)
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import skew_aware_join, with_group_aggregates
from postroom.scale.scratch import materialize


def domain_flows(emails: DataFrame) -> DataFrame:
    """Count messages per domain pair, with each pair's share of the sender domain's outflow."""
    flows = materialize(
        emails.withColumn("sender_domain", F.explode(split_distinct_items("from_2ld")))
        .withColumn(
            "recipient_domain",
            F.explode(split_distinct_items("to_2ld", "cc_2ld", "bcc_2ld")),
        )
        .groupBy("sender_domain", "recipient_domain")
        .agg(F.expr("count(*) AS num_emails"))
    )
    outflow = F.expr("sum(num_emails) AS outflow")
    with_totals = with_group_aggregates(
        flows, "sender_domain", outflow, spread_by="recipient_domain"
    )
    return with_totals.withColumn("sender_share", F.expr("num_emails / outflow")).drop(
        "outflow"
    )


def sender_rollup(emails: DataFrame) -> DataFrame:
    """Compute the grand total (depth 0) and subtotals per domain (1), host (2) and sender (3)."""
    levels = ["from_2ld", "from_host", "from_addr"]
    subtotals = emails.rollup(*levels).agg(
        F.expr("3 - bit_count(grouping_id()) AS own_depth"),
        F.expr("count(*) AS num_emails"),
        F.expr("count(DISTINCT msg_thread_id) AS num_threads"),
        F.expr("coalesce(sum(size_est), 0) AS total_size"),
    )
    # A second distinct count would triple the rows in the rollup above. Instead, count senders by
    # exploding each sender row to every depth.
    exploded = subtotals.selectExpr(
        "*", "explode(sequence(if(own_depth = 3, 0, own_depth), own_depth)) AS depth"
    )
    grand_total_seed = emails.sparkSession.sql("SELECT 0 AS depth")

    def build_subtotal_expr(measure: str) -> str:
        return f"sum(if(depth = own_depth, {measure}, 0)) AS {measure}"

    key_exprs = (
        f"if(depth > {i}, {level}, NULL) AS {level}" for i, level in enumerate(levels)
    )
    return (
        exploded.unionByName(grand_total_seed, allowMissingColumns=True)
        .groupBy("depth", *map(F.expr, key_exprs))
        .agg(
            F.expr(build_subtotal_expr("num_emails")),
            F.expr("count_if(own_depth = 3) AS num_senders"),
            F.expr(build_subtotal_expr("num_threads")),
            F.expr(build_subtotal_expr("total_size")),
        )
    )


def subject_templates(emails: DataFrame, min_emails: int = 2) -> DataFrame:
    """Find recurring subject templates per domain, such as notifications and campaigns."""
    # Pre-aggregate so that templates are computed once per subject rather than once per message.
    subjects = (
        emails.filter("raw_subject IS NOT NULL")
        .groupBy("from_2ld", "raw_subject")
        .count()
    )
    return (
        subjects.groupBy("from_2ld", subject_template("raw_subject").alias("template"))
        .agg(F.expr("sum(count) AS num_emails"), F.expr("count(*) AS num_subjects"))
        .filter(F.col("num_emails") >= min_emails)
    )


def reply_to_mismatch(emails: DataFrame) -> DataFrame:
    """Return each domain's count and share of single-sender mail with another Reply-To domain."""
    # Explode the sender domain with the Reply-To domains to get its total in the same pass.
    counts = materialize(
        filter_without_pushdown(emails, is_single_item("from_addr"))
        .withColumn(
            "reply_domain", F.explode(split_distinct_items("from_2ld", "reply_to_2ld"))
        )
        .groupBy("from_2ld", "reply_domain")
        .agg(
            F.expr("count(*) AS num_emails"),
            F.count_if(has_label("SPAM")).alias("num_spam"),
        )
    )
    totals = counts.filter("reply_domain = from_2ld").selectExpr(
        "from_2ld", "num_emails AS total"
    )
    mismatches = counts.filter("reply_domain != from_2ld")
    with_totals = skew_aware_join(
        mismatches, totals, "from_2ld", spread_by="reply_domain"
    )
    return with_totals.withColumn("domain_share", F.expr("num_emails / total")).drop(
        "total"
    )


def display_name_spoofing(
    emails: DataFrame, min_emails: int = 10, min_percent: int = 80
) -> DataFrame:
    """Find senders that use a display name owned by another organisation.

    An organisation owns a name if it sent at least `min_emails` and at least `min_percent` percent
    of the non-spam messages with that name. Names shared by many organisations have no owner.
    """
    name_counts = materialize(
        filter_without_pushdown(emails, is_single_item("from_addr"))
        .groupBy("from_addr", "raw_from")
        .agg(
            F.expr("count(*) AS num_emails"),
            F.count_if(has_label("SPAM")).alias("num_spam"),
        )
        .groupBy(
            "from_addr", ascii_lower(display_name("raw_from")).alias("display_name")
        )
        .agg(
            F.expr("sum(num_emails) AS num_emails"), F.expr("sum(num_spam) AS num_spam")
        )
        .withColumn("organisation", organisation(extract_hosts("from_addr")))
    ).filter("display_name != ''")
    owners = (
        name_counts.groupBy("display_name", "organisation")
        .agg(F.expr("sum(num_emails - num_spam) AS trusted"))
        .groupBy("display_name")
        .agg(
            F.expr("max(struct(trusted, organisation)) AS top"),
            F.expr("sum(trusted) AS total"),
        )
        .filter(
            f"top.trusted >= {min_emails} AND top.trusted * 100 >= total * {min_percent}"
        )
        .selectExpr("display_name", "top.organisation AS owner")
    )
    return (
        skew_aware_join(name_counts, owners, "display_name", spread_by="from_addr")
        .filter("organisation != owner")
        .select("from_addr", "display_name", "owner", "num_emails", "num_spam")
    )


def _one_edit_patterns(domains: DataFrame) -> DataFrame:
    """Explode each domain into one hashed pattern per single-wildcard substitution or insertion."""
    return (
        domains.selectExpr("*", "explode(sequence(0, length(domain))) AS kept")
        .selectExpr("*", "explode(array(0, 1)) AS replaced")
        .filter("kept + replaced <= length(domain)")
        .selectExpr(
            "xxhash64(overlay(domain, '*', kept + 1, replaced)) AS pattern",
            "domain",
            "count",
        )
    )


def lookalike_domains(emails: DataFrame, min_emails: int = 10) -> DataFrame:
    """Find sender domains at Levenshtein distance 1 from a higher-volume domain.

    Any such pair shares a wildcard pattern, which serves as the join key. A pattern matches at most
    one domain per character of the alphabet, so the number of rows per key stays small.
    """
    domains = materialize(
        emails.select(F.explode(split_distinct_items("from_2ld")).alias("domain"))
        .groupBy("domain")
        .count()
        .filter("NOT domain RLIKE '^[0-9]'")
    )
    known_domains = domains.filter(F.col("count") >= min_emails)
    max_known_length = known_domains.select(F.max(F.length("domain"))).scalar()
    candidates = domains.filter(F.length("domain") <= max_known_length + 1)
    patterns = _one_edit_patterns(candidates).toDF(
        "pattern", "lookalike", "lookalike_count"
    )
    return (
        _one_edit_patterns(known_domains)
        .toDF("pattern", "known_domain", "known_count")
        # Avoid a broadcast join: Spark's size estimate ignores the many patterns per domain.
        .hint("merge")
        .join(patterns, "pattern")
        .filter(
            "lookalike_count < known_count AND levenshtein(known_domain, lookalike, 1) = 1"
        )
        .select("known_domain", "lookalike", "known_count", "lookalike_count")
        .distinct()
    )
