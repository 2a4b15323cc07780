"""Set similarity join that finds senders with nearly identical audiences (sets of mailboxes).

Candidate pairs are generated with prefix and positional filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Each audience's mailboxes are sorted by
ascending frequency, and two similar audiences must share a mailbox in their prefixes. Frequent
mailboxes, which would produce close to a cross join, sort last and fall outside the prefix.

When senders far outnumber mailboxes, even the rarest mailbox is a hot key. Its audiences are then
paired only if they also match on a MinHash band, which misses a few pairs near the threshold. All
reported pairs are verified exactly, and identical audiences are never missed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.addresses import strip_plus_tags
from postroom.functions.text import split_distinct_items
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.joins import salted_join, skew_aware_join, with_group_aggregates
from postroom.scale.scratch import materialize
from postroom.scale.windows import with_running_aggregates

# Target number of rows per key and task on the salted side of a many-to-many join.
ROWS_PER_SLICE = 500
# A mailbox is a hot key if it appears in the indexing prefix of more audiences than this.
CROWD = 24
# Hashes per MinHash band, and the probability that a pair at the threshold matches on no band.
HASHES_PER_BAND = 4
FALSE_NEGATIVE_RATE = 0.02


def _group_senders_by_audience(reached: DataFrame, min_mailboxes: int) -> DataFrame:
    """Return each sender with its audience's size, sender count and ID (the minimum sender)."""
    # Two independent 64-bit hashes make the risk of a fingerprint collision negligible.
    fingerprint = (
        "concat_ws(' ', bit_xor(xxhash64(1, mailbox)), bit_xor(xxhash64(2, mailbox)))"
    )
    senders = (
        reached.groupBy("sender")
        .agg(F.expr("count(*) AS size"), F.expr(f"{fingerprint} AS fingerprint"))
        .filter(F.col("size") >= min_mailboxes)
    )
    audience_aggs = F.expr("min(sender) AS audience"), F.expr("count(*) AS senders")
    return materialize(
        with_group_aggregates(
            materialize(senders), "fingerprint", *audience_aggs, spread_by="sender"
        )
    )


def _build_prefixes(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each audience's prefix: the mailboxes that could be its first overlap with a match.

    `rest` counts the audience's mailboxes from the current position onward. For the smaller
    audience of a pair, the overlap must fall within the shorter indexing prefix. `leading` flags
    those rows and `leaders` counts them per mailbox.
    """
    frequency = F.expr("count(*) AS reach")
    with_frequency = with_group_aggregates(
        members, "mailbox", frequency, spread_by="audience"
    )
    prefixes = materialize(
        with_running_aggregates(
            with_frequency,
            ["audience"],
            ["reach", "mailbox"],
            F.sum,
            {"rank": F.lit(1)},
        )
        .withColumn("rest", F.expr("size - rank + 1"))
        .filter(f"reach > 1 AND rest * 100 >= size * {threshold_pct}")
        .withColumn(
            "leading",
            F.expr(f"rest * {100 + threshold_pct} >= size * {2 * threshold_pct}"),
        )
    )
    leading_count = F.count_if("leading").alias("leaders")
    return with_group_aggregates(
        prefixes, "mailbox", leading_count, spread_by="audience"
    ).filter("leaders > 0")


def _compute_minhash_bands(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute a MinHash `signature` for each audience and band."""
    band_match_prob = min(
        (threshold_pct / 100) ** HASHES_PER_BAND, 1 - FALSE_NEGATIVE_RATE
    )
    num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - band_match_prob))
    min_hashes = (
        F.min(F.xxhash64("mailbox", "band", F.lit(i))) for i in range(HASHES_PER_BAND)
    )
    banded = members.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    return banded.groupBy("audience", "band").agg(
        F.xxhash64(*min_hashes).alias("signature")
    )


def _assign_blocking_keys(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return prefix rows with blocking key `venue`: a hash of the mailbox and, if hot, a band."""
    prefixes = materialize(_build_prefixes(members, threshold_pct))
    cold_prefixes = prefixes.filter(F.col("leaders") <= CROWD).withColumn(
        "venue", F.xxhash64("mailbox")
    )
    hot_prefixes = prefixes.filter(F.col("leaders") > CROWD).drop("leaders")
    if hot_prefixes.isEmpty():
        return cold_prefixes
    audiences = hot_prefixes.select("audience").distinct()
    hot_members = skew_aware_join(
        members, audiences, "audience", "left_semi", spread_by="mailbox"
    )
    bands = materialize(_compute_minhash_bands(hot_members, threshold_pct))
    banded = skew_aware_join(hot_prefixes, bands, "audience", spread_by="mailbox")
    blocking_key = F.xxhash64("mailbox", "signature").alias("venue")
    keyed = materialize(banded.select(*hot_prefixes.columns, blocking_key))
    leading_count = F.count_if("leading").alias("leaders")
    return cold_prefixes.unionByName(
        with_group_aggregates(keyed, "venue", leading_count, spread_by="audience")
    )


def _generate_candidate_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the audience pairs that pass the prefix and positional filters, smaller one first."""

    def select_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "venue", "leaders", f"struct(size, audience, rest) AS {alias}"
        )

    prefixes = _assign_blocking_keys(members, threshold_pct).filter("leaders > 0")
    pairs = salted_join(
        select_join_side(prefixes.filter(F.col("leading")), "small"),
        select_join_side(prefixes, "large"),
        "venue",
        "inner",
        spread_by="small",
        slices=F.ceil(F.col("leaders") / ROWS_PER_SLICE),
    )
    positional_filter = f"least(small.rest, large.rest) * {100 + threshold_pct} >= sizes * {threshold_pct}"
    return (
        pairs.withColumn("sizes", F.expr("small.size + large.size"))
        .filter(f"small < large AND {positional_filter}")
        .selectExpr("small.audience AS audience", "large.audience AS other", "sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold_pct: int
) -> DataFrame:
    """Count each candidate pair's shared mailboxes and keep the pairs that meet the threshold."""
    probes = skew_aware_join(
        members, materialize(candidates), "audience", spread_by="mailbox"
    )
    return (
        probes.join(
            members.selectExpr("audience AS other", "mailbox"), ["other", "mailbox"]
        )
        .groupBy("audience", "other", "sizes")
        .agg(F.expr("count(*) AS num_shared"))
        .filter(f"num_shared * {100 + threshold_pct} >= sizes * {threshold_pct}")
        .selectExpr(
            "audience",
            "other",
            "num_shared",
            "num_shared / (sizes - num_shared) AS similarity",
        )
    )


def _expand_to_sender_pairs(matches: DataFrame, senders: DataFrame) -> DataFrame:
    """Expand audience matches to sender pairs, including senders with identical audiences."""
    audiences = senders.filter("sender = audience")
    self_matches = audiences.filter("senders > 1").selectExpr(
        "audience", "audience", "size", "1D"
    )
    sender_counts = audiences.selectExpr("audience AS other", "senders")
    matches = materialize(matches.union(self_matches).join(sender_counts, "other"))
    audience_senders = senders.select("audience", "sender")
    return (
        salted_join(
            senders.selectExpr("audience AS other", "senders", "sender AS partner"),
            skew_aware_join(audience_senders, matches, "audience", spread_by="sender"),
            "other",
            "inner",
            spread_by="partner",
            slices=F.ceil(F.col("senders") / ROWS_PER_SLICE),
        )
        .filter("audience != other OR sender < partner")
        .selectExpr(
            "least(sender, partner) AS sender_a",
            "greatest(sender, partner) AS sender_b",
            "num_shared",
            "similarity",
        )
    )


def find_similar_senders(
    emails: DataFrame, threshold_pct: int = 50, min_mailboxes: int = 5
) -> DataFrame:
    """Find sender pairs whose audiences have a Jaccard similarity of at least `threshold_pct`%.

    Identical audiences are deduplicated, so each is compared once regardless of its sender count.
    """
    mailbox = F.explode(split_distinct_items(strip_plus_tags("delivered_to"))).alias(
        "mailbox"
    )
    with_sender = filter_without_pushdown(emails, F.expr("from_addr != ''"))
    reached = materialize(
        with_sender.select(F.col("from_addr").alias("sender"), mailbox).distinct()
    )
    senders = _group_senders_by_audience(reached, min_mailboxes)
    audiences = senders.filter("sender = audience").select("audience", "size")
    members = materialize(
        skew_aware_join(
            reached.toDF("audience", "mailbox"),
            audiences,
            "audience",
            spread_by="mailbox",
        )
    )
    return _expand_to_sender_pairs(
        _verify_candidate_pairs(
            _generate_candidate_pairs(members, threshold_pct), members, threshold_pct
        ),
        senders,
    )
