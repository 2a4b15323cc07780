"""Point-in-time filtering of captured pages against a URL blocklist, as of each page's fetch time.

The blocklist is a change log of *entries* with a `pattern`, an `action` and an `effective_at` time.
A pattern is a domain with an optional path, and also matches subdomains and subpaths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.documents import join_lookup
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize, materialize_with_metrics
from postroom.scale.windows import with_running_aggregates

# In ascending priority, to resolve entries with the same pattern and effective time.
ACTIONS = ("delist", "allow", "block")

# Matches the scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/\\?#:]++)(?::[0-9]*+)?([/\\][^?#]*+)?(?:[?#]|\s*+\z)"
)


def _extract_host_labels(url_col: str) -> Column:
    """Split a URL's lowercased host into dot-separated labels. An IP address is a single label."""
    host = F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1))
    is_ip_address = host.rlike(r"\A(?:\[|[0-9]++(?:\.[0-9]++){3}\z)")
    return F.when(is_ip_address, F.array(host)).otherwise(
        F.array_remove(F.split(host, r"\."), "")
    )


def _extract_path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), r"[/\\]"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to rows of `pattern`, `action`, `valid_from` and `valid_to`.

    A block or allow is valid from its effective time until the pattern's next entry (exclusive), or
    indefinitely if `valid_to` is null. Patterns are normalized and entries deduplicated. Entries
    without a time, a host or a known action are dropped.
    """
    actions = F.array(*map(F.lit, ACTIONS))
    parsed = entries.filter(F.size(_extract_host_labels("pattern")) > 0).select(
        _build_pattern(
            _extract_host_labels("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        F.col("effective_at").alias("valid_from"),
        F.array_position(actions, F.lower("action")).cast("int").alias("strength"),
    )
    valid = parsed.filter("strength > 0 AND valid_from IS NOT NULL").groupBy(
        "pattern", "valid_from"
    )
    changes = materialize(
        valid.agg(F.element_at(actions, F.max("strength")).alias("action"))
    )
    next_change = {"valid_to": F.col("valid_from")}
    intervals = with_running_aggregates(
        changes,
        ["pattern"],
        [F.desc("valid_from")],
        F.min,
        next_change,
        include_current=False,
    )
    rules = intervals.filter("action != 'delist'")
    return rules.select("pattern", "action", "valid_from", "valid_to")


def _expand_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every pattern that could match it, up to the blocklist's depth."""
    parsed = captures.select(
        "*",
        _extract_host_labels("url").alias("labels"),
        _extract_path_segments("url").alias("path"),
    )
    host_depths = f"explode(sequence(1, greatest(1, least(size(labels), {max_labels})))) AS host_depth"
    path_depths = (
        f"explode(sequence(0, least(size(path), {max_segments}))) AS path_depth"
    )
    pattern = _build_pattern(
        F.slice("labels", -F.col("host_depth"), "host_depth"),
        F.slice("path", 1, "path_depth"),
    )
    return (
        parsed.selectExpr("*", host_depths)
        .selectExpr("*", path_depths)
        .select("url", "time", "host_depth", "path_depth", pattern.alias("pattern"))
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the lookups that fall in an interval of their pattern, with that interval as `entry`.

    Both sides are unioned and range-sorted by pattern and time, and intervals are forward-filled
    onto later lookups. Each lookup matches at most one interval, and hot keys span many tasks.
    """
    interval_starts = intervals.select(
        "pattern",
        F.col("valid_from").alias("time"),
        F.struct("valid_from", "valid_to", "action").alias("entry"),
    )
    timeline = materialize(
        lookups.unionByName(interval_starts, allowMissingColumns=True)
    )
    sort_keys = [F.asc_nulls_last("time"), F.asc_nulls_first("url")]
    forward_filled = with_running_aggregates(
        timeline,
        ["pattern"],
        sort_keys,
        F.max,
        {"entry": F.col("entry")},
        slice_all=True,
    )
    matched = forward_filled.filter("url IS NOT NULL AND entry IS NOT NULL")
    return matched.filter("entry.valid_to IS NULL OR time < entry.valid_to")


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's `url` against the blocklist entries active at its `fetched_at` time.

    Adds `host`, the best matching entry's `pattern`, `action`, `valid_from` and `valid_to` (null if
    none matches), and `kept`. The longest domain takes precedence, then the longest path. Hosts
    match case-insensitively; paths match exactly, by whole segments.

    `kept` is true unless the URL is blocked, null, empty or has no host. Captures without a fetch
    time use the blocklist's final state. Duplicate rows are preserved and get the same result. URLs
    may be of any length. An empty blocklist blocks nothing, and empty input yields no rows.
    """
    intervals, (max_labels, max_segments) = materialize_with_metrics(
        build_validity_intervals(entries),
        F.max(F.size(_extract_host_labels("pattern"))),
        F.max(F.size(_extract_path_segments("pattern"))),
    )
    fetch_time = (
        F.col("fetched_at").cast(intervals.schema["valid_from"].dataType).alias("time")
    )
    distinct_captures = (
        captures.filter(F.isnotnull("url")).select("url", fetch_time).distinct()
    )
    candidates = _expand_candidate_patterns(distinct_captures, max_labels, max_segments)
    patterns = intervals.select("pattern").distinct()
    matches = skew_aware_join(
        candidates.withColumn("capture", F.xxhash64("url", "time")),
        patterns,
        "pattern",
        "left_semi",
        spread_by="capture",
    )
    most_specific = F.max(
        F.struct("host_depth", "path_depth", "pattern", "entry")
    ).alias("best")
    active_matches = _as_of_join(matches.drop("capture"), intervals)
    best_matches = active_matches.groupBy(F.struct("url", "time").alias("key")).agg(
        most_specific
    )
    rule_lookup = best_matches.select(
        "key",
        "best.pattern",
        "best.entry.action",
        "best.entry.valid_from",
        "best.entry.valid_to",
    )
    host = F.nullif(F.array_join(_extract_host_labels("url"), "."), F.lit(""))
    enriched = join_lookup(
        captures.withColumn("host", host), F.struct("url", fetch_time), rule_lookup
    )
    return enriched.withColumn(
        "kept", F.isnotnull("host") & ~F.col("action").eqNullSafe("block")
    )
