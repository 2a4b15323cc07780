"""Filter low-quality documents with heuristic rules that short-circuit on the first violation.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of
rejections per unit cost, so expensive rules only see documents that pass the cheap ones. The sample
affects only that order: the same rules apply to the full text of every document, with no shuffle.
"""

import time
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    null_to_empty,
    shingles,
    word_count,
    words,
)
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.scratch import cached

REPEAT_WINDOW = 8
# Timings below this are indistinguishable from noise.
MIN_SECONDS = 0.005


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets of all duplicated windows. Sorting makes duplicates adjacent."""

    def get_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.filter(entries, is_duplicate)["start"]

    def to_entry(window: Column, start: Column) -> Column:
        return F.struct(window.alias("window"), start.alias("start"))

    return F.sort_array(
        let(F.sort_array(F.transform(windows, to_entry)), get_duplicate_starts)
    )


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_non_overlapping_words),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _count_repeated_words(text: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        covered_words = let(
            _find_duplicate_window_starts(windows), _count_covered_words
        )
        return F.when(_count_duplicates(windows) > 0, covered_words).otherwise(0)

    return let(shingles(words(text), REPEAT_WINDOW), count_from_windows)


# Text metrics available to rules. Characters are code points, and blank lines are ignored.
# `n_repeat_words` counts the words in duplicated windows, including the first occurrence.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: F.length(F.regexp_replace(text, WHITESPACE_PATTERN, "")),
    "n_symbols": lambda text: _count_matching_chars(text, "[#*$%&|<>]+"),
    "n_capitals": lambda text: _count_matching_chars(text, r"\p{Lu}+"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over one or more `METRICS`, or over `text` itself."""

    name: str
    inputs: tuple[str, ...]
    rejects: Callable[..., Column]


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda n_words: n_words < 20)
REPETITIVE = QualityRule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda n_repeated, n_words: 100 * n_repeated > 30 * n_words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda n_symbols, n_words: 10 * n_symbols > n_words,
    ),
    QualityRule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda n_capitals, n_chars: 2 * n_capitals > n_chars,
    ),
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines,
    ),
    QualityRule(
        "word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~n_chars.between(3 * n_words, 10 * n_words),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime and rejection rate on the sample."""

    rule: QualityRule
    seconds: float
    rejected_share: float


def _compute_metric(name: str) -> Column:
    text = null_to_empty("text")
    return text if name == "text" else METRICS[name](text).cast("long")


def _with_metrics(docs: DataFrame, names: Collection[str]) -> DataFrame:
    return docs.withColumns({name: _compute_metric(name) for name in names})


def violates_rule(rule: QualityRule, precomputed: Collection[str]) -> Column:
    """Build the rule's rejection predicate, reading `precomputed` metrics from existing columns."""
    return rule.rejects(
        *(F.col(n) if n in precomputed else _compute_metric(n) for n in rule.inputs)
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    precomputed: Collection[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` random documents, most rejections per second first.

    Metrics in `precomputed` are excluded from the timings.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_text_df = docs.select("text").sample(fraction, seed).limit(2 * sample_rows)
    with cached(_with_metrics(sampled_text_df, precomputed)) as sample_df:
        sample_size = max(sample_df.count(), 1)

        def time_predicate(predicate: Column) -> tuple[float, int]:
            start_time = time.perf_counter()
            num_rejected = sample_df.select(F.count_if(predicate)).collect()[0][0]
            return time.perf_counter() - start_time, num_rejected

        def time_best_of_two(predicate: Column) -> tuple[float, int]:
            return min(time_predicate(predicate), time_predicate(predicate))

        overhead, _ = time_best_of_two(F.isnull("text"))
        timings = [
            (rule, *time_best_of_two(violates_rule(rule, precomputed)))
            for rule in rules
        ]
    profiles = [
        RuleProfile(
            rule, max(seconds - overhead, MIN_SECONDS), num_rejected / sample_size
        )
        for rule, seconds, num_rejected in timings
    ]
    return sorted(profiles, key=lambda p: (-p.rejected_share / p.seconds, p.seconds))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first violated rule), and the metrics named in `report`.

    Metrics shared by several rules are computed once and also added. `kept` is deterministic, but
    if a row violates several rules, `rejected_by` depends on the profiled timings.

    Only `text` is read, with no length limit. Null text is treated as empty, so all its metrics are
    0. A rule that evaluates to null passes. Duplicate rows are preserved and get the same result.
    Empty input produces empty output.
    """
    usage_counts = Counter(name for rule in rules for name in rule.inputs)
    precomputed = [name for name in METRICS if name in report or usage_counts[name] > 1]
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, precomputed, sample_rows)
    ]
    # Spark's coalesce short-circuits at the first non-null argument.
    violations = (
        F.when(violates_rule(rule, precomputed), rule.name) for rule in ordered_rules
    )
    first_violation = F.coalesce(*violations, F.lit(None).cast("string"))
    evaluated_df = _with_metrics(docs, precomputed).withColumn(
        "rejected_by", first_violation
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    evaluated_df = evaluate_quality(
        docs.select("text", F.struct("*").alias("row")), rules
    )
    return filter_without_pushdown(
        evaluated_df.select("row", "kept"), F.col("kept")
    ).select("row.*")
