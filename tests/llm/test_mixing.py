"""Tests that source mixing is deterministic and meets its targets in every schedule prefix."""

from collections import Counter

import pytest

from postroom.llm import queries
from postroom.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    uses_python_udf,
    with_colliding_columns,
    split_words,
)
from tests.samples import make_df, collect_ordered_rows, rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, sizes.total()
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(report: list, docs: list[tuple]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), count in Counter(docs).items():
        sizes[source] += count * len(split_words(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], count * len(split_words(text))
        )
    targets = reference_targets(sizes)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes.total() <= sizes.total()
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in sizes
    )


def test_every_prefix_matches_target_proportions(spark, as_if_huge):
    sources = ["big"] * 170 + ["middling"] * 25 + ["tiny"] * 5
    docs = documents(
        spark, [(doc_id, "a b", source) for doc_id, source in enumerate(sources)]
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("big", 3.0), ("middling", 2.0), ("tiny", 5.0)]
    )
    mix = mix_sources(docs, weights, budget=280)
    schedule = collect_ordered_rows(
        mix.schedule().orderBy("start"), "source", "start", "doc_id"
    )

    targets = {"big": 75, "middling": 50, "tiny": 15}
    assert Counter(source for source, *_ in schedule) == targets
    assert [start for _, start, _ in schedule] == list(range(0, 280, 2))
    for length in range(1, 141):
        prefix_counts = Counter(source for source, *_ in schedule[:length])
        assert all(
            abs(prefix_counts[name] - length * target / 140) <= 1.5
            for name, target in targets.items()
        )
    copies = Counter(doc_id for *_, doc_id in schedule)
    epochs = {(sources[doc_id], count) for doc_id, count in copies.items()}
    assert epochs == {("big", 1), ("middling", 2), ("tiny", 3)}
    assert Counter(doc_id for doc_id, in rows(mix.select(docs), "doc_id")) == copies

    rerun = mix_sources(docs.coalesce(1), weights, budget=280)
    assert rows(rerun.schedule()) == rows(mix.schedule())
    assert rows(mix_sources(docs, weights, budget=280, seed=1).schedule()) != rows(
        mix.schedule()
    )


def test_sources_without_valid_weight_are_not_sampled(spark):
    docs = documents(
        spark,
        [(doc_id, "a b", source) for doc_id, source in enumerate([*"abcde", None])],
    )
    weight_rows = [
        ("a", 0.0),
        ("b", None),
        ("c", float("nan")),
        ("d", -1.0),
        (None, 1.0),
        (None, 2.0),
    ]
    report = mix_sources(
        docs, make_df(spark, WEIGHTS_SCHEMA, [*weight_rows, ("absent", 9.0)])
    ).report()
    assert rows(report, "target", "taken") == [(0, 0)] * 5 + [(6, 6)]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["B", "a", "é", "￿", "🙂", None]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", name) for name in names * 2]), (5, 2, 1)
    )
    assert dict(rows(weights)) == dict(zip(names, [5, 2, 1] * 2))


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    input_rows = [*make_edge_case_rows(), (900, "", "wordless")]
    docs = with_colliding_columns(documents(spark, input_rows))
    mix = queries.build_default_mix(docs)
    report = mix.report().collect()
    assert len(report) == len(set(input_rows))
    assert_meets_targets(report, input_rows)
    assert all(row.copies == 0 for row in report if row.size == 0)
    selected = mix.select(docs)
    assert selected.columns == docs.columns
    assert sum(len(split_words(t)) for t, in rows(selected, "text")) == sum(
        r.taken for r in report
    )
    assert_preserves_input_columns(selected)


@pytest.mark.parametrize("given", [[], [(1, None, "a")]])
def test_samples_nothing_when_corpus_has_no_words(spark, given):
    report = queries.build_default_mix(documents(spark, given)).report()
    assert rows(report, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(given)


def test_query_mixes_sample_corpus_without_python_udfs(spark, archive, corpus):
    result = queries.source_mix(spark, archive)
    report = sorted(result.collect())
    assert [row[:2] for row in report] == [
        (d["doc_id"], len(split_words(d["text"]))) for d in corpus
    ]
    assert_meets_targets(
        report, [(d["doc_id"], d["text"], d["source"]) for d in corpus]
    )
    assert not uses_python_udf(result)
