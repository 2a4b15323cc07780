"""Tests that SimHash clusters match those from brute-force pairwise fingerprint comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from postroom.llm import pigeonhole, queries
from postroom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.samples import make_df, rows


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance: int = 3) -> dict:
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_connected_components(fingerprints, edges)


def reference_components(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = reference_groups([bits for _, bits in fingerprints])
    min_doc_ids = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(groups[bits], doc_id)
    return sort_nulls_first(
        (doc_id, bits, min_doc_ids.get(groups[bits])) for doc_id, bits in fingerprints
    )


def make_skewed_fingerprints() -> list[int]:
    """Generate a dense cluster, chains with steps around the Hamming threshold, and biased noise."""
    rng = random.Random(0)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    fingerprints = [flip_random_bits(centre, rng.randrange(6)) for _ in range(500)]
    fingerprints += itertools.accumulate(
        rng.choices(range(1, 8), k=500), flip_random_bits, initial=0
    )
    fingerprints += [rng.getrandbits(22) << 40 for _ in range(500)]
    return [bits - 2**63 for bits in fingerprints]


@pytest.mark.parametrize(
    "max_distance, num_parts", [(3, None), (3, 2), (3, 3), (0, None), (6, 5)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, as_if_huge, max_distance, num_parts
):
    fingerprints = make_skewed_fingerprints()
    df = make_df(spark, "fingerprint long", [(bits,) for bits in fingerprints])
    edges = rows(
        pigeonhole.find_spanning_edges(
            df, max_distance, num_parts=num_parts, tile_rows=64
        )
    )
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, max_distance
    )
    assert len(edges) < 8 * len(fingerprints)


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 200)).cumsum(axis=1)
    costs[:, 0] = 0
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    allocations = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    min_costs = np.min(
        [costs[range(3), units].sum(axis=0) for units in allocations], axis=0
    )
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=(0, 1)),
        min_costs,
    )


def test_correlated_bits_are_grouped_and_not_probed(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(4000)
    ]
    df = make_df(spark, "fingerprint long", [(bits,) for bits in fingerprints])
    pigeonhole.ship_library()
    parts = pigeonhole.group_bits(pigeonhole._compute_bit_correlations(df, 4000), 4)
    assert sorted(parts[0]) == list(range(0, 64, 4))

    histograms = pigeonhole._compute_segment_histograms(df, 4000, parts, 3)
    partitioning = pigeonhole._BitPartitioning(parts, histograms, 4000, 3)
    signature_batches = partitioning.signatures(np.array(fingerprints[:1], np.uint64))
    probes = Counter(
        row["part"]
        for batch in signature_batches
        for row in batch.to_pylist()
        if row["is_probe"]
    )
    assert probes[0] == 0 and sorted(probes.values()) == [1, 1, 17]


def test_num_parts_decreases_with_corpus_size():
    assert [pigeonhole.choose_num_parts(10**power, 3) for power in (5, 8, 10)] == [
        4,
        3,
        2,
    ]


def test_edge_case_fingerprints_and_components_match_reference(spark):
    actual = rows(
        find_near_duplicates(
            with_colliding_columns(documents(spark, make_edge_case_rows()))
        )
    )
    unsigned = sort_nulls_first(
        (doc_id, bits % 2**64, component) for doc_id, bits, component, _ in actual
    )
    assert unsigned == reference_components([row[:2] for row in make_edge_case_rows()])


def test_deduplication_keeps_one_row_per_component(spark, as_if_huge):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    input_rows = [(doc_id, text) for doc_id in range(5, 60)] + [
        (None, text),
        (4, f"{text} and more"),
    ]
    input_rows += [(70, other_text)] * 3 + [
        (70, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (81, ""),
        (80, None),
    ]
    docs = with_colliding_columns(documents(spark, input_rows))
    deduplicated = drop_near_duplicates(docs)
    assert rows(deduplicated, "doc_id") == [(None,), (4,), (70,), (70,), (80,)]
    assert deduplicated.columns == docs.columns
    assert_preserves_input_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_on_sample_corpus(spark, archive, corpus):
    expected = reference_components([(doc["doc_id"], doc["text"]) for doc in corpus])
    actual = rows(
        queries.near_copies(spark, archive), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    ]
