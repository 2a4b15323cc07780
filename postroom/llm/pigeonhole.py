"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, with the thresholds summing
to d - m + 1. Two fingerprints within distance d are then within the threshold in at least one part.
Any such allocation finds every match, so each fingerprint uses the one with the lowest estimated
cost: it skips parts where its value is frequent and searches a larger radius in others. Grouping
correlated bits makes the parts differ in selectivity, which is what this allocation exploits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.llm.batches import (
    to_list_array,
    positions_within_groups,
    slice_by_size,
    ship_library,
)
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize, materialize_with_count, release
from postroom.scale.skew import get_shuffle_partitions

FINGERPRINT_BITS = 64
# Parts are split into segments of at most this many bits to bound the histogram size.
SEGMENT_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 30
# Task memory limits: rows verified per group, and probes or candidates generated per batch.
CELL_ROWS = 200_000
BATCH_ROWS = 1 << 19


def _to_unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    as_bytes = fingerprints.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _split_into_segments(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / SEGMENT_BITS))


def _get_segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _build_bitmask(bit_positions) -> int:
    return sum(1 << int(bit) for bit in bit_positions)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def choose_num_parts(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost part count, assuming uniform bits. Larger corpora get wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        num_probes = sum(
            _hamming_ball_size(width, (max_distance - part) // num_parts)
            for part in range(num_parts)
        )
        return num_parts * PROBE_COST + num_probes * (
            PROBE_COST + num_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _compute_bit_correlations(
    fingerprints_df: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Compute the absolute pairwise correlation of the bits over all fingerprints."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = _to_bit_matrix(_to_unsigned_fingerprints(batch)).astype(float)
            cooccurrences += bits.T @ bits
        matrix_rows = to_list_array(
            cooccurrences.ravel(), np.full(FINGERPRINT_BITS, FINGERPRINT_BITS)
        )
        yield pa.record_batch(
            {"bit": np.arange(FINGERPRINT_BITS), "together": matrix_rows}
        )

    partial_df = fingerprints_df.mapInArrow(
        count_cooccurrences, "bit long, together array<double>"
    )
    sums_df = partial_df.groupBy("bit").agg(
        *(F.expr(f"sum(together[{bit}])") for bit in range(FINGERPRINT_BITS))
    )
    joint_probs = np.array(sorted(sums_df.collect()))[:, 1:] / num_fingerprints
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Build parts of near-equal width by greedily adding the most correlated unassigned bit."""
    affinity = correlations * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining_parts in range(num_parts, 0, -1):
        width = len(unassigned) // remaining_parts
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(np.array(part))
    return parts


def _compute_distance_histograms(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compute the fraction of fingerprints at each distance from each value, given value frequencies."""
    histograms = np.zeros((max_distance + 1, len(frequencies)), np.float32)
    histograms[0] = frequencies
    values = np.arange(len(frequencies))
    for bit in range(len(frequencies).bit_length() - 1):
        histograms[1:] += histograms[:-1, values ^ (1 << bit)]
    return histograms


def _compute_segment_histograms(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    parts: list[np.ndarray],
    max_distance: int,
) -> dict[int, np.ndarray]:
    """Compute each segment's distance histograms over all fingerprints, keyed by its first bit."""
    segments = {
        int(segment[0]): segment
        for part in parts
        for segment in _split_into_segments(part)
    }

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _to_bit_matrix(_to_unsigned_fingerprints(batch))
            for segment_id, segment in segments.items():
                values, counts = np.unique(
                    _get_segment_values(bits, segment), return_counts=True
                )
                segment_ids = np.full_like(values, segment_id)
                yield pa.record_batch(
                    {"piece": segment_ids, "value": values, "uses": counts}
                )

    partial_df = fingerprints_df.mapInArrow(
        count_values, "piece long, value long, uses long"
    )
    totals = partial_df.groupBy("piece", "value").sum("uses").toArrow()
    segment_ids, values, counts = (column.to_numpy() for column in totals.columns)
    histograms = {}
    for segment_id, segment in segments.items():
        value_counts = np.bincount(
            values[segment_ids == segment_id],
            counts[segment_ids == segment_id],
            1 << len(segment),
        )
        histograms[segment_id] = _compute_distance_histograms(
            value_counts / num_fingerprints, max_distance
        )
    return histograms


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per part and fingerprint by dynamic programming.

    `costs[part, threshold + 1, fingerprint]` covers thresholds from -1 to the distance d. Each part
    is allocated threshold + 1 units, and the allocations must sum to d + 1.
    """
    num_parts, num_options, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        totals = np.full((num_options, num_options, num_fingerprints), np.inf)
        for units in range(num_options):
            totals[units, units:] = part_costs[units] + min_costs[: num_options - units]
        min_costs = totals.min(axis=0)
        choices.append(totals.argmin(axis=0))
    units = np.empty((num_parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_options - 1)
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][remaining, np.arange(num_fingerprints)]
        remaining = remaining - units[part]
    units[0] = remaining
    return units - 1


@dataclass(frozen=True)
class _BitPartitioning:
    """A partitioning of the fingerprint bits, with statistics for estimating candidate counts."""

    parts: list[np.ndarray]
    rings: dict[int, np.ndarray]
    count: int
    max_distance: int

    def _costs(self, bits: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost at each threshold, assuming independent segments."""
        distances = range(self.max_distance + 1)
        histogram, *others = (
            self.rings[int(s[0])][:, _get_segment_values(bits, s)]
            for s in _split_into_segments(part)
        )
        for other in others:
            histogram = np.stack(
                [(histogram[: d + 1] * other[d::-1]).sum(axis=0) for d in distances]
            )
        num_probes = np.array(
            [float(_hamming_ball_size(len(part), radius)) for radius in distances]
        )
        costs = self.count * histogram.cumsum(axis=0) + PROBE_COST * num_probes[:, None]
        return np.vstack([np.zeros(len(bits)), costs])

    def signatures(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probe values for every part."""

        def build_batch(
            part_id: int,
            values: np.ndarray,
            source_fingerprints: np.ndarray,
            is_probe: bool,
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "part": np.full(len(values), part_id),
                    "value": values.view(np.int64),
                    "fingerprint": source_fingerprints.view(np.int64),
                    "is_probe": np.full(len(values), is_probe),
                }
            )

        bits = _to_bit_matrix(fingerprints)
        thresholds = allocate_thresholds(
            np.stack([self._costs(bits, p) for p in self.parts])
        )
        for part_id, part in enumerate(self.parts):
            mask = np.uint64(_build_bitmask(part))
            yield build_batch(
                part_id, fingerprints & mask, fingerprints, is_probe=False
            )
            for distance in range(thresholds[part_id].max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _build_bitmask(positions)
                        for positions in combinations(part, distance)
                    ],
                    np.uint64,
                )
                queries = fingerprints[thresholds[part_id] >= distance]
                for chunk in slice_by_size(
                    np.full(len(queries), len(flip_masks)), BATCH_ROWS
                ):
                    values = ((queries[chunk] & mask)[:, None] ^ flip_masks).ravel()
                    yield build_batch(
                        part_id,
                        values,
                        queries[chunk].repeat(len(flip_masks)),
                        is_probe=True,
                    )


def _tile_skewed_buckets(
    signatures_df: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a `tile` so that each probe is paired with each entry in its bucket exactly once.

    A skewed bucket is split into a square grid of tiles, with each entry replicated across one row
    and each probe across one column. Also returns the scratch table of skewed buckets.
    """
    sizes_df = (
        signatures_df.groupBy("bucket").count().filter(F.col("count") > tile_rows)
    )
    skewed_df = materialize(
        sizes_df.select("bucket", F.ceil(F.col("count") / tile_rows).alias("side"))
    )
    joined_df = skew_aware_join(
        signatures_df, skewed_df, "bucket", "left", spread_by="fingerprint"
    )
    replicated_df = joined_df.fillna(1, "side").selectExpr(
        "*",
        "pmod(hash(fingerprint), side) AS own",
        "explode(sequence(0L, side - 1)) AS other",
    )
    tile_sql = "if(is_probe, xxhash64(bucket, other, own), xxhash64(bucket, own, other)) AS tile"
    return replicated_df.selectExpr(tile_sql, "fingerprint", "is_probe"), skewed_df


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each node pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _verify_candidates(cell: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its tile's entries and return a spanning forest of the matches."""
    nodes, node_ids = np.unique(_to_unsigned_fingerprints(cell), return_inverse=True)
    tiles = cell["tile"].to_numpy()
    is_probe = cell["is_probe"].to_numpy()
    tile_order = np.argsort(tiles)
    entries = tile_order[~is_probe[tile_order]]
    probes = tile_order[is_probe[tile_order]]
    starts = np.searchsorted(tiles[entries], tiles[probes], "left")
    num_candidates = np.searchsorted(tiles[entries], tiles[probes], "right") - starts
    entry_nodes = node_ids[entries]
    probe_nodes = node_ids[probes]
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(num_candidates, BATCH_ROWS):
        left = probe_nodes[chunk].repeat(num_candidates[chunk])
        right = entry_nodes[
            starts[chunk].repeat(num_candidates[chunk])
            + positions_within_groups(num_candidates[chunk])
        ]
        is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
        _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    signed_nodes = nodes.view(np.int64)
    return pa.table(
        {"a": signed_nodes[roots[has_parent]], "b": signed_nodes[has_parent]}
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    *,
    num_parts: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of `fingerprint`s within `max_distance`.

    Fingerprints are deduplicated first. Each task emits a spanning forest of its matches, so a
    near-duplicate cluster never expands to all pairs. `num_parts` and `tile_rows` affect only speed.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    ship_library()
    spark = fingerprints_df.sparkSession
    distinct_df, num_fingerprints = materialize_with_count(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    if not num_fingerprints:
        return distinct_df.selectExpr("fingerprint AS a", "fingerprint AS b")
    num_parts = num_parts or choose_num_parts(num_fingerprints, max_distance)
    parts = group_bits(
        _compute_bit_correlations(distinct_df, num_fingerprints), num_parts
    )
    histograms = _compute_segment_histograms(
        distinct_df, num_fingerprints, parts, max_distance
    )
    partitioning = spark.sparkContext.broadcast(
        _BitPartitioning(parts, histograms, num_fingerprints, max_distance)
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from partitioning.value.signatures(_to_unsigned_fingerprints(batch))

    def verify_cell(cell: pa.Table) -> pa.Table:
        return _verify_candidates(cell, max_distance)

    raw_signatures_df = distinct_df.mapInArrow(
        generate_signatures, "part long, value long, fingerprint long, is_probe boolean"
    )
    # Bucket or tile hash collisions only add candidates, which are verified like any other.
    signatures_df, num_signatures = materialize_with_count(
        raw_signatures_df.selectExpr(
            "xxhash64(part, value) AS bucket", "fingerprint", "is_probe"
        )
    )
    tiled_df, skewed_df = _tile_skewed_buckets(signatures_df, tile_rows)
    num_rows = num_signatures + tile_rows * (
        skewed_df.selectExpr("sum(side * side)").first()[0] or 0
    )
    num_cells = max(4 * get_shuffle_partitions(spark), num_rows // CELL_ROWS)
    cells = tiled_df.withColumn("cell", F.pmod("tile", F.lit(num_cells))).groupBy(
        "cell"
    )
    edges_df = materialize(cells.applyInArrow(verify_cell, "a long, b long").distinct())
    release(distinct_df, signatures_df, skewed_df)
    return edges_df
