"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName, ascii_lower
from postroom.graph.contraction import connected_components
from postroom.llm.batches import lengths, offsets, ship_library
from postroom.llm.documents import document_key, shingles, unique_column_name, words
from postroom.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from postroom.scale.joins import skew_aware_join, with_group_aggregates
from postroom.scale.scratch import materialize, release
from postroom.scale.windows import top_per_key

# Maximum hashes per batch, so that the uint16 bit counts cannot overflow.
_HASH_BATCH_SIZE = (1 << 16) - 1


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces; duplicates are counted. A text with
    fewer than `shingle_words` words is a single shingle. Null texts and texts with no words get 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    ship_library()

    @F.arrow_udf("long")
    def compute_simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes, bounds = batch.flatten().to_numpy(), offsets(lengths(batch))
            hashes_by_doc = (
                hashes[start:end] for start, end in zip(bounds, bounds[1:])
            )
            yield pa.array(
                [_bitwise_majority(doc_hashes) for doc_hashes in hashes_by_doc],
                pa.int64(),
            )

    features = shingles(words(ascii_lower(text)), shingle_words)
    return compute_simhash(F.transform(features, lambda shingle: F.xxhash64(shingle)))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `group` (a fingerprint identifying its component)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key("text").alias("key"), fingerprint_col)
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    component_ids = materialize(
        components.selectExpr("node AS fingerprint", "group_id")
    )
    joined = skew_aware_join(
        fingerprints, component_ids, "fingerprint", "left", spread_by="key"
    )
    group_col = F.coalesce("group_id", "fingerprint").alias("group")
    clustered = materialize(joined.select("key", "fingerprint", group_col))
    release(fingerprints, component_ids)
    return clustered


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `component_size`.

    Documents match if their fingerprints are within Hamming distance `max_distance`. Matches form
    connected components, each identified by its smallest id. There are no false negatives.

    Texts are not truncated; null and empty texts have fingerprint 0 and are matched normally. Each
    input row yields one output row, including duplicates and null ids. `component_id` is null if
    all ids in the component are null. Empty input yields no rows. Other columns are ignored.
    """
    aggregates = F.min("key.doc_id").alias("component_id"), F.count("*").alias(
        "component_size"
    )
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    with_components = with_group_aggregates(
        clustered, "group", *aggregates, spread_by="key"
    )
    return with_components.select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving the input columns.

    The row with the smallest id is kept, with nulls last. Ties on id are broken by a hash of the
    text; among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs)
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        clustered.groupBy("group").agg(F.min("key").alias(key_col)).select(key_col)
    )
    keyed = docs.withColumn(key_col, document_key("text"))
    rank_col = unique_column_name(keyed)
    return (
        top_per_key(keyed, [key_col], [key_col], 1, rank_col)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )
