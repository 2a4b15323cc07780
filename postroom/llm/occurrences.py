"""Find duplicate digests and repeated word sequences across a corpus.

Line-level deduplication misses passages copied into the middle of a line. To detect them, a few
word n-grams per document are selected by winnowing (Schleimer et al., 2003), which guarantees that
a long enough passage yields the same n-gram wherever it occurs. Each duplicate n-gram is then
extended word by word against its first occurrence. Surrounding passages that differ from that
occurrence may still match each other, so only those few are hashed individually.

Repeats within a document are detected map-side and emit no additional n-grams, so a document that
repeats one phrase many times shuffles no more data than a short one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postroom.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths,
    offsets,
    slice_by_size,
)
from postroom.llm.documents import document_key, null_to_empty
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize, release
from postroom.scale.windows import first_per_key

# Bytes of text that a task tokenizes at a time.
PORTION_BYTES = 4 << 20

# A document's sketch stores a 16-bit hash per word and is used to extend matches.
_SKETCH_DTYPE = np.dtype("<u2")
_LONG_LIST_TYPE = pa.list_(pa.int64())
_COMPARISON_TYPE = pa.struct(
    [
        ("runs", pa.list_(_LONG_LIST_TYPE)),
        ("starts", _LONG_LIST_TYPE),
        ("digests", _LONG_LIST_TYPE),
    ]
)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def find_duplicate_occurrences(hashed_df: DataFrame) -> DataFrame:
    """Return rows whose `digest` occurs at an earlier `place`, with the earliest place as `first`.

    The input is scanned several times. The result is a scratch table.
    """
    digest_stats_df = hashed_df.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("uses")
    )
    repeated_df = materialize(digest_stats_df.where("uses > 1"))
    joined_df = skew_aware_join(
        hashed_df,
        repeated_df.drop("uses"),
        "digest",
        spread_by="place",
        keys_from=repeated_df,
        count="uses",
    )
    duplicates_df = materialize(joined_df.where("place != first").drop("digest"))
    release(repeated_df)
    return duplicates_df


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling hash of each window of `window_size` word hashes."""
    powers, inverses = (
        np.full(len(word_hashes), b, np.uint64).cumprod()
        for b in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
    )
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverses[
        : max(len(prefix_sums) - window_size, 0)
    ]


def _find_true_spans(mask: np.ndarray) -> np.ndarray:
    """Return the [start, stop) indices of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def winnow(
    word_hashes: np.ndarray,
    ngram_size: int,
    min_words: int,
    window_mask: np.ndarray | slice = slice(None),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and digest of the minimum-hash n-gram in each selected window.

    Periodic n-grams recur at many offsets, so n-grams that start and end with the same word rank
    last, and ties go to the leftmost. The selection depends only on the words in the window.
    """
    if len(word_hashes) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    digests = _compute_rolling_hashes(word_hashes, ngram_size)
    has_equal_ends = (
        word_hashes[: len(digests)] == word_hashes[ngram_size - 1 :]
    ).astype(np.uint64)
    ranks = (has_equal_ends << 31 | digests >> 33) << 32 | np.arange(
        len(digests), dtype=np.uint64
    )
    min_ranks = _sliding_minimum(ranks, min_words - ngram_size + 1)[window_mask]
    selected = min_ranks.astype(np.uint32).astype(np.int64)
    starts = selected[np.diff(selected, prepend=-1) > 0]
    return starts, digests[starts].view(np.int64)


def find_self_repeats_and_winnow(
    word_hashes: np.ndarray, ngram_size: int, min_words: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return runs that occur earlier in the same document, and the winnowed n-grams of the rest.

    The first window of each repeated run keeps its n-gram, so that the run can be traced to the
    earliest document containing it.
    """
    starts, digests = winnow(word_hashes, ngram_size, min_words)
    if len(set(digests.tolist())) == len(digests):
        return [], starts, digests
    window_hashes = _compute_rolling_hashes(word_hashes, min_words)
    window_mask = np.zeros(len(window_hashes), bool)
    window_mask[np.unique(window_hashes, return_index=True)[1]] = True
    repeats = _find_true_spans(~window_mask)
    window_mask[repeats[:, 0]] = True
    return (repeats + [0, min_words - 1]).tolist(), *winnow(
        word_hashes, ngram_size, min_words, window_mask
    )


def _build_sketches(docs: DataFrame, ngram_size: int, min_words: int) -> DataFrame:
    """Compute each row's `key`, `sketch`, self-repeated `runs`, and n-gram `starts` and `digests`."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["text"]))
        encoded = words.flatten().dictionary_encode()
        word_counts = lengths(words)
        vocabulary = pc.utf8_lower(encoded.dictionary).cast(pa.binary())
        hashes = hash_array(np.asarray(vocabulary), categorize=False)[encoded.indices]
        hashes_by_doc = np.split(hashes, offsets(word_counts)[1:-1])
        runs, starts, digests = zip(
            *(
                find_self_repeats_and_winnow(h, ngram_size, min_words)
                for h in hashes_by_doc
            )
        )
        ngram_counts = np.array([len(doc_starts) for doc_starts in starts])
        return pa.record_batch(
            {
                "key": batch["key"],
                "sketch": to_binary_array(
                    hashes.astype(_SKETCH_DTYPE).tobytes(), 2 * word_counts
                ),
                "runs": pa.array(runs, pa.list_(_LONG_LIST_TYPE)),
                "starts": to_list_array(np.concatenate(starts), ngram_counts),
                "digests": to_list_array(np.concatenate(digests), ngram_counts),
            }
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(lengths(batch["text"]), PORTION_BYTES):
                yield sketch_batch(batch[chunk])

    keyed_df = docs.select(
        document_key("text").alias("key"), null_to_empty("text").alias("text")
    )
    sketch_schema = "sketch binary, runs array<array<long>>, starts array<long>, digests array<long>"
    return keyed_df.mapInArrow(
        sketch_partition, f"key {dict(keyed_df.dtypes)['key']}, {sketch_schema}"
    )


def _explode_occurrences(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr(
        "key", "inline(arrays_zip(starts, digests)) AS (start, digest)"
    )
    return exploded_df.selectExpr("struct(key, start) AS place", "digest")


def _compare_region(
    region: dict, min_words: int, margin: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return runs matching the source, plus starts and digests of unmatched windows at the n-grams."""
    doc_sketch, source_sketch = (
        np.frombuffer(region[side], _SKETCH_DTYPE) for side in ("own", "earlier")
    )
    region_start = region["low"]
    is_match = np.zeros(len(doc_sketch), bool)
    # The source document may start or end inside the region.
    offset = max(-region_start - region["shift"], 0)
    overlap = min(len(doc_sketch) - offset, len(source_sketch))
    is_match[offset : offset + overlap] = (
        doc_sketch[offset : offset + overlap] == source_sketch[:overlap]
    )
    runs = _find_true_spans(is_match)
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    digests = _compute_rolling_hashes(doc_sketch, min_words).view(np.int64)
    unmatched = np.zeros(len(digests), bool)
    for start in region["starts"]:
        unmatched[max(start - region_start - margin, 0) : start - region_start + 1] = (
            True
        )
    for run_start, run_stop in runs:
        unmatched[run_start : run_stop - min_words + 1] = False
    return (
        (runs + region_start).tolist(),
        np.flatnonzero(unmatched) + region_start,
        digests[unmatched],
    )


def _build_candidate_regions(
    duplicates_df: DataFrame, sketches_df: DataFrame, min_words: int, margin: int
) -> DataFrame:
    """Group duplicate n-grams by document, `source` and shift, and attach both sketch slices."""
    shifted_df = duplicates_df.selectExpr(
        "place.key",
        "first.key AS source",
        "first.start - place.start AS shift",
        "place.start",
    )
    bounds_df = shifted_df.groupBy("key", "source", "shift").agg(
        F.collect_set("start").alias("starts"),
        F.expr(f"greatest(min(start) - {margin}, 0) AS low"),
        F.expr(f"max(start) + {min_words} AS high"),
    )
    unique_sketches_df = first_per_key(
        sketches_df.select("key", "sketch"), ["key"], ["key"]
    )
    sources_df = unique_sketches_df.toDF("source", "sketch").join(
        shifted_df.select("source").distinct(), "source"
    )
    slice_sql = (
        "substring(sketch, int(2 * greatest({}, 0)) + 1, int(2 * (high - low)))".format
    )
    return (
        skew_aware_join(bounds_df, sources_df, "source", spread_by="key")
        .withColumn("earlier", F.expr(slice_sql("low + shift")))
        .drop("sketch")
        .join(unique_sketches_df, "key")
        .withColumn("own", F.expr(slice_sql("low")))
        .select(
            "key",
            "source",
            F.struct("own", "earlier", "low", "shift", "starts").alias("both"),
        )
    )


def find_repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return, per document `key`, the `runs` of at least `min_words` words that occur earlier.

    Each run has the word offsets `first` (inclusive) and `stop` (exclusive), and a `first_doc_id`.
    Runs may overlap. There are no false negatives, but a hash collision adds an extra word at a run
    boundary with probability 1 in 65,536. The result is a scratch table.
    """
    margin = min_words // 2

    @F.arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare(regions: pa.Array) -> pa.Array:
        return pa.array(
            [_compare_region(region.as_py(), min_words, margin) for region in regions],
            _COMPARISON_TYPE,
        )

    sketches_df = materialize(_build_sketches(docs, min_words - margin, min_words))
    duplicate_ngrams_df = find_duplicate_occurrences(_explode_occurrences(sketches_df))
    regions_df = _build_candidate_regions(
        duplicate_ngrams_df, sketches_df, min_words, margin
    ).withColumn("both", compare("both"))
    compared_df = materialize(regions_df.select("key", "source", "both.*"))
    release(duplicate_ngrams_df)
    duplicate_windows_df = find_duplicate_occurrences(_explode_occurrences(compared_df))
    self_repeats_df = sketches_df.selectExpr(
        "key", "key AS source", "explode(runs) AS run"
    )
    extended_df = compared_df.selectExpr("key", "source", "explode(runs) AS run")
    span_sql = f"array(place.start, place.start + {min_words})"
    runs_df = self_repeats_df.union(extended_df).union(
        duplicate_windows_df.selectExpr("place.key", "first.key", span_sql)
    )
    run_struct = F.expr(
        "struct(run[0] AS first, run[1] AS stop, bigint(source.doc_id) AS first_doc_id)"
    )
    result_df = materialize(
        runs_df.groupBy("key").agg(F.collect_set(run_struct).alias("runs"))
    )
    release(sketches_df, compared_df, duplicate_windows_df)
    return result_df
