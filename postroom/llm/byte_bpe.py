"""Byte-level BPE tokenization from a tiktoken rank file, using Spark higher-order functions.

Texts are pre-tokenized into words with a regex. The first pass counts word frequencies and applies
the BPE merges to repeated words to build a size-bounded cache. The second pass looks up each word
in the cache and encodes cache misses inline with the same merge expression. Only word counts are
shuffled, never texts or tokens.
"""

import base64
import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName
from postroom.llm.batches import (
    to_list_array,
    concat_list_groups,
    lengths,
    offsets,
    slice_by_size,
    ship_library,
)
from postroom.llm.documents import let, null_to_empty
from postroom.scale.scratch import materialize, release

# Pre-tokenization regex used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Longer words are not cached, which bounds the size of a cache entry.
MAX_CACHED_WORD_BYTES = 32
# `Vocabulary.fold` is quadratic in word length, so longer words use a heap-based merge.
MAX_FOLDED_BYTES = 256
# Bytes of text that a task pre-tokenizes at a time.
PORTION_BYTES = 4 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORD_LIST_TYPE = pa.list_(pa.binary())
_RANK_BUCKETS = 1 << 15
_SUBQUERIES_IN_LAMBDAS_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)

# During merging, each token is represented by a single character (its symbol), because Spark
# splices strings much faster than arrays. Symbols sort in rank order.
_SYMBOL_OFFSET = 0x10000
_SENTINEL_SYMBOL = chr(0x10FFFD)


def _rank_to_symbol(rank: int) -> str:
    return chr(_SYMBOL_OFFSET + rank)


def _as_scalar_subquery(values: pa.Array, data_type: str) -> Column:
    """Wrap a large constant array in a scalar subquery.

    An inline literal would add megabytes to every query plan string. Spark disables subqueries in
    higher-order functions by default because correlated ones can misbehave there. This subquery is
    uncorrelated, so it is safe to allow.
    """
    spark = SparkSession.active()
    spark.conf.set(_SUBQUERIES_IN_LAMBDAS_CONF, "true")
    df = spark.createDataFrame(
        pa.table({"value": to_list_array(values, np.array([len(values)]))})
    )
    return df.select(F.col("value").cast(data_type)).scalar()


def _concat_pieces(ids: ColumnOrName, pieces: dict[int, bytes]) -> Column:
    piece_array = pa.array(
        [pieces.get(token_id) for token_id in range(max(pieces) + 1)]
    )
    # Casting between binary and string preserves the bytes, even for partial UTF-8 sequences.
    pieces_by_id = _as_scalar_subquery(piece_array, "array<string>")
    parts = let(
        pieces_by_id,
        lambda lookup: F.transform(ids, lambda token_id: F.get(lookup, token_id)),
    )
    return F.array_join(parts, "").cast("binary")


def _lookup_merges(pairs: Column, rank_map: Column) -> Column:
    """Return a string with each pair's merged symbol, or `_SENTINEL_SYMBOL` if it has no merge."""

    def lookup_pair(pair: Column) -> Column:
        return rank_map[F.crc32(pair.cast("binary")).bitwiseAND(_RANK_BUCKETS - 1)][
            pair
        ]

    return F.array_join(F.transform(pairs, lookup_pair), "", _SENTINEL_SYMBOL)


def _build_merge_state(symbols: Column, merges: Column) -> Column:
    """Build the accumulator struct for the merge loop.

    `symbols` holds the word's symbols with `_SENTINEL_SYMBOL` at both ends. `merges` holds the
    `_lookup_merges` result for its adjacent pairs, or null once merging is complete.
    """
    return F.struct(symbols.alias("symbols"), merges.alias("merges"))


def _init_merge_state(symbols: Column, rank_map: Column) -> Column:
    positions = F.sequence(F.lit(1), F.length(symbols) - 1)
    pairs = F.transform(positions, lambda pos: F.substring(symbols, pos, 2))
    return _build_merge_state(symbols, _lookup_merges(pairs, rank_map))


def _apply_next_merge(state: Column, rank_map: Column) -> Column:
    """Apply the lowest-ranked merge (leftmost on ties) and look up the two new adjacent pairs."""
    symbols = state["symbols"]
    merges = state["merges"]

    def build_next_state(merged: Column, pos: Column) -> Column:
        pairs = F.array(F.substring(merged, pos - 1, 2), F.substring(merged, pos, 2))
        return _build_merge_state(
            merged, F.overlay(merges, _lookup_merges(pairs, rank_map), pos - 1, 3)
        )

    def merge_at(pos: Column) -> Column:
        merged = F.overlay(symbols, F.substring(merges, pos, 1), pos, 2)
        # The first pair includes the sentinel, so it is the minimum only when no merges remain.
        next_state = F.when(
            pos > 1, let(merged, lambda bound: build_next_state(bound, pos))
        )
        return next_state.otherwise(
            _build_merge_state(symbols, F.lit(None).cast("string"))
        )

    return let(F.instr(merges, F.array_min(F.split(merges, ""))), merge_at)


class Vocabulary:
    """A BPE vocabulary from a tiktoken rank file, with Spark expressions to encode and decode."""

    def __init__(self, rank_file: Path | str, pattern: str = SPLIT_PATTERN):
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.pattern = pattern
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")

    def _rank_map(self) -> Column:
        """Build a constant lookup table from symbol pairs to merged symbols.

        Spark map lookups are linear scans, so the table is hash-bucketed into many small maps.
        """
        buckets: list[dict[str, str]] = [{} for _ in range(_RANK_BUCKETS)]
        for piece, rank in self.ranks.items():
            for split in range(1, len(piece)):
                if piece[:split] in self.ranks and piece[split:] in self.ranks:
                    pair = _rank_to_symbol(self.ranks[piece[:split]]) + _rank_to_symbol(
                        self.ranks[piece[split:]]
                    )
                    buckets[zlib.crc32(pair.encode()) % _RANK_BUCKETS][pair] = (
                        _rank_to_symbol(rank)
                    )
        maps = pa.array(buckets, pa.map_(pa.string(), pa.string()))
        return _as_scalar_subquery(maps, "array<map<string, string>>")

    def fold(self, word: Column) -> Column:
        """Encode a word's bytes as token ids by merging adjacent pairs until no merge applies."""
        byte_symbols = "".join(
            _rank_to_symbol(self.ranks[bytes([byte])]) for byte in range(256)
        )
        symbol_by_byte = F.split(F.lit(byte_symbols), "")
        byte_chars = F.decode(word, "ISO-8859-1")
        word_symbols = F.transform(
            F.split(byte_chars, ""), lambda char: symbol_by_byte[F.ascii(char)]
        )
        symbols = F.concat_ws(
            "", F.lit(_SENTINEL_SYMBOL), word_symbols, F.lit(_SENTINEL_SYMBOL)
        )

        def apply_merges(rank_map: Column) -> Column:
            steps = F.array_repeat(F.lit(0), F.length(word) - 1)
            initial_state = let(
                symbols, lambda bound: _init_merge_state(bound, rank_map)
            )
            return F.aggregate(
                steps,
                initial_state,
                lambda state, _: _apply_next_merge(state, rank_map),
            )

        # Bind the rank map once to avoid duplicating it in the query plan.
        final_state = let(self._rank_map(), apply_merges)
        merged_symbols = F.array_remove(
            F.split(final_state["symbols"], ""), _SENTINEL_SYMBOL
        )
        return F.transform(
            merged_symbols, lambda symbol: F.ascii(symbol) - _SYMBOL_OFFSET
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids. A null array returns null."""
        return _concat_pieces(ids, {rank: piece for piece, rank in self.ranks.items()})

    def pack(self, ids: ColumnOrName) -> Column:
        """Pack token ids as little-endian uint32, handling nulls and unknown ids like `decode`."""
        return _concat_pieces(
            ids, {rank: rank.to_bytes(4, "little") for rank in self.ranks.values()}
        )


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the same token ids as `Vocabulary.fold` in O(n log n) time, using a heap."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start = start_by_end[middle]
            end = end_by_start[middle]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, middle, end))

    for middle in range(len(word)):
        push_candidate(middle)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text at boundaries that no `SPLIT_PATTERN` match can span.

    Splits occur between an ASCII letter and a following ASCII non-letter, before a space or newline
    that follows a visible character, and after a newline between two visible characters.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = offsets(lengths(texts))
    values = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_letter = (values | 32) - ord("a") < 26
    is_space = values == ord(" ")
    is_newline = values == ord("\n")
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_visible = values - 0xC3 <= 0xDF - 0xC3
    is_visible[1:] |= is_visible[:-1]
    is_visible |= values - ord("!") <= ord("~") - ord("!")
    is_boundary[1:-1] = is_letter[:-1] & (values[1:] < 128) & ~is_letter[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return to_list_array(chunks, np.diff(np.searchsorted(boundaries, text_offsets)))


def _find_matches(texts: pa.Array, pattern: str) -> pa.ListArray:
    return pa.array(
        map(regex.compile(pattern).findall, texts.to_pylist()), _WORD_LIST_TYPE
    )


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into words and return the distinct words (as bytes) and each text's word indices.

    With `SPLIT_PATTERN`, chunks are deduplicated first and simple one-word chunks skip the split.
    """
    if pattern != SPLIT_PATTERN:
        matches = _find_matches(texts, pattern)
        words = matches.flatten().dictionary_encode()
        return words.dictionary, to_list_array(words.indices, lengths(matches))
    chunks = _split_into_chunks(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    is_word = np.asarray(
        pc.match_substring_regex(encoded_chunks.dictionary, r"^ ?\pL+$")
    )
    single_words = encoded_chunks.dictionary.filter(is_word).cast(pa.binary())
    regex_matches = _find_matches(encoded_chunks.dictionary.filter(~is_word), pattern)
    matches = pa.concat_arrays(
        [to_list_array(single_words, np.ones(len(single_words))), regex_matches]
    )
    match_indices = (
        np.where(is_word, is_word.cumsum(), len(single_words) + (~is_word).cumsum()) - 1
    )
    words = matches.flatten().dictionary_encode()
    indices_by_chunk = (
        to_list_array(words.indices, lengths(matches))
        .take(match_indices)
        .take(encoded_chunks.indices)
    )
    return words.dictionary, concat_list_groups(indices_by_chunk, lengths(chunks))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(lengths(batch["text"]), PORTION_BYTES)
        )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})


@dataclass(frozen=True)
class _WordCache:
    """A cache of token ids by word. Exact vocabulary matches take precedence and skip merging."""

    vocabulary: Vocabulary
    compressed: list[bytes]

    @property
    def folded(self) -> list[pa.Table]:
        return [pa.ipc.open_stream(part).read_all() for part in self.compressed]

    @cached_property
    def _entries(self) -> pa.Table:
        ranks = self.vocabulary.ranks
        pieces = {
            "word": list(ranks),
            "ids": pa.array([[rank] for rank in ranks.values()], _ID_LIST_TYPE),
        }
        vocab_table = pa.table(pieces)
        return pa.concat_tables(
            [vocab_table, *(part.cast(vocab_table.schema) for part in self.folded)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, or null for words that need `Vocabulary.fold`."""
        matches = pc.index_in(self._entries["word"], words)
        cached_ids = self._entries["ids"].filter(matches.is_valid())
        hit_indices, first_matches = np.unique(
            matches.drop_null().to_numpy(), return_index=True
        )
        long_misses = np.setdiff1d(
            np.flatnonzero(lengths(words) > MAX_FOLDED_BYTES), hit_indices, True
        )
        merged_ids = [
            _merge_long_word(words[i].as_py(), self.vocabulary.ranks)
            for i in long_misses
        ]
        ids = pa.concat_arrays(
            [*cached_ids.chunks, pa.array([*merged_ids, None], _ID_LIST_TYPE)]
        )
        indices = np.full(len(words), len(ids) - 1)
        indices[hit_indices], indices[long_misses] = first_matches, len(
            cached_ids
        ) + np.arange(len(long_misses))
        return ids.take(indices)

    def look_up(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's unresolved words (`rare`) and the `runs` of token ids around them."""
        words, word_indices = _pretokenize(batch["text"], self.vocabulary.pattern)
        ids = self._ids_of(words).take(word_indices.flatten())
        doc_offsets = offsets(lengths(word_indices))
        miss_positions = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        num_misses = np.diff(np.searchsorted(miss_positions, doc_offsets))
        runs = concat_list_groups(
            ids, np.diff(np.sort(np.concatenate([doc_offsets, miss_positions])))
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": to_list_array(runs, num_misses + 1),
                "rare": to_list_array(
                    words.take(word_indices.flatten().take(miss_positions)), num_misses
                ),
            }
        )


def _build_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> _WordCache:
    """Build a cache of the vocabulary plus up to `max_words` of the most common repeated words."""
    pattern = vocabulary.pattern

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            words, word_indices = _pretokenize(batch["text"], pattern)
            counts = pa.record_batch(
                {"word": words, "uses": np.bincount(word_indices.flatten())}
            )
            yield counts.filter(lengths(words) <= MAX_CACHED_WORD_BYTES)

    partial_counts = texts.mapInArrow(count_words, "word binary, uses long")
    # Bucket the 64-bit counts into 512 log-scale levels to enforce the limit without a global sort.
    word_levels = partial_counts.groupBy("word").agg(
        F.floor(8 * F.log2(F.sum("uses"))).alias("level")
    )
    repeated_words = materialize(word_levels.filter("level > 0"))
    histogram = sorted(repeated_words.groupBy("level").count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in histogram])
    top_levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    top_words = repeated_words.filter(F.col("level").isin(top_levels))
    encoded_words = top_words.select(
        "word", vocabulary.fold(F.col("word")).alias("ids")
    )
    compressed = [
        part
        for part, in encoded_words.mapInArrow(
            _compress_batches, "part binary"
        ).collect()
    ]
    release(repeated_words)
    return _WordCache(vocabulary, compressed)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, shared_words: int = 1_500_000
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `ids`, without special tokens.

    The broadcast cache holds at most `shared_words` words of up to `MAX_CACHED_WORD_BYTES` each.
    This limit affects performance but not results. Rank ties are broken by merging the leftmost
    pair first. Null and empty texts produce empty arrays. There is one output row per input row,
    including duplicates and rows with null ids, so empty input produces empty output. Other columns
    are ignored.
    """
    ship_library()
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _build_word_cache(texts, vocabulary, shared_words)
    )
    partially_encoded = texts.mapInArrow(
        lambda batches: map(broadcast_cache.value.look_up, _split_batches(batches)),
        "doc_id long, runs array<array<int>>, rare array<binary>",
    )
    encoded_runs = F.zip_with(
        "runs",
        "rare",
        lambda run, word: F.coalesce(F.concat(run, vocabulary.fold(word)), run),
    )
    return partially_encoded.select("doc_id", F.flatten(encoded_runs).alias("ids"))
