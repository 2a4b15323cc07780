"""Tokenize text with a `tokenizers` definition file and pack token ids as uncompressed binary."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postroom.functions.text import ColumnOrName
from postroom.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths,
    offsets,
    slice_by_size,
    ship_library,
)
from postroom.llm.documents import null_to_empty

ID_LIST_TYPE = pa.list_(pa.int32())
PACKED_ID_DTYPE = np.dtype("<u4")

# Worker memory limits: the text split into words per chunk, the text passed to the
# tokenizer per call, and the cache of encoded words reused across batches.
PORTION_BYTES = 6 << 20
ENCODE_BATCH_BYTES = 32 << 10
REMEMBERED_BYTES = 32 << 20

# Tokenizer steps for which encoding word by word gives the same ids as encoding the full text.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LEVEL_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        step = definition.get(component_key)
        return step.get(sequence_key, [step]) if step else []

    normalizers = get_steps("normalizer", "normalizers")
    first_pretokenizer = get_steps("pre_tokenizer", "pretokenizers")[:1]
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and any(step in _WORD_LEVEL_PRETOKENIZERS for step in first_pretokenizer)
        and all(token.split() == [token] for token in added_tokens)
    )


class _Encoder:
    """Per-worker tokenizer that caches word encodings when words can be encoded independently."""

    def __init__(self, definition: str):
        self._definition = definition
        self._wordwise = _supports_per_word_encoding(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = self._encode_by_word if self._wordwise else self._encode_whole
        for texts in batches:
            for chunk in slice_by_size(lengths(texts), PORTION_BYTES):
                yield encode(texts[chunk].cast(pa.string()))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], ID_LIST_TYPE)]
        for chunk in slice_by_size(lengths(texts), ENCODE_BATCH_BYTES):
            chunk_texts = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget_rare_words()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), np.diff(ids.offsets.to_numpy()[offsets(lengths(words))])
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_whole(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget_rare_words(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        entry_bytes = lengths(self._words) + 4 * lengths(self._ids) + 8
        retained = by_frequency[
            np.cumsum(entry_bytes[by_frequency]) <= REMEMBERED_BYTES * 2 // 3
        ]
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]


def _broadcast_encoder(tokenizer_file: Path | str) -> Broadcast:
    ship_library()
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    return SparkSession.active().sparkContext.broadcast(encoder)


def vocabulary_size(tokenizer_file: Path | str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(str(tokenizer_file)).get_vocab().values()) + 1


def token_ids(
    text: ColumnOrName, tokenizer_file: Path | str, end_id: int | None = None
) -> Column:
    """Tokenize the full text, treating null as empty. Adds no special tokens except `end_id`."""
    encoder = _broadcast_encoder(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder.value.encode(batches):
            if end_id is None:
                yield ids
            else:
                sizes = lengths(ids)
                terminated_ids = np.insert(
                    ids.flatten().to_numpy(), np.cumsum(sizes), end_id
                )
                yield to_list_array(terminated_ids, sizes + 1)

    return encode(null_to_empty(text))


def token_count(text: ColumnOrName, tokenizer_file: Path | str) -> Column:
    """Count a text's `token_ids` without transferring the ids back to the JVM."""
    encoder = _broadcast_encoder(tokenizer_file)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder.value.encode(batches):
            yield pa.array(lengths(ids))

    return count(null_to_empty(text))


def pack_ids(ids: ColumnOrName) -> Column:
    """Pack a list of ids as little-endian uint32 values. Null lists and ids produce no bytes."""
    ship_library()

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                lengths(batch), PORTION_BYTES // PACKED_ID_DTYPE.itemsize
            ):
                values = batch[chunk].flatten()
                sizes = lengths(batch[chunk])
                if values.null_count:
                    valid_mask = values.is_valid().to_numpy(zero_copy_only=False)
                    values = values.drop_null()
                    sizes = np.diff(offsets(valid_mask)[offsets(sizes)])
                content = values.to_numpy().astype(PACKED_ID_DTYPE).tobytes()
                yield to_binary_array(content, sizes * PACKED_ID_DTYPE.itemsize)

    return pack(ids)
