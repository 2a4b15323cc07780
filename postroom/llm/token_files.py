"""Huffman-coded storage for token ids, compressed to near the entropy of the corpus's ids.

A token directory contains:

- `documents/`: Parquet files that, in file name order, hold the documents sorted by ascending id.
  Each row has `doc_id`, `n_tokens`, the encoded ids as `bits`, and the `checkpoints` of its blocks.
- `code.json`: the block size and each id's code length, which define the canonical Huffman code.
  It is written last, so a directory without it is incomplete and cannot be read.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.filesystem import HadoopPath
from postroom.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths,
    slice_by_size,
    ship_library,
)
from postroom.llm.huffman import MAX_CODE_BITS, HuffmanBlockCodec, code_lengths
from postroom.llm.tokenizing import PACKED_ID_DTYPE, pack_ids
from postroom.scale.scratch import materialize, release
from postroom.scale.windows import with_running_aggregates

ENCODED_DOCUMENT_SCHEMA = (
    "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
)
_CODEBOOK_FILE = "code.json"
# Number of token ids that a task encodes or decodes at a time.
BATCH_TOKENS = 1 << 19


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield chunks of documents as (document ids, flattened token ids, tokens per document)."""
    for batch in batches:
        n_tokens = lengths(batch["packed"]) // PACKED_ID_DTYPE.itemsize
        for chunk in slice_by_size(n_tokens, BATCH_TOKENS):
            ids = np.frombuffer(
                b"".join(batch["packed"][chunk].to_pylist()), PACKED_ID_DTYPE
            )
            yield batch["doc_id"][chunk], ids.astype(np.intp), n_tokens[chunk]


def _count_ids(packed: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Return each token id's corpus frequency. Collects at most `vocabulary_size` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, ids, _ in _unpack_batches(batches):
            if ids.max(initial=0) >= vocabulary_size:
                raise ValueError(
                    f"a token id lies outside the vocabulary of {vocabulary_size}"
                )
            counts += np.bincount(ids, minlength=vocabulary_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = packed.mapInArrow(count_partition, "id long, uses long")
    counts = np.zeros(vocabulary_size, np.int64)
    for token_id, frequency in partial_counts.groupBy("id").sum("uses").collect():
        counts[token_id] = frequency
    return counts


def _encode(packed: DataFrame, codec: HuffmanBlockCodec) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, n_tokens in _unpack_batches(batches):
            content, sizes, checkpoints = codec.encode(ids, n_tokens)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": n_tokens,
                    "checkpoints": to_list_array(checkpoints, codec.blocks(n_tokens)),
                    "bits": to_binary_array(content, sizes),
                }
            )

    return packed.mapInArrow(encode_partition, ENCODED_DOCUMENT_SCHEMA)


def write_token_files(
    tokens: DataFrame,
    path: str,
    vocabulary_size: int,
    *,
    max_code_bits: int = 20,
    block_tokens: int = 256,
) -> None:
    """Write rows of `doc_id` and `ids` to a new token directory.

    The input is evaluated once and sorted after compression to keep the shuffle small. Lists are
    never truncated; a null list is stored as empty and null ids in a list are skipped. Duplicate
    rows are preserved. Null `doc_id`s sort last, and ties are broken by a content hash. Empty
    input produces a directory that reads as empty. Other columns are not stored.
    """
    if (
        block_tokens < 1
        or not vocabulary_size <= 1 << max_code_bits <= 1 << MAX_CODE_BITS
    ):
        raise ValueError(
            "blocks must hold an id, and codes must be able to name every id"
        )
    packed = materialize(
        tokens.select(F.col("doc_id").cast("long"), pack_ids("ids").alias("packed"))
    )
    codec = HuffmanBlockCodec(
        code_lengths(_count_ids(packed, vocabulary_size), max_code_bits), block_tokens
    )
    encoded = materialize(_encode(packed, codec))
    release(packed)
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("n_tokens", "bits")
    sorted_docs = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.write.parquet(f"{path}/documents")
    release(encoded)
    codebook = {"block_tokens": block_tokens, "code_lengths": codec.lengths.tolist()}
    HadoopPath(tokens.sparkSession, path).write_text(
        _CODEBOOK_FILE, json.dumps(codebook)
    )


class TokenFileReader:
    """Reader for a token directory. A document's `place` is its file name and row index."""

    def __init__(self, spark: SparkSession, path: str):
        codebook = json.loads(HadoopPath(spark, path).read_text(_CODEBOOK_FILE))
        self.code = HuffmanBlockCodec(
            codebook["code_lengths"], codebook["block_tokens"]
        )
        encoded = spark.read.schema(ENCODED_DOCUMENT_SCHEMA).parquet(
            f"{path}/documents"
        )
        position = F.struct("_metadata.file_name", "_metadata.row_index")
        self._stored = encoded.withColumn("place", position)

    def _decoded(self) -> Column:
        ship_library()
        codec = self.code

        @F.arrow_udf("array<int>")
        def decode(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for bits, checkpoints, n_tokens in batches:
                for chunk in slice_by_size(n_tokens.to_numpy(), BATCH_TOKENS):
                    content = b"".join(bits[chunk].to_pylist())
                    sizes = lengths(bits[chunk])
                    block_offsets = checkpoints[chunk].flatten().to_numpy()
                    counts = n_tokens[chunk].to_numpy()
                    yield to_list_array(
                        codec.decode(content, sizes, block_offsets, counts), counts
                    )

        return decode("bits", "checkpoints", "n_tokens")

    def documents(self) -> DataFrame:
        """Return each document's `place`, `doc_id` and `ids`. `doc_id` filters enable file skipping."""
        return self._stored.select("place", "doc_id", self._decoded().alias("ids"))

    def index(self) -> DataFrame:
        """Return each document's `place`, `doc_id`, `n_tokens` and global token offset `start`."""
        doc_lengths = self._stored.select("place", "doc_id", "n_tokens")
        end_offsets = with_running_aggregates(
            doc_lengths, [], ["place"], F.sum, {"end": F.col("n_tokens")}
        )
        return end_offsets.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
            "end"
        )
