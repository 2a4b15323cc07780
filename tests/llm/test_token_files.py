"""Tests that Huffman-coded token files round-trip losslessly and reduce storage size."""

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from postroom.llm import queries
from postroom.llm.huffman import HuffmanBlockCodec, code_lengths
from postroom.llm.token_files import TokenFileReader, write_token_files
from tests.llm.corpus import sort_nulls_first, with_colliding_columns
from tests.llm.test_token_counts import reference_token_ids
from tests.samples import make_df, collect_ordered_rows, rows

TOKENS_SCHEMA = "doc_id long, ids array<int>"


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(c, counts) for c in candidates if sum(2.0**-bits for bits in c) <= 1
    )
    assert (lengths @ counts, (2.0**-lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_max_bits_caps_code_lengths_for_skewed_counts():
    counts = np.array([1, 0, 1, 2, 4, 8, 16])
    assert code_lengths(counts, 8).tolist() == [5, 0, 5, 4, 3, 2, 1]
    assert code_lengths(counts, 3).tolist() == [3, 0, 3, 3, 3, 2, 2]
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


def test_canonical_codes_are_ordered_by_length_then_id():
    content, sizes, checkpoints = HuffmanBlockCodec([2, 3, 1, 3], 3).encode(
        np.arange(4), np.array([4])
    )
    assert f"{int.from_bytes(content):016b}" == "10" + "110" + "0" + "111" + "0000000"
    assert (sizes.tolist(), checkpoints.tolist()) == ([2], [0, 6])


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1), st.integers(1, 9)
)
def test_encode_decode_round_trip(docs, block_tokens):
    codec = HuffmanBlockCodec(code_lengths(2 ** np.arange(30), 17), block_tokens)
    ids = np.array(sum(docs, []), int)
    n_tokens = np.array([len(doc) for doc in docs])
    assert codec.decode(*codec.encode(ids, n_tokens), n_tokens).tolist() == ids.tolist()


def test_corruption_is_isolated_to_one_block():
    ids = np.random.default_rng(0).integers(0, 50, 64)
    codec = HuffmanBlockCodec(code_lengths(np.bincount(ids), 12), 16)
    n_tokens = np.array([64])
    content, sizes, checkpoints = codec.encode(ids, n_tokens)
    decoded = codec.decode(
        bytes([content[0] ^ 255]) + content[1:], sizes, checkpoints, n_tokens
    )
    assert (decoded[:16] != ids[:16]).any() and (decoded[16:] == ids[16:]).all()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, as_if_huge):
    long_doc = np.minimum(np.random.default_rng(1).zipf(1.3, 700_000), 69_999).tolist()
    written = [
        (9, long_doc),
        (None, [5]),
        (2, None),
        (3, []),
        (4, [1, None]),
        (-1, [7]),
        (-1, [7]),
    ]
    written += [(n, [n] * (n % 5)) for n in range(60, 10, -1)]
    write_token_files(
        with_colliding_columns(make_df(spark, TOKENS_SCHEMA, written)),
        str(tmp_path),
        70_000,
    )

    reader = TokenFileReader(spark, str(tmp_path))
    expected = [(n, [i for i in ids or [] if i is not None]) for n, ids in written]
    assert rows(reader.documents(), "doc_id", "ids") == sort_nulls_first(expected)
    sorted_docs = sorted(expected, key=lambda row: (row[0] is None, row[0]))
    offsets = itertools.accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    index = collect_ordered_rows(reader.index().orderBy("place"), "doc_id", "start")
    assert index == [(n, offset) for (n, _), offset in zip(sorted_docs, offsets)]
    part_files = sorted((tmp_path / "documents").glob("*.parquet"))
    stored_doc_ids = [
        n for part in part_files for n in pq.read_table(part)["doc_id"].to_pylist()
    ]
    assert len(part_files) > 1 and stored_doc_ids == [n for n, _ in sorted_docs]
    assert sum(part.stat().st_size for part in part_files) < len(long_doc)


@pytest.mark.parametrize("written", [[], [(1, [])], [(1, [3, 3, 3])]])
def test_empty_and_single_symbol_inputs_round_trip(spark, tmp_path, written):
    write_token_files(make_df(spark, TOKENS_SCHEMA, written), str(tmp_path), 10)
    assert (
        rows(TokenFileReader(spark, str(tmp_path)).documents(), "doc_id", "ids")
        == written
    )


def test_rejects_out_of_vocabulary_ids_and_existing_output(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        write_token_files(make_df(spark, TOKENS_SCHEMA, [(1, [-1])]), str(tmp_path), 10)
    (tmp_path / "documents").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_df(spark, TOKENS_SCHEMA, [(1, [1])]), str(tmp_path), 10)


def test_token_files_query_round_trips_sample_corpus(spark, archive, corpus):
    expected, offset = [], 0
    for doc, ids in zip(corpus, reference_token_ids(doc["text"] for doc in corpus)):
        checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        expected.append((doc["doc_id"], offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert rows(queries.token_files(spark, archive)) == expected
