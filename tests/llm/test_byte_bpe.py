"""Tests that byte-level BPE matches tiktoken's token ids and decodes to the original bytes."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postroom.llm import byte_bpe, queries
from postroom.llm.tokenizing import resolve_vocabulary_file
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    make_numbered_documents,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.samples import make_df, plan, rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(resolve_vocabulary_file(queries.BYTE_BPE_RANKS_FILE))


def reference_encoder(vocabulary: byte_bpe.Vocabulary):
    options = {
        "pat_str": PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.mark.parametrize("shared_words", [0, 300])
def test_edge_case_rows_round_trip(spark, vocabulary, shared_words):
    encode = reference_encoder(vocabulary)
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    encoded = byte_bpe.encode(docs, vocabulary, shared_words=shared_words)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert rows(
        encoded.withColumn("bytes", vocabulary.decode("ids"))
    ) == sort_nulls_first(expected)
    assert not [node for node in plan(encoded) if node.startswith("Exchange hash")]


@pytest.mark.parametrize(
    "name", [queries.BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_merges_match_tiktoken_for_runs_and_words_of_any_length(spark, name):
    vocabulary = byte_bpe.Vocabulary(resolve_vocabulary_file(name))
    rng = random.Random(0)
    sizes = (2, 3, 7, 32, 33, 255, 256, 257, 20_000)
    texts = [unit * size for size in sizes for unit in ("a", "=", " ", "é", "01")]
    texts += ["x " + "".join(rng.choices("etaoinshr", k=size)) + " y" for size in sizes]
    actual = rows(byte_bpe.encode(make_numbered_documents(spark, texts), vocabulary))
    assert actual == list(enumerate(map(reference_encoder(vocabulary), texts)))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("aZst'd 1.\n\t\x1c\x7f\xa0\x85\u2003é×語٣@[`{", max_size=14), min_size=1
    )
)
def test_chunked_pretokenization_matches_regex(texts):
    for pattern in (PATTERN, r"\S+|\s"):
        words, word_indices = byte_bpe._pretokenize(pa.array(texts), pattern)
        actual = [
            [words[index].as_py().decode() for index in indices]
            for indices in word_indices.to_pylist()
        ]
        assert actual == [regex.findall(pattern, text) for text in texts]


def test_decode_returns_bytes_for_partial_utf8_character(spark, vocabulary):
    id_lists = [
        [vocabulary.ranks[b"\xc3"]],
        [None, -1, 10**6, vocabulary.ranks[b"a"]],
        [],
        None,
    ]
    df = make_df(spark, "n int, ids array<int>", enumerate(id_lists))
    actual = rows(df.select("n", vocabulary.decode("ids").alias("bytes")))
    assert actual == list(enumerate([b"\xc3", b"a", b"", None]))


def test_word_cache_respects_size_limit(spark, vocabulary):
    docs = make_numbered_documents(
        spark, [" a" * 9 + " b" * 5 + " c d e" * 2 + f" {'x' * 40}" * 20]
    )
    byte_bpe.ship_library()
    cached_words = pa.concat_tables(
        byte_bpe._build_word_cache(docs, vocabulary, 4).folded
    )["word"]
    assert sorted(cached_words.to_pylist()) == [b" a", b" b"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert rows(byte_bpe.encode(documents(spark, []), vocabulary)) == []


def test_query_digests_match_reference_on_sample_corpus(
    spark, archive, corpus, vocabulary
):
    encode = reference_encoder(vocabulary)
    expected = []
    for doc in corpus:
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.byte_bpe_round_trip(spark, archive)) == expected
