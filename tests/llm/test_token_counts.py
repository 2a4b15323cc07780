"""Tests that token ids and counts match the tokenizer's output for each full text."""

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postroom.llm import queries, tokenizing
from postroom.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from postroom.llm.tokenizing import pack_ids, token_ids, resolve_vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.samples import make_df, collect_ordered_rows, rows

WORD_VOCABULARY = resolve_vocabulary_file(queries.WORD_TOKENIZER_FILE)


def reference_token_ids(texts, tokenizer_path=WORD_VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            count,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, count in sorted(Counter(lengths).items())
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000)]
    tokenizer_path = resolve_vocabulary_file(name)
    result = make_numbered_documents(spark, texts).select(
        "doc_id", token_ids("text", tokenizer_path)
    )
    assert rows(result) == list(enumerate(reference_token_ids(texts, tokenizer_path)))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "PORTION_BYTES", 1000)
    texts = [generate_text(seed, 60) for seed in range(40)]
    encoder = tokenizing._Encoder(WORD_VOCABULARY.read_text())
    actual = pa.concat_arrays(encoder.encode(iter([pa.array(texts)])))
    assert actual.to_pylist() == reference_token_ids(texts)
    assert 0 < len(encoder._words) < 300


def test_pack_ids_skips_nulls(spark):
    df = make_df(
        spark, "n int, ids array<int>", enumerate([[1, None, 258], None, [], [7]])
    )
    actual = rows(df.select("n", pack_ids("ids")))
    assert [bytes(packed).hex() for _, packed in actual] == [
        "0100000002010000",
        "",
        "",
        "07000000",
    ]


def test_histogram_yields_truncated_totals_and_quantiles(spark):
    lengths = sorted(
        map(len, reference_token_ids(text for _, text, _ in make_edge_case_rows()))
    )
    histogram = compute_length_histogram(
        with_colliding_columns(documents(spark, make_edge_case_rows())), WORD_VOCABULARY
    )
    assert rows(histogram) == reference_histogram(lengths)

    limits = [0, 1, lengths[20] - 1, lengths[20], lengths[20] + 1, 4096, 10**10]
    assert collect_ordered_rows(compute_truncated_totals(histogram, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert collect_ordered_rows(compute_length_quantiles(histogram, [0, 0.5, 1])) == [
        (0, 0),
        (0.5, lengths[(len(lengths) - 1) // 2]),
        (1, lengths[-1]),
    ]


def test_length_statistics_handle_empty_input(spark):
    histogram = compute_length_histogram(documents(spark, []), WORD_VOCABULARY)
    assert rows(histogram) == []
    assert rows(compute_truncated_totals(histogram, [8])) == [(8, 0, 0)]
    assert rows(compute_length_quantiles(histogram, [0.5])) == [(0.5, None)]


def test_query_matches_reference_on_sample_corpus(spark, archive, corpus):
    lengths = list(map(len, reference_token_ids(doc["text"] for doc in corpus)))
    assert rows(queries.token_counts(spark, archive)) == reference_histogram(lengths)
