"""Shared helpers for document operators: word splitting, document keys and lookup joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text. Null text returns 0."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Without this binding, Spark re-evaluates an expression inside an array function's lambda for
    every element.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def shingles(word_array: Column, size: int) -> Column:
    """Return the space-joined word n-grams of length `size`.

    An array with fewer than `size` words produces one shorter shingle, or none if it is empty.
    """

    def build_ngrams(bound_words: Column) -> Column:
        num_ngrams = F.greatest(F.size(bound_words) - size + 1, F.lit(1))
        return F.arrays_zip(
            *(F.slice(bound_words, i + 1, num_ngrams) for i in range(size))
        )

    def join_ngram(ngram: Column) -> Column:
        return F.concat_ws(" ", *(ngram[str(i)] for i in range(size)))

    return F.transform(let(word_array, build_ngrams), join_ngram)


def document_key(*content_cols: str) -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids.

    Rows with the same `doc_id` and `content_cols` values get the same key. Keys sort by id, with
    nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(*content_cols, *map(F.isnull, content_cols)).alias("content"),
    )


def unique_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = "_key"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which must be unique on `key`.

    Rows with the same key need not share a partition, so adaptive query execution can split skewed
    keys.
    """
    key_col = unique_column_name(df, lookup_df)
    keyed_df = df.withColumn(key_col, key).drop(*lookup_df.drop("key").columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", key_col), key_col, how
    ).drop(key_col)
