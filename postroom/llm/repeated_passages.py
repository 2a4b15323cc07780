"""Deduplicate passages across a corpus by hashing lines or paragraphs.

Documents are split into units, which are normalised and hashed. Only the digests are grouped across
the corpus. A unit's first occurrence, ordered by document id and then position, is always kept.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postroom.llm.batches import ship_library
from postroom.llm.documents import (
    WORD_PATTERN,
    join_lookup,
    document_key,
    unique_column_name,
    words,
)
from postroom.llm.occurrences import find_duplicate_occurrences, find_repeated_runs
from postroom.scale.scratch import materialize, release

# Match the start of the next unit. A unit includes its line ending and any trailing blank lines.
BOUNDARY_PATTERNS = {
    "line": r"(?<=\n)(?=[\s&&[^\n]]*+\S)",
    "paragraph": r"(?<=\n\n|\n\r\n)(?=[\s&&[^\n]]*+\S)",
}

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "n_words", "first_doc_id")]
)
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)
_DOCUMENT_BATCH_SIZE = 256


class _Passage(NamedTuple):
    start: int
    end: int
    first_doc_id: int | None


def _find_repeated_units(docs: DataFrame, units: Column, min_words: int) -> DataFrame:
    """Collect duplicate units as `repeats` per document `key`, if they total at least `min_words`."""
    keyed_df = docs.select(document_key("text").alias("key"), "text")
    exploded_df = keyed_df.select("key", F.posexplode_outer(units).alias("unit", "raw"))
    tokens_df = exploded_df.select("key", "unit", words("raw").alias("words"))
    hashed_df = materialize(
        tokens_df.select(
            F.struct("key", "unit").alias("place"),
            F.size("words").alias("n_words"),
            F.unhex(F.md5(F.lower(F.array_join("words", " ")))).alias("digest"),
        )
    )
    duplicates_df = find_duplicate_occurrences(hashed_df.where("n_words > 0"))
    repeat_struct = F.struct(
        "place.unit", "n_words", F.col("first.key.doc_id").alias("first_doc_id")
    )
    per_doc_df = duplicates_df.groupBy(F.col("place.key").alias("key")).agg(
        F.sort_array(F.collect_set(repeat_struct)).alias("repeats"),
        F.sum("n_words").alias("n_words"),
    )
    result_df = materialize(
        per_doc_df.where(F.col("n_words") >= min_words).drop("n_words")
    )
    release(hashed_df, duplicates_df)
    return result_df


def _passages_from_units(
    units: list[str], repeats: list[dict], min_words: int
) -> Iterator[_Passage]:
    starts = [0, *accumulate(map(len, units))]
    for _, consecutive in groupby(
        enumerate(repeats), lambda item: item[1]["unit"] - item[0]
    ):
        run = [repeat for _, repeat in consecutive]
        if sum(repeat["n_words"] for repeat in run) >= min_words:
            first, last = run[0], run[-1]
            yield _Passage(
                starts[first["unit"]], starts[last["unit"] + 1], first["first_doc_id"]
            )


def _passages_from_word_runs(text: str, runs: list[dict]) -> Iterator[_Passage]:
    """Yield each run's span with trailing spaces and tabs, but not newlines, to avoid merging lines."""
    spans = (
        [match.span() for match in re.finditer(rf"{WORD_PATTERN}[ \t]*", text)]
        if runs
        else []
    )
    for run in runs:
        yield _Passage(
            spans[run["first"]][0], spans[run["stop"] - 1][1], run["first_doc_id"]
        )


def _remove_passages(units: list[str], matches: dict, min_words: int) -> dict:
    """Return one document's deduplicated text and removed spans, merging overlapping spans."""
    text, merged = "".join(units), []
    passages = [*_passages_from_units(units, matches["repeats"] or [], min_words)]
    passages += _passages_from_word_runs(text, matches.get("runs") or [])
    passages.sort(key=lambda p: (p.start, p.first_doc_id is None, p.first_doc_id))
    for passage in passages:
        if merged and passage.start <= merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(passage.end, merged[-1].end))
        else:
            merged.append(passage)
    boundaries = [
        0,
        *(offset for passage in merged for offset in passage[:2]),
        len(text),
    ]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "removed": [
            (start, end, len(text[start:end].encode().split()), doc_id)
            for start, end, doc_id in merged
        ],
    }


def remove_repeated_passages(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 50,
    within_units: bool = True,
) -> DataFrame:
    """Remove passages from `text` that occur earlier in the corpus or in the same document.

    A passage is a run of consecutive units that each have an earlier occurrence and total at least
    `min_words` words. A common greeting is therefore kept, while a licence of many short lines is
    removed. Units are compared by their lowercased words. `within_units` also removes passages that
    start or end inside a unit; with it disabled and `min_words=1`, exactly the duplicate units are
    removed.

    Adds `removed`, an array of spans with `start` and `end` (code point offsets into the original
    text), `n_words`, and `first_doc_id` (where the start of the passage first occurs). All other
    characters are unchanged, and every row is kept even if its text becomes empty.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    ship_library()

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def deduplicate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_units, batch_matches in batches:
            for start in range(0, len(batch_units), _DOCUMENT_BATCH_SIZE):
                chunk = slice(start, start + _DOCUMENT_BATCH_SIZE)
                pairs = zip(
                    batch_units[chunk].to_pylist(), batch_matches[chunk].to_pylist()
                )
                yield pa.array(
                    [
                        _remove_passages(u, m, min_words) if m else None
                        for u, m in pairs
                    ],
                    _DEDUP_RESULT_TYPE,
                )

    units = F.split("text", BOUNDARY_PATTERNS[unit])
    temp_col = unique_column_name(docs)
    matches_df = _find_repeated_units(docs, units, min_words)
    if within_units:
        matches_df = materialize(
            matches_df.join(find_repeated_runs(docs, min_words), "key", "full")
        )
    matches_struct = F.struct(*matches_df.drop("key").columns).alias(temp_col)
    joined_df = join_lookup(
        docs, document_key("text"), matches_df.select("key", matches_struct)
    )
    # Only send text to the Python UDF for documents that contain duplicates.
    result_df = joined_df.withColumn(
        temp_col, deduplicate(F.when(F.isnotnull(temp_col), units), temp_col)
    )
    output_columns = {
        "text": F.coalesce(F.col(temp_col)["text"], "text"),
        "removed": F.coalesce(F.col(temp_col)["removed"], F.array()),
    }
    return result_df.withColumns(output_columns).drop(temp_col)
