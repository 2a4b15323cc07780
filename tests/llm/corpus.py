"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df, plan

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ka lo mi ren tus ve dar o pli ñu schö é the and".split()

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = (
    "key _key row id draw value before total stretch size words queue fingerprint group word ids"
    " place unit digest n_words n_tokens kept removed shard slot copies pattern time _salt _place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  it's   padded, isn't it?\n\n\nWe'll see\r\n",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é ́x",
    "no break em　wide\u0085next line \x1c\x1f end ",
    "日本語のテキスト 🙂👩‍👩‍👧 𝒳 ١٢٣ ½ 12345678901234567890",
    "nul\x00byte <|endoftext|> #*$%&|<> ﻿�",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    line_starts = range(0, num_words, line_words)
    return "\n".join(
        " ".join(words[start : start + line_words]) for start in line_starts
    )


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: unusual and very long texts, duplicate texts and rows, null and reused ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 70_000),
        *(generate_text(i % 12, 30 + i % 12) for i in range(20)),
    ]
    rows = [
        (3 * i - 7, text, ("web", "books", None)[i % 3]) for i, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_text(50, 25), "web"),
        (None, None, None),
        (None, None, None),
    ]
    return [
        *rows,
        rows[-1],
        rows[-1],
        (rows[-2][0], generate_text(51, 40), "web"),
        *null_id_rows,
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMA, rows).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_preserves_input_columns(result: DataFrame, *replaced_columns: str) -> None:
    preserved_columns = [
        name for name in COLLIDING_COLUMNS if name not in replaced_columns
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {
        value for row in result.select(*preserved_columns).collect() for value in row
    } == {"mine"}


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(result: DataFrame) -> bool:
    return any(re.search("Python|Arrow|Pandas", node) for node in plan(result))
