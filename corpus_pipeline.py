"""Training corpus pipeline: filter, deduplicate (documents, then passages), mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns, including any extra ones. Every stage processes texts
without truncation, accepts null and duplicate ids, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.llm import queries
from postroom.llm.documents import WORD_PATTERN
from postroom.llm.quality import drop_low_quality
from postroom.llm.repeated_passages import remove_repeated_passages
from postroom.llm.simhash import drop_near_duplicates
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_HAMMING_DISTANCE,
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages, update `n_chars`, and drop documents left with no words.

    Rows with nothing to remove, such as those with null or empty text, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed") == 0
    filtered_df = filter_without_pushdown(
        deduped_df, is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times using the default mix, excluding rows with no words."""
    return queries.build_default_mix(docs).select(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null or empty text) and a digest of the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeats),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
