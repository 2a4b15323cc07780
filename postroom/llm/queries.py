"""Named queries that apply each operator, with production settings, to a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.llm import byte_bpe, maxscore, mixing, quality, sharding, simhash
from postroom.llm.documents import null_to_empty
from postroom.llm.repeated_passages import remove_repeated_passages
from postroom.llm.token_counts import compute_length_histogram
from postroom.llm.token_files import TokenFileReader, write_token_files
from postroom.llm.tokenizing import (
    pack_ids,
    token_ids,
    resolve_vocabulary_file,
    vocabulary_size,
)
from postroom.scale.scratch import new_scratch_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
NUM_SHARDS = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mix(docs: DataFrame) -> mixing.MixResult:
    """Build a mix with the input's total word count, cycling source weights through 5, 2 and 1."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_epochs=MAX_EPOCHS)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each row as byte-level BPE `ids`, with SHA-256 digests of the ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary(resolve_vocabulary_file(BYTE_BPE_RANKS_FILE))
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(vocabulary.pack("ids"), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count histogram, with the quantile and truncated total at each length."""
    return compute_length_histogram(
        read_table(spark, data_dir), resolve_vocabulary_file(WORD_TOKENIZER_FILE)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the default mix, along with its source's target."""
    return build_default_mix(read_table(spark, data_dir)).report()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to scratch storage and return each document's offset and checksum."""
    tokenizer = resolve_vocabulary_file(WORD_TOKENIZER_FILE)
    path = new_scratch_path(spark)
    ids = token_ids("text", tokenizer, EOS_TOKEN_ID).alias("ids")
    tokens_df = read_table(spark, data_dir).select("doc_id", ids)
    write_token_files(tokens_df, path, vocabulary_size(tokenizer))
    reader = TokenFileReader(spark, path)
    checksums_df = reader.documents().select(
        "place", F.crc32(pack_ids("ids")).alias("ids_crc32")
    )
    return (
        reader.index()
        .join(checksums_df, "place")
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each one whose id is divisible by 100."""
    vector = maxscore.quantize("embedding", 1024).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return maxscore.find_top_k_matches(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, 10
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return encode_with_digests(read_table(spark, data_dir)).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(
        read_table(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_HAMMING_DISTANCE,
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment to one of 16 shards, with its size and checksum.

    Shards are balanced by row count (the `rows` strategy). Adding a shard reassigns rows across all
    shards, so `grown_shard` is always null.
    """
    text_bytes = null_to_empty("text").cast("binary")
    metadata_df = read_table(spark, data_dir).select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    removed_words = F.expr(
        "aggregate(removed.n_words, 0L, (total, more) -> total + more)"
    )
    return deduplicated_df.withColumn("removed_words", removed_words)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and its `kept` flag."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir), report=metric_names
    )
    is_short = quality.violates_rule(quality.TOO_SHORT, metric_names)
    is_repetitive = quality.violates_rule(quality.REPETITIVE, metric_names)
    return evaluated_df.select(
        "doc_id", *metric_names, (is_short | is_repetitive).alias("base_failed"), "kept"
    )
