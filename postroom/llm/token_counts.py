"""Corpus token counts, in total and after truncation to any context limit.

Documents are tokenized once and aggregated by length. A corpus of T tokens has at most about
sqrt(2T) distinct lengths, so the exact histogram is tiny relative to the corpus. All other
statistics are derived from its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.tokenizing import token_count
from postroom.scale.scratch import materialize_with_metrics
from postroom.scale.windows import with_running_aggregates


def compute_length_histogram(docs: DataFrame, tokenizer_file: Path | str) -> DataFrame:
    """Return one row per distinct token length `n_tokens`, with its document count `n_docs`.

    `docs_at_least` and `tokens_at_least` sum over this length and all greater ones. `quantile` is
    the fraction of documents no longer than this, and `truncated_tokens` is the total token count
    after truncating to this length. `total_docs` and `total_tokens` are the same in every row.

    Only `text` is read. Null and empty texts have length 0, long texts are tokenized in full,
    duplicate rows are all counted, and empty input yields no rows.
    """
    lengths = docs.select(token_count("text", tokenizer_file).alias("n_tokens"))
    bin_tokens = F.col("n_tokens") * F.col("n_docs")
    histogram, (total_docs, total_tokens) = materialize_with_metrics(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")),
        F.sum("n_docs"),
        F.sum(bin_tokens),
    )
    suffix_sum_cols = {"docs_at_least": F.col("n_docs"), "tokens_at_least": bin_tokens}
    total_cols = {
        "total_docs": F.lit(total_docs).cast("long"),
        "total_tokens": F.lit(total_tokens).cast("long"),
    }
    cumulative = with_running_aggregates(
        histogram, [], [F.desc("n_tokens")], F.sum, suffix_sum_cols
    ).withColumns(total_cols)
    return cumulative.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count documents truncated (`docs_cut`) and tokens kept (`truncated_tokens`) per `context_limit`."""

    def build_totals_expr(limit: int) -> Column:
        # Suffix sums decrease with length, so max picks the first bin above the limit.
        long_docs, long_doc_tokens = (
            F.zeroifnull(
                F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)))
            )
            for suffix_sum_col in ("docs_at_least", "tokens_at_least")
        )
        remaining_tokens = (
            F.zeroifnull(F.max("total_tokens")) - long_doc_tokens + long_docs * limit
        )
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            long_docs.alias("docs_cut"),
            remaining_tokens.alias("truncated_tokens"),
        )

    return histogram.agg(
        F.array(*map(build_totals_expr, limits)).alias("answers")
    ).select(F.inline("answers"))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest length `n_tokens` covering each `share` of documents, or null if none."""

    def build_quantile_expr(probability: float) -> Column:
        length = F.min(F.when(F.col("quantile") >= probability, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return histogram.agg(
        F.array(*map(build_quantile_expr, probabilities)).alias("answers")
    ).select(F.inline("answers"))
