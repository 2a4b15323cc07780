"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in a seeded random order and repeats them for further epochs if it
has too few words. A document's virtual finish time is its source's cumulative word count through
that document, divided by the source's target. Sorting by finish time interleaves the sources so
that every prefix of the mix has the target proportions, and the mix is truncated at the word
budget. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.llm.documents import (
    join_lookup,
    document_key,
    unique_column_name,
    word_count,
)
from postroom.llm.shuffling import draw, with_running_totals
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize, materialize_with_metrics, release
from postroom.scale.windows import with_running_aggregates


def _key() -> Column:
    return document_key("text", "source")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`: the `queued` documents and their scheduled reads (`turns`)."""

    queued: DataFrame
    turns: DataFrame

    def _copies(self, count_col: str) -> DataFrame:
        return self.turns.groupBy("key").agg(F.count("*").alias(count_col))

    def schedule(self) -> DataFrame:
        """Return one row per scheduled read, with its `epoch` and word offset (`start`)."""
        return self.turns.select(
            "key.doc_id", "queue.source", "epoch", "finish_time", "start"
        )

    def report(self) -> DataFrame:
        """Return one row per distinct document, with its `copies` and sampled words (`taken`)."""
        return self.queued.join(self._copies("turns"), "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.zeroifnull("turns") * F.col("words")).alias("taken"),
            F.zeroifnull("turns").alias("copies"),
            "queue.source",
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return each original input row once for every time it occurs in the mix."""
        count_col = unique_column_name(docs)
        sampled_docs = join_lookup(docs, _key(), self._copies(count_col), "inner")
        return sampled_docs.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(count_col)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in source order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked_sources = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], F.sum, {"number": F.lit(1)}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_sources.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count by water-filling.

    A target is the source's weight times a shared scale factor, capped at its supply. The uncapped
    sources are those with the highest supply-to-weight ratios. Each possible number of uncapped
    sources implies a scale factor that exhausts the budget, and the largest factor is correct.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    supplies = doc_sizes.groupBy("queue").agg(
        (F.sum("words") * max_epochs).alias("supply")
    )
    sources, (total_supply,) = materialize_with_metrics(
        supplies.join(source_weights, "queue"), F.sum("supply")
    )
    order_by = [(F.col("supply") / F.col("weight")).desc(), "queue"]
    sum_cols = {"open_supply": F.col("supply"), "open_weight": F.col("weight")}
    running_totals = with_running_aggregates(sources, [], order_by, F.sum, sum_cols)
    candidate_scale = (F.col("open_supply") + (budget - total_supply)) / F.col(
        "open_weight"
    )
    scale = running_totals.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.select(
        "queue", F.least("supply", F.col("weight") * scale).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix whole documents up to `budget` words, which defaults to the input's total word count.

    `weights` needs `source` and `weight` columns. Each source's target is capped at `max_epochs`
    times its word count, and the excess is redistributed to the other sources by weight. Each
    source meets its target to within one document. The mix is deterministic for the same rows and
    seed.

    Null is treated as a regular source. Sources without a positive, finite weight are excluded, and
    a source with multiple weights uses the largest. Word counts cover the full text. Null and empty
    texts have no words and are never sampled. Duplicate rows (same id, text and source) are
    scheduled together, and each counts toward the budget. All other rows are separate documents,
    even if their ids are null or equal. Ties in finish time are broken by ascending id. Empty input
    produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    row_sizes = docs.select(
        _key().alias("key"), _null_safe_source_key(), word_count("text").alias("size")
    )
    distinct_docs = row_sizes.groupBy("key", "queue", "size").agg(
        F.sum("size").alias("words")
    )
    doc_sizes, (total_words,) = materialize_with_metrics(
        distinct_docs.withColumn("draw", draw(seed, "key")), F.sum("words")
    )
    budget = total_words if budget is None else budget

    shuffled_docs = with_running_totals(
        doc_sizes, ["queue"], "draw", "key", F.col("words")
    )
    targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    docs_with_targets = skew_aware_join(
        shuffled_docs, targets, "queue", "left", spread_by="key", keys_from=doc_sizes
    )
    queued_docs = materialize(
        docs_with_targets.withColumnRenamed("total", "source_size").fillna(
            0.0, "target"
        )
    )
    release(doc_sizes)

    # A document is a candidate in every epoch where its start offset is below its source's target.
    num_epochs_sql = f"int(least({max_epochs}, ceil((target - before) / source_size)))"
    candidates = queued_docs.filter("words > 0 AND before < target").selectExpr(
        "*", f"explode(sequence(0, {num_epochs_sql} - 1)) AS epoch"
    )
    finish_time = F.expr("(epoch * source_size + before + words) / target").alias(
        "finish_time"
    )
    timed_candidates = candidates.select("key", "queue", "words", "epoch", finish_time)
    interleaved = with_running_aggregates(
        timed_candidates, [], ["finish_time", "key"], F.sum, {"end": F.col("words")}
    )
    scheduled = interleaved.filter(F.col("end") <= budget).withColumn(
        "start", F.col("end") - F.col("words")
    )
    return MixResult(queued_docs, scheduled)
