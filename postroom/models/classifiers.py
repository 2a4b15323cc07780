"""Spam, importance and category classifiers trained on historical emails.

All three are naive Bayes models over tokens, trained in one pass. The sender is one of the tokens,
so sender history affects the score, and unseen senders are scored on the other tokens. Label models
use feature hashing, so they have a fixed size and score without a shuffle. The category model is a
table of weights, so it can hold any number of categories and tokens.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.functions.labels import has_label, is_received
from postroom.models.features import with_tokens
from postroom.scale.joins import skew_aware_join
from postroom.scale.scratch import materialize, release
from postroom.scale.sizes import get_broadcast_threshold, fits_broadcast
from postroom.scale.skew import get_shuffle_partitions

# The number of hash buckets. Raise it for archives with millions of regular senders.
NUM_FEATURES = 1 << 16
SMOOTHING = 0.1
# Correlated tokens make naive Bayes overconfident. Dividing the log odds by this temperature
# preserves the ranking and stops scores from saturating at 0 and 1.
SOFTMAX_TEMPERATURE = 5

_CATEGORY_LABEL_PATTERN = "(?<![^,])CATEGORY_[^,]*+"
_CATEGORY_MODEL_SCHEMA = (
    "token string, category string, weight double, weight_per_token double"
)
# Sentinel token added to every message. Its model rows hold the category-level weights.
_PRIOR_TOKEN = ""
# Fixed-point scores (integer millionths) make sums order-independent, so ties are deterministic.
_SCORE_EXPR = "bigint(1e6 * (weight + weight_per_token * length))"
# Maximum tokens to broadcast from a model over the broadcast threshold; the rest join separately.
_MAX_COMMON_TOKENS = 50_000


def train_label_model(
    emails: DataFrame, label: str, path: str, num_features: int = NUM_FEATURES
) -> None:
    """Train a binary classifier for `label` on enriched emails and save it to a new directory."""
    examples = with_tokens(emails).select(
        "tokens", has_label(label).cast("long").alias("label")
    )
    # Add one empty example per class so the model has both classes even if the data lacks one.
    priors = emails.sparkSession.range(0, 2, numPartitions=1).select(F.array(), "id")
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    stages = [
        hashing_tf.setBinary(True),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol=""),
    ]
    Pipeline(stages=stages).fit(examples.union(priors)).save(path)


class LabelModel:
    """A binary classifier for one label, loaded from a saved model."""

    def __init__(self, path: str):
        self._model = PipelineModel.load(path)

    def score(self, emails: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score column in [0, 1], where higher means the label is more likely."""
        predictions = self._model.transform(with_tokens(emails))
        return predictions.withColumn(
            "evidence", vector_to_array("rawPrediction")
        ).selectExpr(
            *emails.columns,
            f"1 / (1 + exp((evidence[0] - evidence[1]) / {SOFTMAX_TEMPERATURE})) AS {output_col}",
        )


def given_category() -> Column:
    """Return a message's `CATEGORY_` label if it has exactly one, otherwise null."""
    labels = F.array_distinct(
        F.regexp_extract_all("label_ids", F.lit(_CATEGORY_LABEL_PATTERN), 0)
    )
    return F.when(F.size(labels) == 1, labels[0])


def _build_token_lists(emails: DataFrame, key_col: Column) -> DataFrame:
    tokens = F.array_distinct(F.array_append("tokens", _PRIOR_TOKEN)).alias("tokens")
    return with_tokens(emails).select(key_col, tokens)


def _explode_tokens(token_lists: DataFrame) -> DataFrame:
    exploded = token_lists.selectExpr(
        "*", "size(tokens) - 1 AS length", "explode_outer(tokens) token"
    )
    return exploded.drop("tokens").fillna({"token": _PRIOR_TOKEN})


def train_category_model(emails: DataFrame, path: str) -> None:
    """Train a category classifier on enriched emails and save it to a new directory.

    Only observed (token, category) pairs are stored, weighted relative to an unseen token. Each
    category also has a row with its log prior, and the unseen-token penalty as `weight_per_token`.
    """
    examples = emails.filter(given_category().isNotNull())
    tokens = _explode_tokens(
        _build_token_lists(examples, given_category().alias("category"))
    )
    counts = materialize(tokens.groupBy("token", "category").count())
    vocabulary_size = counts.select("token").distinct().count()
    is_prior = F.col("token") == _PRIOR_TOKEN
    smoothed_total = (
        F.sum(F.when(~is_prior, F.col("count"))) + SMOOTHING * vocabulary_size
    )
    priors = counts.groupBy(F.lit(_PRIOR_TOKEN).alias("token"), "category").agg(
        F.log(F.sum(F.when(is_prior, F.col("count")))).alias("weight"),
        F.log(SMOOTHING / smoothed_total).alias("weight_per_token"),
    )
    weight_expr = f"log1p(count / {SMOOTHING})"
    priors.union(
        counts.filter(~is_prior).selectExpr("token", "category", weight_expr, "0")
    ).write.parquet(path)
    release(counts)


def _get_frequent_token_weights(model: DataFrame) -> DataFrame:
    """Return all model rows for the most frequent tokens that fit the broadcast threshold."""
    size_bytes = F.expr(
        "sum(48 + octet_length(token) + octet_length(category)) AS size"
    )
    sort_keys = F.desc("weight"), "token"
    token_stats = model.groupBy("token").agg(
        F.max("weight").alias("weight"), size_bytes
    )
    top_tokens = token_stats.orderBy(*sort_keys).limit(_MAX_COMMON_TOKENS)
    cumulative = top_tokens.withColumn(
        "size", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    broadcastable = cumulative.filter(
        F.col("size") <= get_broadcast_threshold(model.sparkSession)
    )
    return model.join(F.broadcast(broadcastable), "token", "left_semi")


def _score_tokens(emails: DataFrame, model: DataFrame) -> DataFrame:
    """Return each message token's `score` for every category it was seen in during training.

    Joining every token to a large model would shuffle a row per token and category, so only rare
    tokens, such as most senders, use that join. Frequent tokens stay in their message's row and are
    broadcast-joined in the task that aggregates the message's scores.
    """
    token_lists = _build_token_lists(emails, F.col("msg_id"))
    columns = "msg_id", "category", f"{_SCORE_EXPR} AS score"
    if fits_broadcast(model):
        return (
            _explode_tokens(token_lists)
            .join(F.broadcast(model), "token")
            .selectExpr(*columns)
        )
    if not fits_broadcast(emails):
        # The token lists are read three times, and tokenization is the most expensive step.
        token_lists = materialize(token_lists)
    frequent_weights = F.broadcast(_get_frequent_token_weights(model))
    rare_tokens = _explode_tokens(token_lists).join(
        frequent_weights, "token", "left_anti"
    )
    rare_scores = skew_aware_join(
        rare_tokens, model, "token", spread_by="msg_id"
    ).selectExpr(*columns)
    combined = token_lists.unionByName(
        rare_scores.toDF("msg_id", "rare_category", "rare_score"),
        allowMissingColumns=True,
    ).repartition(get_shuffle_partitions(token_lists.sparkSession), "msg_id")
    return (
        combined.selectExpr(
            "*", "size(tokens) - 1 AS length", "explode_outer(tokens) token"
        )
        .join(frequent_weights, "token", "left")
        .selectExpr(
            "msg_id",
            "coalesce(rare_category, category) AS category",
            f"coalesce(rare_score, {_SCORE_EXPR}) AS score",
        )
        .filter("category IS NOT NULL")
    )


def predict_category(emails: DataFrame, path: str) -> DataFrame:
    """Add `predicted_category` using a saved category model; null if the model is empty."""
    model = emails.sparkSession.read.schema(_CATEGORY_MODEL_SCHEMA).parquet(path)
    token_scores = _score_tokens(emails, model)
    score = F.sum("score").alias("score")
    best_category = F.expr(
        "min(struct(-score, category)).category AS predicted_category"
    )
    predictions = (
        token_scores.groupBy("msg_id", "category")
        .agg(score)
        .groupBy("msg_id")
        .agg(best_category)
    )
    return emails.join(predictions, "msg_id", "left")


def _is_before_cutoff(cutoff_ms: int) -> Column:
    return F.isnotnull("date_ts") & (F.col("date_ts") < cutoff_ms)


def train_and_score(
    emails: DataFrame,
    label: str,
    cutoff_ms: int,
    model_path: str,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on emails received before the cutoff and score the rest, including undated ones."""
    received = emails.filter(is_received())
    train_label_model(
        received.filter(_is_before_cutoff(cutoff_ms)), label, model_path, num_features
    )
    scored = LabelModel(model_path).score(
        received.filter(~_is_before_cutoff(cutoff_ms))
    )
    return scored.select(
        "msg_id", has_label(label).alias(f"is_{label.lower()}"), "score"
    )


def train_and_categorise(
    emails: DataFrame, cutoff_ms: int, model_path: str
) -> DataFrame:
    """Train on categorised emails received before the cutoff and predict categories for the rest.

    Predictions are null if there is no training data.
    """
    received = emails.filter(is_received()).withColumn(
        "given_category", given_category()
    )
    to_predict = received.filter(
        ~_is_before_cutoff(cutoff_ms) | F.isnull("given_category")
    )
    train_category_model(received.filter(_is_before_cutoff(cutoff_ms)), model_path)
    predictions = predict_category(to_predict, model_path)
    return predictions.select("msg_id", "given_category", "predicted_category")
