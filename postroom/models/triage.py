"""Train, save and apply the spam, importance and category classifiers as one model set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postroom.functions.labels import has_label, is_received
from postroom.models import classifiers
from postroom.models.features import FEATURE_HEADERS
from postroom.operators.enrich import enrich_addresses
from postroom.scale.sizes import repartition_if_small


def train_triage_models(
    emails: DataFrame,
    model_dir: str,
    cutoff_ms: int | None = None,
    num_features: int = classifiers.NUM_FEATURES,
) -> None:
    """Train spam, importance and category models on received mail and save them to a new directory.

    If `cutoff_ms` is set, only messages dated before it are used for training.
    """
    received = emails.filter(is_received())
    if cutoff_ms is not None:
        received = received.filter(received["date_ts"] < cutoff_ms)
    training_data = enrich_addresses(repartition_if_small(received), FEATURE_HEADERS)
    classifiers.train_label_model(
        training_data, "SPAM", f"{model_dir}/spam", num_features
    )
    classifiers.train_label_model(
        training_data, "IMPORTANT", f"{model_dir}/importance", num_features
    )
    classifiers.train_category_model(training_data, f"{model_dir}/category")


class TriageModels:
    """The models saved by `train_triage_models`, loaded from their directory."""

    def __init__(self, model_dir: str):
        self._spam = classifiers.LabelModel(f"{model_dir}/spam")
        self._importance = classifiers.LabelModel(f"{model_dir}/importance")
        self._category_path = f"{model_dir}/category"

    def verdicts(self, emails: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the scores, predicted category and actual labels of each received message.

        The labels are not used as model inputs. `emails` must have its `FEATURE_HEADERS` enriched.
        Columns in `carry` are passed through.
        """
        categorised = classifiers.predict_category(
            emails.filter(is_received()), self._category_path
        )
        scored = self._importance.score(
            self._spam.score(categorised, "spam_score"), "importance"
        )
        return scored.select(
            "msg_id",
            *carry,
            has_label("SPAM").alias("is_spam"),
            "spam_score",
            has_label("IMPORTANT").alias("is_important"),
            scored["importance"].alias("importance_score"),
            classifiers.given_category().alias("given_category"),
            "predicted_category",
        )
