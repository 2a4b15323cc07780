"""Tests for category models that are too large to broadcast."""

import random
from itertools import product

import pytest

from postroom.models import classifiers
from tests.samples import email, enriched, rows
from tests.shuffles import broadcasting_up_to, measure_shuffle_bytes

WORDS = ["".join(letters) for letters in product("abcdef", repeat=2)]


def mail(count: int, seed: int) -> list[dict]:
    """Generate synthetic emails from many senders with a small shared subject vocabulary."""
    rng = random.Random(seed)
    return [
        email(
            rng.randbytes(8).hex(),
            f"s{rng.randrange(1000)}@d{rng.randrange(500)}.test",
            raw_subject=" ".join(rng.sample(WORDS, 20)),
            label_ids=f"CATEGORY_{rng.randrange(3)}",
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("category") / "model")
    classifiers.train_category_model(enriched(spark, mail(3000, seed=1)), model_path)
    return model_path


def test_common_tokens_are_not_shuffled_individually(spark, model):
    emails_df = enriched(spark, mail(3000, seed=2))

    def predict():
        rows(classifiers.predict_category(emails_df, model), "predicted_category")

    with broadcasting_up_to(spark, 12_000):
        assert measure_shuffle_bytes(spark, predict) < 3000 * 400


@pytest.mark.parametrize("limit", [-1, 3_000])
def test_predictions_are_independent_of_broadcast_threshold(spark, model, limit):
    training_emails = mail(100, seed=1)
    edge_cases = [
        email(None),
        email("blank"),
        training_emails[0],
        training_emails[1] | {"msg_id": training_emails[2]["msg_id"]},
    ]
    emails_df = enriched(spark, training_emails + mail(100, seed=2) + edge_cases)
    expected = rows(classifiers.predict_category(emails_df, model))
    with broadcasting_up_to(spark, limit):
        assert rows(classifiers.predict_category(emails_df, model)) == expected
