"""Named queries that train a model on a snapshot's older emails and apply it to newer ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postroom.functions.times import DAY_MS, RECENT_DAYS
from postroom.models import classifiers, forecast, segments, suggestions
from postroom.models.features import FEATURE_HEADERS
from postroom.operators.enrich import enrich_addresses
from postroom.scale.scratch import new_scratch_path
from postroom.scale.sizes import repartition_if_small
from postroom.schemas import PARTICIPANT_HEADERS
from postroom.snapshot import AS_OF_MS, Snapshot

TRAINING_CUTOFF_MS = AS_OF_MS - RECENT_DAYS * DAY_MS
FORECAST_START = date(2024, 6, 3)


def _load_emails_with_feature_headers(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_addresses(
        repartition_if_small(Snapshot(spark, folder).emails()), FEATURE_HEADERS
    )


def spam_classifier(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Return spam scores for emails received since the cutoff, training on earlier emails."""
    emails = _load_emails_with_feature_headers(spark, folder)
    return classifiers.train_and_score(
        emails, "SPAM", cutoff_ms, new_scratch_path(spark)
    )


def importance_scores(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Return priority inbox scores for emails received since the cutoff."""
    emails = _load_emails_with_feature_headers(spark, folder)
    return classifiers.train_and_score(
        emails, "IMPORTANT", cutoff_ms, new_scratch_path(spark)
    )


def category_classifier(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Predict a category for emails received since the cutoff and older emails that lack one."""
    emails = _load_emails_with_feature_headers(spark, folder)
    return classifiers.train_and_categorise(emails, cutoff_ms, new_scratch_path(spark))


def sender_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group senders into five segments, such as colleagues, newsletters and spammers."""
    return segments.segment_senders(Snapshot(spark, folder).enriched("from"))


def domain_volume_forecast(
    spark: SparkSession, folder: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily volume per established sender domain."""
    return forecast.domain_volume_forecast(
        Snapshot(spark, folder).enriched("from"), start_date
    )


def recipient_suggestions(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Return the five most likely next recipients for each internal sender."""
    emails = Snapshot(spark, folder).enriched(*PARTICIPANT_HEADERS)
    return suggestions.suggest_recipients(emails, cutoff_ms)
