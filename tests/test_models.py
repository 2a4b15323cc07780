"""Tests that evaluate the models on held-out emails."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from postroom.catalog import render_sql
from postroom.functions.times import DAY_MS
from postroom.models import classifiers, forecast, queries, segments, suggestions
from postroom.models.features import FEATURE_HEADERS
from postroom.snapshot import Snapshot
from postroom.streaming.queries import stream_triage
from tests import quality
from tests.samples import (
    assert_same_rows,
    create_duckdb_connection,
    email,
    enriched,
    rows,
)

CUTOFF_MS = queries.TRAINING_CUTOFF_MS
RECEIVED_MAIL_SQL = (
    f"SELECT * FROM ({render_sql('mail_facts')}) WHERE NOT labels && ['SENT', 'DRAFT']"
)


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.spam_classifier, "SPAM", 0.9),
        (queries.importance_scores, "IMPORTANT", 0.8),
    ],
)
def test_label_scores_exceed_minimum_auc(spark, archive, query, label, least):
    db = create_duckdb_connection(archive, query(spark, archive))
    label_column = f"is_{label.lower()}"
    assert quality.area_under_curve(db, label_column) > least
    holdout_sql = f"({RECEIVED_MAIL_SQL}) WHERE coalesce(date_ts >= {CUTOFF_MS}, true)"
    assert_same_rows(
        db.sql(
            f"SELECT msg_id, {label_column} FROM result WHERE score BETWEEN 0 AND 1"
        ).fetchall(),
        db.sql(f"SELECT msg_id, '{label}' IN labels FROM {holdout_sql}").fetchall(),
    )


def test_sender_history_and_subject_both_affect_score(spark, tmp_path):
    training_rows = [
        ("boss@h", "plan", "IMPORTANT"),
        ("shop@h", "sale", ""),
        (None, None, ""),
    ] * 5
    holdout_rows = [
        ("boss@h", "plan"),
        ("new@h", "plan"),
        ("new@h", None),
        ("shop@h", "sale"),
    ]
    emails = [
        email(f"past{n}", sender, raw_subject=subject, label_ids=labels, date_ts=0)
        for n, (sender, subject, labels) in enumerate(training_rows)
    ]
    emails += [
        email(str(n), sender, raw_subject=subject)
        for n, (sender, subject) in enumerate(holdout_rows)
    ]
    model_path = str(tmp_path / "model")
    scored_df = classifiers.train_and_score(
        enriched(spark, emails), "IMPORTANT", 1, model_path
    )
    assert [msg_id for _, msg_id in rows(scored_df, "score", "msg_id")] == [
        "3",
        "2",
        "1",
        "0",
    ]


def test_saved_model_scores_all_emails_without_label_leakage(spark, awkward, tmp_path):
    emails_df = Snapshot(spark, awkward).enriched(*FEATURE_HEADERS)
    model_path = str(tmp_path / "model")
    classifiers.train_label_model(emails_df, "SPAM", model_path)
    scores = rows(
        classifiers.LabelModel(model_path).score(emails_df), "msg_id", "score"
    )
    assert len(scores) == emails_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    unlabelled_df = emails_df.drop("label_ids")
    assert (
        rows(classifiers.LabelModel(model_path).score(unlabelled_df), "msg_id", "score")
        == scores
    )


def test_categories_are_predicted_for_new_and_uncategorised_emails(spark, archive):
    db = create_duckdb_connection(archive, queries.category_classifier(spark, archive))
    assert quality.category_accuracy(db) > 0.8
    expected_sql = f"""
        SELECT msg_id, if(len(found) = 1, found[1], NULL) AS given
        FROM (
            SELECT *, list_distinct([l FOR l IN labels IF l ^@ 'CATEGORY_']) AS found
            FROM ({RECEIVED_MAIL_SQL})
        )
        WHERE coalesce(date_ts >= {CUTOFF_MS}, true) OR given IS NULL
    """
    actual_sql = "SELECT msg_id, given_category FROM result WHERE predicted_category ^@ 'CATEGORY_'"
    assert_same_rows(db.sql(actual_sql).fetchall(), db.sql(expected_sql).fetchall())


def test_single_known_category_is_always_predicted(spark, tmp_path):
    emails = [
        email("m1", label_ids="CATEGORY_A,CATEGORY_A", date_ts=0),
        email("m2", label_ids="CATEGORY_A,CATEGORY_B", date_ts=0),
        email("m3", label_ids="CATEGORY_B"),
    ]
    predictions_df = classifiers.train_and_categorise(
        enriched(spark, emails), 1, str(tmp_path / "model")
    )
    assert rows(predictions_df) == [
        ("m2", None, "CATEGORY_A"),
        ("m3", "CATEGORY_B", "CATEGORY_A"),
    ]


@pytest.mark.parametrize("snapshot", ["archive", "awkward"])
def test_sender_segments_form_compact_clusters(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    db = create_duckdb_connection(
        snapshot_dir, queries.sender_segments(spark, snapshot_dir)
    )
    nearest_centroid_rate, unexplained_variance = quality.segment_fit(db)
    assert nearest_centroid_rate > 0.99 and unexplained_variance < 0.6
    label_shares_sql = ", ".join(
        f"avg(if('{label}' IN labels, 1, 0))"
        for label in segments.SHARE_LABELS.values()
    )
    with_sender_sql = f"({render_sql('mail_facts')}) WHERE from_addr != ''"
    assert_same_rows(
        db.sql(
            "SELECT * EXCLUDE (segment) FROM result WHERE segment BETWEEN 0 AND 4"
        ).fetchall(),
        db.sql(
            f"SELECT from_addr, count(*), {label_shares_sql} FROM {with_sender_sql} GROUP BY 1"
        ).fetchall(),
    )


def test_senders_with_identical_features_form_one_segment(spark):
    emails_df = enriched(
        spark, [email("m1", "a@a.test"), email("m2", "b@a.test"), email("m3")]
    )
    assert rows(segments.segment_senders(emails_df), "segment") == [(0,), (0,)]


def test_forecast_error_is_comparable_to_weekday_mean_baseline(spark, archive):
    db = create_duckdb_connection(
        archive, queries.domain_volume_forecast(spark, archive)
    )
    assert quality.forecast_error_ratio(db) < 1.05
    expected_sql = f"""
        SELECT from_2ld, strftime(target, '%Y-%m-%d'), count(*) FILTER (day = target)
        FROM ({render_sql("mail_facts")}),
            range(DATE '2024-06-03', DATE '2024-07-01', INTERVAL 1 DAY) AS targets (target)
        GROUP BY from_2ld, target HAVING count(*) FILTER (day < DATE '2024-06-03') >= 50
    """
    actual_sql = "SELECT from_2ld, date, actual FROM result WHERE isfinite(forecast) AND forecast >= 0"
    assert_same_rows(db.sql(actual_sql).fetchall(), db.sql(expected_sql).fetchall())


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark):
    training_emails = [
        email(f"m{n}", "a@a.test", date_ts=-(n // 4 + 1) * 7 * DAY_MS)
        for n in range(400)
    ]
    excluded_emails = [email(f"f{n}", "a@a.test", date_ts=DAY_MS) for n in range(99)]
    excluded_emails += [
        email("undated", "a@a.test"),
        email("unsigned", date_ts=-DAY_MS),
    ]
    forecast_df = forecast.domain_volume_forecast(
        enriched(spark, training_emails + excluded_emails), date(1970, 1, 1), days=7
    )
    forecast_rows = rows(forecast_df.select("date", "actual", F.round("forecast")))
    assert forecast_rows[:3] == [
        ("1970-01-01", 0, 4),
        ("1970-01-02", 99, 0),
        ("1970-01-03", 0, 0),
    ]


def test_recipient_suggestions_exceed_minimum_hit_rate(spark, archive):
    db = create_duckdb_connection(
        archive, queries.recipient_suggestions(spark, archive)
    )
    assert quality.suggestion_hit_rate(db) > 0.8
    ranks_and_counts_sql = """
        SELECT DISTINCT list_sort(list(place)), count(DISTINCT nullif(suggestion, address))
        FROM result GROUP BY address
    """
    assert db.sql(ranks_and_counts_sql).fetchall() == [([1, 2, 3, 4, 5], 5)]


def test_suggestions_use_fallbacks_until_candidates_are_exhausted(spark, as_if_huge):
    emails = [
        email("m1", "me@h", "often@h, once@h, me@h", label_ids="SENT", date_ts=1),
        email("m2", "me@h", "often@h", date_ts=2),
        email("m3", "caller@h", "me@h, popular@h", date_ts=3),
        email("m4", "me@h", "future@h", label_ids="SENT", date_ts=10),
        email("m5", "undated@h", "me@h", label_ids="SENT"),
    ]
    suggestions_df = suggestions.suggest_recipients(
        enriched(spark, emails), cutoff_ms=10
    )
    expected = enumerate(["often@h", "once@h", "caller@h", "popular@h"], start=1)
    assert rows(suggestions_df) == [
        ("me@h", rank, address) for rank, address in expected
    ]


def test_category_model_supports_high_cardinality_labels(spark, tmp_path):
    training_emails = [
        email(f"p{n}", f"s{n}@h", label_ids=f"CATEGORY_{n}", date_ts=0)
        for n in range(1001)
    ]
    emails_df = enriched(
        spark, training_emails + [email(str(n), f"s{n}@h") for n in (0, 1000, 500)]
    )
    predictions_df = classifiers.train_and_categorise(
        emails_df, 1, str(tmp_path / "model")
    )
    assert rows(predictions_df) == [
        (str(n), None, f"CATEGORY_{n}") for n in (0, 1000, 500)
    ]


def test_predicted_category_is_null_without_training_data(spark, tmp_path):
    predictions_df = classifiers.train_and_categorise(
        enriched(spark, [email("m1")]), 1, f"{tmp_path}/model"
    )
    assert rows(predictions_df) == [("m1", None, None)]


def test_stream_triage_scores_each_new_message_once(spark, archive):
    db = create_duckdb_connection(archive, stream_triage(spark, archive))
    expected_sql = f"""
        SELECT msg_id, min(fetch_id) FROM ({render_sql("flatten_messages")})
        ANTI JOIN emails USING (msg_id) GROUP BY msg_id
        HAVING NOT string_split(arg_min(label_ids, fetch_id), ',') && ['SENT', 'DRAFT']
    """
    actual = db.sql("SELECT msg_id, fetch_id FROM result").fetchall()
    assert_same_rows(actual, db.sql(expected_sql).fetchall())
    assert quality.category_accuracy(db) > 0.75
    predictions_pdf = db.sql("FROM result").df()
    for label_column, score_prefix, min_auc in [
        ("is_spam", "spam", 0.85),
        ("is_important", "importance", 0.7),
    ]:
        db.register(
            "result", predictions_pdf.rename(columns={f"{score_prefix}_score": "score"})
        )
        assert quality.area_under_curve(db, label_column) > min_auc
