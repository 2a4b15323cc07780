"""K-means segmentation of senders by message volume and label shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.labels import has_label
from postroom.scale.filters import filter_without_pushdown
from postroom.scale.scratch import materialize

SHARE_LABELS = {
    "unread_share": "UNREAD",
    "important_share": "IMPORTANT",
    "sent_share": "SENT",
    "spam_share": "SPAM",
}
_FEATURE_EXPRS = ("ln(num_emails)", *SHARE_LABELS)


def build_sender_profiles(emails: DataFrame) -> DataFrame:
    """Return each sender's message count and shares of unread, important, sent and spam mail."""
    shares = (
        F.avg(has_label(label).cast("int")).alias(name)
        for name, label in SHARE_LABELS.items()
    )
    with_sender = filter_without_pushdown(emails, F.expr("from_addr != ''"))
    return with_sender.groupBy("from_addr").agg(
        F.expr("count(*) AS num_emails"), *shares
    )


def segment_senders(
    emails: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return sender profiles with a `segment`, clustered on standardized log volume and shares.

    Most senders have only one or two messages, so many share a feature vector. K-means is fitted
    on the distinct vectors weighted by sender count, an equivalent problem with far fewer rows.
    """
    profiles = materialize(build_sender_profiles(emails))
    feature_stats = profiles.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in _FEATURE_EXPRS)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))
    scaled_exprs = (
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    )
    features = array_to_vector(F.array(*map(F.expr, scaled_exprs)))
    weighted = (
        profiles.groupBy("num_emails", *SHARE_LABELS)
        .count()
        .withColumn("features", features)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        weightCol="count",
        predictionCol="segment",
    )
    return (
        kmeans.fit(weighted)
        .transform(profiles.withColumn("features", features))
        .drop("features")
    )
