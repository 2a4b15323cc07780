"""Named queries over the contact graph and the reply graph of a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from postroom.graph import audiences, contacts, identities, replies
from postroom.schemas import PARTICIPANT_HEADERS
from postroom.snapshot import Snapshot
from postroom.sources.landing import FETCHES


def _load_emails_with_participants(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).enriched(*PARTICIPANT_HEADERS)


def mutual_contacts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return address pairs that have exchanged email in both directions."""
    return contacts.mutual_contacts(_load_emails_with_participants(spark, snapshot_dir))


def contact_components(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the connected components of the mutual contact graph."""
    return contacts.contact_components(
        _load_emails_with_participants(spark, snapshot_dir)
    )


def contact_communities(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly email one another."""
    return contacts.detect_contact_communities(
        _load_emails_with_participants(spark, snapshot_dir)
    )


def contact_pagerank(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each address's PageRank in the sender-recipient graph."""
    return contacts.compute_contact_pagerank(
        _load_emails_with_participants(spark, snapshot_dir)
    )


def contact_identities(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group addresses that belong to the same person or organisation."""
    return identities.resolve_contact_identities(
        _load_emails_with_participants(spark, snapshot_dir)
    )


def similar_senders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find sender pairs with nearly the same recipient mailboxes."""
    return audiences.find_similar_senders(
        Snapshot(spark, snapshot_dir).enriched("from", "delivered_to")
    )


def reply_trees(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Derive each fetched message's parent, root and depth from its headers."""
    return replies.build_reply_trees(Snapshot(spark, snapshot_dir).feed(FETCHES))


def rethread_conversations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group fetched messages into conversations across split threads and mailboxes."""
    return replies.rethread_conversations(Snapshot(spark, snapshot_dir).feed(FETCHES))
