"""Mail archive analytics on Spark: ingest message metadata, enrich addresses and build reports."""

__version__ = "0.2.0"
