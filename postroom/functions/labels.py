"""Expressions for labels, which are ingested as an array and stored as a comma-separated string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName


def join_labels(labels: ColumnOrName) -> Column:
    """Join an array's non-null labels with commas, preserving order; '' if there are none."""
    return F.concat_ws(",", labels)


def has_label(label: str, labels: ColumnOrName = "label_ids") -> Column:
    """Check whether the comma-separated labels contain an exact match for `label`."""
    return F.find_in_set(F.lit(label), labels) > 0


def is_received(labels: ColumnOrName = "label_ids") -> Column:
    """Check whether a message is inbound, meaning it has neither the SENT nor the DRAFT label."""
    return ~(has_label("SENT", labels) | has_label("DRAFT", labels))
