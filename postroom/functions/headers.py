"""Lookups on message headers, an ordered array of (name, value) that may contain duplicates."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName, as_column

_MESSAGE_ID_PATTERN = "<[^<>]++>"


def get_header(name: str, headers: ColumnOrName = "payload.headers") -> Column:
    """Return the value of the first header matching `name` (case-sensitive), or null if absent."""
    headers = as_column(headers)
    position = F.array_position(headers["name"], name).cast("int")
    return F.get(headers, position - 1)["value"]


def get_header_ignore_case(
    name: str, headers: ColumnOrName = "payload.headers"
) -> Column:
    """Return the value of the first header matching `name`, ignoring ASCII case."""
    pattern = rf"(?i)\A{re.escape(name)}\z"
    return F.get(F.filter(headers, lambda header: header["name"].rlike(pattern)), 0)[
        "value"
    ]


def extract_message_ids(value: ColumnOrName) -> Column:
    """Extract every `<message id>`, with brackets, from a header value; empty for null input."""
    return F.regexp_extract_all(
        F.coalesce(value, F.lit("")), F.lit(_MESSAGE_ID_PATTERN), 0
    )


def extract_first_message_id(value: ColumnOrName) -> Column:
    """Extract the first `<message id>` from a header value, or null if there is none."""
    return F.get(extract_message_ids(value), 0)
