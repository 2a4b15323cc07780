"""Flatten nested messages into message table rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postroom.functions.headers import get_header
from postroom.functions.labels import join_labels
from postroom.functions.text import to_long
from postroom.scale.windows import first_per_key
from postroom.schemas import DERIVED_COLUMNS, EMAIL_SCHEMAS_BY_VERSION, STORED_HEADERS


def filter_with_message_id(fetches: DataFrame) -> DataFrame:
    """Keep fetches with a non-empty `msg_id`."""
    return fetches.filter("msg_id != ''")


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch (highest `fetch_id`) for each message."""
    return first_per_key(
        filter_with_message_id(fetches), ["msg_id"], [F.desc("fetch_id")]
    )


@cache
def _stored_header_columns() -> dict[str, Column]:
    return {col_name: get_header(header) for col_name, header in STORED_HEADERS.items()}


@cache
def _table_columns() -> dict[str, Column]:
    columns = {
        "msg_id": F.col("msg_id"),
        "msg_thread_id": F.col("thread_id"),
        "label_ids": join_labels("label_ids"),
        "date_ts": to_long("internal_date"),
        "size_est": F.col("size_estimate"),
        "history_id": to_long("history_id"),
        **_stored_header_columns(),
        **dict.fromkeys(DERIVED_COLUMNS, F.lit("")),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def extract_headers(messages: DataFrame) -> DataFrame:
    """Add the seven stored headers as columns. Matching is case-sensitive, so `CC` is missed."""
    return messages.withColumns(_stored_header_columns())


def flatten_messages(
    messages: DataFrame,
    version: int = 2,
    keep_history_id: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flatten each message into a table row, with the enrichment columns set to ''.

    The timestamp is the mail service's internal date, never the Date header. `history_id` exists
    only in version 2 and is null unless `keep_history_id` is set. Columns in `carry` are passed
    through as the leading columns.
    """
    columns = _table_columns()
    if not keep_history_id:
        columns = {
            **columns,
            "history_id": F.expr("CAST(NULL AS BIGINT) AS history_id"),
        }
    return messages.select(
        *carry, *(columns[name] for name in EMAIL_SCHEMAS_BY_VERSION[version].names)
    )
