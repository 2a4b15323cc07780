"""Schemas for the message table, the mail service's documents and the landed feeds."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARTICIPANT_HEADERS = ("from", "to", "cc", "bcc")
ADDRESS_HEADERS = (*PARTICIPANT_HEADERS, "delivered_to", "reply_to")

# Headers retained during ingestion, as a mapping from column name to exact header name.
STORED_HEADERS = {
    "raw_from": "From",
    "raw_to": "To",
    "raw_cc": "Cc",
    "raw_bcc": "Bcc",
    "raw_delivered_to": "Delivered-To",
    "raw_reply_to": "Reply-To",
    "raw_subject": "Subject",
}


def derived_columns(header: str) -> tuple[str, str, str]:
    """Return the names of a header's address, host and second-level domain columns.

    FROM and TO are SQL keywords, so their address columns have a suffix.
    """
    address_col = f"{header}_addr" if header in ("from", "to") else header
    return address_col, f"{header}_host", f"{header}_2ld"


DERIVED_COLUMNS = tuple(
    name for header in ADDRESS_HEADERS for name in derived_columns(header)
)

_RAW_FIELDS = {
    "msg_id": STRING,
    "msg_thread_id": STRING,
    "label_ids": STRING,
    **{f"raw_{header}": STRING for header in ADDRESS_HEADERS},
    "date_ts": LONG,
    "raw_subject": STRING,
    "size_est": LONG,
}
RAW_COLUMNS = tuple(_RAW_FIELDS)

# The message table. Version 1 is loaded from threads, version 2 from message batches.
EMAILS_V1_SCHEMA = make_struct(**_RAW_FIELDS, **dict.fromkeys(DERIVED_COLUMNS, STRING))
EMAILS_SCHEMA = make_struct(
    **_RAW_FIELDS, history_id=LONG, **dict.fromkeys(DERIVED_COLUMNS, STRING)
)
EMAIL_SCHEMAS_BY_VERSION = {1: EMAILS_V1_SCHEMA, 2: EMAILS_SCHEMA}

MAIL_LABELS_SCHEMA = make_struct(label_id=STRING, label_name=STRING, label_type=STRING)

# JSON documents from the mail service. Only the fields that are read are declared.
_HEADERS_SCHEMA = ArrayType(make_struct(name=STRING, value=STRING))
MESSAGE_SCHEMA = make_struct(
    id=STRING,
    threadId=STRING,
    labelIds=ArrayType(STRING),
    payload=make_struct(headers=_HEADERS_SCHEMA),
    sizeEstimate=LONG,
    historyId=STRING,
    internalDate=STRING,
)
THREAD_SCHEMA = make_struct(id=STRING, messages=ArrayType(MESSAGE_SCHEMA))
BATCH_SCHEMA = make_struct(
    parts=ArrayType(make_struct(statusCode=STRING, body=MESSAGE_SCHEMA))
)
LISTING_SCHEMA = make_struct(
    threads=ArrayType(make_struct(id=STRING)),
    messages=ArrayType(make_struct(id=STRING)),
)
LISTING_STATUS_SCHEMA = make_struct(nextPageToken=STRING, error=STRING)

# Landed feeds. The first column is a sequence number; rows that share one are duplicates.
LISTING_PAGES_SCHEMA = make_struct(
    page_id=LONG,
    run_id=LONG,
    kind=STRING,
    page_token=STRING,
    landed_at=TIMESTAMP,
    doc=STRING,
)
BATCH_RESPONSES_SCHEMA = make_struct(
    batch_id=LONG, run_id=LONG, landed_at=TIMESTAMP, doc=STRING
)
THREAD_DOCUMENTS_SCHEMA = make_struct(
    doc_id=LONG, run_id=LONG, landed_at=TIMESTAMP, doc=STRING
)
FETCHED_MESSAGES_SCHEMA = make_struct(
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    msg_id=STRING,
    thread_id=STRING,
    label_ids=ArrayType(STRING),
    payload=make_struct(
        mime_type=STRING,
        headers=_HEADERS_SCHEMA,
        sections=ArrayType(
            make_struct(mime_type=STRING, filename=STRING, body_size=LONG)
        ),
    ),
    size_estimate=LONG,
    history_id=STRING,
    internal_date=STRING,
)
HISTORY_RECORDS_SCHEMA = make_struct(
    history_id=LONG,
    changed_at=TIMESTAMP,
    msg_id=STRING,
    change_type=STRING,
    label_ids=ArrayType(STRING),
)
