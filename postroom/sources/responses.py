"""Parse and flatten the mail service's JSON responses.

A response that is not one complete JSON object is rejected entirely. Deduplication is left to later
stages: it is far cheaper once the large documents have been reduced to narrow rows.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from postroom.schemas import (
    BATCH_SCHEMA,
    EMAILS_SCHEMA,
    LISTING_SCHEMA,
    STRING,
    THREAD_SCHEMA,
    make_struct,
)

ACCEPTED = "accepted"
BAD_STATUS = "bad_status"
NO_ID = "no_id"
UNREADABLE = "unreadable"

# Maps each message column to its source JSON field.
MESSAGE_FIELDS = {
    "msg_id": "id",
    "thread_id": "threadId",
    "label_ids": "labelIds",
    "payload": "payload",
    "size_estimate": "sizeEstimate",
    "history_id": "historyId",
    "internal_date": "internalDate",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# Generated randomly at runtime, so it cannot collide with a key in an existing document.
_SENTINEL_KEY = f"frame_{secrets.token_hex(16)}"


def _parse_with_sentinel(schema: StructType) -> Column:
    """Parse `doc` as the first value of a wrapper map that ends with a sentinel key.

    Spark ignores content after the first JSON value. The wrapper makes trailing content detectable:
    it causes a parse error, adds a key, or closes the map before the sentinel.
    """
    prefix = f'{{"{_SENTINEL_KEY}":{{"document":'
    suffix = f',"{_SENTINEL_KEY}":null}}}}'
    wrapper_schema = make_struct(
        **{_SENTINEL_KEY: MapType(STRING, schema)}, faulty=STRING
    )
    return F.from_json(
        F.concat(F.lit(prefix), "doc", F.lit(suffix)),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_complete_json(wrapped: Column) -> Column:
    return F.map_keys(wrapped[_SENTINEL_KEY]) == F.expr(
        f"array('document', '{_SENTINEL_KEY}')"
    )


def _parse_elements_separately(schema: StructType) -> Column:
    """Parse `doc` one array element at a time, so a malformed element does not affect the rest."""
    array_fields = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    wrapped = _parse_with_sentinel(
        make_struct(
            **{
                n: ArrayType(STRING) if n in array_fields else STRING
                for n in schema.names
            }
        )
    )

    def parse_field(field: StructField) -> Column:
        value = wrapped[_SENTINEL_KEY]["document"][field.name]
        if field.name in array_fields:
            value = F.transform(
                value, lambda text: F.from_json(text, field.dataType.elementType)
            )
        return value.alias(field.name)

    return F.when(_is_complete_json(wrapped), F.struct(*map(parse_field, schema)))


def with_parsed_document(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse `doc` into a `document` column, which is null unless `doc` is a complete JSON object."""
    wrapped = F.col("framed")
    matches_schema = _is_complete_json(wrapped) & F.isnull("framed.faulty")
    document = F.when(matches_schema, wrapped[_SENTINEL_KEY]["document"]).when(
        F.col("doc").rlike(r"\A\s*+\{"), _parse_elements_separately(schema)
    )
    parsed_df = responses.withColumn("framed", _parse_with_sentinel(schema))
    return parsed_df.withColumn("document", document).drop("framed")


def _explode_array(documents: DataFrame, array_field: str) -> DataFrame:
    """Explode an array field into `pos` and `element`; a null array yields one row at position -1."""
    elements = F.col(f"document.{array_field}")
    is_unreadable = elements.isNull()
    padded = F.coalesce(elements, F.array(F.lit(None)))
    return (
        documents.withColumns(
            {"unreadable": is_unreadable, "doc": F.when(is_unreadable, F.col("doc"))}
        )
        .select("*", F.posexplode(padded).alias("pos", "element"))
        .withColumn("pos", F.expr("if(unreadable, -1, pos)"))
    )


def _message_columns(message_col: str) -> list[Column]:
    return [
        F.expr(f"{message_col}.{field} AS {name}")
        for name, field in MESSAGE_FIELDS.items()
    ]


def classify_batch_part(part: Column) -> Column:
    """Return `ACCEPTED` for a valid batch part, otherwise its rejection reason."""
    return (
        F.when(~part["statusCode"].eqNullSafe("200"), BAD_STATUS)
        .when(part["body"]["id"] != "", ACCEPTED)
        .otherwise(NO_ID)
    )


def explode_batch_parts(responses: DataFrame) -> DataFrame:
    """Return one row per batch response part, with its `outcome` and message columns.

    An unreadable response yields one row at position -1. Only those rows keep the raw text in `doc`.
    """
    outcome = F.when(F.col("unreadable"), UNREADABLE).otherwise(
        classify_batch_part(F.col("element"))
    )
    return _explode_array(
        with_parsed_document(responses, BATCH_SCHEMA), "parts"
    ).select(
        "batch_id",
        "pos",
        "run_id",
        "landed_at",
        F.col("element.statusCode").alias("status_code"),
        outcome.alias("outcome"),
        "doc",
        *_message_columns("element.body"),
    )


def explode_thread_messages(documents: DataFrame) -> DataFrame:
    """Return one row per message in each thread document, with its `outcome`.

    An unreadable document yields one row at position -1. Only those rows keep the raw text in `doc`.
    """
    outcome = (
        F.when(F.col("element.id") != "", ACCEPTED)
        .when(F.col("unreadable"), UNREADABLE)
        .otherwise(NO_ID)
    )
    threads = with_parsed_document(documents, THREAD_SCHEMA).withColumn(
        "doc_thread_id", F.col("document.id")
    )
    return _explode_array(threads, "messages").select(
        "doc_id",
        "pos",
        "run_id",
        "landed_at",
        "doc_thread_id",
        outcome.alias("outcome"),
        "doc",
        *_message_columns("element"),
    )


def accepted(exploded_df: DataFrame) -> DataFrame:
    """Return the accepted rows from `explode_batch_parts` or `explode_thread_messages`."""
    return exploded_df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "doc")


def get_rejected_rows(exploded_df: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their rejection reason, dropping message content."""
    content_columns = {*MESSAGE_FIELDS, *EMAILS_SCHEMA.names} - {"msg_id"}
    return (
        exploded_df.filter(F.col("outcome") != ACCEPTED)
        .drop(*content_columns)
        .distinct()
    )


def extract_listed_ids(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Return one row per ID in each listing page, with its position in the page.

    If `kind` is given, only pages of that kind (`messages` or `threads`) are included.
    """
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    ids = F.expr(
        "CASE kind WHEN 'messages' THEN document.messages.id"
        " WHEN 'threads' THEN document.threads.id END"
    )
    entries = F.posexplode(ids).alias("pos", "listed_id")
    return (
        with_parsed_document(pages, LISTING_SCHEMA)
        .select("page_id", "run_id", "kind", "landed_at", entries)
        .filter("listed_id != ''")
    )
