"""Test data builders and helpers for inspecting results. All test emails are synthetic."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postroom import schemas
from postroom.operators.enrich import enrich_addresses
from postroom.scale.skew import MIN_HOT_ROWS_SETTING
from postroom.sources.landing import Feed

TABLES = {
    "emails": schemas.EMAILS_SCHEMA,
    "emails_v1": schemas.EMAILS_V1_SCHEMA,
    "listing_pages": schemas.LISTING_PAGES_SCHEMA,
    "batch_responses": schemas.BATCH_RESPONSES_SCHEMA,
    "thread_documents": schemas.THREAD_DOCUMENTS_SCHEMA,
    "fetched_messages": schemas.FETCHED_MESSAGES_SCHEMA,
    "history_records": schemas.HISTORY_RECORDS_SCHEMA,
    "mail_labels": schemas.MAIL_LABELS_SCHEMA,
}
LANDED_AT = datetime(2024, 7, 2, tzinfo=UTC)

# Force small inputs through the large-scale code paths: disable automatic broadcast joins, treat
# repeated keys as hot keys, and don't coalesce shuffle partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "2",
}


def email(
    msg_id: str, sender: str | None = None, to: str | None = None, **columns
) -> dict:
    """Build an unenriched row of the emails table."""
    defaults = dict.fromkeys(("label_ids", *schemas.DERIVED_COLUMNS), "")
    return {**defaults, "msg_id": msg_id, "raw_from": sender, "raw_to": to, **columns}


def payload(**headers: str) -> dict:
    return {
        "headers": [
            {"name": n.replace("_", "-"), "value": v} for n, v in headers.items()
        ]
    }


def message(
    msg_id: str, thread_id: str = "t", sender: str = "ann@a.example", **fields
) -> dict:
    """Build a message in the mail service's response format."""
    return {
        "id": msg_id,
        "threadId": thread_id,
        "payload": payload(From=sender),
        **fields,
    }


def batch(batch_id: int, *messages: dict, **columns) -> dict:
    doc = json.dumps(
        {"parts": [{"statusCode": "200", "body": body} for body in messages]}
    )
    return {
        "batch_id": batch_id,
        "run_id": 1,
        "landed_at": LANDED_AT,
        "doc": doc,
        **columns,
    }


def thread_document(doc_id: int, thread_id: str | None, *messages: dict) -> dict:
    return {
        "doc_id": doc_id,
        "run_id": 1,
        "doc": json.dumps({"id": thread_id, "messages": messages}),
    }


def listing_page(page_id: int, *msg_ids: str, **columns) -> dict:
    doc = json.dumps({"messages": [{"id": msg_id} for msg_id in msg_ids]})
    page = {
        "page_id": page_id,
        "run_id": 1,
        "kind": "messages",
        "landed_at": LANDED_AT,
        "doc": doc,
    }
    return page | columns


def fetch(
    fetch_id: int, msg_id: str, date_ts: int | None = None, **headers: str
) -> dict:
    internal_date = None if date_ts is None else str(date_ts)
    row = {"fetch_id": fetch_id, "msg_id": msg_id, "internal_date": internal_date}
    return row | {"payload": payload(**headers)}


def change(history_id: int, msg_id: str, change_type: str, *labels: str) -> dict:
    row = {"history_id": history_id, "msg_id": msg_id, "change_type": change_type}
    return row | {"label_ids": list(labels)}


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def enriched(spark: SparkSession, emails: Iterable[dict]) -> DataFrame:
    return enrich_addresses(make_df(spark, schemas.EMAILS_SCHEMA, emails))


def land(spark: SparkSession, feed: Feed, landing_dir: str, *records: dict) -> None:
    """Write the records to the landing directory as a single file."""
    feed.land(make_df(spark, feed.schema, records).coalesce(1), landing_dir)


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a snapshot, using empty tables for any that are omitted."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def create_duckdb_connection(
    snapshot_dir: str, result: DataFrame | None = None
) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB, exposing the snapshot's tables as views and any query output as `result`."""
    db = duckdb.connect()
    for name in TABLES:
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{snapshot_dir}/{name}.parquet'")
    if result is not None:
        db.register("result", result.toArrow())
    return db


def collect_ordered_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        collect_ordered_rows(df, *columns),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats with a relative tolerance of 1e-9."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    if not ordered:
        actual = sorted(actual, key=non_float_key)
        expected = sorted(expected, key=non_float_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def plan(df: DataFrame) -> list[str]:
    """Return the lines of the physical plan with the tree prefixes stripped."""
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return [line.lstrip(" :+-") for line in plan_text.splitlines()]
