"""Tests for CSV exports and clustered lookup layouts that inspect the output files directly."""

import csv
from itertools import pairwise, product
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from postroom.plans import exports
from postroom.schemas import EMAILS_SCHEMA
from postroom.snapshot import Snapshot
from postroom.sources.csv_files import read_csv, write_csv
from tests.samples import email, make_df, rows


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file, parsed independently of Spark."""
    contents = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


def test_csv_round_trips_special_characters(spark, tmp_path):
    # Synthetic data: every short combination of the characters that CSV treats specially.
    texts = sorted(set(map("".join, product([*'",\r\n \\#\té\ufeff', ""], repeat=3))))
    input_rows = [(text, i, text) for i, text in enumerate(texts)]
    input_df = make_df(spark, "first string, id int, last string", input_rows)
    write_csv(input_df.orderBy("id"), str(tmp_path / "out"), single_file=True)
    assert rows(read_csv(spark, str(tmp_path / "out"), input_df.schema)) == rows(
        input_df
    )
    (records,) = read_csv_files(tmp_path / "out")
    assert records[1:] == [[text, str(i), text] for i, text in enumerate(texts)]


@pytest.mark.parametrize(("single_file", "num_files"), [(False, 4), (True, 1)])
def test_preserves_sort_order_across_files(
    spark, tmp_path, as_if_huge, single_file, num_files
):
    write_csv(
        spark.range(500).orderBy("id", ascending=False),
        str(tmp_path / "out"),
        single_file,
    )
    files = read_csv_files(tmp_path / "out")
    assert [file[0] for file in files] == [["id"]] * num_files
    assert [int(value) for file in files for (value,) in file[1:]] == list(
        range(499, -1, -1)
    )


def test_each_run_exports_to_separate_directory(spark, tmp_path):
    email_row = email(
        "m1", raw_reply_to="A@m.a.test, b@b.test", raw_subject="hi", date_ts=5
    )
    emails = make_df(spark, EMAILS_SCHEMA, [email_row])
    exports.export_messages_csv(emails, str(tmp_path), "first")
    exports.export_messages_csv(emails, str(tmp_path), "second", keep_subject=True)
    with pytest.raises(AnalysisException):
        exports.export_messages_csv(emails, str(tmp_path), "first")

    ((columns, record),) = read_csv_files(tmp_path / "first")
    headers = ["from", "to", "cc", "bcc", "reply_to", "delivered_to"]
    address_columns = [
        header + suffix for header in headers for suffix in ("", "_host", "_2ld")
    ]
    assert columns == [
        "MSG_ID",
        "THREAD_ID",
        *address_columns,
        "DATE",
        "SUBJECT",
        "SIZE_EST",
    ]
    assert {column: value for column, value in zip(columns, record) if value} == {
        "MSG_ID": "m1",
        "reply_to": "a@m.a.test,b@b.test",
        "reply_to_host": "m.a.test,b.test",
        "reply_to_2ld": "a.test,b.test",
        "DATE": "5",
    }
    assert read_csv_files(tmp_path / "second")[0][1][-2] == "hi"


def test_clustered_files_cover_consecutive_key_ranges(
    spark, awkward, as_if_huge, tmp_path
):
    clustered = exports.cluster_emails(Snapshot(spark, awkward).emails(), str(tmp_path))
    assert rows(clustered["by_sender"]) == rows(clustered["by_domain"])
    for name, key in [("by_sender", "from_addr"), ("by_domain", "from_2ld")]:
        files = sorted(
            unquote(urlparse(file).path) for file in clustered[name].inputFiles()
        )
        assert len(files) > 1
        sort_keys = [
            (row[key], row["date_ts"] is not None, row["date_ts"] or 0)
            for file in files
            for row in pq.ParquetFile(file).read([key, "date_ts"]).to_pylist()
        ]
        assert all(previous <= current for previous, current in pairwise(sort_keys))
