"""Tests for the command-line interface."""

import json
import shlex

import pytest
from pyspark.errors import AnalysisException

from postroom.catalog import get_named_queries
from postroom.cli import main
from postroom.schemas import EMAILS_V1_SCHEMA
from postroom.sources.datasets import get_message_table
from postroom.sources.landing import BATCHES, FETCHES, HISTORY, THREADS
from postroom.sources.table import StoredTable
from tests.samples import batch, change, fetch, land, message, rows, thread_document


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_pipeline_from_landed_batches_to_reports_and_exports(
    spark, run, tmp_path, capsys
):
    land(spark, BATCHES, f"{tmp_path}/batches", batch(1, message("m1"), message("m2")))
    land(spark, BATCHES, f"{tmp_path}/stream", batch(2, message("m3")))
    land(spark, FETCHES, f"{tmp_path}/fetches", fetch(1, "m4", From="bo@b.example"))
    land(spark, HISTORY, f"{tmp_path}/history", change(1, "m2", "messageDeleted"))
    for command in [
        "sync --landing ~/batches",
        "sync-stream --landing ~/stream --checkpoint ~/checkpoint",
        "upsert --landing ~/fetches",
        "apply-history --landing ~/history",
        "enrich",
        "compact",
        "report --output ~/reports",
        "refresh --output ~/current",
        "cluster --output ~/lookup",
        "export --output ~/csv",
        "report --output ~/sheets --csv",
        "sql 'SELECT max(msg_id) FROM emails' --output ~/own",
    ]:
        run(f"{command} --root ~/root --scope inbox")
    assert "0 known, 2 new, 2 stored" in capsys.readouterr().out
    for output_dir in ("reports", "current"):
        report = StoredTable(spark, f"{tmp_path}/{output_dir}/domain_stats").read()
        assert rows(report, "from_2ld", "num_emails") == [
            ("a.example", 2),
            ("b.example", 1),
        ]
    assert StoredTable(spark, f"{tmp_path}/lookup/by_domain").read().count() == 3
    assert list(tmp_path.glob("csv/*/*.csv"))
    assert len({file.parent for file in tmp_path.glob("sheets/*/*/*.csv")}) == 6
    assert rows(spark.read.parquet(f"{tmp_path}/own")) == [("m4",)]
    assert get_message_table(spark, f"{tmp_path}/root", "all").latest() is None


def test_sync_threads_applies_filters(spark, run, tmp_path, capsys):
    inbox = thread_document(
        1, "t1", message("m1", "t1", labelIds=["INBOX"], sizeEstimate=9)
    )
    archived = thread_document(2, "t2", message("m2", "t2"))
    land(spark, THREADS, f"{tmp_path}/threads", inbox, archived)
    run("init --root ~/root")
    run(
        "sync-threads --landing ~/threads --root ~/root --label INBOX --where size_estimate>5"
    )
    assert "0 threads skipped, 1 messages written" in capsys.readouterr().out


def test_ingests_database_dump_and_raw_responses(spark, run, tmp_path):
    record = 'm1,t1,"",Ann <a@a.test>,,,,,,5,"two ""quoted""\nlines",7' + ',""' * 18
    (tmp_path / "dump.csv").write_text(
        f"{','.join(EMAILS_V1_SCHEMA.names).upper()}\n{record}\n"
    )
    document = {"id": "t2", "messages": [message("m2", "t2")]}
    (tmp_path / "thread.json").write_text(json.dumps(document, indent=2))
    run("init --root ~/root")
    run("import --source ~/dump.csv --csv --root ~/root --schema-version 1")
    with pytest.raises(FileExistsError):
        run("import --source ~/dump.csv --csv --root ~/root --schema-version 1")
    id_options = "--run-id 1 --first-number 1"
    run(
        f"land threads --source ~/thread.json --whole-files --landing ~/threads {id_options}"
    )
    run("sync-report --landing ~/threads --root ~/root --output ~/reports")
    emails = get_message_table(spark, f"{tmp_path}/root", version=1).read()
    assert rows(
        emails, "msg_id", "label_ids", "raw_to", "raw_subject", "from_addr"
    ) == [
        ("m1", "", None, 'two "quoted"\nlines', "a@a.test"),
        ("m2", "", None, None, "ann@a.example"),
    ]


def test_follow_updates_report_from_landed_files(spark, run, tmp_path):
    land(spark, FETCHES, f"{tmp_path}/fetches", fetch(1, "m1", 0))
    run(
        "follow daily-counts --landing ~/fetches --output ~/daily --checkpoint ~/checkpoint"
    )
    report = StoredTable(spark, f"{tmp_path}/daily").read()
    assert rows(report, "date", "num_emails") == [("1970-01-01", 1)]


def test_writes_named_query_as_csv(run, tmp_path, awkward):
    run(f"query message_count --snapshot {awkward} --output ~/out --format single-csv")
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == [
        "num_emails\n400\n"
    ]


def test_list_prints_one_line_per_named_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())


def test_job_failure_propagates(run):
    with pytest.raises(AnalysisException):
        run("sync --landing ~/missing --root ~/root")


def test_lands_listings_and_plans_fetches_against_live_table(
    spark, run, tmp_path, capsys
):
    (tmp_path / "page.json").write_text(
        json.dumps({"messages": [{"id": "m2"}, {"id": "m1"}]})
    )
    (tmp_path / "threads.json").write_text(json.dumps({"threads": [{"id": "t1"}]}))
    land_command = "land listings --landing ~/listings --run-id 3"
    run(f"{land_command} --source ~/page.json --first-number 8")
    run(f"{land_command} --source ~/threads.json --first-number 9 --kind threads")
    land(spark, BATCHES, f"{tmp_path}/landing/batches", batch(1, message("m1")))
    run("mirror --landing ~/landing --root ~/root")
    run("plan --landing ~/listings --root ~/root --output ~/plan")
    assert "1 known, 2 to fetch" in capsys.readouterr().out
    fetch_plan = spark.read.parquet(f"{tmp_path}/plan")
    assert rows(fetch_plan) == [
        ("messages", "m2", 3, 8, 0),
        ("threads", "t1", 3, 9, None),
    ]


def test_query_lookup_model_and_erase_commands_on_live_table(spark, run, tmp_path):
    spam = message(
        "m2", sender="win@b.test", labelIds=["SPAM", "CATEGORY_X"], internalDate="5"
    )
    land(spark, BATCHES, f"{tmp_path}/batches", batch(1, message("m1"), spam))
    land(
        spark,
        FETCHES,
        f"{tmp_path}/fetches",
        fetch(1, "m1"),
        fetch(2, "m3", From="win@b.test"),
    )
    for command in [
        "sync --landing ~/batches",
        "query thread_stats --output ~/threads",
        "cluster --output ~/copies",
        "train --models ~/models",
        "score --models ~/models --output ~/scores",
        "triage --models ~/models --landing ~/fetches --output ~/verdicts --checkpoint ~/progress",
        "erase win@b.test --output ~/reports",
    ]:
        run(f"{command} --root ~/root")
    run(
        "lookup --source ~/copies --domain B.test --since-ms 5 --until-ms 6 --output ~/found"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/threads"), "num_emails") == [(2,)]
    assert rows(spark.read.parquet(f"{tmp_path}/found"), "msg_id") == [("m2",)]
    scores = spark.read.parquet(f"{tmp_path}/scores").selectExpr(
        "msg_id", "spam_score > 0.5"
    )
    assert rows(scores) == [("m1", False), ("m2", True)]
    predictions = StoredTable(spark, f"{tmp_path}/verdicts").read()
    assert rows(predictions, "msg_id", "predicted_category") == [("m3", "CATEGORY_X")]
    assert rows(get_message_table(spark, f"{tmp_path}/root").read(), "msg_id") == [
        ("m1",)
    ]
