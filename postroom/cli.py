"""Command-line interface. Exits with a non-zero status if a job fails."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postroom.catalog import get_named_queries
from postroom.models.classifiers import NUM_FEATURES
from postroom.models.features import FEATURE_HEADERS
from postroom.models.triage import TriageModels, train_triage_models
from postroom.operators.enrich import enrich_addresses
from postroom.plans import (
    erasure,
    exports,
    fetching,
    incremental,
    maintenance,
    scheduled,
    sync,
)
from postroom.session import build_session
from postroom.sources.csv_files import read_database_dump, write_csv
from postroom.sources.datasets import SCOPES, ensure_datasets, get_message_table
from postroom.sources.landing import BATCHES, FETCHES, LISTINGS, THREADS
from postroom.sources.table import StoredTable
from postroom.streaming import arrivals, health, tables

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_STREAMING_REPORTS = {
    "daily-counts": (FETCHES, arrivals.stream_daily_counts),
    "sender-stats": (FETCHES, arrivals.stream_sender_stats),
    "fetch-errors": (BATCHES, health.stream_fetch_errors),
}
_RESPONSE_TYPES = {"batches": BATCHES, "threads": THREADS, "listings": LISTINGS}
_OPTIONS = {
    "--root": {"required": True, "help": "folder that holds the message tables"},
    "--scope": {"choices": SCOPES, "default": "all"},
    "--schema-version": {"type": int, "choices": (1, 2), "default": 2},
    "--landing": {"required": True, "help": "folder of landed files"},
    "--source": {"required": True, "help": "file or folder to take in"},
    "--csv": {"action": "store_true", "help": "CSV with a header instead of Parquet"},
    "--run-id": {"type": int, "required": True},
    "--first-number": {
        "type": int,
        "required": True,
        "help": "above any number landed so far",
    },
    "--whole-files": {
        "action": "store_true",
        "help": "one response per file, not per line",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--interval": {
        "help": "keep running, with a micro-batch this often, such as '1 minute'"
    },
    "--label": {"help": "take only threads with a message that has this label"},
    "--where": {
        "help": "and that meets this SQL condition, such as 'size_estimate > 5000'"
    },
    "--as-of-ms": {
        "type": int,
        "help": "epoch milliseconds to report as of; by default now",
    },
    "--everything": {
        "action": "store_true",
        "help": "also redo the rows enriched before",
    },
    "--keep-subject": {"action": "store_true", "help": "fill the SUBJECT column"},
    "--kind": {
        "choices": ("messages", "threads"),
        "default": "messages",
        "help": "of a listing",
    },
    "--sender": {"help": "the address to look up"},
    "--domain": {"help": "or the second-level domain"},
    "--since-ms": {
        "type": int,
        "help": "only mail from this time on, in epoch milliseconds",
    },
    "--until-ms": {
        "type": int,
        "help": "only mail before this time, in epoch milliseconds",
    },
    "--models": {"required": True, "help": "folder of the saved models"},
    "--features": {
        "type": int,
        "default": NUM_FEATURES,
        "help": "hash buckets of a label model",
    },
    "--snapshot --root": {
        "required": True,
        "help": "folder of Parquet tables, or of live ones",
    },
    "--format": {"choices": ("parquet", "csv", "single-csv"), "default": "parquet"},
    "report": {"choices": list(_STREAMING_REPORTS)},
    "statement": {"help": "Spark SQL, in which the table is called emails"},
    "feed": {"choices": list(_RESPONSE_TYPES)},
    "addresses": {"nargs": "+"},
    "name": {
        "metavar": "name",
        "choices": list(get_named_queries()),
        "help": "see the list command",
    },
}
_NUMBERING_OPTIONS = ("--run-id", "--first-number")
_TIME_RANGE_OPTIONS = ("--since-ms", "--until-ms")
_TABLE_OPTIONS = ("--root", "--scope", "--schema-version")
_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, options
        return handler

    return register


def _table(spark: SparkSession, args: Arguments) -> StoredTable:
    return get_message_table(spark, args.root, args.scope, args.schema_version)


def _write(df: DataFrame, args: Arguments) -> None:
    if args.format == "parquet":
        df.write.parquet(args.output)
    else:
        write_csv(df, args.output, single_file=args.format == "single-csv")


@_register_command("init", "--root")
def _init(spark: SparkSession, args: Arguments) -> None:
    """Create any missing message tables and show a summary of all four."""
    ensure_datasets(spark, args.root).show()


@_register_command("import", "--source", *_TABLE_OPTIONS, "--csv")
def _import(spark: SparkSession, args: Arguments) -> None:
    """Initialize a message table from existing Parquet data or a CSV database dump."""
    table = _table(spark, args)
    if args.csv:
        dump_df = read_database_dump(spark, args.source, table.schema)
        table.replace(dump_df, base=table.require_empty())
    else:
        table.adopt(args.source)


@_register_command(
    "land",
    "feed",
    "--source",
    "--landing",
    *_NUMBERING_OPTIONS,
    "--kind",
    "--whole-files",
)
def _land(spark: SparkSession, args: Arguments) -> None:
    """Assign sequence numbers to raw JSON responses and append them to a landing directory."""
    feed = _RESPONSE_TYPES[args.feed]
    numbering_args = (args.run_id, args.first_number)
    feed.land(
        feed.wrap(spark, args.source, *numbering_args, args.kind, args.whole_files),
        args.landing,
    )


@_register_command("plan", "--landing", "--root", "--scope", "--output")
def _plan(spark: SparkSession, args: Arguments) -> None:
    """Write a fetch plan for the pending messages and threads in the landed listings."""
    plan = fetching.plan_fetch(spark, args.landing, args.root, args.output, args.scope)
    print(f"{plan.num_known} known, {plan.num_new} to fetch")


@_register_command("mirror", "--landing", "--root", "--scope")
def _mirror(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed batches, apply the change history, and enrich the table."""
    scheduled.run_mirror_cycle(spark, args.landing, args.root, args.scope)


@_register_command("sync", "--landing", "--root", "--scope")
def _sync(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed message batches, then enrich the table."""
    result = scheduled.sync_and_enrich(spark, args.landing, args.root, args.scope)
    print(f"{result.num_known} known, {result.num_new} new, {result.num_total} stored")


@_register_command(
    "sync-stream", "--landing", "--root", "--scope", "--checkpoint", "--interval"
)
def _sync_stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest and enrich only the batch files that landed since the last run."""
    table = get_message_table(spark, args.root, args.scope)
    responses_df = BATCHES.stream(spark, args.landing)
    tables.sync_stream(
        responses_df, table, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command(
    "sync-threads", "--landing", "--root", "--scope", "--label", "--where"
)
def _sync_threads(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed threads into the version 1 table."""
    table = get_message_table(spark, args.root, args.scope, version=1)
    condition = F.expr(args.where) if args.where else None
    result = sync.sync_threads(args.landing, table, args.label, condition)
    print(
        f"{result.num_skipped_threads} threads skipped, {result.num_written} messages written"
    )


@_register_command("sync-report", "--landing", "--root", "--output", "--as-of-ms")
def _sync_report(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed threads, enrich, and publish the six standard reports."""
    scheduled.sync_enrich_report(
        spark, args.landing, args.root, args.output, args.as_of_ms
    )


@_register_command("enrich", *_TABLE_OPTIONS, "--everything")
def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Populate a table's address, host and domain columns."""
    maintenance.enrich_table(_table(spark, args), args.everything)


@_register_command("upsert", "--landing", "--root", "--scope")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert individually fetched messages from the landing directory."""
    table = get_message_table(spark, args.root, args.scope)
    maintenance.upsert_emails(table, FETCHES.read(spark, args.landing))


@_register_command("apply-history", "--landing", "--root", "--scope")
def _apply_history(spark: SparkSession, args: Arguments) -> None:
    """Merge label updates and deletions from the landed change log."""
    sync.sync_history(args.landing, get_message_table(spark, args.root, args.scope))


@_register_command("compact", *_TABLE_OPTIONS)
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table into a single commit and print the obsolete paths."""
    print(*maintenance.compact_table(_table(spark, args)), sep="\n")


@_register_command("erase", "addresses", *_TABLE_OPTIONS, "--output", "--as-of-ms")
def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the given addresses' mail from a table and its reports; print the paths to delete."""
    table = _table(spark, args)
    obsolete_paths = erasure.erase_correspondents(
        table, args.addresses, args.output, args.as_of_ms
    )
    print(*obsolete_paths, sep="\n")


@_register_command("report", *_TABLE_OPTIONS, "--output", "--as-of-ms", "--csv")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish the six standard reports for an enriched table."""
    emails_df = _table(spark, args).read()
    if args.csv:
        print(
            exports.export_reports_csv(emails_df, args.output, as_of_ms=args.as_of_ms)
        )
    else:
        exports.publish_reports(emails_df, args.output, args.as_of_ms)


@_register_command("refresh", *_TABLE_OPTIONS, "--output")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Update the daily and domain reports with messages appended since the last refresh."""
    table = _table(spark, args)
    incremental.restate_daily_counts(table, f"{args.output}/daily_counts")
    incremental.refresh_domain_stats(
        table,
        f"{args.output}/{incremental.SENDER_STATE}",
        f"{args.output}/domain_stats",
    )


@_register_command(
    "follow", "report", "--landing", "--output", "--checkpoint", "--interval"
)
def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a stored report as files land."""
    feed, start_query = _STREAMING_REPORTS[args.report]
    stream_df = feed.stream(spark, args.landing)
    start_query(
        stream_df, args.output, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command("export", *_TABLE_OPTIONS, "--output", "--keep-subject")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all messages as CSV to a subdirectory named after the run timestamp."""
    emails_df = _table(spark, args).read()
    print(
        exports.export_messages_csv(
            emails_df, args.output, keep_subject=args.keep_subject
        )
    )


@_register_command("cluster", *_TABLE_OPTIONS, "--output")
def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Write copies of a table clustered for lookups by sender and by domain."""
    exports.cluster_emails(_table(spark, args).read(), args.output)


@_register_command(
    "lookup",
    "--source",
    "--sender",
    "--domain",
    *_TIME_RANGE_OPTIONS,
    "--output",
    "--format",
)
def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Look up messages by sender or domain in the cluster command's output and write them."""
    filters = {
        name: getattr(args, name)
        for name in ("sender", "domain", "since_ms", "until_ms")
    }
    _write(exports.lookup_emails(spark, args.source, **filters), args)


@_register_command("train", *_TABLE_OPTIONS, "--models", "--until-ms", "--features")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train spam, importance and category models on a table and save them to a new directory."""
    train_triage_models(
        _table(spark, args).read(), args.models, args.until_ms, args.features
    )


@_register_command("score", *_TABLE_OPTIONS, "--models", "--output", "--format")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a table's received messages with the saved models and write the predictions."""
    emails_df = enrich_addresses(_table(spark, args).read(), FEATURE_HEADERS)
    _write(TriageModels(args.models).verdicts(emails_df), args)


@_register_command(
    "triage",
    "--landing",
    *_TABLE_OPTIONS,
    "--models",
    "--output",
    "--checkpoint",
    "--interval",
)
def _triage(spark: SparkSession, args: Arguments) -> None:
    """Append the saved models' predictions for individually fetched messages not yet stored."""
    fetches_df = FETCHES.stream(spark, args.landing)
    emails_df = _table(spark, args).read()
    paths = args.models, args.output, args.checkpoint
    arrivals.stream_triage(
        fetches_df, emails_df, *paths, args.interval
    ).awaitTermination()


@_register_command("query", "name", "--snapshot --root", "--output", "--format")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a snapshot or live tables and write the result to a new directory."""
    _write(get_named_queries()[args.name](spark, args.snapshot), args)


@_register_command("sql", "statement", *_TABLE_OPTIONS, "--output", "--format")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run ad hoc SQL on a message table and write the result to a new directory."""
    _table(spark, args).read().createOrReplaceTempView("emails")
    _write(spark.sql(args.statement), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postroom", description="Mail archive analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(*option.split(), **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postroom").setLevel(logging.INFO)
    handler, _ = _commands[args.command]
    handler(build_session(f"postroom {args.command}"), args)
