"""Command-line interface with one subcommand per job. A failed job reports its error and exits non-zero."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.feeds import BANK, CARD, FEEDS
from paysieve.jobs import ingest, maintenance, reporting, training
from paysieve.jobs.daily_run import daily_run
from paysieve.jobs.release import release_bank_feed
from paysieve.models.fraud_scores import MODEL_SPECS
from paysieve.operators.enrichment import amount_standing
from paysieve.plans.catalog import discover_queries
from paysieve.session import build_session
from paysieve.sources.csv_files import stage_csv_lines
from paysieve.sources.database import Connection, DatabaseStore
from paysieve.sources.files import FileSystemClient
from paysieve.sources.pacing import CountLimitedTopic
from paysieve.sources.reports import ReportFolder, utc_today
from paysieve.sources.source_layout import write_by_source
from paysieve.sources.store import ParquetStore, Store
from paysieve.sources.tables import read_table, write_table
from paysieve.sources.topics import BatchSource, FolderTopic, KafkaTopic, Topic
from paysieve.streaming import alerts, consumers, live_tables, scoring
from paysieve.workspace import new_working_folder

_KAFKA_SCHEME = "kafka://"
# Secrets come from the environment, where other users of the machine can't read them.
_CREDENTIAL_VARIABLES = {"user": "PAYSIEVE_DB_USER", "password": "PAYSIEVE_DB_PASSWORD"}
_TOKEN_KEY_VARIABLE = "PAYSIEVE_TOKEN_KEY"

_CONSUMERS = {
    "plain": consumers.consume,
    "monitored": consumers.consume_and_monitor,
    "strict": consumers.consume_strictly,
    "first-copies": consumers.consume_first_copies,
}
_TOPIC_STREAMING_JOBS = {
    "fraud-rates": live_tables.window_fraud_rates,
    "balances": live_tables.account_balances,
    "sessions": live_tables.publish_sessions,
    "velocity-alerts": alerts.velocity_alerts,
    "cash-out-alerts": alerts.cash_out_alerts,
}
_STORE_STREAMING_JOBS = {
    "totals": live_tables.running_totals,
    "fraud-alerts": alerts.fraud_alerts,
}
# These jobs are stateful or have a second sink, so they need a single stream, which CountLimitedTopic can't provide.
_UNTHROTTLED_JOBS = ("monitored", "first-copies", "fraud-rates", "balances", "sessions")
_MODEL_SPECS_BY_FEED = {spec.feed.name: spec for spec in MODEL_SPECS}

_OPTIONS = {
    "input": {
        "required": True,
        "help": "folder with the CSV files in card/ and bank/, or a .parquet table of lines",
    },
    "tables": {"required": True, "help": "folder of <name>.parquet tables"},
    "topic": {"required": True, "help": "a folder, or kafka://<servers>/<topic>"},
    "store": {"required": True, "help": "folder of the store"},
    "reports": {"required": True, "help": "folder of the dated reports"},
    "output": {"required": True, "help": "folder that the job writes to"},
    "jdbc-url": {"help": "keep the store's two tables in this database"},
    "poll-interval": {
        "help": "keep running and look for new messages this often, such as '10 seconds'"
    },
    "batch-limit": {"type": int, "help": "most messages per micro-batch"},
    "file-limit": {
        "type": int,
        "help": "most files of a folder topic per micro-batch, if there is no batch limit",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "run date as YYYY-MM-DD; today by default",
    },
    "trial": {
        "action": "store_true",
        "help": "publish a sample of at most 1,000 rows per feed",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    options.run(build_session(f"paysieve {options.command}"), options)


def open_topic(
    location: str,
    poll_interval: str | None = None,
    batch_limit: int | None = None,
    file_limit: int | None = None,
) -> Topic | CountLimitedTopic:
    """Open a Kafka topic if ``location`` is ``kafka://<servers>/<topic>``, otherwise a folder-backed topic."""
    if location.startswith(_KAFKA_SCHEME):
        servers, name = location.removeprefix(_KAFKA_SCHEME).split("/")
        return KafkaTopic(servers, name, batch_limit, poll_interval=poll_interval)
    if batch_limit is not None:
        return CountLimitedTopic(location, batch_limit, poll_interval=poll_interval)
    return FolderTopic(
        location,
        file_limit or FolderTopic.max_files_per_batch,
        poll_interval=poll_interval,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="paysieve",
        description="Load, stream, store and analyse labelled payments.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler, date=utc_today())
        return subparser

    stream_args = ("topic", "poll-interval", "batch-limit", "file-limit")
    store_args = ("store", "jdbc-url")
    add_command(
        "daily-run",
        _run_daily_pipeline,
        "input",
        "topic",
        *store_args,
        "reports",
        "date",
    )
    publish = add_command("publish", _publish, "topic", "output", "trial")
    publish.add_argument(
        "--input",
        required=True,
        nargs="+",
        help=f"CSV files, or one {_OPTIONS['input']['help']}",
    )
    publish.add_argument(
        "--feed",
        choices=[feed.name for feed in FEEDS],
        help="needed for named files; else both",
    )
    add_command("stage", _stage, "input", "output")
    add_command("load", _load, "input", "output")
    mode_group = add_command(
        "consume", _consume, *stream_args, *store_args
    ).add_mutually_exclusive_group()
    mode_group.add_argument("--mode", choices=_CONSUMERS, default="plain")
    mode_group.add_argument(
        "--model", help="fill fraud_score with the card model in this file"
    )
    watch = add_command("watch", _watch, *stream_args, "output", "jdbc-url")
    watch.add_argument("what", choices=[*_TOPIC_STREAMING_JOBS, *_STORE_STREAMING_JOBS])
    watch.add_argument(
        "--store",
        help=f"folder of the store; needed for {' and '.join(_STORE_STREAMING_JOBS)}",
    )
    add_command("reset", _reset, *store_args)
    add_command("compact", _compact, "store").add_argument(
        "--rows-per-file", type=int, default=1_000_000
    )
    add_command("report", _report, *store_args, "reports", "date")
    add_command("backfill", _backfill, *store_args, "reports")
    add_command("compare", _compare, "tables", "reports", "date")
    add_command("append", _append, "tables", "store")
    rewrite = add_command("rewrite", _rewrite, *store_args, "output")
    rewrite.add_argument("how", choices=["enrich", "score", "drop-replays"])
    rewrite.add_argument(
        "--rule",
        help="SQL expression for the score; the amount's standing in its source by default",
    )
    add_command("split", _split, *store_args, "output")
    add_command("release", _release, "tables", "output")
    add_command("train", _train, "tables", "output").add_argument(
        "feed", choices=_MODEL_SPECS_BY_FEED
    )
    add_command("refresh", _refresh, "tables", *stream_args, "output")
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--output", help="write the result to <output>/<name>.parquet")
    return parser


def _run_daily_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Reset the store, publish both feeds, drain the topic and write the report."""
    sinks = (
        open_topic(options.topic),
        _open_store(spark, options),
        ReportFolder(spark, options.reports),
    )
    daily_run(_read_lines(spark, options.input), *sinks, options.date)["summary"].show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish CSV files to a topic and write rejected lines to the output folder."""
    feeds = [feed for feed in FEEDS if options.feed in (None, feed.name)]
    topic, (path, *extra_paths) = open_topic(options.topic), options.input
    if not extra_paths and (
        _is_parquet_path(path) or FileSystemClient(spark).is_folder(path)
    ):
        rejects = ingest.publish_feeds(
            _read_lines(spark, path), topic, options.output, feeds, options.trial
        )
        rejects[ingest.REJECTED_FILES].show(truncate=80)
    elif options.feed and not options.trial:
        ingest.publish_files(spark, options.input, feeds[0], topic, options.output)
    else:
        raise SystemExit("named files need --feed, and are always published in full")
    read_table(spark, options.output, ingest.REJECTED_LINES).groupBy(
        "reason"
    ).count().show()


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Stage CSV lines in the feed_lines table for inspection or reuse across runs."""
    stage_csv_lines(spark, options.input, options.output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load new and changed CSV files into the typed card_feed and bank_feed tables, quarantining invalid lines."""
    ingest.load_feeds(_read_lines(spark, options.input), options.output).groupBy(
        "action"
    ).count().show()


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Standardize a topic's messages and append them and their batch summaries to the store."""
    topic = _open_batch_source(options, options.mode)
    store = _open_store(spark, options)
    if options.model:
        scoring.consume_with_scores(topic, store, options.model)
    else:
        _CONSUMERS[options.mode](topic, store)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a live table or an alert table."""
    topic = _open_batch_source(options, options.what)
    if options.what in _TOPIC_STREAMING_JOBS:
        _TOPIC_STREAMING_JOBS[options.what](spark, topic, options.output).show()
    elif options.store:
        _STORE_STREAMING_JOBS[options.what](
            _open_store(spark, options).transactions(), topic, options.output
        ).show()
    else:
        raise SystemExit(f"watching {options.what} needs --store")


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Empty the store and clear its consumer checkpoints."""
    _open_store(spark, options).reset()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a Parquet store's detail files by date and list the folders that are no longer part of the table."""
    for folder in ParquetStore(spark, options.store).compact(options.rows_per_file):
        print(folder)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the store's daily report, overview report and TSV totals."""
    report_args = (
        _open_store(spark, options).transactions(),
        ReportFolder(spark, options.reports),
        options.date,
    )
    reporting.write_daily_report(*report_args)["summary"].show()
    reporting.write_overview_report(*report_args).show()
    reporting.export_totals(*report_args)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the summary table for every past date."""
    reporting.backfill_summaries(
        _open_store(spark, options).transactions(), ReportFolder(spark, options.reports)
    )


def _compare(spark: SparkSession, options: Namespace) -> None:
    """Write a report comparing the two loaded feeds."""
    report = reporting.write_comparison_report(
        *_read_feeds(spark, options), ReportFolder(spark, options.reports), options.date
    )
    report["feed_comparison"].orderBy("position").show()


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append the two loaded feeds to a Parquet store with new ids, without going through a topic."""
    maintenance.append_feeds(
        *_read_feeds(spark, options), ParquetStore(spark, options.store)
    )


def _rewrite(spark: SparkSession, options: Namespace) -> None:
    """Write an enriched, scored or deduplicated copy of the store's detail table to a new store."""
    transactions = _open_store(spark, options).transactions()
    target = ParquetStore(spark, options.output)
    if options.how == "enrich":
        maintenance.enrich_store(transactions, target)
    elif options.how == "score":
        maintenance.score_store(
            transactions,
            target,
            F.expr(options.rule) if options.rule else amount_standing,
        )
    else:
        maintenance.drop_replays(transactions, target).show()


def _split(spark: SparkSession, options: Namespace) -> None:
    """Write the store's detail table partitioned by source and processing date."""
    write_by_source(_open_store(spark, options).transactions(), options.output)


def _release(spark: SparkSession, options: Namespace) -> None:
    """Write the bank feed with account names replaced by tokens keyed with PAYSIEVE_TOKEN_KEY."""
    if not os.environ.get(_TOKEN_KEY_VARIABLE):
        raise SystemExit(f"a release needs a secret key in {_TOKEN_KEY_VARIABLE}")
    release_bank_feed(
        read_table(spark, options.tables, BANK.table),
        os.environ[_TOKEN_KEY_VARIABLE],
        options.output,
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a feed's fraud model, score the held-out payments and show the evaluation metrics."""
    spec = _MODEL_SPECS_BY_FEED[options.feed]
    training.train_and_score(
        read_table(spark, options.tables, spec.feed.table), spec, options.output
    )
    read_table(spark, options.output, "quality").show()


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Retrain the card model on labelled messages and keep the best model so far in <output>/current.json."""
    scoring.refresh_model(
        read_table(spark, options.tables, CARD.table),
        _open_batch_source(options),
        options.output,
    ).show()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of tables, and show or write its result."""
    result = discover_queries()[options.name](spark, options.tables)
    if options.output:
        write_table(result, options.output, options.name)
    else:
        result.show()


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    return stage_csv_lines(spark, path, new_working_folder(spark, "lines"))


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_feeds(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    return [read_table(spark, options.tables, feed.table) for feed in FEEDS]


def _open_batch_source(options: Namespace, job: str | None = None) -> BatchSource:
    topic = open_topic(
        options.topic, options.poll_interval, options.batch_limit, options.file_limit
    )
    if job in _UNTHROTTLED_JOBS and not isinstance(topic, Topic):
        raise SystemExit(
            f"on a folder topic, {job} takes --file-limit in place of --batch-limit"
        )
    return topic


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    if not options.jdbc_url:
        return ParquetStore(spark, options.store)
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return DatabaseStore(
        spark, options.store, Connection(options.jdbc_url, credentials)
    )
