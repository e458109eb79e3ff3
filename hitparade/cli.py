"""Run the access-log jobs from the command line."""

import argparse
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.times import DAY, HOUR, MINUTE, SECOND, Windows
from hitparade.jobs import files, history, ingest, live, publish, retention
from hitparade.operators.reports import REPORT_INDEX, build_queued_documents
from hitparade.plans.catalog import all_queries
from hitparade.session import build_session
from hitparade.sources.search_index import FolderIndex, HttpIndex, SearchIndex
from hitparade.sources.text import stream_lines
from hitparade.sources.topics import (
    ACCESS_TOPIC,
    READER_GROUP,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from hitparade.streaming.runner import await_queries

_DURATION_UNITS = {"ms": 1, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> int:
    """Parse a duration such as ``500ms``, ``5s``, ``5m``, ``1h`` or ``1d`` into milliseconds."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 5s, 5m or 1h"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def setting(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` pair."""
    name, value = text.split("=", 1)
    return name, value


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.servers:
        options = dict(args.kafka_option)
        return KafkaTopic(
            spark, args.servers, args.topic, args.start, options, args.partitions
        )
    return FolderTopic(spark, args.topic_folder, args.topic)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = _build_topic(spark, args)
    if not args.commits:
        return topic.stream()
    commits = spark.read.parquet(args.commits)
    return ingest.resume_consumer_group(
        topic, commits, args.group, datetime.now(UTC), args.work
    )


def _print_unused_folders(folders: list[str]) -> None:
    if folders:
        print(
            "Earlier runs wrote these unused folders, which you may clear:",
            *folders,
            sep="\n",
        )


def _index(spark: SparkSession, args: Namespace) -> SearchIndex | None:
    if args.index_url:
        return HttpIndex(args.index_url, mapping_types=args.mapping_types)
    return FolderIndex(spark, args.index_folder) if args.index_folder else None


def _build_windows(args: Namespace) -> Windows:
    return Windows(args.window, args.slide or args.window)


def _get_trigger_interval(args: Namespace) -> int | None:
    return None if args.once else args.every


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic, and print and index each window's top URLs as it closes."""
    job = live.LiveTopUrls(
        args.work,
        windows=_build_windows(args),
        n=args.top,
        delay=args.delay,
        max_ahead=args.max_ahead,
        strict=args.strict,
        index=_index(spark, args),
        index_name=args.index_name,
        zone=args.zone,
    )
    await_queries(
        *job.start(_read_message_stream(spark, args), _get_trigger_interval(args))
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print each window's top URLs from log files."""
    files.report_log_files(
        spark, args.path, _build_windows(args), args.top, args.quarantine, args.zone
    )


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored ranking as log files arrive in a folder."""
    job = files.IncrementalTopUrls(args.work, _build_windows(args), args.top)
    await_queries(
        *job.start(stream_lines(spark, args.folder), _get_trigger_interval(args))
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into a typed event table with exactly-once semantics."""
    await_queries(
        *ingest.start_topic_ingest(
            _read_message_stream(spark, args), args.work, _get_trigger_interval(args)
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet event table to a topic as log lines."""
    publish.publish_events(
        spark.read.parquet(args.table), _build_topic(spark, args), args.rejects
    )


def _run_ship(spark: SparkSession, args: Namespace) -> None:
    """Publish the raw lines of incoming log files to a topic, keyed by file name."""
    lines = stream_lines(spark, args.folder)
    topic = _build_topic(spark, args)
    await_queries(
        publish.start_publishing_lines(
            lines, topic, args.work, "file_name", _get_trigger_interval(args)
        )
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a Parquet event table as text log files, replacing any previous export."""
    if backup_path := publish.export_events(
        spark.read.parquet(args.table), args.target, args.rejects
    ):
        print(f"The earlier export is now in {backup_path}")


def _run_load_index(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of queued reports into their search indexes."""
    _index(spark, args).upsert(build_queued_documents(spark.read.parquet(args.table)))


def _append(spark: SparkSession, args: Namespace) -> None:
    """Idempotently append a Parquet batch of request records to a stored event table."""
    retention.EventTable(spark, args.table).append(
        args.delivery, spark.read.parquet(args.delivery)
    )


def _run_maintain(spark: SparkSession, args: Namespace) -> None:
    """Drop a stored event table's expired daily partitions and compact its small files."""
    table = retention.EventTable(spark, args.table)
    _print_unused_folders(
        table.maintain(args.today, args.keep_days, args.file_mb << 20)
    )


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the client IPs listed in a Parquet table from stored events and hourly counts."""
    events = retention.EventTable(spark, args.table)
    counts = history.HourlyCounts(spark, args.counts)
    erasure = retention.ClientErasure(events, counts, args.record)
    _print_unused_folders(erasure.erase(spark.read.parquet(args.clients)))


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined lines and move the recoverable ones to their event table."""
    ingest.RepairableLogStore(spark, args.folder).repair()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder containing the standard tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _add_ranking_options(
    parser: ArgumentParser, top: int, slide: str | None = None
) -> None:
    parser.add_argument(
        "--window", type=duration, default="1h", help="length of a window"
    )
    parser.add_argument(
        "--slide", type=duration, default=slide, help="distance between windows"
    )
    parser.add_argument("--top", type=int, default=top, help="URLs per window")


def _add_stream_options(parser: ArgumentParser, default_interval: int) -> None:
    parser.add_argument(
        "--work", required=True, help="folder for results and checkpoints"
    )
    parser.add_argument(
        "--every",
        type=duration,
        default=default_interval,
        help="time between checkpoints",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off the waiting input and stop"
    )


def _add_topic_options(parser: ArgumentParser, start: str = "latest") -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="folder of Parquet messages, in place of Kafka"
    )
    parser.add_argument("--topic", default=ACCESS_TOPIC, help="name of the topic")
    parser.add_argument(
        "--start", default=start, help="where a first run starts in Kafka"
    )
    parser.add_argument(
        "--partitions", type=int, default=0, help="number of Kafka partitions"
    )
    parser.add_argument(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _add_consumer_group_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--commits", help="Parquet table of stored positions to start from"
    )
    parser.add_argument(
        "--group", default=READER_GROUP, help="reader group whose positions count"
    )


def _add_index_options(parser: ArgumentParser, required: bool) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=required)
    backend_group.add_argument("--index-url", help="address of the search server")
    backend_group.add_argument(
        "--index-folder", help="folder of JSON documents, in place of a server"
    )
    parser.add_argument(
        "--mapping-types", action="store_true", help="for servers of version 6"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(prog="hitparade", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    subparser = add_command("live", _run_live)
    _add_topic_options(subparser)
    _add_consumer_group_options(subparser)
    _add_index_options(subparser, required=False)
    _add_ranking_options(subparser, top=10, slide="5m")
    _add_stream_options(subparser, live.CHECKPOINT_INTERVAL)
    subparser.add_argument(
        "--index-name", default=REPORT_INDEX, help="index that takes the reports"
    )
    subparser.add_argument(
        "--delay", type=duration, default="5s", help="allowed disorder"
    )
    subparser.add_argument(
        "--max-ahead", type=duration, help="allowed lead over the broker's clock"
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable message"
    )
    subparser.add_argument("--zone", default="UTC", help="time zone of the reports")

    subparser = add_command("report", _report, "path")
    _add_ranking_options(subparser, top=5)
    subparser.add_argument(
        "--quarantine", help="table for unreadable lines; without it they are fatal"
    )
    subparser.add_argument("--zone", default="UTC", help="time zone of the reports")

    subparser = add_command("watch", _run_watch, "folder")
    _add_ranking_options(subparser, top=5)
    _add_stream_options(subparser, files.CHECKPOINT_INTERVAL)

    subparser = add_command("ingest", _run_ingest)
    _add_topic_options(subparser, start="earliest")
    _add_consumer_group_options(subparser)
    _add_stream_options(subparser, live.CHECKPOINT_INTERVAL)

    subparser = add_command("ship", _run_ship, "folder")
    _add_topic_options(subparser)
    _add_stream_options(subparser, live.CHECKPOINT_INTERVAL)

    subparser = add_command("publish", _publish, "table")
    _add_topic_options(subparser)
    subparser.add_argument(
        "--rejects", required=True, help="table for events that fit no log line"
    )

    subparser = add_command("export", _run_export, "table", "target")
    subparser.add_argument(
        "--rejects", required=True, help="table for events that fit no log line"
    )

    _add_index_options(
        add_command("load-index", _run_load_index, "table"), required=True
    )

    add_command("append", _append, "delivery", "table")

    subparser = add_command("maintain", _run_maintain, "table")
    subparser.add_argument(
        "--keep-days", type=int, required=True, help="days before today that stay"
    )
    subparser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    subparser.add_argument(
        "--file-mb", type=int, default=retention.TARGET_FILE_BYTES >> 20
    )

    subparser = add_command("erase", _run_erase, "clients", "table")
    subparser.add_argument(
        "--counts", required=True, help="stored hourly counts of the table"
    )
    subparser.add_argument("--record", required=True, help="table for the corrections")

    add_command("repair", _run_repair, "folder")

    queries = all_queries()
    subparser = add_command("query", _run_query)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in sorted(queries.items())
    )
    subparser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument("data_dir", help="folder of the tables")
    subparser.add_argument(
        "--output", help="write the whole result here instead of showing its start"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(), args)
