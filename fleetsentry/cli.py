"""The command line: named queries over a data folder, and the jobs that work on topics."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from fleetsentry.catalog import discover_queries
from fleetsentry.jobs.archive_cleanup import (
    RETENTION_DAYS,
    clean_archive,
    open_document_archive,
)
from fleetsentry.jobs.backfill import open_alert_table, backfill_alerts
from fleetsentry.jobs.bulk_export import serialize_archived_messages, export_bulk_files
from fleetsentry.jobs.event_store import read_events, store_events
from fleetsentry.plans.ingest.log_lines import timed_by_header
from fleetsentry.plans.ingest.records import tag_host
from fleetsentry.plans.search.archived import to_searchable_docs
from fleetsentry.plans.search.matching import (
    DEFAULT_MAX_HITS,
    create_ad_hoc_search,
    search_logs,
)
from fleetsentry.session import build_session
from fleetsentry.sources.log_files import read_log_files
from fleetsentry.sources.tables import read_table
from fleetsentry.sources.topics import ALERT_TOPIC, RAW_TOPIC, Topic, open_topic
from fleetsentry.streaming.archive import (
    ARCHIVE_NAME,
    TopicArchive,
    start_log_archive,
    start_replay,
)
from fleetsentry.streaming.collection import start_log_collection
from fleetsentry.streaming.detection import run_detections
from fleetsentry.streaming.queries import Job
from fleetsentry.streaming.runner import StreamRun

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetsentry").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28} {inspect.getdoc(query)}")
    else:
        options.handler(build_session(f"fleetsentry {options.command}"), options)


def _run(spark: SparkSession, options: Options) -> None:
    """Run a named query or job over the tables of a data folder."""
    query = discover_queries()[options.name]
    accepted = inspect.signature(query).parameters
    job = Job(options.home, options.live)
    offered = {"home": options.home, "job": job, "registry": options.registry}
    settings = {name: value for name, value in offered.items() if name in accepted}
    if options.live and "job" not in settings:
        raise SystemExit(
            f"{options.name} is not a streaming job, so it cannot run live."
        )
    if options.home and not settings:
        raise SystemExit(
            f"{options.name} keeps nothing between runs; use --save for its result."
        )
    result = query(spark, options.data, **settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _collect(spark: SparkSession, options: Options) -> None:
    """Parse log files and command output, and publish the records."""
    lines = read_log_files(spark, options.files, options.tag, streaming=True)
    if options.host:
        lines = tag_host(lines, *options.host)
    if options.rotated:
        lines = timed_by_header(lines)
    run = _build_stream_run(options)
    run.wait(*start_log_collection(lines, _open_source_topic(spark, options), run))


def _detect(spark: SparkSession, options: Options) -> None:
    """Run the four detection rules on a topic and publish their alerts."""
    alerts = open_topic(spark, options.sink or options.source, options.alert_topic)
    run_detections(
        _open_source_topic(spark, options),
        alerts,
        _build_stream_run(options),
        options.busy_hosts,
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Store every message of a topic once, as a document."""
    run = _build_stream_run(options)
    run.wait(
        start_log_archive(
            _open_source_topic(spark, options), _open_topic_archive(spark, options), run
        )
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Write the archived documents that are not exported yet as bulk-load files."""
    export_bulk_files(
        serialize_archived_messages(_open_topic_archive(spark, options).read()),
        options.output,
        options.name,
    )


def _expire(spark: SparkSession, options: Options) -> None:
    """Expire old days of a topic's archive, and list the folders that can go."""
    for folder in _open_topic_archive(spark, options).expire(options.retained_days):
        print(f"No longer in use: {folder}")


def _search(spark: SparkSession, options: Options) -> None:
    """Show the newest archived documents that hold all words of a text."""
    docs = _open_topic_archive(spark, options).read()
    if options.since:
        docs = docs.filter(docs.event_date >= options.since.date())
    if options.until:
        docs = docs.filter(docs.event_date <= options.until.date())
    search = create_ad_hoc_search(
        spark, options.text, options.since, options.until, options.limit
    )
    hits = search_logs(to_searchable_docs(docs, dict(options.field)), search).drop(
        "search_id"
    )
    hits.orderBy("hit_rank").show(options.limit, truncate=False)


def _replay(spark: SparkSession, options: Options) -> None:
    """Copy a topic from a point in time into a folder."""
    run = _build_stream_run(options)
    run.wait(
        start_replay(
            _open_source_topic(spark, options), options.since, options.output, run
        )
    )


def _decode(spark: SparkSession, options: Options) -> None:
    """Add the typed events of a topic to the event table."""
    store_events(_open_source_topic(spark, options).read(), options.output)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Recompute days of the alert table from stored events."""
    if options.events:
        events = read_events(spark, options.events)
    else:
        events = read_table(spark, options.data, "telemetry")
    backfill_alerts(
        events,
        open_alert_table(spark, options.output),
        options.first_day,
        options.last_day,
    )


def _cleanup(spark: SparkSession, options: Options) -> None:
    """Expire old days of a document archive and remove copies."""
    archive = open_document_archive(spark, options.archive)
    clean_archive(archive, options.retained_days).orderBy("event_date").show(1000)
    for folder in archive.unused_folders():
        print(f"No longer in use: {folder}")


def _open_source_topic(spark: SparkSession, options: Options) -> Topic:
    return open_topic(spark, options.source, options.topic)


def _open_topic_archive(spark: SparkSession, options: Options) -> TopicArchive:
    return TopicArchive(spark, f"{options.archive}/{options.name}")


def _build_stream_run(options: Options) -> StreamRun:
    return StreamRun(options.checkpoint, options.live, options.interval)


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    data, live, topic, stream, archive = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="the folder with the input tables")
    live.add_argument(
        "--live", action="store_true", help="keep running, and wait for new input"
    )
    topic.add_argument(
        "--source", required=True, help="kafka://host:port, or a folder of topics"
    )
    topic.add_argument("--topic", default=RAW_TOPIC)
    stream.add_argument(
        "--checkpoint", required=True, help="a shared folder for saved progress"
    )
    stream.add_argument(
        "--interval", default=StreamRun.interval, help="between live batches"
    )
    archive.add_argument(
        "--archive", required=True, help="the folder that holds the archive"
    )
    archive.add_argument("--name", default=ARCHIVE_NAME)

    parser = argparse.ArgumentParser(prog="fleetsentry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries and jobs.")

    def command(
        handler: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        added = commands.add_parser(name, help=handler.__doc__, parents=shared)
        added.set_defaults(handler=handler)
        return added

    run = command(_run, data, live)
    run.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    run.add_argument(
        "--home", default="", help="where a job keeps its output and progress"
    )
    run.add_argument(
        "--registry", default="", help="the home of agent_registry_job, to update it"
    )
    run.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )

    collect = command(_collect, topic, stream, live)
    collect.add_argument(
        "--files", required=True, help="a folder or pattern of text files"
    )
    collect.add_argument(
        "--tag", help="the format of files that are not in a tag=... folder"
    )
    collect.add_argument(
        "--host", nargs=2, metavar=("IP", "NAME"), help="the host of all files"
    )
    collect.add_argument(
        "--rotated", action="store_true", help="time log lines by their header"
    )

    detect = command(_detect, topic, stream, live)
    detect.add_argument("--sink", help="where the alert topic is, if not at the source")
    detect.add_argument("--alert-topic", default=ALERT_TOPIC)
    detect.add_argument(
        "--busy-hosts", nargs="+", default=[], metavar="IP", help="split up joins"
    )

    command(_archive, topic, archive, stream, live)
    command(_export, archive).add_argument("--output", required=True)
    command(_expire, archive).add_argument("--retained-days", type=int, required=True)

    search = command(_search, archive)
    search.add_argument("text")
    search.add_argument(
        "--field", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    search.add_argument("--since", type=_time)
    search.add_argument("--until", type=_time)
    search.add_argument("--limit", type=int, default=DEFAULT_MAX_HITS)

    replay = command(_replay, topic, stream, live)
    replay.add_argument(
        "--since", required=True, type=_time, help="an ISO time, by default in UTC"
    )
    replay.add_argument("--output", required=True)

    command(_decode, topic).add_argument("--output", required=True)

    backfill = command(_backfill)
    history = backfill.add_mutually_exclusive_group(required=True)
    history.add_argument("--data", help="the folder with the table telemetry")
    history.add_argument("--events", help="the output of decode")
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--first-day", type=date.fromisoformat)
    backfill.add_argument("--last-day", type=date.fromisoformat)

    cleanup = command(_cleanup)
    cleanup.add_argument("--archive", required=True)
    cleanup.add_argument("--retained-days", type=int, default=RETENTION_DAYS)
    return parser
