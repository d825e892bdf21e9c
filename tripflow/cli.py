"""Command-line interface with one subcommand per job."""

import logging
import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.jobs import archive_upkeep
from tripflow.jobs.compaction import CompactionJob
from tripflow.jobs.dashboard import DashboardSettings, refresh_dashboard
from tripflow.jobs.quarantine import route_messages
from tripflow.jobs.retention import RetentionJob
from tripflow.models import metric_text
from tripflow.plans.catalog import all_queries
from tripflow.session import build_session
from tripflow.sources.archive import DATE_COLUMN, read_archive
from tripflow.sources.database import Database, DatabaseTable
from tripflow.sources.folder_tables import HistoryFolderTable, KeyedFolder
from tripflow.sources.keyed import (
    METRICS_HISTORY_SPEC,
    METRICS_SPEC,
    KeyedTable,
    TableSpec,
)
from tripflow.sources.topic import JsonLinesTopic, KafkaTopic, RecordedTopic, Topic
from tripflow.streaming.live_job import LiveJob, LiveOutput
from tripflow.streaming.monitor import await_all, reporting_batches
from tripflow.streaming.ride_job import MetricsOutput, RideJob, WriteStrategy
from tripflow.streaming.sinks import RunOptions

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TRIPFLOW_DB_PASSWORD"


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_optional_duration(text: str) -> str | None:
    return None if text == "none" else text


def _add_topic_args(command: ArgumentParser, for_writing: bool = False) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    if not for_writing:
        group.add_argument(
            "--recording", metavar="PATH", help="Parquet recording of a topic"
        )
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    group.add_argument(
        "--json-lines", metavar="PATH", help="folder of JSON-lines files"
    )
    command.add_argument("--topic", default="rides", help="Kafka topic")
    command.set_defaults(recording=None, batch_limit=None)


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, args.batch_limit)
    if args.recording:
        return RecordedTopic(args.recording, args.batch_limit)
    return JsonLinesTopic(args.json_lines, args.batch_limit)


def _add_serving_args(command: ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--serving-folder", metavar="PATH", help="keep the metrics in Parquet"
    )
    group.add_argument(
        "--jdbc-url", metavar="URL", help="keep the metrics in a database"
    )
    command.add_argument("--table", default="minute_metrics", help="database table")
    command.add_argument(
        "--user", help=f"database user; the password is ${PASSWORD_ENV_VAR}"
    )
    command.add_argument(
        "--jdbc-class", help="JDBC driver class, such as org.postgresql.Driver"
    )


def _open_serving_table(
    spark: SparkSession, args: Namespace, spec: TableSpec = METRICS_SPEC
) -> KeyedTable:
    if args.serving_folder:
        return KeyedFolder(spark, args.serving_folder, spec)
    database = Database(
        args.jdbc_url, args.user, os.getenv(PASSWORD_ENV_VAR), args.jdbc_class
    )
    return DatabaseTable(spark, database, args.table, spec).create_if_missing()


def _add_stream_args(command: ArgumentParser) -> None:
    add_arg = command.add_argument
    add_arg("--checkpoints", required=True, metavar="PATH", help="where to resume from")
    add_arg(
        "--lateness",
        type=_parse_optional_duration,
        default="30 seconds",
        help="'none' counts all rides",
    )
    add_arg(
        "--trigger",
        type=_parse_optional_duration,
        default="5 seconds",
        help="'none': catch up and end",
    )
    add_arg(
        "--state-partitions", type=int, help="state tasks; fixed at the first start"
    )
    add_arg(
        "--batch-limit",
        type=int,
        help="most Kafka messages, or bytes of files, in one batch",
    )


def _add_archive_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--archive", required=True, metavar="PATH", help="the ride archive"
    )


def _add_date_range_args(command: ArgumentParser) -> None:
    _add_archive_args(command)
    command.add_argument(
        "--compacted", metavar="PATH", help="read compacted days from here"
    )
    command.add_argument(
        "--first-day", type=date.fromisoformat, help="skip earlier UTC days"
    )
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="skip later UTC days"
    )


def _read_archive_range(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.compacted:
        rides_df = CompactionJob(spark, args.archive, args.compacted).read()
    else:
        rides_df = read_archive(spark, args.archive)
    event_date = F.col(DATE_COLUMN)
    if args.first_day:
        rides_df = rides_df.filter(event_date >= args.first_day)
    return rides_df.filter(event_date <= args.last_day) if args.last_day else rides_df


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Archive every ride and keep the serving table of city metrics current."""
    if args.strategy != WriteStrategy.HISTORY:
        table = _open_serving_table(spark, args)
    elif args.serving_folder:
        table = HistoryFolderTable(spark, args.serving_folder, schemas.METRICS_SCHEMA)
    else:
        table = _open_serving_table(spark, args, METRICS_HISTORY_SPEC)
    metrics_output = MetricsOutput(table, args.strategy, args.window, args.lateness)
    options = RunOptions(args.trigger, args.state_partitions)
    RideJob(
        _build_topic(args), args.archive, metrics_output, args.checkpoints, options
    ).run(spark)


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Keep further live tables: counters, driver states, alerts and cleaned rides."""
    options = RunOptions(args.trigger, args.state_partitions)
    history_df = read_archive(spark, args.archive) if args.archive else None
    paths = args.output, args.checkpoints
    job = LiveJob(
        spark, _build_topic(args), *paths, args.lateness, history_df, args.partition_lag
    )
    with reporting_batches(spark):
        await_all(job.start(args.tables, options))


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a day of the archive, or all closed days that need it, into few files."""
    job = CompactionJob(spark, args.archive, args.output, args.files, args.sort)
    days = job.catch_up() if args.catch_up else [job.compact_day(args.day)]
    log.info("Compacted: %s", ", ".join(map(str, days)) or "nothing")


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish every panel of the dashboard."""
    now = args.now or datetime.now(UTC)
    settings = DashboardSettings(now, args.lookback, args.rolling, args.city)
    refresh_dashboard(
        _open_serving_table(spark, args).read(settings.since), args.output, settings
    )


def _run_retention(spark: SparkSession, args: Namespace) -> None:
    """Move metric rows that the dashboard can no longer reach into cold files."""
    days = RetentionJob(spark, _open_serving_table(spark, args), args.output).run(
        args.now
    )
    log.info("Moved rows of: %s", ", ".join(map(str, days)) or "no day")


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the city metrics from the archive, late rides included."""
    rides_df = _read_archive_range(spark, args)
    table = _open_serving_table(spark, args)
    log.info(
        "%d rows written", archive_upkeep.backfill_metrics(rides_df, table, args.window)
    )


def _run_load_backlog(spark: SparkSession, args: Namespace) -> None:
    """Add a backlog of messages to the archive, each one exactly once."""
    archive_upkeep.load_backlog(_build_topic(args).read(spark), args.archive)


def _run_dedup(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the archive without resent rides."""
    archive_upkeep.write_deduplicated_rides(
        _read_archive_range(spark, args), args.output
    )


def _run_republish(spark: SparkSession, args: Namespace) -> None:
    """Send archived rides to a topic again."""
    archive_upkeep.republish(_read_archive_range(spark, args), _build_topic(args))


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a topic into accepted rides and quarantined messages."""
    route_messages(_build_topic(args).read(spark), args.output)


def _open_text_index(spark: SparkSession, args: Namespace) -> KeyedTable:
    return KeyedFolder(spark, args.index, metric_text.EMBEDDING_LAYOUT)


def _run_embed(spark: SparkSession, args: Namespace) -> None:
    """Describe the serving table's windows in words and add them to a search index."""
    rows_written = metric_text.index_windows(
        _open_serving_table(spark, args).read(), _open_text_index(spark, args)
    )
    log.info("%d windows embedded", rows_written)


def _run_ask(spark: SparkSession, args: Namespace) -> None:
    """Print the indexed windows that best answer a question."""
    results_df = metric_text.search_windows(
        _open_text_index(spark, args).read(), {0: args.question}
    )
    for row in results_df.orderBy("sort_position").collect():
        print(row.description)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a recorded data set."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _add_output_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, metavar="PATH", help="folder for the result"
    )


def _add_index_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--index", required=True, metavar="PATH", help="the search index"
    )


def _add_now_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--now", type=_parse_timestamp, help="ISO time to use instead of the clock"
    )


def _add_window_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--window", default="1 minute", help="length of a metrics window"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripflow", description="Ride-event analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_builders: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.formatter_class = ArgumentDefaultsHelpFormatter
        command.set_defaults(run=handler)
        for add_args in arg_builders:
            add_args(command)
        return command

    stream_arg_builders = (
        _add_topic_args,
        _add_archive_args,
        _add_serving_args,
        _add_window_args,
        _add_stream_args,
    )
    add_command("stream", _run_stream, *stream_arg_builders).add_argument(
        "--strategy",
        choices=list(WriteStrategy),
        default="upsert",
        help="how metrics are written",
    )

    live = add_command(
        "live", _run_live, _add_topic_args, _add_output_args, _add_stream_args
    )
    live.add_argument(
        "tables", nargs="+", choices=list(LiveOutput), help="the tables to keep"
    )
    live.add_argument(
        "--archive", metavar="PATH", help="the ride archive, for fare_outliers"
    )
    live.add_argument(
        "--partition-lag", default="30 seconds", help="how long volume_alerts wait"
    )
    live.set_defaults(lateness=None)

    compact = add_command("compact", _run_compact, _add_archive_args, _add_output_args)
    compact.add_argument("--files", type=int, default=2, help="most files per day")
    compact.add_argument("--sort", action="store_true", help="order each file by time")
    day_group = compact.add_mutually_exclusive_group()
    day_group.add_argument(
        "--day", type=date.fromisoformat, help="UTC day to use instead of yesterday"
    )
    day_group.add_argument(
        "--catch-up", action="store_true", help="all missed or grown days"
    )

    dashboard = add_command(
        "dashboard", _run_dashboard, _add_serving_args, _add_output_args, _add_now_args
    )
    dashboard.add_argument("--lookback", type=int, default=15, help="minutes, 1 to 240")
    dashboard.add_argument(
        "--rolling", type=int, default=5, help="windows to smooth, 1 to 60"
    )
    dashboard.add_argument(
        "--city", action="append", default=[], help="select a city; repeatable"
    )

    add_command(
        "retention", _run_retention, _add_serving_args, _add_output_args, _add_now_args
    )
    add_command(
        "backfill",
        _run_backfill,
        _add_date_range_args,
        _add_serving_args,
        _add_window_args,
    )
    add_command("load-backlog", _run_load_backlog, _add_topic_args, _add_archive_args)
    add_command("dedup", _run_dedup, _add_date_range_args, _add_output_args)
    _add_topic_args(
        add_command("republish", _run_republish, _add_date_range_args), for_writing=True
    )
    add_command("quarantine", _run_quarantine, _add_topic_args, _add_output_args)
    add_command("embed", _run_embed, _add_serving_args, _add_index_args)
    add_command("ask", _run_ask, _add_index_args).add_argument("question")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME", help="see 'list'")
    query.add_argument(
        "--data", required=True, metavar="PATH", help="the data set's folder"
    )
    query.add_argument(
        "--output", metavar="PATH", help="write Parquet instead of a preview"
    )
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"tripflow {args.command}"),
        args,
    )
