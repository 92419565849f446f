"""Command-line interface with one subcommand per job, for scheduled or manual runs. A failed job exits non-zero."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollkeep.catalog import discover_queries
from tollkeep.functions.times import LOCAL_ZONE, TimestampStyle, local_run_time
from tollkeep.plans.backup.backfill import WeekdaySchedule, catch_up
from tollkeep.plans.backup.incremental import (
    back_up_named_tables,
    back_up_tables,
    backup_status,
)
from tollkeep.plans.backup.watermarks import last_run_dates, repair_watermarks
from tollkeep.plans.history.erasure import erase_closed_accounts
from tollkeep.plans.history.state import rebuild_state, restore_tables
from tollkeep.plans.history.upkeep import compact_history, apply_history_retention
from tollkeep.plans.rawfiles.inspection import validate_history_files
from tollkeep.plans.reports import daily_runs
from tollkeep.plans.reports.outcomes import RatingOutcomes
from tollkeep.plans.reports.ratings import publish_run_ratings
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.database import DEFAULT_CONNECTIONS, Database, WatermarkTable
from tollkeep.sources.interfaces import LiveTableSource
from tollkeep.sources.locations import StoredHistorySource, open_history_source
from tollkeep.sources.published import ReportStore
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.sources.watermarks import build_manifest_df
from tollkeep.streaming.billing import LiveLatePayments, LiveTierAverages
from tollkeep.streaming.current_state import LatestState
from tollkeep.streaming.ingest import CsvRouter, DeltaIngest, ParquetMirror
from tollkeep.streaming.notices import InputTimeoutMonitor, RatingReportTrigger
from tollkeep.streaming.ratings import DailyRatings
from tollkeep.streaming.runner import (
    read_backup_stream,
    read_csv_stream,
    read_notification_stream,
)
from tollkeep.tables import (
    BILLING,
    BUSINESS_TABLES,
    CUSTOMERS,
    DEFAULT_ID_TYPE,
    PLANS,
    RATINGS,
    TABLES_BY_NAME,
    WATERMARK_TABLE,
    Table,
    resolve_table,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | StreamingQuery]

_OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--source": {
        "required": True,
        "help": "JDBC URL of the live database, or a folder of Parquet exports",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file with JDBC options such as user and password",
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "parallel reads per database table",
    },
    "--split": {
        "nargs": 2,
        "action": "append",
        "metavar": ("TABLE", "COLUMN"),
        "help": "share a read by this column",
    },
    "--store": {"required": True, "help": "the backup job's destination folder"},
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "file format of new batches",
    },
    "--archive": {
        "help": "the history from before this store, such as the state folder of stream-raw"
    },
    "--watermark-table": {
        "default": WATERMARK_TABLE,
        "help": "its name in the database (default: %(default)s)",
    },
    "--table": {"required": True, "choices": TABLES_BY_NAME},
    "--only": {
        "nargs": "+",
        "help": "back up just these tables; any with created_at and updated_at will do",
    },
    "--id-type": {
        "choices": ["bigint", "string"],
        "default": DEFAULT_ID_TYPE,
        "help": "the type of the id columns",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, local unless it has an offset (default: now)",
    },
    "--zone": {
        "default": LOCAL_ZONE,
        "help": "time zone of the tables' timestamps (default: %(default)s)",
    },
    "--lookback-hours": {
        "type": float,
        "help": "also recover late commits from this long before the watermark",
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--history": {
        "required": True,
        "help": "a backup store, or a folder of stored or Parquet histories",
    },
    "--destination": {
        "required": True,
        "help": "folder that gets one stored table per business table",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the local time to restore to",
    },
    "--cut-off": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "fold batches before this local time",
    },
    "--raw": {
        "required": True,
        "help": "folder of raw CSV backups, with one root folder per site",
    },
    "--reports": {"required": True, "help": "folder to publish reports in"},
    "--quarantine": {
        "required": True,
        "help": "folder of the table that takes invalid records",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed updated_at"},
    "--landing": {
        "required": True,
        "help": "folder of CSV deltas with the table's columns and batch_ts",
    },
    "--state": {
        "required": True,
        "help": "folder for this job's checkpoint and tables",
    },
    "--poll": {
        "action": "store_true",
        "help": "keep looking for new files every 30 seconds",
    },
    "--output": {
        "help": "store the result as the table in this folder, replacing an earlier result"
    },
}
_SOURCE_OPTIONS = ("--source", "--jdbc-options", "--connections", "--split")
_BACKUP_OPTIONS = (*_SOURCE_OPTIONS, "--store", "--format", "--archive")
_CLOCK_OPTIONS = ("--run-time", "--zone")
_REWRITE_OPTIONS = ("--history", "--table", "--destination")
_STREAM_OPTIONS = ("--store", "--state", "--poll")
_ROW_STREAM_OPTIONS = (*_STREAM_OPTIONS, "--id-type")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _COMMANDS[name] = (function, options)
        return function

    return register


def _source(spark: SparkSession, args: Arguments) -> LiveTableSource:
    return (
        _build_database(spark, args)
        if args.source.startswith("jdbc:")
        else Warehouse(spark, args.source)
    )


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(
        spark,
        args.source,
        options,
        connections=args.connections,
        split_columns=dict(args.split or ()),
    )


def _store(
    spark: SparkSession, args: Arguments, style: TimestampStyle = TimestampStyle.COMPACT
) -> BackupStore:
    archive = (
        open_history_source(spark, args.archive, discover_columns=True)
        if args.archive
        else None
    )
    return BackupStore(
        spark, args.store, stamp_style=style, file_format=args.format, archive=archive
    )


def _get_run_time(args: Arguments) -> datetime:
    return local_run_time(args.run_time, args.zone)


def _get_lookback(args: Arguments) -> timedelta | None:
    return None if args.lookback_hours is None else timedelta(hours=args.lookback_hours)


def _prepare_rewrite(
    spark: SparkSession, args: Arguments
) -> tuple[Table, DataFrame, StoredTable]:
    table = TABLES_BY_NAME[args.table]
    history = open_history_source(spark, args.history, discover_columns=True).history(
        table
    )
    return table, history, StoredHistorySource(spark, args.destination).stored(table)


def _read_delta_streams(
    spark: SparkSession, args: Arguments, *tables: Table
) -> list[DataFrame]:
    return [
        read_backup_stream(
            spark, f"{args.store}/{table.name}", table.with_ids(args.id_type)
        )
        for table in tables
    ]


@_register_command(
    "backup", *_BACKUP_OPTIONS, *_CLOCK_OPTIONS, "--only", "--lookback-hours"
)
def _backup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Back up the rows changed since each table's watermark."""
    tables = [
        resolve_table(name) for name in dict.fromkeys(args.only or TABLES_BY_NAME)
    ]
    source = _source(spark, args)
    store = _store(spark, args)
    entries = back_up_tables(
        source, store, _get_run_time(args), tables=tables, lookback=_get_lookback(args)
    )
    return build_manifest_df(spark, entries)


@_register_command(
    "backup-tracked", *_BACKUP_OPTIONS, *_CLOCK_OPTIONS, "--only", "--watermark-table"
)
def _backup_tracked(spark: SparkSession, args: Arguments) -> DataFrame:
    """Back up a database, reading and updating the watermarks in its own watermark table."""
    database = _build_database(spark, args)
    table_names = args.only or list(TABLES_BY_NAME)
    watermarks = WatermarkTable(database, args.watermark_table)
    return back_up_named_tables(
        table_names, database, watermarks, _store(spark, args), _get_run_time(args)
    )


@_register_command("catch-up", *_BACKUP_OPTIONS, "--table", "--first-day", "--last-day")
def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill a table with one batch per missed weekday run."""
    schedule = WeekdaySchedule(args.first_day, args.last_day)
    return build_manifest_df(
        spark,
        catch_up(
            TABLES_BY_NAME[args.table],
            _source(spark, args),
            _store(spark, args),
            schedule,
        ),
    )


@_register_command("status", "--store")
def _status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each table's batch count, row count and watermark."""
    return backup_status(BackupStore(spark, args.store))


@_register_command("watermarks", "--store")
def _watermarks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show when each table was last backed up."""
    return last_run_dates(BackupStore(spark, args.store).watermarks.read())


@_register_command(
    "import-watermarks", *_SOURCE_OPTIONS, "--store", "--watermark-table"
)
def _import_watermarks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Initialize a new store from a previous backup job's watermark table."""
    source = _source(spark, args)
    watermarks = (
        source.watermarks()
        if isinstance(source, Warehouse)
        else source.source(args.watermark_table)
    )
    BackupStore(spark, args.store).watermarks.start_from(watermarks)
    return _watermarks(spark, args)


@_register_command("repair-watermarks", "--store", "--history")
def _repair_watermarks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset a store's watermarks to the latest batches present in a history."""
    return repair_watermarks(
        BackupStore(spark, args.store).watermarks,
        open_history_source(spark, args.history),
    )


@_register_command(
    "billing-run", *_BACKUP_OPTIONS, *_CLOCK_OPTIONS, "--reports", "--lookback-hours"
)
def _billing_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Back up all tables, then publish both billing reports."""
    source = _source(spark, args)
    store = _store(spark, args)
    reports = ReportStore(spark, args.reports)
    return daily_runs.run_billing_day(
        source, store, reports, _get_run_time(args), lookback=_get_lookback(args)
    )


@_register_command(
    "rating-run", *_BACKUP_OPTIONS, *_CLOCK_OPTIONS, "--reports", "--lookback-hours"
)
def _rating_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract all tables, then publish the rating report from the new deltas."""
    store = _store(spark, args, TimestampStyle.DASHED)
    reports = ReportStore(spark, args.reports)
    return daily_runs.run_rating_day(
        _source(spark, args),
        store,
        reports,
        _get_run_time(args),
        lookback=_get_lookback(args),
    )


@_register_command("rating-outcomes", "--reports")
def _rating_outcomes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the outcome of each rating run, newest first."""
    return (
        RatingOutcomes(ReportStore(spark, args.reports))
        .read()
        .orderBy("batch_ts", ascending=False)
    )


@_register_command(
    "billing-reports", "--history", "--reports", "--id-type", *_CLOCK_OPTIONS
)
def _billing_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish both billing reports from an existing history."""
    histories = open_history_source(spark, args.history, id_type=args.id_type)
    reports = ReportStore(spark, args.reports)
    return daily_runs.publish_billing_reports(histories, reports, _get_run_time(args))


@_register_command("rating-reports", "--history", "--reports", "--id-type")
def _rating_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the rating report for every run in an existing history."""
    histories = open_history_source(spark, args.history, id_type=args.id_type)
    return publish_run_ratings(histories, ReportStore(spark, args.reports))


@_register_command(
    "raw-reports", "--raw", "--reports", "--quarantine", "--id-type", *_CLOCK_OPTIONS
)
def _raw_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish both billing reports directly from raw CSV backups."""
    paths = (args.raw, args.reports, args.quarantine)
    return daily_runs.run_billing_from_folder(
        spark, *paths, _get_run_time(args), args.id_type
    )


@_register_command(
    "raw-validate", "--raw", "--quarantine", "--strict", "--id-type", "--output"
)
def _raw_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count validation errors in raw CSV backups and quarantine invalid records."""
    backups = RawBackups.from_folder(spark, args.raw, id_type=args.id_type)
    return validate_history_files(
        backups, StoredTable(spark, args.quarantine), strict=args.strict
    )


@_register_command("rebuild", *_REWRITE_OPTIONS)
def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a table's current state from its history."""
    table, history, destination = _prepare_rewrite(spark, args)
    return rebuild_state(history, table, destination)


@_register_command("restore", *_REWRITE_OPTIONS, "--at")
def _restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore a table to a point in time from its backups."""
    histories = open_history_source(spark, args.history, discover_columns=True)
    return restore_tables(
        spark, histories, args.at, args.destination, [TABLES_BY_NAME[args.table]]
    )[0]


@_register_command("compact", *_REWRITE_OPTIONS)
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a table's history by deduplicating row versions."""
    _, history, destination = _prepare_rewrite(spark, args)
    return compact_history(history, destination)


@_register_command("retain", *_REWRITE_OPTIONS, "--cut-off")
def _retain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a table's history with the batches before the cutoff merged into one base snapshot."""
    table, history, destination = _prepare_rewrite(spark, args)
    return apply_history_retention(history, table, args.cut_off, destination)


@_register_command("erase", *_SOURCE_OPTIONS, "--history", "--destination")
def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the histories without the accounts that were deleted from the live tables."""
    histories = open_history_source(spark, args.history, discover_columns=True)
    return erase_closed_accounts(
        histories, _source(spark, args), StoredHistorySource(spark, args.destination)
    )


@_register_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    return discover_queries()[args.name](spark, args.data)


@_register_command("stream-raw", "--raw", "--state", "--poll", "--id-type")
def _stream_raw(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Route incoming raw CSV files to typed histories or the quarantine table."""
    return CsvRouter(spark, args.state, args.id_type).watch(args.raw, poll=args.poll)


@_register_command(
    "stream-ingest", "--landing", "--table", "--state", "--poll", "--id-type"
)
def _stream_ingest(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Append CSV deltas from a landing directory to a Parquet history."""
    table = TABLES_BY_NAME[args.table].with_ids(args.id_type)
    deltas = read_csv_stream(spark, args.landing, table.history_schema)
    return DeltaIngest(spark, args.state, table).start(deltas, poll=args.poll)


@_register_command("stream-mirror", *_ROW_STREAM_OPTIONS)
def _stream_mirror(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Copy a store's committed batches to Parquet histories."""
    tables = [table.with_ids(args.id_type) for table in BUSINESS_TABLES]
    return ParquetMirror(spark, args.state).start(
        BackupStore(spark, args.store), tables, poll=args.poll
    )


@_register_command("stream-state", *_ROW_STREAM_OPTIONS, "--table")
def _stream_state(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain a table's current state from incoming batches."""
    table = TABLES_BY_NAME[args.table].with_ids(args.id_type)
    return LatestState(spark, args.state, table).start(
        *_read_delta_streams(spark, args, table), poll=args.poll
    )


@_register_command("stream-late-payments", *_ROW_STREAM_OPTIONS)
def _stream_late_payments(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update the late-payment report as batches arrive."""
    job = LiveLatePayments(spark, args.state, args.id_type)
    return job.start(
        *_read_delta_streams(spark, args, BILLING, CUSTOMERS), poll=args.poll
    )


@_register_command("stream-tier-averages", *_ROW_STREAM_OPTIONS, "--reports")
def _stream_tier_averages(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update the average bill per tier as batches arrive."""
    job = LiveTierAverages(
        spark, args.state, ReportStore(spark, args.reports), args.id_type
    )
    return job.start(
        *_read_delta_streams(spark, args, BILLING, CUSTOMERS, PLANS), poll=args.poll
    )


@_register_command("stream-daily-ratings", *_ROW_STREAM_OPTIONS)
def _stream_daily_ratings(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update daily rating counts and averages as batches arrive."""
    return DailyRatings(spark, args.state, id_type=args.id_type).start(
        *_read_delta_streams(spark, args, RATINGS), poll=args.poll
    )


@_register_command("stream-rating-reports", *_STREAM_OPTIONS, "--reports")
def _stream_rating_reports(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Publish each run's rating report once the notifications for both of its deltas arrive."""
    job = RatingReportTrigger(
        spark, args.state, args.store, ReportStore(spark, args.reports)
    )
    return job.start(
        read_notification_stream(BackupStore(spark, args.store)), poll=args.poll
    )


@_register_command("stream-timeouts", *_STREAM_OPTIONS, "--zone")
def _stream_timeouts(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Flag rating inputs whose notifications do not arrive before the timeout."""
    job = InputTimeoutMonitor(spark, args.state, zone=args.zone)
    return job.start(
        read_notification_stream(BackupStore(spark, args.store)), poll=args.poll
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="tollkeep", description="Incremental backups and billing reports on Spark."
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (function, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session configured by ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tollkeep").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tollkeep").getOrCreate()
    result = args.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        StoredTable(spark, args.output).replace(result)
    else:
        result.show(truncate=60)
