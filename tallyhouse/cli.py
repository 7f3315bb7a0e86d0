"""Command-line interface with one subcommand per job. Exits with 1 if manual action is required."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import as_utc, utc_now
from tallyhouse.operators import cleaning
from tallyhouse.operators.feed import compute_load_health
from tallyhouse.periods import Period
from tallyhouse.plans import (
    building,
    closing,
    daily_load,
    maintenance,
    processing,
    publishing,
)
from tallyhouse.plans.database_load import load_database, run_daily_loads
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import build_session
from tallyhouse.settings import ProcessingSettings
from tallyhouse.sources.csv_files import (
    MAX_BATCH_BYTES,
    DatedFiles,
    get_export_folder,
    get_landing_folder,
    read_csv,
)
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    DAILY_BANK_AGGREGATES,
    CORE_TABLES,
    LOAD_TABLES,
    BANK_PROFILES,
    QUALITY_LOG,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import bank_days, feed, transactions
from tallyhouse.streaming.runner import read_parquet_stream

logger = logging.getLogger("tallyhouse")

TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        *LOAD_TABLES,
        *feed.TABLES,
        *transactions.TABLES,
        *bank_days.TABLES,
    )
}

# Stream name -> (job, Parquet source schema). The schema is None for jobs that read daily CSVs.
STREAMS = {
    "daily-load": (feed.load_arriving_files, None),
    "live-totals": (feed.keep_live_totals, None),
    "closed-days": (feed.publish_closed_days, None),
    "quality": (feed.monitor_quality, None),
    "clean": (transactions.keep_clean_table, cleaning.RAW_COLUMNS),
    "amount-alerts": (transactions.raise_amount_alerts, cleaning.RAW_COLUMNS),
    "volume-alerts": (bank_days.keep_volume_alerts, bank_days.VOLUME_SCHEMA),
    "leaderboard": (bank_days.keep_leaderboard, bank_days.VOLUME_SCHEMA),
}


class CommandError(RuntimeError):
    """An input or option error that is reported without a traceback."""


def month(text: str) -> Period:
    """Parse a month in ``YYYY-MM`` format, such as ``2025-09``."""
    return Period.day(date.fromisoformat(f"{text}-01")).whole_months()


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "landing": {"help": "the folder in which files arrive"},
    "handover": {"help": "the folder of daily_aggregates_<date>.csv"},
    "input": {"help": "a Parquet table, or CSV if the path ends in .csv"},
    "output": {"help": "the folder to publish in"},
    "date": {"type": date.fromisoformat, "help": "like 2025-10-01"},
    "month": {"type": month, "help": "like 2025-09"},
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first date",
    },
    "--banks": {
        "nargs": "+",
        "metavar": "ID",
        "help": "the banks to select (default: all)",
    },
    "--until": {
        "type": date.fromisoformat,
        "help": "the last date, if there are several",
    },
    "--until-month": {"type": month, "help": "the last month, if there are several"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the time to go by (default: the clock)",
    },
    "--warehouse": {"help": "also insert the bank-days that this warehouse lacks"},
    "--handover": {"help": "also write daily_aggregates_<date>.csv into this folder"},
    "--max-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "the most input per commit",
    },
    "--adopt": {"help": "a folder with <table>.parquet to start absent tables from"},
    "--submissions": {"help": "a Parquet table of profiles to add"},
    "--month": {
        "type": month,
        "help": "the month of the monthly reports (default: this one)",
    },
    "--max-amount": {"type": Decimal},
    "--min-amount": {"type": Decimal},
    "--currency-precision": {"type": int},
    "--outlier-threshold": {"type": float},
    "--remove-duplicates": {"action": argparse.BooleanOptionalAction},
    "--remove-outliers": {"action": argparse.BooleanOptionalAction},
    "url": {
        "help": "a JDBC URL; the login comes from DATABASE_USER and DATABASE_PASSWORD"
    },
    "--table": {
        "default": DAILY_BANK_AGGREGATES.name,
        "help": "the table in the database",
    },
    "table": {"choices": TABLES, "metavar": "table"},
    "stream": {"choices": STREAMS},
    "--every": {"help": "keep running, with a batch this often, like '1 minute'"},
    "statement": {"help": "a query over the warehouse's tables and views"},
    "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    "snapshot": {"help": "a folder with one <table>.parquet per table"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}

type Command = Callable[[SparkSession, Namespace], None]
_commands: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler, now=utc_now())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (CommandError, processing.InvalidBatchError) as error:
        logger.error("%s", error)
        return 1
    return 0


def register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the named ``_ARGUMENTS`` entries."""

    def decorator(handler: Command) -> Command:
        _commands[handler] = arg_names
        return handler

    return decorator


_SETTINGS_ARGS = (
    "--max-amount",
    "--min-amount",
    "--currency-precision",
    "--outlier-threshold",
    "--remove-duplicates",
    "--remove-outliers",
)
_DAILY_FILE_ARGS = ("warehouse", "landing", "date", "--now")


@register_command("input", "output", "--warehouse", "--now", *_SETTINGS_ARGS)
def process(spark: SparkSession, args: Namespace) -> None:
    """Clean, score and aggregate a batch of raw transactions."""
    result = processing.process_batch(
        _read_input(spark, args), args.output, args.now, _build_settings(args)
    )
    logger.info("published %s", result.folder)
    if args.warehouse:
        daily_load.insert_bank_days(
            Warehouse(spark, args.warehouse), result.bank_days, args.now
        )


@register_command("input", "warehouse", "output", "--now", *_SETTINGS_ARGS)
def build(spark: SparkSession, args: Namespace) -> None:
    """Process and load raw transactions, then generate alerts and monthly summaries."""
    warehouse = Warehouse(spark, args.warehouse)
    building.build_warehouse(
        _read_input(spark, args),
        warehouse,
        args.output,
        args.now,
        _build_settings(args),
    )


@register_command("input", "output", "--now", *_SETTINGS_ARGS)
def rejects(spark: SparkSession, args: Namespace) -> None:
    """Quarantine rejected raw transactions with their rejection reasons."""
    processing.quarantine_rejected(
        _read_input(spark, args), args.output, args.now, _build_settings(args)
    )


@register_command("input", "output", "--now", *_SETTINGS_ARGS)
def process_uploads(spark: SparkSession, args: Namespace) -> None:
    """Process each file in an uploads table as a separate batch."""
    processing.process_uploads(
        _read_input(spark, args), args.output, args.now, _build_settings(args)
    )


@register_command("warehouse", "--adopt", "--submissions", "--now")
def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables and seed the bank profiles."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.adopt:
        maintenance.adopt_tables(warehouse, Folder(spark, args.adopt))
    submissions_df = spark.read.parquet(args.submissions) if args.submissions else None
    maintenance.bootstrap(warehouse, args.now, submissions_df)


@register_command(*_DAILY_FILE_ARGS, "--handover")
def load_day(spark: SparkSession, args: Namespace) -> None:
    """Load the file for one date and validate the result."""
    export_folder = get_export_folder(spark, args.handover) if args.handover else None
    _require_ok(
        [
            daily_load.load_day(
                *_get_warehouse_and_landing(spark, args),
                args.date,
                args.now,
                export_folder,
            )
        ]
    )


@register_command(*_DAILY_FILE_ARGS, "--until", "--handover")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all pending files in a date range."""
    export_folder = get_export_folder(spark, args.handover) if args.handover else None
    _require_ok(
        daily_load.backfill(
            *_get_warehouse_and_landing(spark, args),
            _get_period(args),
            args.now,
            export_folder,
        )
    )


@register_command(*_DAILY_FILE_ARGS, "--until")
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load pending files and generate alerts for the new daily bank aggregates."""
    outcomes, alerts_df = closing.run_nightly_load(
        *_get_warehouse_and_landing(spark, args), _get_period(args), args.now
    )
    logger.info("raised %d alert(s)", alerts_df.count())
    _require_ok(outcomes)


@register_command(*_DAILY_FILE_ARGS, "--until")
def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving rows from loaded files into the daily bank aggregates."""
    daily_load.merge_late_rows(
        *_get_warehouse_and_landing(spark, args), _get_period(args), args.now
    )


@register_command("warehouse", "date", "--until", "--now")
def detect(spark: SparkSession, args: Namespace) -> None:
    """Generate volume anomaly alerts for one or more dates."""
    closing.detect_anomalies(
        _open_existing_warehouse(spark, args), _get_period(args), args.now
    )


@register_command("warehouse", "month", "--now")
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Recompute one month of the summary table."""
    closing.refresh_summary(_open_existing_warehouse(spark, args), args.month, args.now)


@register_command("warehouse", "month", "--until-month", "--now")
def close(spark: SparkSession, args: Namespace) -> None:
    """Generate alerts, then summaries, for one or more full months."""
    months = Period(args.month.first, (args.until_month or args.month).last)
    closing.close_months(_open_existing_warehouse(spark, args), months, args.now)


@register_command("warehouse", "input")
def update_profiles(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of submissions to the bank profiles."""
    maintenance.update_profiles(
        _open_existing_warehouse(spark, args), spark.read.parquet(args.input)
    )


@register_command("warehouse")
def remove_closed_banks(spark: SparkSession, args: Namespace) -> None:
    """Delete inactive banks along with their alerts and monthly summaries."""
    maintenance.remove_closed_banks(_open_existing_warehouse(spark, args))


@register_command("warehouse")
def compact_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate anomaly alerts."""
    maintenance.compact_anomalies(_open_existing_warehouse(spark, args))


@register_command("warehouse", "table")
def merge_small_files(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into fewer, larger files."""
    maintenance.merge_small_files(
        _open_existing_warehouse(spark, args), TABLES[args.table]
    )


@register_command("warehouse")
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List data folders no longer referenced by the current warehouse version."""
    for folder in _open_existing_warehouse(spark, args).unused_folders():
        print(folder)


@register_command("warehouse", "output", "--month", "--now")
def reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the seven analytics reports."""
    today = as_utc(args.now).date()
    period = args.month or Period.day(today).whole_months()
    aggregates_df = _open_existing_warehouse(spark, args).read(DAILY_BANK_AGGREGATES)
    publishing.publish_reports(aggregates_df, args.output, today, period).show(
        truncate=False
    )


@register_command("warehouse", "input", "output", "--now")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the dashboard datasets, computing retention from the raw input transactions."""
    warehouse = _open_existing_warehouse(spark, args)
    cleaned_df = cleaning.clean_transactions(_read_input(spark, args), args.now)
    aggregates_df = warehouse.read(DAILY_BANK_AGGREGATES)
    profiles_df = warehouse.read(BANK_PROFILES)
    datasets = publishing.build_dashboard_datasets(
        aggregates_df, profiles_df, cleaned_df
    )
    publishing.export_datasets(datasets, args.output, args.now)


@register_command("warehouse", "date", "--until", "--banks", "--rows")
def measures(spark: SparkSession, args: Namespace) -> None:
    """Show dashboard measures for a date range, overall and for the top banks."""
    measures_df = publishing.get_live_measures(
        _open_existing_warehouse(spark, args), _get_period(args), args.banks
    )
    measures_df.orderBy(["scope", "total_volume"], ascending=False).show(
        args.rows, truncate=False
    )


@register_command("warehouse", "date", "--until", "--rows")
def health(spark: SparkSession, args: Namespace) -> None:
    """Show load health for a date range, based on the quality log."""
    health_df = compute_load_health(
        _open_existing_warehouse(spark, args).read(QUALITY_LOG, _get_period(args))
    )
    health_df.orderBy("processing_date", ascending=False).show(
        args.rows, truncate=False
    )


@register_command("handover", "url", "output", "--table", "--since", "--until", "--now")
def database(spark: SparkSession, args: Namespace) -> None:
    """Load export files into a relational database, validate the load and publish rejected rows."""
    export_folder = get_export_folder(spark, args.handover)
    period = Period(args.since, args.until or date.max)
    checks = load_database(
        export_folder, _database_table(args), args.output, args.now, period
    )
    _raise_for_failed_dates(
        check.run_date for check in checks if check.status == "FAIL"
    )


@register_command(
    "landing", "handover", "url", "output", "date", "--until", "--table", "--now"
)
def database_runs(spark: SparkSession, args: Namespace) -> None:
    """Run and validate the daily load into a relational database, one date at a time."""
    folders = get_landing_folder(spark, args.landing), get_export_folder(
        spark, args.handover
    )
    runs = run_daily_loads(
        *folders, _database_table(args), args.output, _get_period(args), args.now
    )
    _raise_for_failed_dates(run.check.run_date for run in runs if not run.ok)


@register_command("stream", "warehouse", "landing", "--every", "--max-bytes")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in the landing folder."""
    job, schema = STREAMS[args.stream]
    warehouse, landing = _get_warehouse_and_landing(spark, args)
    if schema:
        source = read_parquet_stream(spark, args.landing, schema, args.max_bytes)
    else:
        source = landing.watch(args.max_bytes)
    job(source, warehouse, every=args.every).awaitTermination()


@register_command("warehouse", "statement", "--rows", "--now")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Show the result of a SQL query over the warehouse."""
    warehouse = _open_existing_warehouse(spark, args)
    for name, table in TABLES.items():
        warehouse.read(table).createOrReplaceTempView(name)
    maintenance.define_views(warehouse, args.now)
    spark.sql(args.statement).show(args.rows, truncate=False)


@register_command("name", "snapshot", "--rows")
def query(spark: SparkSession, args: Namespace) -> None:
    """Show the result of a predefined query over a snapshot."""
    QUERIES[args.name](spark, args.snapshot).show(args.rows, truncate=False)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.input.rstrip("/").endswith(".csv"):
        return materialize(read_csv(spark, args.input, row_number="ingest_seq"))
    return spark.read.parquet(args.input)


def _build_settings(args: Namespace) -> ProcessingSettings:
    overrides = {
        field.name: vars(args).get(field.name) for field in fields(ProcessingSettings)
    }
    try:
        return ProcessingSettings(
            **{name: v for name, v in overrides.items() if v is not None}
        )
    except ValueError as error:
        raise CommandError(error) from error


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, raising if it has no tables so a mistyped path is not read as empty."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.table_names():
        raise CommandError(f"there is no warehouse in {args.warehouse}")
    return warehouse


def _get_warehouse_and_landing(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, DatedFiles]:
    return Warehouse(spark, args.warehouse), get_landing_folder(spark, args.landing)


def _get_period(args: Namespace) -> Period:
    return Period(args.date, args.until or args.date)


def _database_table(args: Namespace) -> DatabaseTable:
    env_vars = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return DatabaseTable(args.url, args.table, credentials)


def _require_ok(outcomes: Iterable[daily_load.FileOutcome]) -> None:
    _raise_for_failed_dates(outcome.file_date for outcome in outcomes if not outcome.ok)


def _raise_for_failed_dates(dates: Iterable[date]) -> None:
    if failed_dates := ", ".join(map(str, dates)):
        raise CommandError(f"these dates need attention: {failed_dates}")
