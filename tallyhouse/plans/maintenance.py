"""Set up the warehouse and maintain its bank profiles, quality log and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import as_utc
from tallyhouse.operators import constraints, merging, reports
from tallyhouse.periods import Period
from tallyhouse.plans.quarantine import quarantine_rows
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import (
    ANOMALIES,
    DAILY_BANK_AGGREGATES,
    CORE_TABLES,
    MONTHLY_SUMMARY,
    BANK_PROFILES,
    QUALITY_LOG,
    Table,
)
from tallyhouse.sources.warehouse import Append, ProgressMarker, Replace, Warehouse


def adopt_tables(warehouse: Warehouse, folder: Folder) -> None:
    """Initialize each missing core table from ``<table>.parquet`` in the folder, if it exists."""
    files = {table: f"{table.name}.parquet" for table in CORE_TABLES}
    warehouse.adopt(
        {table: folder.uri(name) for table, name in files.items() if folder.has(name)}
    )


def bootstrap(
    warehouse: Warehouse, now: datetime, submissions: DataFrame | None = None
) -> None:
    """Create missing tables, insert profiles for new banks and define the reporting views."""
    warehouse.create(*CORE_TABLES)
    if submissions is not None:
        valid, invalid = constraints.split_valid_invalid(submissions, BANK_PROFILES)
        new_profiles = merging.build_new_profiles(
            warehouse.read(BANK_PROFILES), valid, now
        )
        warehouse.commit(
            Append(BANK_PROFILES, new_profiles),
            quarantine_rows(warehouse, BANK_PROFILES, invalid),
        )
    define_views(warehouse, now)


def define_views(warehouse: Warehouse, now: datetime) -> None:
    """Register the three reporting temp views and recreate them on every commit and refresh."""
    warehouse.follow("reporting views", lambda: _replace_views(warehouse, now))


def _replace_views(warehouse: Warehouse, now: datetime) -> None:
    bank_days = warehouse.read(DAILY_BANK_AGGREGATES)
    profiles = warehouse.read(BANK_PROFILES)
    today = as_utc(now).date()
    views = {
        "vw_daily_volume_summary": reports.summarize_daily_volume(bank_days),
        "vw_bank_performance_ranking": reports.rank_bank_performance(
            bank_days, profiles, today
        ),
        "vw_recent_anomalies": reports.get_recent_anomalies(
            warehouse.read(ANOMALIES), profiles, now
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def update_profiles(warehouse: Warehouse, submissions: DataFrame) -> DataFrame:
    """Upsert submissions into the bank profiles. Returns all profiles, each with its ``action``."""
    valid, invalid = constraints.split_valid_invalid(submissions, BANK_PROFILES)
    merged = merging.upsert_profiles(warehouse.read(BANK_PROFILES), valid)
    warehouse.commit(
        Replace(BANK_PROFILES, merged),
        quarantine_rows(warehouse, BANK_PROFILES, invalid),
    )
    return merged


def remove_closed_banks(warehouse: Warehouse) -> None:
    """Delete banks that are explicitly marked inactive."""
    remove_banks(warehouse, warehouse.read(BANK_PROFILES).filter("NOT is_active"))


def remove_banks(warehouse: Warehouse, banks: DataFrame) -> None:
    """Delete banks with their alerts and monthly summaries, retaining bank-days and log entries."""
    if banks.isEmpty():
        return
    warehouse.commit(
        *(
            Replace(
                table, merging.find_new_rows(warehouse.read(table), banks, ["bank_id"])
            )
            for table in (BANK_PROFILES, ANOMALIES, MONTHLY_SUMMARY)
        )
    )


def log_load(
    warehouse: Warehouse, bank_days: DataFrame, load_id: str, now: datetime
) -> DataFrame:
    """Update the quality log for bank-days inserted outside the daily load.

    Idempotent per ``load_id``. Returns the log entries of the affected months, with ``action``.
    """
    marker = ProgressMarker(f"logged/{load_id}", now.isoformat())
    if marker.key in warehouse.marks:
        return warehouse.read_months(QUALITY_LOG, ()).selectExpr(
            "*", "'kept' AS action"
        )
    months = DAILY_BANK_AGGREGATES.months_in(bank_days)
    merged = merging.log_insertions(
        warehouse.read_months(QUALITY_LOG, months), bank_days, now
    )
    warehouse.commit(Replace(QUALITY_LOG, merged, months), marker)
    return merged


def compact_anomalies(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the stored alerts. Returns the resulting rows with their ``detections``."""
    compacted = merging.compact_anomalies(warehouse.read(ANOMALIES))
    warehouse.commit(Replace(ANOMALIES, compacted))
    return compacted


def merge_small_files(
    warehouse: Warehouse, table: Table, period: Period | None = None
) -> None:
    """Compact the files of a table, or of a period's month partitions, without changing rows."""
    months = period.month_keys() if period else None
    df = warehouse.read_months(table, months).withColumn("month_key", table.month_key())
    warehouse.commit(Replace(table, df.hint("rebalance", "month_key"), months))
