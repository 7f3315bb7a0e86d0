"""Post-load jobs: raise volume anomaly alerts and refresh the monthly summary."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import timestamp_literal, is_in_dates
from tallyhouse.operators import anomalies, merging, reports
from tallyhouse.operators.constraints import filter_registered_banks
from tallyhouse.periods import ALL_TIME, Period, month_key
from tallyhouse.plans import daily_load
from tallyhouse.plans.quarantine import quarantine_orphans
from tallyhouse.sources.csv_files import DatedFiles
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    ANOMALIES,
    DAILY_BANK_AGGREGATES,
    MONTHLY_SUMMARY,
    BANK_PROFILES,
)
from tallyhouse.sources.warehouse import ProgressMarker, Replace, Warehouse


def detect_anomalies(warehouse: Warehouse, period: Period, now: datetime) -> DataFrame:
    """Detect anomalies in the period's bank-days and upsert alerts, preserving existing reviews.

    Returns the alerts of the affected months, each with its ``action``.
    """
    detections = materialize(_find_volume_anomalies(warehouse, period))
    return _record_detections(warehouse, detections, period.month_keys(), now)


def refresh_summary(warehouse: Warehouse, period: Period, now: datetime) -> None:
    """Recompute the summary for months overlapping the period, clearing those with no bank-days."""
    _refresh_months(warehouse, period.month_keys(), now)


def close_days(warehouse: Warehouse, dates: Collection[date], now: datetime) -> None:
    """Detect anomalies on only these dates, contiguous or not, then refresh monthly summaries."""
    if dates:
        candidates = _find_volume_anomalies(warehouse, Period(min(dates), max(dates)))
        detections = materialize(
            candidates.filter(is_in_dates("transaction_date", dates))
        )
        months = set(map(month_key, dates))
        _record_detections(warehouse, detections, months, now)
        _refresh_months(warehouse, months, now)


def close_months(warehouse: Warehouse, period: Period, now: datetime) -> DataFrame:
    """Detect anomalies over whole months, then refresh their summaries with the new alert counts.

    Both steps are idempotent, so an interrupted close can be completed by rerunning it. Returns the
    months' alerts, each with its ``action``.
    """
    alerts = detect_anomalies(warehouse, period.whole_months(), now)
    refresh_summary(warehouse, period, now)
    return alerts


def run_nightly_load(
    warehouse: Warehouse, landing: DatedFiles, period: Period, now: datetime
) -> tuple[list[daily_load.FileOutcome], DataFrame]:
    """Load the period's pending files and check them for anomalies. Returns outcomes and alerts."""
    outcomes = daily_load.backfill(
        warehouse, landing, period, now, also_mark="to_screen"
    )
    return outcomes, detect_new_bank_day_anomalies(warehouse, period, now)


def detect_new_bank_day_anomalies(
    warehouse: Warehouse, period: Period, now: datetime
) -> DataFrame:
    """Detect anomalies in the period's files that a nightly run loaded but has not yet checked.

    Returns the alerts raised, with ``bank_name`` and ``file_date``.
    """
    dates = daily_load.marked_dates(warehouse, "to_screen", period, awaiting="screened")
    join_keys = list(DAILY_BANK_AGGREGATES.key)
    pending = (
        warehouse.read(DAILY_BANK_AGGREGATES)
        .filter(is_in_dates("file_date", dates))
        .select(*join_keys, "file_date")
    )
    date_range = Period.spanned_by(pending) or period
    detections = materialize(
        _find_volume_anomalies(warehouse, date_range).join(pending, join_keys)
    )
    if markers := daily_load.file_marks("screened", dates, now):
        _record_detections(
            warehouse, detections, ANOMALIES.months_in(detections), now, markers
        )
    return detections.join(
        warehouse.read(BANK_PROFILES).select("bank_id", "bank_name"), "bank_id"
    )


def _refresh_months(
    warehouse: Warehouse, months: Collection[int], now: datetime
) -> None:
    bank_days, alerts, existing_summary = (
        warehouse.read_months(table, months)
        for table in (DAILY_BANK_AGGREGATES, ANOMALIES, MONTHLY_SUMMARY)
    )
    summary = materialize(reports.build_monthly_summary(bank_days, alerts, ALL_TIME))
    join_keys = list(MONTHLY_SUMMARY.key)
    registered = filter_registered_banks(
        summary, warehouse.read(BANK_PROFILES)
    ).withColumn("created_at", timestamp_literal(now))
    ids = existing_summary.groupBy(*join_keys).agg(F.min("id").alias("id"))
    warehouse.commit(
        Replace(
            MONTHLY_SUMMARY, registered.drop("id").join(ids, join_keys, "left"), months
        ),
        quarantine_orphans(warehouse, MONTHLY_SUMMARY, summary),
    )


def _find_volume_anomalies(warehouse: Warehouse, period: Period) -> DataFrame:
    history = warehouse.read(
        DAILY_BANK_AGGREGATES, period.widened(before=anomalies.BASELINE_DAYS)
    )
    return anomalies.detect_volume_anomalies(history, period)


def _record_detections(
    warehouse: Warehouse,
    detections: DataFrame,
    months: Collection[int],
    now: datetime,
    markers: Collection[ProgressMarker] = (),
) -> DataFrame:
    registered = filter_registered_banks(detections, warehouse.read(BANK_PROFILES))
    merged = merging.upsert_anomalies(
        warehouse.read_months(ANOMALIES, months), registered, now
    )
    orphans = quarantine_orphans(warehouse, ANOMALIES, detections.drop("file_date"))
    warehouse.commit(Replace(ANOMALIES, merged, months), orphans, *markers)
    return merged
