"""Queries for the dashboard datasets and measures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df
from tallyhouse.operators import dashboard, measures
from tallyhouse.periods import Period
from tallyhouse.plans import daily_load, publishing
from tallyhouse.queries.snapshot import (
    FILE_DATES,
    LOAD_TIME,
    NOW,
    TODAY,
    Snapshot,
    all_file_dates,
)
from tallyhouse.sources.scratch import new_scratch_path

THIS_QUARTER = Period(date(2025, 7, 1), TODAY)


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six dashboard datasets and return the manifest."""
    snapshot = Snapshot(spark, folder)
    datasets = publishing.build_dashboard_datasets(
        snapshot.bank_days(), snapshot.profiles(), snapshot.cleaned()
    )
    manifest = publishing.export_datasets(
        datasets, new_scratch_path(spark, "dashboard"), NOW
    )
    total_records = manifest["total_records"]
    return create_literal_df(
        spark,
        (
            {
                **entry,
                "dataset": name,
                "column_count": len(entry["columns"]),
                "total_records": total_records,
            }
            for name, entry in manifest["datasets"].items()
        ),
        """dataset string, records bigint, column_count int, file_size_mb decimal(15,2),
        total_records bigint""",
    )


def dashboard_daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich bank-days with bank name, calendar fields, market segment and assumed type split."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_daily_transactions(snapshot.bank_days(), snapshot.profiles())


def customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Split each bank-day's customers and volume into three tiers using assumed shares."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_customer_tiers(snapshot.bank_days(), snapshot.profiles())


def dashboard_customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Join customer tiers with actual retention rates and new customer counts."""
    snapshot = Snapshot(spark, folder)
    bank_days = snapshot.bank_days()
    profiles = snapshot.profiles()
    return dashboard.build_customer_analysis(bank_days, profiles, snapshot.cleaned())


def bank_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime totals, mean daily volume and volatility per registered bank."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_bank_summary(snapshot.bank_days(), snapshot.profiles())


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, transactions, customers and active banks by month."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_monthly_trends(snapshot.bank_days(), snapshot.profiles())


def weekly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Average the bank-day metrics by day of week."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_weekly_patterns(snapshot.bank_days(), snapshot.profiles())


def seasonal_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bank-day's actual volume with its expected seasonal volume."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_seasonal_baseline(snapshot.bank_days(), snapshot.profiles())


def stored_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bank's monthly transaction type mix from counts stored as strings."""
    return dashboard.build_stored_type_mix(
        Snapshot(spark, folder).bank_days(), read_json=False
    )


def kpi_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six core measures, overall and by each of the six dimensions."""
    snapshot = Snapshot(spark, folder)
    return measures.aggregate_by_dimension(snapshot.bank_days(), snapshot.profiles())


def date_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the core measures at each date hierarchy level, from year to day."""
    return measures.aggregate_by_date_hierarchy(
        Snapshot(spark, folder).registered_bank_days()
    )


def volume_growth_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month volume growth, per bank and overall."""
    return measures.month_over_month(Snapshot(spark, folder).registered_bank_days())


def weekend_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare average weekend and weekday volume, per bank and overall."""
    return measures.weekend_effect(Snapshot(spark, folder).registered_bank_days())


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving average of volume over seven calendar days, per bank and overall."""
    return measures.moving_average(Snapshot(spark, folder).registered_bank_days())


def top_bank_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Rank registered banks by volume and flag the top five."""
    snapshot = Snapshot(spark, folder)
    return measures.flag_top_banks(snapshot.bank_days(), snapshot.profiles())


def top_bank_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily time series for this quarter's top banks."""
    snapshot = Snapshot(spark, folder)
    return measures.drill_into_top_banks(
        snapshot.bank_days(), snapshot.profiles(), THIS_QUARTER
    )


def live_dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all daily files and return the trailing 30-day measures, per bank and overall."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    landing = snapshot.landing()
    daily_load.backfill(warehouse, landing, all_file_dates(landing), LOAD_TIME)
    return publishing.get_live_measures(warehouse, Period.trailing(FILE_DATES.last, 29))
