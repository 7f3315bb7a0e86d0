"""Queries for analytics reports and views."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reports
from tallyhouse.plans import publishing
from tallyhouse.queries.snapshot import NOW, THIS_MONTH, TODAY, Snapshot
from tallyhouse.sources.scratch import new_scratch_path


def top_banks_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five banks by transaction volume over the last seven days."""
    return reports.top_banks(Snapshot(spark, folder).bank_days(), TODAY)


def weekly_bank_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return last week's top banks by volume, including ties, formatted for display."""
    return reports.weekly_ranking(Snapshot(spark, folder).bank_days(), TODAY)


def monthly_value_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's volume per customer for the current month."""
    return reports.monthly_value_per_customer(
        Snapshot(spark, folder).bank_days(), THIS_MONTH
    )


def monthly_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return this month's customer ratios and value segment per bank, formatted for display."""
    return reports.monthly_customer_segments(
        Snapshot(spark, folder).bank_days(), THIS_MONTH
    )


def system_volume_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the last 30 days' system-wide volumes against a rolling seven-day window."""
    return reports.system_volume_bands(Snapshot(spark, folder).bank_days(), TODAY)


def bank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all banks by volume and customer reach over the last 90 days."""
    return reports.bank_comparison(Snapshot(spark, folder).bank_days(), TODAY)


def time_series_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 180 days of daily bank aggregates with calendar columns."""
    return reports.time_series_extract(Snapshot(spark, folder).bank_days(), TODAY)


def analytics_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all seven reports together and return the row and bank counts for each."""
    daily_aggregates = Snapshot(spark, folder).bank_days()
    return publishing.publish_reports(
        daily_aggregates, new_scratch_path(spark, "reports"), TODAY, THIS_MONTH
    )


def daily_volume_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return system-wide totals and volume dispersion across banks for each date."""
    return reports.summarize_daily_volume(Snapshot(spark, folder).bank_days())


def bank_performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank registered banks by volume, data quality and customer reach over the last 90 days."""
    snapshot = Snapshot(spark, folder)
    return reports.rank_bank_performance(
        snapshot.bank_days(), snapshot.profiles(), TODAY
    )


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return anomalies detected in the last 30 days, with bank name and days since occurrence."""
    snapshot = Snapshot(spark, folder)
    return reports.get_recent_anomalies(snapshot.anomalies(), snapshot.profiles(), NOW)
