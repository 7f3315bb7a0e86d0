"""Queries that replay the snapshot through each streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions import unrounded
from tallyhouse.queries.snapshot import LOAD_TIME, NOW, Snapshot, StreamJob
from tallyhouse.sources.tables import DAILY_BANK_AGGREGATES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import bank_days, feed, transactions


def incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each daily file on arrival and return all daily bank aggregates."""
    job = partial(feed.load_arriving_files, clock=lambda: LOAD_TIME)
    return conform_to_schema(
        Snapshot(spark, folder).replay_feed(job).read(DAILY_BANK_AGGREGATES),
        """bank_id string, transaction_date date, total_volume decimal(25,2),
        transaction_count bigint, avg_transaction_value decimal(15,2), unique_customers bigint,
        data_quality_score decimal(5,2), file_date date""",
    )


def stream_daily_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live daily bank aggregates, updated with all late-arriving records."""
    warehouse = Snapshot(spark, folder).replay_feed(feed.keep_live_totals)
    return warehouse.read(feed.LIVE_DAILY_AGGREGATES).drop(*unrounded.PARTS)


def stream_closed_bank_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily bank aggregates finalized after a two-day grace period."""
    warehouse = Snapshot(spark, folder).replay_feed(feed.publish_closed_days)
    return warehouse.read(feed.FINALIZED_DAILY_AGGREGATES)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's hourly data quality scores."""
    return (
        Snapshot(spark, folder)
        .replay_feed(feed.monitor_quality)
        .read(feed.HOURLY_QUALITY)
    )


def stream_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned, deduplicated transactions."""
    job = partial(transactions.keep_clean_table, clock=lambda: NOW)
    warehouse = _replay_raw(spark, folder, job)
    return warehouse.read(transactions.CLEAN_TRANSACTIONS).drop("transaction_day")


def stream_amount_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for amounts that were outliers against their bank's history on arrival."""
    job = partial(transactions.raise_amount_alerts, clock=lambda: NOW)
    return _replay_raw(spark, folder, job).read(transactions.AMOUNT_ALERTS)


def stream_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volume alerts that remain after all daily aggregates arrive, including late data."""
    warehouse = _replay_bank_days(spark, folder, bank_days.keep_volume_alerts)
    actual_value_col = F.expr("CAST(actual_value AS decimal(15,2))")
    return warehouse.read(bank_days.VOLUME_ALERTS).withColumn(
        "actual_value", actual_value_col
    )


def stream_top_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five banks by trailing-week volume as of each date."""
    return _replay_bank_days(spark, folder, bank_days.keep_leaderboard).read(
        bank_days.LEADERBOARD
    )


def _replay_raw(spark: SparkSession, folder: str, job: StreamJob) -> Warehouse:
    return Snapshot(spark, folder).replay_table("raw_transactions", "ingest_seq", job)


def _replay_bank_days(spark: SparkSession, folder: str, job: StreamJob) -> Warehouse:
    load_order = "unix_micros(processed_at)"
    return Snapshot(spark, folder).replay_table(
        "daily_bank_aggregates", load_order, job
    )
