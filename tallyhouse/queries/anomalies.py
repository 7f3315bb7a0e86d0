"""Queries for daily volume anomalies under each detection rule, rule agreement and review rates."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import anomalies
from tallyhouse.queries.snapshot import Snapshot


def volume_anomaly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored bank-day that is anomalous relative to its bank's previous 30 days."""
    return anomalies.detect_volume_anomalies(Snapshot(spark, folder).bank_days())


def rolling_anomaly_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each bank-day against its bank's rolling seven-row window."""
    return anomalies.with_rolling_status(_registered_volumes(spark, folder))


def bank_anomaly_status(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and classify each bank-day against its bank's full history."""
    return anomalies.with_history_status(_registered_volumes(spark, folder))


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the four bank-day anomaly detection rules agree."""
    return anomalies.detector_agreement(_registered_volumes(spark, folder))


def anomaly_review_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the review backlog and false-positive rate per month, type and severity."""
    return anomalies.review_rates(Snapshot(spark, folder).anomalies())


def _registered_volumes(spark: SparkSession, folder: str) -> DataFrame:
    bank_days = Snapshot(spark, folder).registered_bank_days()
    return bank_days.select("transaction_date", "bank_id", "total_volume")
