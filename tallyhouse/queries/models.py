"""Queries for the machine learning and iterative models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_literal, utc_day
from tallyhouse.functions.grades import UNKNOWN_TYPE
from tallyhouse.models import (
    behaviour,
    forecast,
    imputation,
    masking,
    seasonality,
    segments,
    triage,
    trimming,
)
from tallyhouse.periods import Period
from tallyhouse.queries.snapshot import THIS_MONTH, TODAY, Snapshot
from tallyhouse.sources.scratch import materialize

TRIAGE_TRAINING = Period(last=date(2025, 7, 31))
HELD_OUT_FROM = date(2025, 9, 16)


def iterative_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively remove outliers from each bank's transactions until no more are found."""
    return trimming.trim_until_stable(Snapshot(spark, folder).distinct())


def masked_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous bank-days against a baseline that excludes earlier anomalies."""
    return masking.detect_masked_anomalies(Snapshot(spark, folder).bank_days())


def seasonal_factor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-bank levels and day-of-week and month factors to the stored volumes."""
    return seasonality.fit_seasonality(Snapshot(spark, folder).bank_days())


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast this month's bank-day volumes from previous months."""
    bank_days = Snapshot(spark, folder).bank_days()
    target_days = bank_days.filter(THIS_MONTH.contains()).selectExpr(
        "bank_id", "transaction_date", "total_volume AS actual_volume"
    )
    return forecast.forecast_volumes(bank_days, target_days, THIS_MONTH.first)


def anomaly_triage_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent or open alert's false positive probability from older labelled alerts."""
    snapshot = Snapshot(spark, folder)
    alerts = snapshot.anomalies()
    profiles = snapshot.profiles()
    is_training = TRIAGE_TRAINING.contains() & F.isnotnull("is_false_positive")
    model = triage.train_triage(alerts.filter(is_training), profiles)
    return model.score(alerts.filter(~is_training), profiles).select(
        "id",
        "bank_id",
        "transaction_date",
        "is_false_positive",
        "false_positive_probability",
    )


def transaction_type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute unknown transaction types and predict types for a recent labelled holdout set."""
    columns = (
        "ingest_seq",
        "transaction_type",
        "amount",
        "transaction_date",
        "description",
    )
    transactions = materialize(Snapshot(spark, folder).distinct().select(*columns))
    is_unknown = F.col("transaction_type") == UNKNOWN_TYPE
    is_training = (
        utc_day("transaction_date") < date_literal(HELD_OUT_FROM)
    ) & ~is_unknown
    model = imputation.train_type_model(transactions.filter(is_training))
    role = F.when(is_unknown, "impute").otherwise("test").alias("role")
    return imputation.predict_types(transactions.filter(~is_training), model).select(
        "ingest_seq", "transaction_type", role, "predicted_type", "confidence"
    )


def customer_segment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's activity metrics and assign a tier by clustering."""
    activity = segments.customer_activity(Snapshot(spark, folder).distinct(), TODAY)
    return segments.with_segments(activity)


def transaction_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each deduplicated transaction against the rest and flag at most 1.8% as anomalies."""
    unused_columns = ("transaction_id", "description", "copies")
    transactions = materialize(Snapshot(spark, folder).distinct().drop(*unused_columns))
    model = behaviour.train_behaviour_model(transactions)
    anomaly_scores = materialize(model.surprises(transactions, learned=True))
    return model.calibrated(anomaly_scores).flag(anomaly_scores)
