"""Exact and approximate customer metrics computed from transactions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers, sketches
from tallyhouse.plans import customer_counts
from tallyhouse.queries.snapshot import Snapshot


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and returning customers per bank-day."""
    return customers.compute_retention(Snapshot(spark, folder).cleaned())


def true_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bank's distinct monthly customers with the summed daily counts in reports."""
    return customers.count_monthly_customers(Snapshot(spark, folder).distinct())


def measured_customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three customer tiers' actual shares of each bank's monthly volume."""
    return customers.compute_actual_tiers(Snapshot(spark, folder).distinct())


def measured_type_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each registered bank's actual and assumed volume split by transaction type."""
    snapshot = Snapshot(spark, folder)
    return customers.compute_actual_type_split(snapshot.distinct(), snapshot.profiles())


def approx_daily_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median and distinct counts per bank-day."""
    return sketches.estimate_daily_statistics(Snapshot(spark, folder).cleaned())


def approx_customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers at four rollup levels from stored bank-day sketches."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    customer_counts.add_transactions(warehouse, snapshot.cleaned(), "snapshot")
    return customer_counts.count_customers(warehouse)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transaction amount percentiles, per bank and overall."""
    return sketches.estimate_amount_quantiles(Snapshot(spark, folder).cleaned())


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who account for at least 0.1% of all transactions."""
    return sketches.find_frequent_customers(Snapshot(spark, folder).cleaned())
