"""Cluster customers into three segments by recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_literal, utc_day
from tallyhouse.functions.grades import first_match
from tallyhouse.functions.money import mean
from tallyhouse.sources.scratch import materialize

SEGMENTS = ("high", "medium", "regular")

_FEATURE_EXPRS = (
    "transaction_count",
    "total_volume / transaction_count",
    "recency_days",
)
_MIN_TASKS = 8
_POINTS_PER_TASK = 1_000_000


def customer_activity(transactions: DataFrame, today: date) -> DataFrame:
    """Return each customer's transaction count, volume and recency in days, across all banks."""
    return transactions.groupBy("customer_id").agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("CAST(sum(amount) AS decimal(25,2)) AS total_volume"),
        F.datediff(date_literal(today), utc_day("max(transaction_date)")).alias(
            "recency_days"
        ),
    )


def with_segments(activity: DataFrame, seed: int = 1) -> DataFrame:
    """Add each customer's ``segment`` using k-means on log-transformed, standardized RFM features.

    Clusters are labeled by mean volume. The result is deterministic for a given input and seed.
    """
    customers = materialize(activity)
    log_exprs = [f"log1p({feature})" for feature in _FEATURE_EXPRS]
    # Round because the last digits depend on the order in which rows are summed.
    stats = [
        f"struct(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for expr in log_exprs
    ]
    row_count, *stats = customers.selectExpr("count(*)", *stats).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(SEGMENTS[0]))
    scaled_exprs = [
        f"({expr} - {avg!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (avg, stddev) in zip(log_exprs, stats)
    ]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    features_df = customers.withColumn("features", feature_vector)
    clustered = _fit_kmeans(features_df, row_count, seed).transform(features_df)
    volumes = (
        clustered.groupBy("prediction")
        .agg(mean("total_volume").alias("volume"))
        .collect()
    )
    by_volume = sorted(
        volumes, key=lambda cluster: (-cluster.volume, cluster.prediction)
    )
    cases = [
        (F.col("prediction") == c.prediction, name)
        for c, name in zip(by_volume, SEGMENTS)
    ]
    return clustered.select(*customers.columns, first_match(cases).alias("segment"))


def _fit_kmeans(df: DataFrame, row_count: int, seed: int) -> KMeansModel:
    # Seeded sampling depends on row position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _POINTS_PER_TASK))
    sorted_df = df.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    k_means = KMeans(k=len(SEGMENTS), seed=seed, maxIter=100, tol=0.01)
    return k_means.fit(sorted_df.select("features"))
