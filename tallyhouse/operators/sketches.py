"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive.

Each scans the cleaned transactions once and shuffles sketches instead of rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start
from tallyhouse.operators.rollups import truncate_to_day

# 2**13 HyperLogLog registers: a standard error of 1.2% in 8 KB at most, and less for small sets.
REGISTER_BITS = 13
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 95, 99)

_MERGE_GROUPS = 256


def estimate_daily_statistics(transactions: DataFrame) -> DataFrame:
    """Compute exact volume and count, and approximate median and distinct counts, per bank-day."""

    def approx_distinct_sql(name: str) -> str:
        return f"least(hll_sketch_estimate(hll_sketch_agg({name}, {REGISTER_BITS})), count({name}))"

    return (
        truncate_to_day(transactions)
        .groupBy("bank_id", "transaction_date")
        .agg(
            F.expr("CAST(sum(amount) AS decimal(25,2)) AS total_volume"),
            F.expr("count(*) AS transaction_count"),
            F.expr(
                f"percentile_approx(amount, 0.5, {QUANTILE_ACCURACY}) AS approx_median"
            ),
            F.expr(f"{approx_distinct_sql('customer_id')} AS approx_customers"),
            F.expr(
                f"{approx_distinct_sql('transaction_id')} AS approx_transaction_ids"
            ),
        )
    )


def build_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a mergeable HLL sketch of customers per bank-day."""
    return (
        truncate_to_day(transactions)
        .groupBy("bank_id", "transaction_date")
        .agg(
            F.expr("count(*) AS transaction_count"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
    )


def merge_customer_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches and sum counts per group. A customer in several sketches is counted once."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.hll_union_agg("customers").alias("customers"),
    )


def roll_up_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per bank-month, bank, month and overall from daily sketches."""
    with_month = sketches.withColumn("month_start", month_start("transaction_date"))
    level_sql = (
        "elt(int(grouping_id()) + 1, 'bank_month', 'bank', 'month', 'all') AS level"
    )
    return (
        merge_customer_sketches(with_month, "bank_id", "month_start")
        .cube("bank_id", "month_start")
        .agg(
            F.expr(level_sql),
            F.expr("sum(transaction_count) AS transaction_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate amount percentiles, per bank and overall."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    stats = transactions.rollup("bank_id").agg(
        F.expr("IF(grouping(bank_id) = 1, 'system', 'bank') AS scope"),
        F.expr("count(*) AS transaction_count"),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
        F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = (f"quantiles[{i}] AS p{pct}" for i, pct in enumerate(PERCENTILES))
    return stats.selectExpr("scope", "* EXCEPT (scope, quantiles)", *quantile_exprs)


def find_frequent_customers(transactions: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all customers with at least ``share`` of rows, and none below half that.

    A frequent-items sketch that tracks ``m`` items has a count error below ``3.5 / m`` of the rows,
    in any row order. Here that is under ``0.25 * share``, and the threshold is ``0.75 * share``.
    Sketches are merged in two stages so that no single task merges one from every partition.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        transactions.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(customer_id, {max_items_tracked}) AS summary"
            ),
            F.expr("count(*) AS rows"),
        )
    )
    # Group by a constant because an ungrouped merge fails on empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        F.expr("sum(rows) AS total_transactions"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {top_k})) AS (customer_id, approx_transactions)",
        "total_transactions",
    )
    return candidates.filter(
        f"approx_transactions >= {0.75 * share}D * total_transactions"
    )
