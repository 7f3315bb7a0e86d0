"""Customer metrics computed from clean transactions, for which the dashboard uses assumptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.calendar import month_start, utc_day
from tallyhouse.functions.grades import (
    ALL_TYPES,
    TIER_CUSTOMER_SHARES,
    TRANSACTION_TYPES,
    assumed_type_share,
    first_match,
)
from tallyhouse.functions.money import percentage, ratio
from tallyhouse.operators.ordering import magnitude_bucket, with_preceding_sums
from tallyhouse.operators.rollups import truncate_to_day
from tallyhouse.sources.scratch import materialize

_BANK_MONTH_KEY = ["bank_id", "month_start"]


def compute_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, new customers and day-over-day retention for each bank-day.

    The number of dates bounds both a customer's date array and a bank's window partition.
    """
    customer_days = (
        truncate_to_day(transactions)
        .groupBy("customer_id", "bank_id")
        .agg(F.expr("sort_array(collect_set(transaction_date)) AS days"))
        .selectExpr("bank_id", "days", "posexplode(days) AS (visit, transaction_date)")
    )
    days_since_last_active = F.expr("datediff(transaction_date, get(days, visit - 1))")
    prev_day_window = (
        Window.partitionBy("bank_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-1, -1)
    )
    prev_day_customers = F.coalesce(
        F.max("active_customers").over(prev_day_window), F.lit(0)
    )
    retention_rate = percentage(
        "retained_customers", "previous_day_customers", places=1
    )
    retention_df = (
        customer_days.withColumn("days_away", days_since_last_active)
        .groupBy("bank_id", "transaction_date")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("count_if(days_away IS NULL) AS new_customers"),
            F.expr("count_if(days_away = 1) AS retained_customers"),
        )
        .withColumn("previous_day_customers", prev_day_customers)
        .withColumn("customer_retention_rate", retention_rate)
    )
    return conform_to_schema(
        retention_df,
        """bank_id string, transaction_date date, active_customers bigint, new_customers bigint,
        previous_day_customers bigint, retained_customers bigint,
        customer_retention_rate decimal(5,1)""",
    )


def count_monthly_customers(transactions: DataFrame) -> DataFrame:
    """Count distinct customers per bank and month, alongside the reports' summed daily counts."""
    # A day-of-month bitmask counts a customer's distinct active days without an extra shuffle.
    active_days = "bit_count(bit_or(shiftleft(1L, day(transaction_date)))) AS days"
    return (
        truncate_to_day(transactions)
        .groupBy(
            "bank_id",
            month_start("transaction_date").alias("month_start"),
            "customer_id",
        )
        .agg(F.expr("sum(amount) AS volume"), F.expr(active_days))
        .groupBy(*_BANK_MONTH_KEY)
        .agg(
            F.expr("CAST(sum(volume) AS decimal(25,2)) AS monthly_volume"),
            F.expr("count(*) AS distinct_customers"),
            F.expr("sum(days) AS summed_daily_customers"),
            F.expr("count_if(days > 1) AS repeat_customers"),
        )
        .withColumn(
            "true_value_per_customer", ratio("monthly_volume", "distinct_customers")
        )
        .withColumn(
            "reported_value_per_customer",
            ratio("monthly_volume", "summed_daily_customers"),
        )
    )


def compute_actual_tiers(transactions: DataFrame) -> DataFrame:
    """Compute volume per bank and month for the top 15% of customers, the next 35% and the rest.

    Customers with equal totals are interchangeable, so a tie that spans two tiers is split by
    count. No bank's customers are ever sorted in a single task.
    """
    month = month_start(utc_day("transaction_date")).alias("month_start")
    volume_counts = materialize(
        transactions.groupBy("bank_id", month, "customer_id")
        .agg(F.expr("sum(amount) AS volume"))
        .groupBy(*_BANK_MONTH_KEY, "volume")
        .agg(F.expr("count(*) AS peers"))
    )
    ranked_df = with_preceding_sums(
        volume_counts.withColumn("descending", F.negative("volume")),
        group=_BANK_MONTH_KEY,
        order="descending",
        block=magnitude_bucket("descending", 32),
        terms={"ahead": F.col("peers")},
        group_totals={
            "everyone": F.col("peers"),
            "month_volume": F.expr("volume * peers"),
        },
    )
    n_high, n_medium = (
        f"bigint(everyone * {share})" for share in TIER_CUSTOMER_SHARES.values()
    )
    tier_bounds = f"""stack(3, 'high', 0L, {n_high}, 'medium', {n_high}, {n_high} + {n_medium},
        'regular', {n_high} + {n_medium}, everyone) AS (tier, tier_start, tier_end)"""
    return (
        ranked_df.selectExpr("*", tier_bounds)
        .selectExpr(
            "*",
            "least(ahead + peers, tier_end) - greatest(ahead, tier_start) AS members",
        )
        .filter("members > 0")
        .groupBy(*_BANK_MONTH_KEY, "tier")
        .agg(
            F.expr("sum(members) AS customers"),
            F.expr("CAST(sum(volume * members) AS decimal(25,2)) AS tier_volume"),
            F.expr("CAST(min(volume) AS decimal(25,2)) AS min_customer_volume"),
            ratio("sum(volume * members)", "max(month_volume)").alias("volume_share"),
        )
    )


def compute_actual_type_split(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the actual and assumed volume share per registered bank and transaction type.

    Types for which a bank has no transactions are included.
    """
    type_structs = ", ".join(
        f"""struct('{txn_type}' AS transaction_type,
            count_if(transaction_type = '{txn_type}') AS transaction_count,
            sum(IF(transaction_type = '{txn_type}', amount, 0)) AS type_volume)"""
        for txn_type in ALL_TYPES
    )
    assumed_share_cases = [
        (F.expr(f"transaction_type = '{t}'"), assumed_type_share(t))
        for t in TRANSACTION_TYPES
    ]
    shares_df = (
        transactions.groupBy("bank_id")
        .agg(F.expr(f"array({type_structs}) AS types"), F.expr("sum(amount) AS volume"))
        .join(profiles.select("bank_id", "bank_name"), "bank_id")
        .select("*", F.inline("types"))
        .withColumn("actual_share", ratio("type_volume", "volume"))
        .withColumn("assumed_share", first_match(assumed_share_cases, 0))
    )
    return conform_to_schema(
        shares_df,
        """bank_id string, transaction_type string, transaction_count bigint,
        type_volume decimal(25,2), actual_share double, assumed_share decimal(3,2)""",
    )
