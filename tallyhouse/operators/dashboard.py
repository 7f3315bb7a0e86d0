"""Dashboard datasets. They cover registered banks only and use half-even rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.calendar import calendar_attributes, month_name, month_start
from tallyhouse.functions.grades import (
    TIER_CUSTOMER_SHARES,
    TIER_VOLUME_SHARES,
    TRANSACTION_TYPES,
    assumed_type_share,
    market_segment,
)
from tallyhouse.functions.moments import Moments
from tallyhouse.functions.money import HALF_EVEN, divide_rounded, ratio, rounded_mean
from tallyhouse.operators.anomalies import with_rolling_status
from tallyhouse.operators.constraints import filter_registered_banks
from tallyhouse.operators.customers import compute_retention

# Planned volume: the daily baseline for a size multiplier of 1, the scaling factors by weekday
# (Monday is 1) and month, and the minimum combined factor.
PLANNED_DAILY_VOLUME = 50_000
WEEKDAY_FACTORS = {5: "1.2", 6: "0.6", 7: "0.3"}
MONTH_FACTORS = {1: "0.8", 6: "0.9", 7: "0.9", 8: "0.9", 11: "1.3", 12: "1.3"}
MIN_FACTOR = "0.1"

# The dashboard shows scores to one decimal place and averages the rounded values.
ROUNDED_SCORE_EXPR = "bround(data_quality_score, 1)"


def build_daily_transactions(
    bank_days: DataFrame, profiles: DataFrame, *extra_cols: str
) -> DataFrame:
    """Enrich bank-days with bank name, calendar attributes, segment and assumed volume by type.

    This is the main dataset. ``extra_cols`` are additional ``bank_days`` columns to pass through.
    """
    shares = {
        f"{txn_type.lower()}_volume": assumed_type_share(txn_type)
        for txn_type in TRANSACTION_TYPES
    }
    banks = profiles.select(
        "bank_id",
        "bank_name",
        F.expr("CAST(100 * volatility AS decimal(5,1)) AS volatility_score"),
        market_segment().alias("market_segment"),
        *(share.alias(f"{name}_share") for name, share in shares.items()),
    )
    volume_type = _get_volume_type(bank_days)
    return bank_days.join(banks, "bank_id").select(
        "transaction_date",
        "bank_id",
        "bank_name",
        "total_volume",
        F.expr("bigint(transaction_count) AS transaction_count"),
        F.expr("CAST(avg_transaction_value AS decimal(15,2)) AS avg_transaction_value"),
        F.expr("bigint(unique_customers) AS unique_customers"),
        _volume_per_customer("total_volume", "unique_customers", volume_type).alias(
            "avg_value_per_customer"
        ),
        F.expr(f"CAST({ROUNDED_SCORE_EXPR} AS decimal(5,1)) AS data_quality_score"),
        *(
            value.alias(name)
            for name, value in calendar_attributes("transaction_date").items()
        ),
        *(
            _allocate_volume(f"{name}_share", volume_type).alias(name)
            for name in shares
        ),
        "volatility_score",
        "market_segment",
        *extra_cols,
    )


def build_anomaly_analysis(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build daily transactions with a rolling anomaly status, computed before rows are widened."""
    with_status = with_rolling_status(bank_days)
    return build_daily_transactions(
        with_status, profiles, *with_status.columns[len(bank_days.columns) :]
    )


def build_customer_tiers(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Split each bank-day's customers and volume into three tiers using the assumed shares."""
    high, medium = (
        f"bigint(unique_customers * {s})" for s in TIER_CUSTOMER_SHARES.values()
    )
    customers = {
        "high": high,
        "medium": medium,
        "regular": f"unique_customers - {high} - {medium}",
    }
    volume_type = _get_volume_type(bank_days)
    shares = TIER_VOLUME_SHARES.items()
    return bank_days.join(profiles.select("bank_id", "bank_name"), "bank_id").select(
        "transaction_date",
        "bank_id",
        "bank_name",
        F.expr(f"{customers['high']} AS high_value_customers"),
        F.expr(f"{customers['medium']} AS medium_value_customers"),
        F.expr(f"{customers['regular']} AS regular_customers"),
        *(
            _allocate_volume(share, volume_type).alias(f"{tier}_value_volume")
            for tier, share in shares
        ),
        *(
            _volume_per_customer(
                f"total_volume * {share}", customers[tier], volume_type
            ).alias(f"avg_{tier}_value")
            for tier, share in shares
        ),
    )


def build_customer_analysis(
    bank_days: DataFrame, profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add retention and new customers to the tiers, for days covered by clean ``transactions``."""
    key = ["transaction_date", "bank_id"]
    retention = compute_retention(transactions).select(
        *key, "customer_retention_rate", "new_customers"
    )
    return build_customer_tiers(bank_days, profiles).join(retention, key, "left")


def build_bank_summary(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each bank's lifetime totals and daily volume mean and sample standard deviation."""
    volume_moments = Moments("total_volume", sample=True)
    totals = bank_days.groupBy("bank_id").agg(
        F.expr("sum(total_volume) AS total_lifetime_volume"),
        rounded_mean("total_volume", HALF_EVEN).alias("avg_daily_volume"),
        F.expr("sum(transaction_count) AS total_transactions"),
        F.expr("sum(unique_customers) AS total_customers"),
        rounded_mean(ROUNDED_SCORE_EXPR, HALF_EVEN).alias("avg_data_quality"),
        *volume_moments.aggregates(),
    )
    banks = profiles.select(
        "bank_id", "bank_name", market_segment().alias("market_segment")
    )
    enriched = totals.join(banks, "bank_id")
    return conform_to_schema(
        enriched.withColumn(
            "volume_volatility", volume_moments.rounded_deviation(HALF_EVEN)
        ),
        """bank_id string, bank_name string, market_segment string,
        total_lifetime_volume decimal(25,2), avg_daily_volume decimal(15,2),
        volume_volatility decimal(25,2), total_transactions bigint, total_customers bigint,
        avg_data_quality decimal(6,2)""",
    )


def build_monthly_trends(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate volume, transactions, customers and the number of active banks by month."""
    return (
        filter_registered_banks(bank_days, profiles)
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            F.expr("CAST(sum(total_volume) AS decimal(25,2)) AS monthly_volume"),
            F.expr("sum(transaction_count) AS monthly_transactions"),
            F.expr("sum(unique_customers) AS monthly_customers"),
            F.expr("count(DISTINCT bank_id) AS active_banks"),
        )
        .select(
            F.expr("year(month_start) AS year"),
            F.expr("month(month_start) AS month"),
            month_name("month_start").alias("month_name"),
            "*",
        )
        .drop("month_start")
    )


def build_weekly_patterns(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Average bank-day volume, transactions and customers by day of the week."""
    avg_columns = {
        "avg_daily_volume": "total_volume",
        "avg_daily_transactions": "transaction_count",
        "avg_daily_customers": "unique_customers",
    }
    weekday_averages = (
        filter_registered_banks(bank_days, profiles)
        .groupBy(F.weekday("transaction_date"))
        .agg(
            F.min("transaction_date").alias("one_such_day"),
            *(
                rounded_mean(source, HALF_EVEN).alias(name)
                for name, source in avg_columns.items()
            ),
        )
    )
    return conform_to_schema(
        weekday_averages.withColumns(calendar_attributes("one_such_day")),
        """day_name string, day_of_week int, is_weekend boolean, avg_daily_volume decimal(15,2),
        avg_daily_transactions decimal(15,2), avg_daily_customers decimal(15,2)""",
    )


def build_seasonal_baseline(bank_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each bank-day's volume with the planned volume for its bank size, weekday and month."""
    base_volume = F.expr(f"{PLANNED_DAILY_VOLUME} * size_multiplier")
    seasonal_volume = base_volume * planned_weekday_factor() * planned_month_factor()
    planned_volume = F.greatest(seasonal_volume, base_volume * F.expr(MIN_FACTOR))
    return (
        bank_days.join(profiles.select("bank_id", "size_multiplier"), "bank_id")
        .withColumn("expected_volume", planned_volume.cast("decimal(15,2)"))
        .select("bank_id", "transaction_date", "total_volume", "expected_volume")
        .withColumn("actual_to_expected", ratio("total_volume", "expected_volume"))
    )


def planned_weekday_factor(date_col: str = "transaction_date") -> Column:
    """Return the planned volume multiplier for the date's day of the week."""
    return _lookup_factor(f"weekday({date_col}) + 1", WEEKDAY_FACTORS)


def planned_month_factor(date_col: str = "transaction_date") -> Column:
    """Return the planned volume multiplier for the date's month."""
    return _lookup_factor(f"month({date_col})", MONTH_FACTORS)


def build_stored_type_mix(bank_days: DataFrame, read_json: bool = True) -> DataFrame:
    """Compute the count and share of each transaction type per bank and month.

    Imported bank-days store their counts as text like ``{'DEPOSIT': 3}``. This project's jobs
    write JSON, which is also parsed when ``read_json`` is true.
    """
    key = ["bank_id", "month_start"]
    with_month = bank_days.withColumn("month_start", month_start("transaction_date"))
    is_json = F.col("transaction_type_breakdown").startswith('{"') & F.lit(read_json)
    pattern = F.lit(r"'[^']*': [0-9]{1,9}(?![0-9])")
    entries = F.regexp_extract_all("transaction_type_breakdown", pattern, F.lit(0))
    text_counts = (
        with_month.filter(~is_json)
        .select(*key, F.explode(entries).alias("entry"))
        .selectExpr(
            *key,
            """split_part(entry, "'", 2) AS transaction_type""",
            "bigint(substring_index(entry, ' ', -1)) AS type_count",
        )
    )
    json_counts = with_month.filter(is_json).selectExpr(
        *key,
        """explode(from_json(transaction_type_breakdown, 'map<string, bigint>'))
            AS (transaction_type, type_count)""",
    )
    counts = (
        text_counts.unionByName(json_counts)
        .groupBy(*key, "transaction_type")
        .agg(F.expr("sum(type_count) AS type_count"))
    )
    totals = counts.groupBy(*key).agg(F.expr("sum(type_count) AS all_types"))
    share = ratio("type_count", "all_types")
    return counts.join(totals, key).withColumn("type_share", share).drop("all_types")


def _lookup_factor(key_expr: str, factors: dict[int, str]) -> Column:
    cases = " ".join(f"WHEN {key} THEN {value}" for key, value in factors.items())
    return F.expr(f"CASE {key_expr} {cases} ELSE 1.0 END")


def _get_volume_type(bank_days: DataFrame) -> str:
    """Return the data type of ``total_volume``, which is wide enough for any share of it."""
    return bank_days.schema["total_volume"].dataType.simpleString()


def _allocate_volume(share: str, volume_type: str) -> Column:
    return F.expr(f"CAST(bround(total_volume * {share}, 2) AS {volume_type})")


def _volume_per_customer(volume: str, customers: str, volume_type: str) -> Column:
    per_customer = divide_rounded(volume, f"greatest({customers}, 0)", HALF_EVEN)
    return F.coalesce(per_customer, F.lit(0)).cast(volume_type)
