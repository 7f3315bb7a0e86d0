"""Analyst reports and reporting views over stored bank-days.

Bank-days are unique per bank and date, so the row count per bank is its number of days, and the row
count per date is its number of banks. Across multiple days, "customers" is the sum of the daily
counts, and the average transaction value is the unweighted mean of the daily means. Reports round
half-up.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    as_utc,
    date_literal,
    day_name,
    timestamp_literal,
    month_name,
    month_start,
    sunday_week_of_year,
)
from tallyhouse.functions.grades import first_match
from tallyhouse.functions.moments import MOMENT_COLUMNS, Moments
from tallyhouse.functions.money import (
    HALF_UP,
    mean,
    format_money,
    divide_rounded,
    ratio,
    rounded_mean,
)
from tallyhouse.operators.ordering import filter_top_ranked, with_ranks
from tallyhouse.periods import Period
from tallyhouse.sources.tables import MONTHLY_SUMMARY

_VOLUME_MOMENTS = Moments("total_volume", sample=False)


def top_banks(
    bank_days: DataFrame, today: date, days: int = 7, places: int = 5
) -> DataFrame:
    """Return the top ``places`` banks by recent volume, breaking ties by lowest bank ID."""
    return (
        bank_days.filter(Period.trailing(today, days).contains())
        .groupBy("bank_id")
        .agg(
            _sum_volume("total_transaction_volume"),
            F.expr("sum(transaction_count) AS total_transactions"),
            mean("avg_transaction_value").alias("average_transaction_value"),
            F.expr("count(*) AS active_days"),
            F.expr("max(transaction_date) AS latest_transaction_date"),
        )
        .orderBy(F.desc("total_transaction_volume"), "bank_id")
        .limit(places)
    )


def build_daily_leaderboards(
    bank_days: DataFrame, dates_df: DataFrame, days: int = 7, places: int = 5
) -> DataFrame:
    """Return the :func:`top_banks` ranking for each ``as_of_date`` in ``dates_df``."""
    day_offsets = F.expr(f"explode(sequence(0, {days}))")
    window = Window.partitionBy("as_of_date").orderBy(
        F.desc("total_transaction_volume"), "bank_id"
    )
    return (
        bank_days.withColumn("age", day_offsets)
        .withColumn("as_of_date", F.expr("date_add(transaction_date, age)"))
        .groupBy("as_of_date", "bank_id")
        .agg(
            _sum_volume("total_transaction_volume"),
            F.expr("sum(transaction_count) AS total_transactions"),
            F.expr("count(*) AS active_days"),
        )
        # Spark keeps only each partition's top N rows per date before shuffling for this window.
        .withColumn("place", F.row_number().over(window))
        .filter(f"place <= {places}")
        .join(dates_df, "as_of_date")
    )


def weekly_ranking(
    bank_days: DataFrame, today: date, days: int = 7, places: int = 5
) -> DataFrame:
    """Return the past week's top banks, including ties, with activity pattern and volatility."""
    bank_totals_df = (
        bank_days.filter(Period.trailing(today, days).contains())
        .groupBy("bank_id")
        .agg(*_base_aggregates(), *_VOLUME_MOMENTS.aggregates())
    )
    pattern_expr = """CASE WHEN days = 7 THEN 'Consistent' WHEN days >= 5 THEN 'Regular'
        ELSE 'Irregular' END"""
    return (
        filter_top_ranked(bank_totals_df, "volume", places, "volume_rank")
        .select(
            "volume_rank",
            "bank_id",
            format_money("volume").alias("formatted_total_volume"),
            F.expr("transactions AS total_transactions"),
            format_money("mean_value").alias("avg_transaction_value"),
            F.expr("days AS active_days"),
            F.expr(f"{pattern_expr} AS activity_pattern"),
            format_money(_VOLUME_MOMENTS.rounded_deviation(HALF_UP)).alias(
                "volume_volatility"
            ),
        )
        .orderBy("volume_rank", "bank_id")
    )


def monthly_value_per_customer(bank_days: DataFrame, period: Period) -> DataFrame:
    """Return volume per customer for each bank and month in the period, highest first."""
    monthly_df = _group_by_bank_and_month(bank_days, period).agg(
        *_base_aggregates(),
        mean("avg_transaction_value").alias("avg_individual_transaction_value"),
    )
    return monthly_df.select(
        "bank_id",
        F.expr("year(month_start) AS year"),
        F.expr("month(month_start) AS month"),
        month_name("month_start").alias("month_name"),
        ratio("volume", "customers").alias("avg_transaction_value_per_customer"),
        F.expr("volume AS total_monthly_volume"),
        F.expr("customers AS total_unique_customers"),
        "avg_individual_transaction_value",
        F.expr("days AS active_days_in_month"),
    ).orderBy(F.desc("avg_transaction_value_per_customer"), "bank_id")


def monthly_customer_segments(bank_days: DataFrame, period: Period) -> DataFrame:
    """Return customer ratios and a value segment per bank and month, highest value first."""
    monthly_df = (
        _group_by_bank_and_month(bank_days, period)
        .agg(*_base_aggregates(), F.max("data_quality_score").alias("best_score"))
        .withColumn("per_customer", divide_rounded("volume", "customers", HALF_UP))
        .withColumn("frequency", divide_rounded("transactions", "customers", HALF_UP))
    )
    segment_expr = """CASE WHEN per_customer >= 10000 THEN 'High Value'
        WHEN per_customer >= 5000 THEN 'Medium Value' ELSE 'Standard Value' END"""
    return monthly_df.orderBy(ratio("volume", "customers").desc(), "bank_id").select(
        "bank_id",
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        format_money("per_customer").alias("avg_transaction_value_per_customer"),
        format_money("volume").alias("total_monthly_volume"),
        F.expr("customers AS total_customers"),
        F.expr("CAST(frequency AS decimal(15,2)) AS avg_transactions_per_customer"),
        format_money("mean_value").alias("avg_individual_transaction_value"),
        F.expr("days AS active_days"),
        format_money(divide_rounded("volume", "days", HALF_UP)).alias(
            "avg_daily_volume"
        ),
        F.expr("CAST(round(best_score, 1) AS decimal(5,1)) AS data_quality_percentage"),
        F.expr(f"{segment_expr} AS customer_segment"),
    )


def system_volume_bands(bank_days: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Classify each recent date's system-wide volume against a rolling window of seven dates."""
    daily_df = (
        bank_days.filter(Period.since(today, days).contains())
        .groupBy("transaction_date")
        .agg(*_base_aggregates())
    )
    moments = Moments("volume", sample=False)
    # This window is unpartitioned, but it only processes one row per date.
    window = Window.orderBy("transaction_date").rowsBetween(-6, 0)
    status_rules = [
        (
            moments.beyond(2),
            F.when(moments.above_mean(), "High Anomaly").otherwise("Low Anomaly"),
        ),
        (
            moments.beyond(1),
            F.when(moments.above_mean(), "Above Normal").otherwise("Below Normal"),
        ),
    ]
    return (
        daily_df.withColumns(moments.over(window))
        .select(
            "transaction_date",
            format_money("volume").alias("daily_volume"),
            format_money(moments.rounded_mean(HALF_UP)).alias("seven_day_avg"),
            F.expr("days AS active_banks"),
            format_money("mean_value").alias("avg_transaction_value"),
            first_match(status_rules, "Normal").alias("volume_status"),
        )
        .orderBy(F.desc("transaction_date"))
    )


def bank_comparison(bank_days: DataFrame, today: date, days: int = 90) -> DataFrame:
    """Rank all banks by volume and by customer reach over the last ``days`` days."""
    bank_totals_df = (
        bank_days.filter(Period.since(today, days).contains())
        .groupBy("bank_id")
        .agg(
            *_base_aggregates(),
            rounded_mean("data_quality_score", HALF_UP, 1).alias("quality"),
        )
    )
    volume_per_customer = divide_rounded("volume", "customers", HALF_UP)
    return (
        with_ranks(
            bank_totals_df, volume_rank="volume", customer_reach_rank="customers"
        )
        .select(
            "bank_id",
            F.expr("days AS total_active_days"),
            format_money("volume").alias("total_lifetime_volume"),
            format_money(divide_rounded("volume", "days", HALF_UP)).alias(
                "avg_daily_volume"
            ),
            F.expr("transactions AS total_transactions"),
            format_money("mean_value").alias("avg_transaction_size"),
            F.expr("customers AS total_customer_interactions"),
            format_money(volume_per_customer).alias("lifetime_value_per_customer"),
            F.expr("CAST(quality AS decimal(5,1)) AS avg_data_quality"),
            "volume_rank",
            "customer_reach_rank",
        )
        .orderBy("volume_rank", "bank_id")
    )


def time_series_extract(
    bank_days: DataFrame, today: date, days: int = 180
) -> DataFrame:
    """Return recent bank-days with calendar columns for charting. Weeks start on Sunday."""
    return (
        bank_days.filter(Period.since(today, days).contains())
        .orderBy(F.desc("transaction_date"), "bank_id")
        .select(
            "transaction_date",
            "bank_id",
            "total_volume",
            F.expr("bigint(transaction_count) AS transaction_count"),
            F.expr(
                "CAST(avg_transaction_value AS decimal(15,2)) AS avg_transaction_value"
            ),
            F.expr("bigint(unique_customers) AS unique_customers"),
            "data_quality_score",
            F.expr("dayofweek(transaction_date) AS day_of_week"),
            day_name("transaction_date").alias("day_name"),
            sunday_week_of_year("transaction_date").alias("week_number"),
            F.expr("month(transaction_date) AS month_number"),
            F.expr("quarter(transaction_date) AS quarter_number"),
        )
    )


def summarize_daily_volume(bank_days: DataFrame) -> DataFrame:
    """Return system-wide totals and the spread of volume across banks per date, newest first."""
    daily_df = bank_days.groupBy("transaction_date").agg(
        F.expr("count(*) AS active_banks"),
        _sum_volume("system_total_volume"),
        F.expr("sum(transaction_count) AS system_total_transactions"),
        F.expr("sum(unique_customers) AS system_total_customers"),
        mean("avg_transaction_value").alias("system_avg_transaction_value"),
        mean("data_quality_score").alias("avg_data_quality_score"),
        F.expr("max(total_volume) AS max_bank_volume"),
        F.expr("min(total_volume) AS min_bank_volume"),
        *_VOLUME_MOMENTS.aggregates(),
    )
    summary_df = daily_df.withColumn(
        "volume_std_deviation", _VOLUME_MOMENTS.deviation()
    )
    return summary_df.drop(*MOMENT_COLUMNS).orderBy(F.desc("transaction_date"))


def rank_bank_performance(
    bank_days: DataFrame, profiles: DataFrame, today: date, days: int = 90
) -> DataFrame:
    """Rank registered banks by volume, quality and customer reach over the last ``days`` days."""
    bank_totals_df = (
        bank_days.filter(Period.since(today, days).contains())
        .groupBy("bank_id")
        .agg(
            F.expr("count(*) AS total_active_days"),
            _sum_volume("lifetime_total_volume"),
            mean("total_volume").alias("avg_daily_volume"),
            F.expr("sum(transaction_count) AS lifetime_transactions"),
            mean("avg_transaction_value").alias("avg_transaction_value"),
            F.expr("sum(unique_customers) AS total_customer_interactions"),
            mean("data_quality_score").alias("avg_data_quality"),
            # As doubles, two equal means can differ in their last digit and fail to tie.
            rounded_mean("data_quality_score", HALF_UP, 16).alias("exact_quality"),
        )
    )
    banks_df = profiles.select("bank_id", "bank_name", "bank_type", "regulatory_tier")
    ranked_df = with_ranks(
        banks_df.join(bank_totals_df, "bank_id"),
        volume_rank="lifetime_total_volume",
        quality_rank="exact_quality",
        customer_reach_rank="total_customer_interactions",
    )
    return ranked_df.drop("exact_quality").orderBy("volume_rank", "bank_id")


def get_recent_anomalies(
    anomalies: DataFrame, profiles: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Return anomalies detected for registered banks in the last ``days`` days, newest first."""
    age_days = F.datediff(date_literal(as_utc(now).date()), "transaction_date")
    return (
        anomalies.filter(
            F.col("detected_at") >= timestamp_literal(now - timedelta(days))
        )
        .join(profiles.select("bank_id", "bank_name"), "bank_id")
        .select(
            "id",
            "transaction_date",
            "bank_name",
            "bank_id",
            "anomaly_type",
            "anomaly_severity",
            "actual_value",
            "expected_range_min",
            "expected_range_max",
            "z_score",
            "anomaly_description",
            "is_investigated",
            "detected_at",
            age_days.alias("days_since_occurrence"),
        )
        .orderBy(F.desc("detected_at"), "id")
    )


def build_monthly_summary(
    bank_days: DataFrame, anomalies: DataFrame, period: Period
) -> DataFrame:
    """Build one summary table row per bank and month in the period, with its anomaly count."""
    anomaly_counts_df = _group_by_bank_and_month(anomalies, period).agg(
        F.expr("count(*) AS alerts")
    )
    monthly_df = _group_by_bank_and_month(bank_days, period).agg(
        _sum_volume("total_monthly_volume"),
        F.expr("sum(transaction_count) AS total_monthly_transactions"),
        rounded_mean("total_volume", HALF_UP).alias("avg_daily_volume"),
        rounded_mean("transaction_count", HALF_UP).alias("avg_daily_transactions"),
        F.expr("sum(unique_customers) AS unique_monthly_customers"),
        rounded_mean("avg_transaction_value", HALF_UP).alias("avg_transaction_value"),
        F.expr("max(total_volume) AS max_daily_volume"),
        F.expr("min(total_volume) AS min_daily_volume"),
        F.expr("count(*) AS active_days_in_month"),
        rounded_mean("data_quality_score", HALF_UP).alias("avg_data_quality_score"),
        *_VOLUME_MOMENTS.aggregates(),
    )
    derived_cols = {
        "summary_year": F.year("month_start"),
        "summary_month": F.month("month_start"),
        "month_name": month_name("month_start"),
        "volume_volatility": _VOLUME_MOMENTS.rounded_deviation(HALF_UP, 4),
        "anomaly_count": F.expr("coalesce(alerts, 0)"),
    }
    joined_df = monthly_df.join(anomaly_counts_df, ["bank_id", "month_start"], "left")
    return MONTHLY_SUMMARY.conform(joined_df.withColumns(derived_cols))


def find_stale_summaries(
    summary_df: DataFrame, bank_days: DataFrame, period: Period
) -> DataFrame:
    """Return the bank-months in the period whose stored summary does not match the bank-days.

    The ``finding`` is 'missing' without a summary, 'obsolete' without bank-days, else 'outdated'.
    """
    actual_df = _group_by_bank_and_month(bank_days, period).agg(*_base_aggregates())
    stored_df = summary_df.selectExpr("*", f"{MONTHLY_SUMMARY.dated_by} AS month_start")
    finding_expr = """CASE WHEN summary_year IS NULL THEN 'missing' WHEN days IS NULL THEN 'obsolete'
        WHEN NOT (total_monthly_volume <=> volume AND total_monthly_transactions <=> transactions
            AND active_days_in_month <=> days) THEN 'outdated' END"""
    return (
        stored_df.filter(period.contains("month_start"))
        .join(actual_df, ["bank_id", "month_start"], "full")
        .selectExpr(
            "bank_id",
            "month_start",
            f"{finding_expr} AS finding",
            "CAST(total_monthly_volume AS decimal(25,2)) AS stored_volume",
            "volume AS actual_volume",
        )
        .filter("finding IS NOT NULL")
    )


def _group_by_bank_and_month(df: DataFrame, period: Period) -> GroupedData:
    month = month_start("transaction_date").alias("month_start")
    return df.filter(period.contains()).groupBy("bank_id", month)


def _sum_volume(alias: str) -> Column:
    return F.expr(f"CAST(sum(total_volume) AS decimal(25,2)) AS {alias}")


def _base_aggregates() -> list[Column]:
    """Return the aggregates shared by most reports; Spark prunes any that are unused."""
    return [
        _sum_volume("volume"),
        F.expr("sum(transaction_count) AS transactions"),
        F.expr("sum(unique_customers) AS customers"),
        F.expr("count(*) AS days"),
        rounded_mean("avg_transaction_value", HALF_UP).alias("mean_value"),
    ]
