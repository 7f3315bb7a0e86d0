"""All dashboard measures in a single table, filtered by date range and bank."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.money import ratio
from tallyhouse.operators.anomalies import with_history_status
from tallyhouse.operators.constraints import filter_registered_banks
from tallyhouse.operators.dashboard import ROUNDED_SCORE_EXPR
from tallyhouse.operators.measures import filter_bank_days
from tallyhouse.operators.ordering import filter_top_ranked
from tallyhouse.periods import Period
from tallyhouse.sources.scratch import materialize


def build_measures_panel(
    bank_days: DataFrame,
    profiles: DataFrame,
    period: Period,
    banks: Collection[str] | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Return one row per selected, registered bank active in the period, plus a system total row.

    Includes the six core measures, the weekend effect, the top-N flag, growth over the same days a
    month earlier, the mean of the period's last seven days, and the number of anomalous days
    relative to the bank's full history. Bank-days are read and shuffled once.
    """
    history_df = with_history_status(
        filter_registered_banks(filter_bank_days(bank_days, banks=banks), profiles)
    )
    in_period = period.contains()
    in_last_week = Period.trailing(period.last, 6).contains()
    is_weekend = F.expr("weekday(transaction_date) >= 5")
    sum_specs = {
        "volume": (in_period, "total_volume"),
        "transactions": (in_period, "transaction_count"),
        "customers": (in_period, "unique_customers"),
        "score_sum": (in_period, ROUNDED_SCORE_EXPR),
        "scores": (in_period, "int(data_quality_score IS NOT NULL)"),
        "weekend_volume": (in_period & is_weekend, "total_volume"),
        "weekend_days": (in_period & is_weekend, "1"),
        "weekday_volume": (in_period & ~is_weekend, "total_volume"),
        "weekdays": (in_period & ~is_weekend, "1"),
        "earlier_volume": (period.a_month_earlier().contains(), "total_volume"),
        "week_volume": (in_last_week, "total_volume"),
        "week_days": (in_last_week, "1"),
        "anomalies": (in_period, "int(anomaly_flag = 'Anomaly')"),
    }
    aggs = (
        F.sum(F.when(cond, F.expr(expr))).alias(name)
        for name, (cond, expr) in sum_specs.items()
    )
    bank_totals_df = materialize(history_df.groupBy("bank_id").agg(*aggs))
    active_df = bank_totals_df.filter("volume IS NOT NULL")
    top_banks_df = filter_top_ranked(active_df, "volume", top_n, "place").select(
        "bank_id", "place"
    )
    bank_level_df = active_df.join(top_banks_df, "bank_id", "left").selectExpr(
        "*",
        "'bank' AS scope",
        "1L AS active_banks",
        "int(place IS NOT NULL) AS is_top_bank",
    )
    system_level_df = bank_totals_df.agg(
        *(F.sum(name).alias(name) for name in sum_specs),
        F.lit("system").alias("scope"),
        F.count("volume").alias("active_banks"),
    )
    # Cross-multiply in decimal arithmetic so that equal means give exactly 1.
    weekend_ratio = ratio("weekend_volume * weekdays", "weekday_volume * weekend_days")
    delta_expr = "CAST(volume - coalesce(earlier_volume, 0) AS decimal(25,2))"
    return union_all([bank_level_df, system_level_df]).select(
        "scope",
        "bank_id",
        F.expr("CAST(volume AS decimal(25,2)) AS total_volume"),
        F.expr("transactions AS total_transactions"),
        F.expr("customers AS total_customers"),
        ratio("volume", "transactions").alias("avg_transaction_value"),
        ratio("score_sum", "scores").alias("avg_data_quality"),
        "active_banks",
        (F.coalesce(weekend_ratio, F.lit(0.0)) - 1).alias("weekend_effect"),
        "is_top_bank",
        F.expr("CAST(earlier_volume AS decimal(25,2)) AS previous_volume"),
        F.expr(f"{delta_expr} AS volume_delta"),
        ratio(delta_expr, "earlier_volume").alias("growth"),
        ratio("week_volume", "week_days").alias("volume_7day_ma"),
        F.expr("coalesce(anomalies, 0) AS anomalous_days"),
    )
