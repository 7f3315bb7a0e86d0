"""Forecast each bank's daily volume from its history.

    forecast = bank level * bank weekday factor * common weekday factor * bank seasonal factor

The seasonal profile comes from the planned month factors. With about a year of history each month
is observed once, so twelve fitted factors would be confounded with trend. The model instead fits
how strongly each bank follows that profile: not at all if its history is flat.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_literal
from tallyhouse.functions.money import mean, ratio
from tallyhouse.operators.dashboard import planned_month_factor

MIN_TRAINING_DAYS = 10
# Prior standard deviation of a bank's seasonality coefficient, where 1 follows the plan in full.
SEASONALITY_SPREAD = 0.25

_WEEKDAY = "weekday(transaction_date)"
# Decimal sums don't depend on row order, so forecasts are reproducible.
_MONEY_TYPE = "decimal(22,2)"


def forecast_volumes(
    history: DataFrame,
    target_days: DataFrame,
    start: date,
    half_life_days: float = 45,
    weekday_prior_days: float = 8,
) -> DataFrame:
    """Add ``predicted_volume`` and the bank's simple mean, ``baseline_volume``, to target bank-days.

    Only history before ``start`` is used, and banks with too little history are dropped. A day's
    weight in the level halves every ``half_life_days``. A bank's own weekday factor gets half weight
    once that weekday has been observed ``weekday_prior_days`` times.
    """
    seasonally_adjusted = F.expr("greatest(total_volume, 0)") / planned_month_factor()
    training_days = (
        history.filter(F.col("transaction_date") < date_literal(start))
        .withColumn("volume", seasonally_adjusted.cast(_MONEY_TYPE))
        .select("bank_id", "transaction_date", "total_volume", "volume")
    )
    weekday_factor = _common_weekday_factor(training_days)
    age_days = f"datediff(DATE '{start}', transaction_date)"
    seasonal_factor = 1 + F.col("seasonality") * (planned_month_factor() - 1)
    weekday_adjusted = F.expr("greatest(total_volume, 0)") / weekday_factor
    adjusted_days = (
        training_days.withColumn("volume", weekday_adjusted.cast(_MONEY_TYPE))
        .withColumn("seasonality", _seasonality_coefficient())
        .withColumn("volume", (F.col("volume") / seasonal_factor).cast(_MONEY_TYPE))
        .withColumn(
            "weight",
            F.expr(f"ceil(1e6 * pow(0.5, least({age_days} / {half_life_days}, 50)))"),
        )
    )
    mean_volume = "(double(sum(volume)) / count(*))"
    bank_weekday_factors = ", ".join(
        f"""try_divide(
            double(sum(IF({_WEEKDAY} = {day}, volume, 0))) + {weekday_prior_days} * {mean_volume},
            (count_if({_WEEKDAY} = {day}) + {weekday_prior_days}) * {mean_volume})"""
        for day in range(7)
    )
    bank_params = adjusted_days.groupBy("bank_id").agg(
        F.expr("count(*) AS training_days"),
        F.expr("max(seasonality) AS seasonality"),
        mean("total_volume").alias("baseline_volume"),
        ratio("sum(volume * weight)", "sum(weight)").alias("level"),
        F.expr(f"array({bank_weekday_factors}) AS rhythm"),
    )
    predicted = F.expr(f"level * coalesce(rhythm[{_WEEKDAY}], 1)") * weekday_factor
    return target_days.join(
        bank_params.filter(f"training_days >= {MIN_TRAINING_DAYS}"), "bank_id"
    ).select(
        *target_days.columns,
        "baseline_volume",
        F.round(predicted * seasonal_factor, 2).alias("predicted_volume"),
    )


def _seasonality_coefficient() -> Column:
    """Regress each bank's volume on planned seasonality, shrinking uncertain estimates towards 1."""
    # Order the window to make the floating-point sums deterministic.
    bank_window = Window.partitionBy("bank_id").orderBy("transaction_date")
    bank_window = bank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.col("volume").cast("double")
    month_effect = (planned_month_factor() - 1).cast("double")
    slope = F.regr_slope(volume, month_effect).over(bank_window)
    level = F.regr_intercept(volume, month_effect).over(bank_window)
    scaled_residual_var = (
        F.try_divide(
            F.var_pop(volume).over(bank_window),
            F.var_pop(month_effect).over(bank_window),
        )
        - slope**2
    )
    prior_weight = (
        F.abs(scaled_residual_var)
        / F.count("*").over(bank_window)
        / SEASONALITY_SPREAD**2
    )
    estimate = F.when(
        level > 0, F.try_divide(slope * level + prior_weight, level**2 + prior_weight)
    )
    # Clamp the coefficient so that no month's factor can be negative.
    return F.least(
        F.greatest(F.coalesce(estimate, F.lit(1.0)), F.lit(-3.0)), F.lit(4.0)
    )


def _common_weekday_factor(training_days: DataFrame) -> Column:
    """Return each weekday's volume relative to the mean daily volume of the banks active on it."""
    weekday_ratios = (
        training_days.withColumn(
            "usual", F.avg("volume").over(Window.partitionBy("bank_id"))
        )
        .groupBy(F.expr(_WEEKDAY))
        .agg(F.greatest(ratio("sum(volume)", "sum(usual)"), F.lit(0.01)))
    )
    factors = dict(weekday_ratios.collect())
    return F.lit([factors.get(day, 1.0) for day in range(7)])[F.expr(_WEEKDAY)]
