"""Anomaly detection rules for daily volumes, and review metrics for their alerts.

Each rule compares a bank-day with a different baseline. Windows are partitioned by bank, and even
the largest bank has only one row per date, so partition size is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.grades import STATISTICAL_OUTLIER, first_match
from tallyhouse.functions.moments import MOMENT_COLUMNS, Moments
from tallyhouse.functions.money import HALF_UP
from tallyhouse.operators.ordering import exact_median
from tallyhouse.periods import ALL_TIME, Period

BASELINE_DAYS = 30
MIN_BASELINE_ROWS = 10
ALERT_DEVIATIONS = 2
FALSE_POSITIVE_TARGET = 0.02

# Exclusive z-score thresholds for alert severities above MEDIUM and non-Normal dashboard statuses.
SEVERITIES = {"CRITICAL": 3.0, "HIGH": 2.5}
STATUSES = {"High Anomaly": 2.5, "Moderate Anomaly": 1.5}

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_POPULATION_MOMENTS = Moments("total_volume", sample=False)
_SAMPLE_MOMENTS = Moments("total_volume", sample=True)


def detect_volume_anomalies(
    bank_days: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return bank-days in ``period`` over two standard deviations from their trailing 30-day mean.

    ``bank_days`` must include a 30-day lookback before the period.
    """
    input_df = bank_days.filter(period.widened(before=BASELINE_DAYS).contains())
    outliers = _with_trailing_baseline(input_df).filter(
        period.contains() & _is_baseline_outlier()
    )
    scored = outliers.withColumns(
        {
            "z_score": _POPULATION_MOMENTS.rounded_z_score(HALF_UP, 4).cast(
                "decimal(20,4)"
            ),
            "mean": _POPULATION_MOMENTS.rounded_mean(HALF_UP),
            "margin": _POPULATION_MOMENTS.rounded_deviation(HALF_UP) * ALERT_DEVIATIONS,
        }
    )
    severity_cases = " ".join(
        f"WHEN z_score > {z} THEN '{name}'" for name, z in SEVERITIES.items()
    )
    return scored.selectExpr(
        "transaction_date",
        "bank_id",
        f"'{STATISTICAL_OUTLIER}' AS anomaly_type",
        f"CASE {severity_cases} ELSE 'MEDIUM' END AS anomaly_severity",
        "total_volume AS actual_value",
        "CAST(mean - margin AS decimal(25,2)) AS expected_range_min",
        "CAST(mean + margin AS decimal(25,2)) AS expected_range_max",
        "z_score",
        f"""concat('Volume deviation of ', round(z_score, 2),
            ' standard deviations from {BASELINE_DAYS}-day average') AS anomaly_description""",
    )


def with_rolling_status(bank_days: DataFrame, rows: int = 7) -> DataFrame:
    """Classify each bank-day against the bank's last ``rows`` rows, including the current row.

    Seven rows cannot give a z-score above 2.27, so only a longer window yields a High Anomaly.
    """
    cumulative, excluded = (
        _bank_date_window().rowsBetween(_UNBOUNDED_PRECEDING, end) for end in (0, -rows)
    )
    status_cols = {
        "volume_7day_avg": _SAMPLE_MOMENTS.mean(),
        "volume_7day_std": _SAMPLE_MOMENTS.deviation(),
        "anomaly_status": _anomaly_status(_SAMPLE_MOMENTS),
        "z_score": F.when(F.expr("n = 1"), 0.0).otherwise(_SAMPLE_MOMENTS.z_score()),
    }
    moments_df = bank_days.withColumns(
        _SAMPLE_MOMENTS.over(cumulative, without=excluded)
    )
    return moments_df.withColumns(status_cols).drop(*MOMENT_COLUMNS)


def with_history_status(bank_days: DataFrame) -> DataFrame:
    """Flag and classify each bank-day against the bank's full history, including later days."""
    status_cols = {
        "bank_mean": _POPULATION_MOMENTS.mean(),
        "bank_std": _POPULATION_MOMENTS.deviation(),
        "z_score": F.coalesce(_POPULATION_MOMENTS.z_score(), F.lit(0.0)),
        "anomaly_flag": F.when(
            _POPULATION_MOMENTS.beyond(ALERT_DEVIATIONS), "Anomaly"
        ).otherwise("Normal"),
        "anomaly_status": _anomaly_status(_POPULATION_MOMENTS),
    }
    history_moments = _POPULATION_MOMENTS.over(Window.partitionBy("bank_id"))
    return (
        bank_days.withColumns(history_moments)
        .withColumns(status_cols)
        .drop(*MOMENT_COLUMNS)
    )


def detector_agreement(bank_days: DataFrame) -> DataFrame:
    """Aggregate bank-days, banks and volume for each combination of the four detector flags.

    All the detectors share a single shuffle.
    """
    is_anomalous = F.expr("anomaly_status != 'Normal'")
    flags_df = (
        _with_trailing_baseline(bank_days)
        .withColumn("by_trailing_30d", _is_baseline_outlier())
        .transform(with_rolling_status)
        .withColumn("by_rolling_7", is_anomalous)
        .transform(with_history_status)
        .withColumn("by_history_flag", F.expr("anomaly_flag = 'Anomaly'"))
        .withColumn("by_history_grade", is_anomalous)
    )
    flag_cols = (
        "by_trailing_30d",
        "by_rolling_7",
        "by_history_flag",
        "by_history_grade",
    )
    return flags_df.groupBy(*flag_cols).agg(
        F.expr("count(*) AS bank_days"),
        F.expr("count(DISTINCT bank_id) AS banks"),
        F.expr("CAST(sum(total_volume) AS decimal(25,2)) AS total_volume"),
    )


def review_rates(anomalies: DataFrame) -> DataFrame:
    """Return the backlog, resolution time and false-positive rate by month, type and severity."""
    keys = ["month_start", "anomaly_type", "anomaly_severity"]
    alerts = anomalies.withColumns(
        {
            "month_start": month_start("transaction_date"),
            "anomaly_severity": F.expr("coalesce(anomaly_severity, 'MEDIUM')"),
            "micros": F.expr("unix_micros(resolved_at) - unix_micros(detected_at)"),
        }
    )
    rate = "try_divide(count_if(is_false_positive), count(is_false_positive))"
    counts = alerts.groupBy(*keys).agg(
        F.expr("count(*) AS alerts"),
        F.expr("count_if(is_investigated) AS investigated"),
        F.expr("count_if(resolved_at IS NULL) AS open_alerts"),
        F.expr("count(is_false_positive) AS judged"),
        F.expr(f"{rate} AS false_positive_rate"),
        F.expr(f"{rate} < {FALSE_POSITIVE_TARGET} AS meets_target"),
    )
    return counts.join(
        exact_median(alerts, keys, "micros", "median"), keys, "left"
    ).selectExpr("* EXCEPT (median)", "median / 3.6e9 AS median_hours_to_resolve")


def _bank_date_window() -> WindowSpec:
    return Window.partitionBy("bank_id").orderBy(F.unix_date("transaction_date"))


def _with_trailing_baseline(bank_days: DataFrame) -> DataFrame:
    preceding, excluded = (
        _bank_date_window().rangeBetween(_UNBOUNDED_PRECEDING, end)
        for end in (-1, -1 - BASELINE_DAYS)
    )
    return bank_days.withColumns(_POPULATION_MOMENTS.over(preceding, without=excluded))


def _is_baseline_outlier() -> Column:
    return F.expr(f"n >= {MIN_BASELINE_ROWS}") & _POPULATION_MOMENTS.beyond(
        ALERT_DEVIATIONS
    )


def _anomaly_status(moments: Moments) -> Column:
    return first_match(
        ((moments.beyond(z), status) for status, z in STATUSES.items()), "Normal"
    )
