"""DuckDB SQL reference implementations of the volume anomaly queries."""

from tallyhouse.queries.exact_sql import (
    BANK_DAYS_CTES,
    to_decimal,
    divide_half_up,
    root,
    scaled_variance,
)


def detection_ctes(bank_days: str) -> str:
    """Build CTEs ending in ``detections``, which holds the anomalies found in ``bank_days``."""
    return f"""
baselines AS (
    SELECT bank_id, transaction_date, v, count(v) OVER month AS n, sum(v) OVER month AS total,
        {scaled_variance("v", "OVER month")} AS scatter
    FROM {bank_days}
    WINDOW month AS (PARTITION BY bank_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
unusual AS (
    SELECT *, {divide_half_up("total", "n")} AS mean, {root("scatter", "n * n", even=False)} AS deviation,
        {root("100000000 * (n * v - total) * (n * v - total)", "scatter", even=False)} AS z
    FROM baselines
    WHERE n >= 10 AND scatter > 0 AND (n * v - total) * (n * v - total) > 4 * scatter
),
detections AS (
    SELECT transaction_date, bank_id, 'statistical_outlier' AS anomaly_type,
        CASE WHEN z > 30000 THEN 'CRITICAL' WHEN z > 25000 THEN 'HIGH' ELSE 'MEDIUM' END
            AS anomaly_severity,
        {to_decimal("v")} AS actual_value,
        {to_decimal("mean - 2 * deviation", 25)} AS expected_range_min,
        {to_decimal("mean + 2 * deviation", 25)} AS expected_range_max,
        {to_decimal("z", 20, 4)} AS z_score,
        'Volume deviation of ' || {to_decimal(divide_half_up("z", "100"), 20)}
            || ' standard deviations from 30-day average' AS anomaly_description
    FROM unusual
)"""


VOLUME_ANOMALIES = (
    f"WITH {BANK_DAYS_CTES}, {detection_ctes('days')} SELECT * FROM detections"
)

ROLLING_STATUS = f"""
WITH {BANK_DAYS_CTES},
frames AS (
    SELECT *, count(*) OVER week AS n, avg(v) OVER week AS mean,
        count(*) OVER week * v - sum(v) OVER week AS gap, {scaled_variance("v", "OVER week")} AS scatter
    FROM registered
    WINDOW week AS (PARTITION BY bank_id ORDER BY transaction_date ROWS 6 PRECEDING)
)
SELECT transaction_date, bank_id, total_volume, mean / 100 AS volume_7day_avg,
    CASE WHEN n > 1 THEN sqrt(scatter / (n * (n - 1))) / 100 END AS volume_7day_std,
    CASE WHEN 4 * gap * gap * (n - 1) > 25 * n * scatter THEN 'High Anomaly'
        WHEN 4 * gap * gap * (n - 1) > 9 * n * scatter THEN 'Moderate Anomaly'
        ELSE 'Normal' END AS anomaly_status,
    CASE WHEN n = 1 THEN 0 WHEN scatter > 0 THEN abs(gap) / sqrt(scatter * n / (n - 1)) END
        AS z_score
FROM frames"""

HISTORY_STATUS = f"""
WITH {BANK_DAYS_CTES},
histories AS (
    SELECT *, count(*) OVER bank AS n, avg(v) OVER bank AS mean,
        count(*) OVER bank * v - sum(v) OVER bank AS gap, {scaled_variance("v", "OVER bank")} AS scatter
    FROM registered WINDOW bank AS (PARTITION BY bank_id)
)
SELECT transaction_date, bank_id, total_volume, mean / 100 AS bank_mean,
    sqrt(scatter) / n / 100 AS bank_std, IF(scatter > 0, abs(gap) / sqrt(scatter), 0) AS z_score,
    IF(gap * gap > 4 * scatter, 'Anomaly', 'Normal') AS anomaly_flag,
    CASE WHEN 4 * gap * gap > 25 * scatter THEN 'High Anomaly'
        WHEN 4 * gap * gap > 9 * scatter THEN 'Moderate Anomaly' ELSE 'Normal' END AS anomaly_status
FROM histories"""

DETECTOR_AGREEMENT = f"""
SELECT alerts.z_score IS NOT NULL AS by_trailing_30d,
    week.anomaly_status != 'Normal' AS by_rolling_7,
    history.anomaly_flag = 'Anomaly' AS by_history_flag,
    history.anomaly_status != 'Normal' AS by_history_grade, count(*) AS bank_days,
    count(DISTINCT bank_id) AS banks, CAST(sum(week.total_volume) AS DECIMAL(25,2)) AS total_volume
FROM ({ROLLING_STATUS}) week
JOIN ({HISTORY_STATUS}) history USING (bank_id, transaction_date)
LEFT JOIN ({VOLUME_ANOMALIES}) alerts USING (bank_id, transaction_date)
GROUP BY 1, 2, 3, 4"""

REVIEW_RATES = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, anomaly_type,
    coalesce(anomaly_severity, 'MEDIUM') AS anomaly_severity, count(*) AS alerts,
    count(*) FILTER (is_investigated) AS investigated, count(*) - count(resolved_at) AS open_alerts,
    count(is_false_positive) AS judged,
    avg(CAST(is_false_positive AS INTEGER)) AS false_positive_rate,
    50 * sum(CAST(is_false_positive AS INTEGER)) < count(is_false_positive) AS meets_target,
    median((epoch_us(resolved_at) - epoch_us(detected_at)) / 3600000000) AS median_hours_to_resolve
FROM transaction_anomalies GROUP BY 1, 2, 3"""
