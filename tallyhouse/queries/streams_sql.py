"""DuckDB reference queries that compute the streaming jobs' final tables in a single batch."""

from tallyhouse.queries.anomalies_sql import VOLUME_ANOMALIES
from tallyhouse.queries.exact_sql import (
    to_decimal,
    divide_half_even,
    quality_level,
    scaled_variance,
    score,
)
from tallyhouse.queries.loading_sql import BACKFILL_CTES, RECORDS_CTES
from tallyhouse.queries.processing_sql import CLEANING_CTES

LOADED_BANK_DAYS = f"""
WITH {BACKFILL_CTES}
SELECT bank_id, transaction_date, total_volume, transaction_count, avg_transaction_value,
    unique_customers, data_quality_score, file_date
FROM loaded"""

LIVE_TOTALS = f"""
WITH {RECORDS_CTES}
SELECT bank_id, transaction_date, {to_decimal(divide_half_even("sum(x)", "10000"), 25)} AS total_volume,
    count(*) AS transaction_count,
    {to_decimal(divide_half_even("sum(x)", "10000 * count(*)"))} AS avg_transaction_value,
    {to_decimal(divide_half_even("min(x)", "10000"))} AS min_transaction_value,
    {to_decimal(divide_half_even("max(x)", "10000"))} AS max_transaction_value,
    count(DISTINCT customer_id) AS unique_customers, max(file_date) AS last_file_date
FROM records WHERE kept AND day IS NOT NULL GROUP BY bank_id, transaction_date"""

CLOSED_BANK_DAYS = f"""
WITH {RECORDS_CTES}
SELECT bank_id, transaction_date, {to_decimal(divide_half_even("sum(x)", "10000"), 25)} AS total_volume,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (file_date > day) AS late_count
FROM records
WHERE kept AND file_date <= day + 2 AND day + 2 <= (SELECT max(file_date) FROM daily_feed)
GROUP BY bank_id, transaction_date"""

HOURLY_QUALITY = f"""
WITH {RECORDS_CTES},
hours AS (
    SELECT to_timestamp(epoch(date_trunc('hour', created))) AS hour_start, count(*) AS rows_read,
        count(*) FILTER (kept) AS rows_kept
    FROM records GROUP BY 1
)
SELECT *, {score("rows_kept", "rows_read")} AS quality_score,
    {quality_level("rows_kept", "rows_read")} AS quality_level, 100 * rows_kept < 80 * rows_read AS is_low
FROM hours"""

AMOUNT_ALERTS = f"""
WITH {CLEANING_CTES},
histories AS (
    SELECT *, count(c) OVER past AS n, sum(c) OVER past AS total,
        {scaled_variance("c", "OVER past")} AS scatter
    FROM sound
    WINDOW past AS (PARTITION BY bank_id ORDER BY ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ingest_seq, bank_id, customer_id, {to_decimal("c")} AS amount, n AS history_count,
    total / n / 100 AS history_mean, sqrt(scatter / (n * (n - 1))) / 100 AS history_std,
    abs(c / 100 - history_mean) / history_std AS z_score
FROM histories
WHERE n >= 10 AND scatter > 0 AND (n * c - total) * (n * c - total) * (n - 1) > 9 * n * scatter"""

VOLUME_ALERTS = (
    f"SELECT * EXCLUDE (anomaly_type, anomaly_description) FROM ({VOLUME_ANOMALIES})"
)

LEADERBOARD = """
SELECT as_of_date,
    CAST(row_number() OVER (PARTITION BY as_of_date ORDER BY sum(total_volume) DESC, bank_id)
        AS INTEGER) AS place,
    bank_id, CAST(sum(total_volume) AS DECIMAL(25,2)) AS total_transaction_volume,
    CAST(sum(transaction_count) AS BIGINT) AS total_transactions, count(*) AS active_days
FROM (SELECT DISTINCT transaction_date AS as_of_date FROM daily_bank_aggregates)
JOIN daily_bank_aggregates ON transaction_date BETWEEN as_of_date - 7 AND as_of_date
GROUP BY as_of_date, bank_id QUALIFY place <= 5"""
